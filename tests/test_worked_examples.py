"""Test queries on small datasets against manually calculated results. All personal data is synthetic."""

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest

from careledger.queries import all_queries
from tests.tables import values, write_tables

DONE, MISSED = "Completed", "No-Show"


def rows(columns: str, *records: tuple, **defaults: object) -> list[dict]:
    return [
        {**defaults, **dict(zip(columns.split(), record, strict=True))}
        for record in records
    ]


def bookings(columns: str, *records: tuple, **defaults: object) -> list[dict]:
    """Build appointment rows with sequential IDs (A1, A2, ...)."""
    return [
        {"appointment_id": f"A{n}", **row}
        for n, row in enumerate(rows(columns, *records, **defaults), 1)
    ]


@pytest.fixture
def check(spark, tmp_path, request):
    """Return a helper that runs the query matching the test name and asserts that it returns the expected rows.

    Result dates are normalized to ISO strings and decimals to floats before comparison.
    """

    def normalize_value(value: object) -> object:
        if isinstance(value, Decimal | float):
            return round(float(value), 4)
        return value.isoformat() if isinstance(value, date) else value

    def assert_query_result(
        expected: list[tuple], where: str = "true", **tables: list[dict]
    ) -> None:
        result_df = all_queries()[request.node.name.removeprefix("test_")](
            spark, write_tables(tmp_path, tables)
        )
        assert Counter(
            tuple(map(normalize_value, row)) for row in values(result_df.filter(where))
        ) == Counter(expected)

    return assert_query_result


def test_key_violations(check):
    check(
        patient_records=rows("patient_id", ["P1"], ["p1"], ["P1 "], [None]),
        crm_exports=rows("appointment_id", ["A1"], ["A1"], ["A2"], [None], [None]),
        operational_logs=rows("appointment_id", ["A2"]),
        expected=[
            ("patient_records", None, "null_key", 1),
            ("crm_exports", "A1", "duplicate_key", 2),
            ("crm_exports", None, "null_key", 2),
        ],
    )


def test_orphan_appointments(check):
    check(
        patient_records=rows("patient_id", ["P1"], ["p2\t"], ["p2\t"], [None]),
        appointment_logs=bookings("patient_id", ["P1"], [" P2"], ["P3"], [None])
        + bookings("patient_id", ["P3"]),
        expected=[
            (2, "A2", " P2", None, True),
            (3, "A3", "P3", None, False),
            (5, "A1", "P3", None, False),
        ],
    )


def test_no_show_risk_flags(check):
    check(
        patient_records=rows(
            "patient_id insurance",
            (" p1", "NO "),
            ("P1", "Yes"),
            ("P2", "Yes"),
            (None, "No"),
        ),
        appointment_logs=bookings(
            "patient_id lead_days",
            ("P1", 19),
            ("P1", 18),
            ("P1", None),
            ("P2", 19),
            (None, 19),
        ),
        expected=[
            ("A1", "P1", 19, "No", True),
            ("A2", "P1", 18, "No", False),
            ("A3", "P1", None, "No", False),
            ("A4", "P2", 19, "Yes", False),
            ("A5", None, 19, None, False),
        ],
    )


def test_staff_week_spine(check):
    reports = [
        ("S1", "2023-06-05", 3),
        ("S1", "2023-06-11", 4),
        ("S1", "2024-12-30", None),
        ("S2", "2023-06-04", 9),
    ]
    check(
        staff_performance=rows(
            "staff_id week_start appointments_handled",
            *reports,
            (None, "2023-06-05", 1),
        ),
        where="reported_rows > 0 OR week_start NOT BETWEEN '2023-06-06' AND '2024-12-29'",
        expected=[
            ("S1", "2023-06-05", 2, 7),
            ("S1", "2024-12-30", 1, None),
            ("S2", "2023-06-05", 0, None),
            ("S2", "2024-12-30", 0, None),
        ],
    )


def test_repeat_no_shows(check):
    no_shows = [
        ("P1", "2024-06-03"),
        ("P1", "2024-06-03"),
        ("P1", None),
        ("p1", None),
        (None, None),
        (None, None),
    ]
    check(
        appointment_logs=rows("patient_id appointment_date", *no_shows, status=MISSED)
        + rows("patient_id status", ("P2", MISSED), ("P2", "no-show")),
        expected=[("P1", 3, "2024-06-03"), (None, 2, None)],
    )


def test_no_show_by_lead_bucket(check):
    # 1/16 is 6.25%, which rounds half away from zero to 6.3%.
    appts = [
        (-1, MISSED),
        *[(3, DONE)] * 15,
        (4, MISSED),
        (7, None),
        (8, None),
        (14, None),
        (31, MISSED),
        (None, DONE),
    ]
    check(
        appointment_logs=rows("lead_days status", *appts),
        expected=[
            ("Same-week", 16, 1, 6.3),
            ("1 week", 2, 1, 100),
            ("2 weeks", 2, None, None),
            ("30+ days", 2, 1, 50),
        ],
    )


def test_two_way_reconciliation(check):
    columns = "appointment_id status revenue"
    ops_rows = [
        ("A1", DONE, 100),
        ("A1", MISSED, 10),
        ("A2", None, 100),
        ("A3", DONE, None),
        ("A4", DONE, 1),
    ]
    crm_rows = [
        ("A1", MISSED, 11),
        ("A2", None, 101.01),
        ("A3", None, 0),
        ("A5", DONE, 1),
        (None, DONE, 1),
    ]
    check(
        operational_logs=rows(
            columns, *ops_rows, (None, DONE, 1), logged_at="2024-06-03"
        ),
        crm_exports=rows(columns, *crm_rows, synced_at="2024-06-04")
        + rows(columns, ("A1", "Z", 0), synced_at="2024-06-03"),
        expected=[
            ("A1", "equal", None),
            ("A2", "different", "revenue"),
            ("A3", "different", "status,revenue"),
            ("A4", "ops_only", None),
            ("A5", "crm_only", None),
        ],
    )


def test_status_agreement_matrix(check):
    ops_rows = [("A1", DONE, 10), ("A2", DONE, None), (None, DONE, 5), ("A3", None, 7)]
    check(
        operational_logs=rows("appointment_id status revenue", *ops_rows),
        crm_exports=rows(
            "appointment_id status",
            ("A1", DONE),
            ("A1", DONE),
            (None, "completed"),
            ("A9", MISSED),
        ),
        expected=[
            (DONE, DONE, 2, 0.5, 20),
            (DONE, None, 1, 0.25, 0),
            (DONE, "completed", 1, 0.25, 5),
            (None, None, 1, 1, 7),
        ],
    )


def test_weekly_issue_trend(check):
    ops_rows = [
        ("A1", "2024-06-03", DONE),
        ("A2", "2024-06-09", None),
        ("A3", None, DONE),
    ]
    check(
        operational_logs=rows(
            "appointment_id appointment_date status",
            *ops_rows,
            revenue=100,
            specialty="Eyes",
        ),
        crm_exports=rows(
            "appointment_id status revenue", ("A1", DONE, 101), ("A2", DONE, 98.99)
        ),
        expected=[
            ("2024-06-03", "Eyes", 2, 0, 1, 1, 1.01, 0.5),
            (None, "Eyes", 1, 1, 0, 0, 0, 1),
        ],
    )


def test_monthly_control_totals(check):
    appts = bookings(
        "status consultation_fee",
        (DONE, 100),
        (MISSED, 50),
        appointment_date="2024-06-30",
    )
    check(
        appointment_logs=appts + appts,
        operational_logs=rows(
            "appointment_date revenue",
            ("2024-06-01", 60.25),
            ("2024-06-01", 60.25),
            (None, None),
        ),
        crm_exports=rows("appointment_date revenue", ("2024-07-01", -5)),
        expected=[
            ("2024-06-01", 2, 2, 0, 100, 120.5, 0, 20.5, -120.5),
            ("2024-07-01", 0, 0, 1, 0, 0, -5, 0, -5),
            (None, 0, 1, 0, 0, 0, 0, 0, 0),
        ],
    )


def test_patient_profile(check):
    appts = [
        (DONE, "Skin", "2024-06-03", 100, "No"),
        (DONE, "Eyes", "2024-05-01", None, "Yes"),
        (DONE, None, None, 0.5, None),
        *[(MISSED, "Skin", "2024-07-01", 70, "No")] * 2,
    ]
    columns = "status specialty appointment_date consultation_fee reminder_sent"
    check(
        patient_records=rows(
            "patient_id age insurance",
            ("p1", 130, "yes"),
            ("P2", None, None),
            (None, 1, "No"),
        ),
        appointment_logs=bookings(
            columns, *appts, patient_id="P1", follow_up_needed="Yes"
        ),
        expected=[
            ("P1", 110, "Yes", 5, 3, 2, 100.5, 1, "2024-06-03", "Eyes", True),
            ("P2", None, None, 0, 0, 0, 0, 0, None, None, False),
        ],
    )


def test_cohort_retention(check):
    appts = [
        ("P1", "2024-11-30", 10),
        ("P2", "2024-11-01", None),
        ("P1", "2025-01-01", 5),
        ("P1", "2025-01-02", 6),
    ]
    check(
        appointment_logs=bookings(
            "patient_id appointment_date consultation_fee", *appts, status=DONE
        )
        + rows("patient_id appointment_date status", ("P2", "2024-10-01", MISSED)),
        expected=[("2024-11-01", 0, 2, 2, 1, 10), ("2024-11-01", 2, 2, 1, 0.5, 11)],
    )


def test_reminder_effect(check):
    appts = [
        ("P1", "sms ", "Yes", MISSED),
        ("P1", "SMS", "Yes", DONE),
        ("P1", "Phone", "No", MISSED),
        ("P9", "SMS", "No", DONE),
        ("P1", "SMS", "yes", DONE),
        ("P1", "SMS", "Yes", "Cancelled"),
    ]
    check(
        patient_records=rows("patient_id preferred_channel", ("P1", "SMS")),
        appointment_logs=bookings(
            "patient_id channel_used reminder_sent status", *appts
        ),
        expected=[
            ("Sms", True, 2, 0, 50, None),
            ("Phone", False, 0, 1, None, 100),
            ("Sms", None, 0, 1, None, 0),
        ],
    )


def test_no_show_history_at_booking(check):
    appts = [
        (None, "2024-06-01", MISSED),
        ("2024-06-01", "2024-06-02", MISSED),
        ("2024-06-09", "2024-06-03", DONE),
        ("2024-06-02", "2024-06-04", DONE),
        ("2024-06-05", "2024-06-06", "Cancelled"),
    ]
    check(
        appointment_logs=bookings(
            "booking_date appointment_date status", *appts, patient_id="P1"
        ),
        expected=[
            ("A2", "P1", "2024-06-01", 0, 0, None, False),
            ("A3", "P1", "2024-06-09", 1, 2, 0.6667, True),
            ("A4", "P1", "2024-06-02", 0, 1, 1, False),
            ("A5", "P1", "2024-06-05", 2, 2, 0.5, True),
        ],
    )


def test_followup_gap_contacts(check):
    appts = [
        ("P1", "2024-12-30", "No"),
        ("P2", "2025-01-02", "No"),
        (None, None, "No"),
        ("P1", None, None),
    ]
    patients = [
        ("P1", "ana", "BO ", "sms"),
        ("P2", "Vel", None, None),
        (None, "No", "Id", "Phone"),
    ]
    check(
        patient_records=rows(
            "patient_id first_name last_name preferred_channel", *patients
        ),
        appointment_logs=bookings(
            "patient_id appointment_date reminder_sent",
            *appts,
            status=DONE,
            follow_up_needed="Yes",
        ),
        expected=[
            ("A1", "P1", None, "2024-12-30", True, "Ana Bo", "Sms", 1),
            ("A2", "P2", None, "2025-01-02", True, None, None, -2),
            ("A3", None, None, None, False, None, None, None),
        ],
    )


def test_followup_return_times(check):
    appts = [
        ("Eyes", "2024-10-01", "Yes"),
        ("Eyes", "2024-10-01", "Yes"),
        ("Eyes", "2024-10-03", "No"),
        ("Skin", "2024-10-31", "Yes"),
        ("Ears", "2024-11-01", "Yes"),
        ("Ears", "2025-01-01", "Yes"),
    ]
    check(
        appointment_logs=bookings(
            "specialty appointment_date follow_up_needed",
            *appts,
            patient_id="P1",
            status=DONE,
        ),
        expected=[
            ("A1", "P1", "Eyes", "2024-10-01", "2024-10-03", 2, "returned"),
            ("A2", "P1", "Eyes", "2024-10-01", "2024-10-03", 2, "returned"),
            ("A4", "P1", "Skin", "2024-10-31", None, None, "overdue"),
            ("A5", "P1", "Ears", "2024-11-01", None, None, "waiting"),
        ],
    )


def test_kpi_cube(check):
    appts = [("Eyes", DONE, 10), (None, MISSED, 4)]
    check(
        appointment_logs=bookings(
            "specialty status consultation_fee", *appts, appointment_date="2024-06-30"
        ),
        where="all_channels AND (all_specialties OR NOT all_months)",
        expected=[
            (True, True, True, None, None, None, 2, 1, 1, 10, 4, 50),
            (False, True, True, "2024-06-01", None, None, 2, 1, 1, 10, 4, 50),
            (False, False, True, "2024-06-01", "Eyes", None, 1, 1, 0, 10, 0, 0),
            (False, False, True, "2024-06-01", None, None, 1, 0, 1, 0, 4, 100),
        ],
    )


def test_specialty_weekly_trend(check):
    appts = [
        ("2024-01-01", MISSED),
        ("2024-01-07", DONE),
        ("2024-12-30", DONE),
        (None, MISSED),
    ]
    check(
        appointment_logs=bookings("appointment_date status", *appts, specialty="Eyes"),
        where="week_start NOT BETWEEN '2024-01-09' AND '2024-12-22' OR week_start IN ('2024-03-18', '2024-03-25')",
        expected=[
            ("Eyes", "2024-01-01", 2, 1, None, None, 50),
            ("Eyes", "2024-01-08", 0, 0, -2, None, 50),
            ("Eyes", "2024-03-18", 0, 0, 0, None, 50),
            ("Eyes", "2024-03-25", 0, 0, 0, None, None),
            ("Eyes", "2024-12-23", 0, 0, 0, None, None),
            ("Eyes", "2024-12-30", 1, 0, 1, 2, 0),
        ],
    )


def test_booking_backlog(check):
    days_and_fees = [(1, 4, None), (2, 3, 7), (6, 7, 1), (5, 5, 9), (9, 8, 9)]
    appts = [
        (date(2024, 6, booking_day), date(2024, 6, appt_day), fee)
        for booking_day, appt_day, fee in days_and_fees
    ]
    check(
        appointment_logs=bookings(
            "booking_date appointment_date consultation_fee", *appts, specialty="Eyes"
        ),
        expected=[
            ("Eyes", f"2024-06-0{day}", *rest)
            for day, *rest in [(1, 1, 0), (2, 2, 7), (3, 1, 0), (6, 1, 1)]
        ],
    )


def test_staff_monthly_ranks(check):
    reports = [
        ("S1", "2024-05-06", 3, 0.9),
        ("S1", "2024-05-13", 1, 0.5),
        ("S2", "2024-05-06", 1, 0.8005),
        ("S3", "2024-05-06", 1, 0.7),
        ("S3", "2024-06-03", 1, 0.7),
        ("S2", "2024-06-03", 0, 0.9),
        ("S1", "2024-07-01", 1, 0.7),
    ]
    check(
        staff_performance=rows(
            "staff_id week_start appointments_handled sla_met_rate",
            *reports,
            role="Desk",
        ),
        expected=[
            ("2024-05-01", "Desk", "S1", 4, 80, 1, None),
            ("2024-05-01", "Desk", "S2", 1, 80, 1, None),
            ("2024-05-01", "Desk", "S3", 1, 70, 3, None),
            ("2024-06-01", "Desk", "S3", 1, 70, 1, 2),
            ("2024-07-01", "Desk", "S1", 1, 70, 1, None),
        ],
    )


def test_staff_sla_breach_spells(check):
    reports = [
        ("2024-06-03", 0.7999, 1),
        ("2024-06-16", 0.5, 2),
        ("2024-06-17", 0.7, 5),
        ("2024-06-17", 0.9, 5),
        ("2024-06-24", 0.6, None),
        ("2024-07-08", 0.6, 4),
    ]
    check(
        staff_performance=rows(
            "week_start sla_met_rate escalations", *reports, staff_id="S1"
        ),
        expected=[
            ("S1", "2024-06-03", "2024-06-10", 2, 0.5, 3),
            ("S1", "2024-06-24", "2024-06-24", 1, 0.6, 0),
            ("S1", "2024-07-08", "2024-07-08", 1, 0.6, 4),
        ],
    )


def test_column_profile(check):
    check(
        patient_records=rows(
            "first_name age", ("", 4), ("𠮷田 ", 4), ("\tA", None), ("", 5), (None, 4)
        ),
        where="column_name IN ('first_name', 'last_name', 'age', 'role')",
        expected=[
            ("patient_records", "first_name", 5, 1, 3, 2, 3, 2),
            ("patient_records", "last_name", 5, 5, 0, 0, None, 0),
            ("patient_records", "age", 5, 1, 2, 3, None, None),
            ("staff_performance", "role", 0, 0, 0, 0, None, 0),
        ],
    )


def test_derived_value_audit(check):
    # 1/32 is 0.03125, which rounds to 0.0312 with half-even rounding.
    reports = [("S1", 1, 32, 0.0312), ("S2", 1, 32, 0.0313), ("S3", 1, 0, 0.5)]
    patients = [("P1", "2024-01-01", 1), ("P2", "2025-01-01", 0), ("P3", None, 5)]
    check(
        patient_records=rows("patient_id dob age", *patients),
        appointment_logs=bookings(
            "lead_days",
            [-2],
            [None],
            booking_date="2024-06-05",
            appointment_date="2024-06-03",
        ),
        staff_performance=rows(
            "staff_id followups_completed followups_due followup_rate", *reports
        ),
        expected=[
            ("patient_records", "age", "P2", "2025-01-01", 0, -1),
            ("appointment_logs", "lead_days", "A2", "2024-06-03", None, -2),
            ("staff_performance", "followup_rate", "S2", None, 0.0313, 0.0312),
        ],
    )


def test_merge_duplicate_patients(check):
    patients = [
        ("p2", "Bo", " ", None),
        ("P1", "Bo", "Female", 30),
        ("P1", "Ka", "Male", 1),
        ("P3", "ka", "F", 31),
    ]
    appts = [
        ("P1", DONE),
        (" p1", MISSED),
        ("P3", MISSED),
        ("P8", MISSED),
        (None, DONE),
    ]
    check(
        patient_records=rows(
            "patient_id last_name gender age",
            *patients,
            first_name="Ana",
            dob="1994-02-03",
        )
        + rows("patient_id", ["P4"], [None]),
        appointment_logs=bookings("patient_id status", *appts) * 2,
        expected=[
            ("P1", "Ana", "Bo", "1994-02-03", 30, "Female", *[None] * 4, 3, 3, 2, 2),
            ("P4", *[None] * 9, 1, 0, 0, 0),
        ],
    )
