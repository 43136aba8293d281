"""Test the clinic's business rules against hand-calculated results. All personal data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from careledger import rules
from careledger.operators import (
    analytics,
    changes,
    cleaning,
    enrichment,
    followups,
    reconciliation,
    sheets,
    summaries,
)
from careledger.operators.quality import add_constraint_outcome
from careledger.rules import REPORTING_DATE
from tests.tables import make_df, raw, values


def log(spark, *rows: dict):
    return raw(
        spark,
        "appointment_logs",
        *({"appointment_id": f"A{n}", **row} for n, row in enumerate(rows, 1)),
    )


def make_staff_weeks_df(spark, *rows: dict):
    return raw(
        spark,
        "staff_performance",
        *({"staff_id": "S", "staff_name": "Vel", "role": "Desk", **r} for r in rows),
    )


def make_source_dfs(spark, ops_rows: list[tuple], crm_rows: list[tuple]):
    schema = "appointment_id string, status string, revenue decimal(8,2)"
    return make_df(spark, schema, ops_rows), make_df(spark, schema, crm_rows)


def test_patients_are_deduplicated_by_normalised_id(spark):
    patients_df = raw(
        spark,
        "patient_records",
        {"patient_id": " p1 ", "age": 130},
        {"patient_id": "P1", "gender": "F"},
    )
    assert values(
        cleaning.clean_patients(patients_df), "patient_id", "age", "gender"
    ) == [("P1", 110, None)]


def test_only_raw_reports_use_stored_revenue(spark):
    cancelled_df = log(
        spark, {"status": "Cancelled", "revenue": 200, "specialty": "Eyes"}
    )
    assert values(cleaning.clean_appointments(cancelled_df), "revenue") == [0]
    assert values(summaries.specialty_summary(cancelled_df), "total_revenue") == [0]
    assert values(
        analytics.specialty_performance(cancelled_df), "total_revenue_aed"
    ) == [200]


def test_year_boundary_splits_summary_week_but_not_iso_week(spark):
    visits_df = log(
        spark, {"appointment_date": "2024-12-31"}, {"appointment_date": "2025-01-01"}
    )
    label = "2024-12-30/2025-01-05"
    assert values(summaries.weekly_summary(visits_df), "year", "week") == [
        (2024, label),
        (2025, label),
    ]
    assert values(analytics.iso_weekly_kpis(visits_df), "year_week", "week_start") == [
        (202501, date(2024, 12, 31))
    ]


def test_summaries_round_half_even_and_raw_reports_round_half_up(spark):
    statuses = ["No-Show"] + ["Cancelled"] * 15
    rows = (
        {"specialty": "Eyes", "status": s, "consultation_fee": 100 + n % 2}
        for n, s in enumerate(statuses)
    )
    visits_df = log(spark, *rows)
    assert values(
        summaries.specialty_summary(visits_df), "no_show_rate", "avg_fee"
    ) == [(6.2, 100)]
    assert values(
        analytics.specialty_performance(visits_df), "no_show_rate_pct", "avg_fee_aed"
    ) == [(6.3, 101)]


def test_null_statuses_and_specialties(spark):
    visits_df = log(
        spark, {"specialty": "Eyes", "status": "No-Show"}, {"specialty": "Eyes"}, {}
    )
    assert values(
        summaries.specialty_summary(visits_df), "specialty", "no_show_rate"
    ) == [("Eyes", 50.0)]
    raw_report_df = analytics.specialty_performance(visits_df)
    assert values(raw_report_df, "specialty", "no_show_rate_pct") == [
        ("Eyes", 100.0),
        (None, None),
    ]


def test_staff_summary_rounds_before_averaging_and_sla_league_rounds_after(spark):
    weeks_df = make_staff_weeks_df(
        spark, *({"sla_met_rate": rate} for rate in (0.8004, 0.8004, 0.8014))
    )
    assert values(summaries.staff_summary(weeks_df), "avg_sla_pct") == [80.0]
    assert values(analytics.staff_sla_league(weeks_df), "avg_sla_pct") == [80.1]


def test_sla_league_breaks_ties_by_lowest_staff_id(spark):
    weeks_df = make_staff_weeks_df(
        spark,
        *({"staff_id": f"S{n:02}", "sla_met_rate": 0.9} for n in range(11, 0, -1)),
    )
    assert values(analytics.staff_sla_league(weeks_df), "staff_id") == [
        f"S{n:02}" for n in range(1, 11)
    ]


@pytest.mark.parametrize(
    ("rates", "heats"),
    [
        ([10.0, 20.0, 30.0, 50.0, None], [0, 1 / 3, 0.6, 1, None]),
        ([10.1, 10.1, 30.0], [0.5, 0.5, 1]),
    ],
)
def test_no_show_heat(spark, rates, heats):
    weeks_df = make_df(spark, "no_show_rate double", [[rate] for rate in rates])
    assert dict(values(sheets.no_show_heat(weeks_df))) == pytest.approx(
        dict(zip(rates, heats))
    )


@pytest.mark.parametrize("bars", [{-10: 0, 0: 0.25, 30: 1}, {7: 1}])
def test_revenue_bar(spark, bars):
    assert (
        dict(
            values(
                sheets.revenue_bar(
                    make_df(spark, "total_revenue long", [[total] for total in bars])
                )
            )
        )
        == bars
    )


def test_reconciliation_is_one_way_and_duplicate_keys_fan_out(spark):
    ops_rows = [
        ("absent", "Completed", 1),
        ("twice", "Completed", 1),
        ("edge", "X", 100),
        ("over", "X", 100),
    ]
    crm_rows = [
        ("extra", "X", 1),
        *[("twice", "Pending", None)] * 2,
        ("edge", "X", 101),
        ("over", "X", 101.01),
    ]
    ops_df, crm_df = make_source_dfs(
        spark, [*ops_rows, (None, None, 1)], [*crm_rows, (None, "X", 1)]
    )
    issues_df = reconciliation.issue_log(ops_df, crm_df, log(spark)).orderBy(
        "appointment_id"
    )
    assert values(issues_df) == [
        (None, rules.STATUS_MISMATCH, "OPS: nan | CRM: X"),
        ("absent", rules.MISSING_STATUS, "CRM has no status — possible sync lag"),
        (
            "over",
            rules.REVENUE_DISCREPANCY,
            "OPS: AED 100 | CRM: AED 101 (diff: AED 1)",
        ),
        *[("twice", rules.STATUS_MISMATCH, "OPS: Completed | CRM: Pending")] * 2,
    ]


def test_issue_counts_avoid_join_explosion_on_duplicate_ids(cluster_like):
    def make_duplicates(status: str):
        exprs = "'A1' AS appointment_id", f"'{status}' AS status", "1.0 AS revenue"
        return cluster_like.range(300_000).selectExpr(*exprs)

    counts = reconciliation.count_issues_by_type(
        make_duplicates("Completed"), make_duplicates("Pending"), log(cluster_like)
    )
    assert values(reconciliation.issue_breakdown(counts), "issue_count") == [300_000**2]


def test_scheduling_conflicts_include_only_completed_visits(spark):
    visit = {"appointment_date": "2024-06-03", "status": "Completed"}
    visits_df = log(
        spark,
        *[{**visit, "patient_id": "P1"}] * 3,
        {**visit, "patient_id": "P2"},
        visit,
        visit,
    )
    visits_df = visits_df.union(
        log(spark, {**visit, "patient_id": "P2", "status": "Cancelled"})
    )
    assert (
        values(
            reconciliation.scheduling_conflicts(visits_df),
            "patient_id",
            "same_day_visits",
        )
        == [("P1", 3)] * 3
    )


def test_followup_gaps_actions_and_oldest_gaps(spark):
    due = {
        "status": "Completed",
        "follow_up_needed": "Yes",
        "appointment_date": "2024-10-31",
        "reminder_sent": "No",
    }
    visits_df = log(
        spark,
        {**due, "patient_id": "P1"},
        {**due, "patient_id": "P1", "reminder_sent": "Yes"},
        due,
    )
    patients_df = raw(
        spark,
        "patient_records",
        {"patient_id": "P1", "first_name": "ana", "last_name": "BO"},
    )
    actions_df = followups.followup_actions(
        visits_df, cleaning.clean_patients(patients_df), REPORTING_DATE
    )
    oldest_gaps_df = followups.oldest_followup_gaps(
        visits_df, patients_df, REPORTING_DATE
    )
    assert sorted(values(followups.followup_gaps(visits_df), "appointment_id")) == [
        "A1",
        "A3",
    ]
    assert values(actions_df, "patient_name", "is_urgent") == [
        ("Ana Bo", True),
        ("Ana Bo", True),
        (None, True),
    ]
    assert values(oldest_gaps_df, "appointment_id", "patient_name", "days_since") == [
        ("A1", "ana BO", 61)
    ]


def test_rejected_row_does_not_block_later_row_with_same_key(spark):
    overrides = [
        {"status": "x" * 21},
        {"patient_id": "P9"},
        {"patient_id": "P1"},
        {},
        {"appointment_id": None},
    ]
    df = log(spark, *({"appointment_id": "A1", **override} for override in overrides))
    checked_df = add_constraint_outcome(
        df,
        "appointment_id",
        "patient_id",
        make_df(spark, "patient_id string", [["P1"]]),
    )
    assert values(checked_df.orderBy("row_no"), "outcome") == [
        "too_long",
        "orphan",
        "loaded",
        "duplicate_key",
        "null_key",
    ]


def test_new_ids_increment_from_highest_valid_id(spark):
    ids = [None, "A999999999", "a9999999999", "A9999999999\n", None]
    assigned_df = enrichment.assign_appointment_ids(
        log(spark, *({"appointment_id": raw_id} for raw_id in ids))
    )
    assert values(assigned_df, "row_no", "new_appointment_id") == [
        (1, "A1000000000"),
        (5, "A1000000001"),
    ]


def test_specialty_missing_from_fee_schedule_has_null_price(spark):
    visits_df = log(
        spark,
        *(
            {"specialty": s, "status": "Completed", "consultation_fee": 90}
            for s in ("Eyes", "eyes")
        ),
    )
    fees_df = raw(spark, "fee_schedule", {"specialty": "Eyes", "standard_fee": 100})
    priced_df = enrichment.apply_fee_schedule(visits_df, fees_df)
    assert values(
        priced_df.orderBy("row_no"), "expected_revenue", "fee_difference"
    ) == [(100, Decimal(-10)), (None, None)]


def test_status_history_handles_repeated_changes_and_deletes(cluster_like):
    events = [
        ("update", "X"),
        ("update", "Y"),
        ("delete", None),
        ("delete", None),
        ("insert", "Y"),
        ("update", None),
    ]
    rows = (
        {
            "appointment_id": "A1",
            "update_id": n,
            "updated_at": f"2025-01-0{n} 12:00",
            "change_type": op,
            "status": s,
        }
        for n, (op, s) in enumerate(events, 1)
    )
    updates_df = raw(cluster_like, "appointment_updates", *rows)
    history_df = changes.status_history(log(cluster_like, {"status": "X"}), updates_df)
    periods_df = history_df.orderBy("version_no").selectExpr(
        "status", "day(valid_from)", "day(valid_to)", "is_current"
    )
    assert [tuple(row) for row in periods_df.collect()] == [
        ("X", None, 2, False),
        ("Y", 2, 3, False),
        ("Y", 5, 6, False),
        (None, 6, None, True),
    ]
