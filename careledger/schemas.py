"""Schemas and constraints for all input tables."""

from collections.abc import Iterable

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(8, 2)
RATE = DecimalType(5, 4)
MINUTES = DecimalType(5, 1)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_PATIENT_FIELDS = {
    "patient_id": TEXT,
    "first_name": TEXT,
    "last_name": TEXT,
    "dob": DATE,
    "age": INT,
    "gender": TEXT,
    "insurance": TEXT,
    "preferred_channel": TEXT,
    "registration_date": DATE,
    "active": TEXT,
}
_APPOINTMENT_FIELDS = {
    "appointment_id": TEXT,
    "patient_id": TEXT,
    "specialty": TEXT,
    "appointment_date": DATE,
    "booking_date": DATE,
    "lead_days": INT,
    "status": TEXT,
    "consultation_fee": MONEY,
    "revenue": MONEY,
    "follow_up_needed": TEXT,
    "channel_used": TEXT,
    "reminder_sent": TEXT,
}
_STAFF_WEEK_FIELDS = {
    "staff_id": TEXT,
    "staff_name": TEXT,
    "role": TEXT,
    "week_start": DATE,
    "appointments_handled": INT,
    "sla_met_rate": RATE,
    "escalations": INT,
    "followups_due": INT,
    "followups_completed": INT,
    "followup_rate": RATE,
    "avg_handle_time_min": MINUTES,
}
_OUTCOME_FIELDS = {
    "appointment_id": TEXT,
    "patient_id": TEXT,
    "specialty": TEXT,
    "appointment_date": DATE,
    "status": TEXT,
    "revenue": MONEY,
}

APPOINTMENT_COLUMNS = tuple(_APPOINTMENT_FIELDS)

# Schemas of the five CSV extracts delivered by the source systems.
FEED_SCHEMAS = {
    "patient_records": _build_schema(**_PATIENT_FIELDS),
    "appointment_logs": _build_schema(**_APPOINTMENT_FIELDS),
    "staff_performance": _build_schema(**_STAFF_WEEK_FIELDS),
    "crm_exports": _build_schema(**_OUTCOME_FIELDS, source=TEXT),
    "operational_logs": _build_schema(
        **_OUTCOME_FIELDS, follow_up_needed=TEXT, source=TEXT
    ),
}

# Raw Parquet table schemas. ``row_no`` is the row's position in its extract and determines which duplicate is first.
TABLE_SCHEMAS = {
    "patient_records": _build_schema(row_no=LONG, **_PATIENT_FIELDS),
    "appointment_logs": _build_schema(row_no=LONG, **_APPOINTMENT_FIELDS),
    "staff_performance": _build_schema(**_STAFF_WEEK_FIELDS),
    "crm_exports": _build_schema(**_OUTCOME_FIELDS, source=TEXT, synced_at=TIMESTAMP),
    "operational_logs": _build_schema(
        **_OUTCOME_FIELDS, follow_up_needed=TEXT, source=TEXT, logged_at=TIMESTAMP
    ),
    "appointment_updates": _build_schema(
        update_id=LONG, change_type=TEXT, updated_at=TIMESTAMP, **_APPOINTMENT_FIELDS
    ),
    "rebookings": _build_schema(
        appointment_id=TEXT, new_appointment_id=TEXT, moved_at=TIMESTAMP
    ),
    "extract_lines": _build_schema(
        file_id=LONG, line_no=LONG, feed=TEXT, line_text=TEXT
    ),
    "fee_schedule": _build_schema(specialty=TEXT, standard_fee=MONEY),
}

CLEAN_LAYER_SCHEMAS = {
    "patients_clean": _build_schema(**_PATIENT_FIELDS),
    "appointments_clean": _build_schema(
        **_APPOINTMENT_FIELDS,
        month=INT,
        month_name=TEXT,
        year=INT,
        week=TEXT,
        quarter=INT,
        day_of_week=TEXT,
        is_no_show=INT,
        is_completed=INT,
        lead_bucket=TEXT,
    ),
    "staff_clean": _build_schema(
        **_STAFF_WEEK_FIELDS,
        month=INT,
        month_name=TEXT,
        year=INT,
        sla_met_pct=DOUBLE,
        followup_pct=DOUBLE,
    ),
    "weekly_summary": _build_schema(
        year=INT,
        week=TEXT,
        total_appts=LONG,
        completed=LONG,
        no_shows=LONG,
        revenue_aed=LONG,
        avg_lead_days=DOUBLE,
        no_show_rate=DOUBLE,
        completion_rate=DOUBLE,
    ),
    "specialty_summary": _build_schema(
        specialty=TEXT,
        total_appts=LONG,
        completed=LONG,
        no_shows=LONG,
        total_revenue=LONG,
        avg_fee=LONG,
        no_show_rate=DOUBLE,
    ),
    "staff_summary": _build_schema(
        staff_id=TEXT,
        staff_name=TEXT,
        role=TEXT,
        total_appts_handled=LONG,
        avg_sla_pct=DOUBLE,
        total_escalations=LONG,
        avg_followup_pct=DOUBLE,
        avg_handle_min=DOUBLE,
    ),
}

# Reporting database tables in load order, and the maximum length of their string columns in code points.
DATABASE_TABLES = ("patient_records", "appointment_logs", "staff_performance")
VARCHAR_LENGTHS = {
    "patient_id": 10,
    "first_name": 50,
    "last_name": 50,
    "gender": 10,
    "insurance": 5,
    "preferred_channel": 20,
    "active": 5,
    "appointment_id": 10,
    "specialty": 50,
    "status": 20,
    "follow_up_needed": 5,
    "channel_used": 20,
    "reminder_sent": 5,
    "staff_id": 10,
    "staff_name": 50,
    "role": 50,
}

# The column expected to uniquely identify a row in each extract. ``staff_performance`` has no business key.
BUSINESS_KEYS = {
    "patient_records": "patient_id",
    "appointment_logs": "appointment_id",
    "operational_logs": "appointment_id",
    "crm_exports": "appointment_id",
}

# Maps a table to its (foreign key column, referenced table).
FOREIGN_KEYS = {"appointment_logs": ("patient_id", "patient_records")}


def merge_feed_schemas(feeds: Iterable[str]) -> StructType:
    """Return the union of the feed schemas. Columns with the same name have the same type in every feed."""
    return _build_schema(
        **{field.name: field.dataType for feed in feeds for field in FEED_SCHEMAS[feed]}
    )
