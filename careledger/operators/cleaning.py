"""Clean the patient, appointment and staff extracts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.categories import (
    earned,
    is_completed,
    is_no_show,
    lead_bucket_bounded,
)
from careledger.functions.dates import calendar_parts
from careledger.functions.numbers import clip, rate_as_percent
from careledger.functions.text import normalize_text
from careledger.operators.dedup import dedup_first, earliest_per_key
from careledger.schemas import CLEAN_LAYER_SCHEMAS

MAX_AGE = 110


def deduplicate_appointments(appointments: DataFrame, *columns: str) -> DataFrame:
    """Return ``appointment_id`` and the given columns, uncleaned, from each appointment's first row in the raw log.

    Apply filters after this step, never before it: filtering out the first row would keep a later duplicate instead.
    """
    return earliest_per_key(
        appointments.select("row_no", "appointment_id", *columns),
        ["appointment_id"],
        "row_no",
    )


def normalize_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim and title-case all string columns, or only those listed in ``columns``."""
    string_columns = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and (columns is None or name in columns)
    ]
    return df.withColumns({name: normalize_text(name) for name in string_columns})


def recognize_revenue(appointments: DataFrame) -> DataFrame:
    """Overwrite the stored ``revenue`` with the consultation fee for completed visits and zero otherwise."""
    return appointments.withColumn("revenue", earned())


def status_flags(appointments: DataFrame) -> DataFrame:
    """Add ``is_no_show`` and ``is_completed`` as 1 or 0. A null status gives 0."""
    flags = {"is_no_show": is_no_show(), "is_completed": is_completed()}
    return appointments.withColumns(
        {name: F.when(condition, 1).otherwise(0) for name, condition in flags.items()}
    )


def clean_patients(patients: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the first row for each patient, normalize its strings and clip the age to the valid range.

    IDs are normalized before deduplication, so that variants in case or whitespace resolve to the same patient.
    Additional source columns, such as ``row_no``, are retained if listed in ``extra_columns``.
    """
    columns = CLEAN_LAYER_SCHEMAS["patients_clean"].names
    normalized = normalize_strings(patients, ["patient_id"])
    deduplicated = dedup_first(normalized, ["patient_id"], ["row_no"]).select(
        *columns, *extra_columns
    )
    non_key_columns = [name for name in columns if name != "patient_id"]
    return normalize_strings(deduplicated, non_key_columns).withColumn(
        "age", clip("age", 0, MAX_AGE)
    )


def clean_appointments(appointments: DataFrame) -> DataFrame:
    """Keep each appointment's first row and add recognized revenue, calendar columns, flags and lead-time bucket.

    String columns are not normalized.
    """
    return (
        dedup_first(appointments, ["appointment_id"], ["row_no"])
        .withColumn("lead_days", clip("lead_days", 0))
        .withColumns(
            {
                **calendar_parts("appointment_date"),
                "lead_bucket": lead_bucket_bounded("lead_days"),
            }
        )
        .transform(recognize_revenue)
        .transform(status_flags)
        .select(CLEAN_LAYER_SCHEMAS["appointments_clean"].names)
    )


def clean_staff(staff: DataFrame) -> DataFrame:
    """Add calendar columns and the SLA and follow-up percentages to each staff week. Duplicates are kept."""
    derived_columns = {
        **calendar_parts("week_start"),
        "sla_met_pct": rate_as_percent("sla_met_rate").cast("double"),
        "followup_pct": rate_as_percent("followup_rate").cast("double"),
    }
    return staff.withColumns(derived_columns).select(
        CLEAN_LAYER_SCHEMAS["staff_clean"].names
    )
