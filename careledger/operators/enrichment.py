"""Row-level transformations of the appointment log: extracts, pricing, risk flags, new ids and defect injection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import earned
from careledger.functions.text import format_padded_id
from careledger.operators.joins import skew_join
from careledger.operators.ordering import with_position
from careledger.operators.reconciliation import JOIN_KEY, align_sources
from careledger.schemas import FEED_SCHEMAS

SOURCE_FEEDS = {"CRM": "crm_exports", "OPS": "operational_logs"}
ID_PREFIX = "A"
ID_DIGITS = 9
# Default fractions of rows that get a null status or a shifted revenue during defect injection.
NULL_RATE = 0.03
DRIFT_RATE = 0.02
_SAMPLING_BUCKETS = 1_000_000


def build_source_extract(appointments: DataFrame, source: str) -> DataFrame:
    """Project the appointment log onto the ``CRM`` or ``OPS`` export schema, tagged with that source."""
    return appointments.withColumn("source", F.lit(source)).select(
        FEED_SCHEMAS[SOURCE_FEEDS[source]].names
    )


def apply_fee_schedule(appointments: DataFrame, fees: DataFrame) -> DataFrame:
    """Add the specialty's standard fee, the expected revenue, and the charged fee's difference from the standard."""
    return skew_join(
        appointments, fees, ["specialty"], "left", spread_by=[JOIN_KEY]
    ).select(
        *appointments.columns,
        "standard_fee",
        earned("standard_fee").alias("expected_revenue"),
        F.expr("consultation_fee - standard_fee AS fee_difference"),
    )


def flag_no_show_risk(
    appointments: DataFrame,
    patients: DataFrame,
    lead_threshold: int = rules.LONG_LEAD_DAYS,
) -> DataFrame:
    """Add ``insurance`` from the cleaned patients and flag uninsured bookings with a long lead time."""
    insurance_lookup = patients.select("patient_id", "insurance")
    joined = skew_join(
        appointments, insurance_lookup, ["patient_id"], "left", spread_by=[JOIN_KEY]
    )
    at_risk_sql = f"coalesce(lead_days > {lead_threshold} AND insurance = '{rules.NO}', false) AS at_risk"
    return joined.selectExpr(*appointments.columns, "insurance", at_risk_sql)


def assign_appointment_ids(appointments: DataFrame) -> DataFrame:
    """Generate sequential ids for raw rows with a null id, starting after the highest existing id.

    Cleaning deduplicates null ids as a single key, so it would otherwise drop all but the first of these rows.
    """
    id_number = F.regexp_extract(
        JOIN_KEY, rf"\A{ID_PREFIX}([0-9]{{1,18}})\z", 1
    ).try_cast("bigint")
    max_id_number = appointments.agg(F.coalesce(F.max(id_number), F.lit(0))).scalar()
    null_id_rows = appointments.filter(F.isnull(JOIN_KEY)).select(
        "row_no", "patient_id", "appointment_date"
    )
    new_id = format_padded_id(
        ID_PREFIX, max_id_number + F.col("position"), ID_DIGITS
    ).alias("new_appointment_id")
    return with_position(null_id_rows, ["row_no"], "bigint").select(
        "row_no", new_id, "patient_id", "appointment_date"
    )


def _defect_flags(
    key: str, null_rate: float, drift_rate: float, seed: int
) -> dict[str, Column]:
    def is_sampled(defect_type: str, rate: float) -> Column:
        bucket = F.pmod(
            F.xxhash64(F.lit(f"{defect_type}:{seed}"), key), F.lit(_SAMPLING_BUCKETS)
        )
        return bucket < round(rate * _SAMPLING_BUCKETS)

    return {
        "status_blanked": is_sampled("status", null_rate),
        "revenue_shifted": is_sampled("revenue", drift_rate),
    }


def inject_defects(
    df: DataFrame,
    key: str,
    null_rate: float = NULL_RATE,
    drift_rate: float = DRIFT_RATE,
    delta: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Null out a sample of statuses, shift an independent sample of revenues by ``delta``, and flag those rows.

    Sampling depends only on ``key`` and ``seed``, so the output is reproducible.
    """
    corrupted_columns = {
        "status": F.expr("IF(status_blanked, NULL, status)"),
        "revenue": F.expr(
            f"CAST(revenue + IF(revenue_shifted, {delta}, 0) AS decimal(9,2))"
        ),
    }
    return df.withColumns(_defect_flags(key, null_rate, drift_rate, seed)).withColumns(
        corrupted_columns
    )


def reconcile_injected_defects(appointments: DataFrame, seed: int = 0) -> DataFrame:
    """Reconcile appointments against a corrupted copy and return the detected defects alongside the injected ones."""
    aligned = align_sources(
        appointments, inject_defects(appointments, JOIN_KEY, seed=seed)
    )
    return aligned.withColumns(
        _defect_flags(JOIN_KEY, NULL_RATE, DRIFT_RATE, seed)
    ).selectExpr(
        JOIN_KEY,
        "status",
        "revenue",
        "status_blanked",
        "revenue_shifted",
        "crm_status",
        "crm_revenue",
        "status_missing AS found_missing",
        "revenue_discrepancy AS found_discrepancy",
    )
