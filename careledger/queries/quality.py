"""Data quality checks to run on the extracts before reporting."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import quality, summaries
from careledger.operators.unions import union_with_label
from careledger.queries._inputs import read_raw_appointments, read_raw_patients, staff
from careledger.rules import REPORTING_DATE
from careledger.schemas import BUSINESS_KEYS
from careledger.sources.extracts import read_extracts, read_table


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for each of the five extracts."""
    return summaries.compute_stage_counts(read_extracts(spark, data_dir)).drop(
        "control_total"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, length and whitespace padding for every column in the five extracts."""
    return quality.column_profile(read_extracts(spark, data_dir))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate business keys, which would fail a load or cause join fan-out."""
    violations = {
        table: quality.find_key_violations(
            read_table(spark, data_dir, table), [key]
        ).withColumnRenamed(key, "key_value")
        for table, key in BUSINESS_KEYS.items()
    }
    return union_with_label(violations, "table_name")


def orphan_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find appointments with no matching patient record, flagging those that would match after ID normalization."""
    appointments_df = read_raw_appointments(spark, data_dir).select(
        "row_no", "appointment_id", "patient_id", "appointment_date"
    )
    return quality.find_orphan_rows(
        appointments_df, read_raw_patients(spark, data_dir), "patient_id"
    )


def derived_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored ages, lead times and follow-up rates that differ from the values recomputed from their source columns."""
    tables = (
        read_raw_patients(spark, data_dir),
        read_raw_appointments(spark, data_dir),
        staff(spark, data_dir),
    )
    return quality.audit_derived_values(*tables, REPORTING_DATE)
