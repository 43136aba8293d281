"""Input readers shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators.cleaning import clean_patients, deduplicate_appointments
from careledger.sources.extracts import read_table

WEEKLY_COLUMNS = ("appointment_date", "lead_days", "status", "consultation_fee")
SPECIALTY_COLUMNS = ("specialty", "status", "consultation_fee")
FOLLOWUP_COLUMNS = (
    "patient_id",
    "specialty",
    "appointment_date",
    "status",
    "follow_up_needed",
)
GAP_COLUMNS = (*FOLLOWUP_COLUMNS, "reminder_sent")


def appointments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the appointment id and the given columns, deduplicated to the first occurrence of each appointment."""
    return deduplicate_appointments(
        read_table(spark, data_dir, "appointment_logs"), *columns
    )


def read_raw_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw appointment log, including duplicates."""
    return read_table(spark, data_dir, "appointment_logs")


def patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the patient records."""
    return clean_patients(read_raw_patients(spark, data_dir))


def read_raw_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw patient records, including duplicates."""
    return read_table(spark, data_dir, "patient_records")


def staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw weekly staff performance records."""
    return read_table(spark, data_dir, "staff_performance")


def read_ops_and_crm(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw operations log and CRM export."""
    return read_table(spark, data_dir, "operational_logs"), read_table(
        spark, data_dir, "crm_exports"
    )
