"""Approximate aggregation and sampling queries."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import estimates
from careledger.queries._inputs import appointments, read_raw_appointments
from careledger.sources.extracts import read_table


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients seen per month and specialty, with totals."""
    return estimates.approx_distinct_patients(read_raw_appointments(spark, data_dir))


def approx_rolling_patient_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, for each week, the number of distinct patients seen in the trailing 12 weeks."""
    return estimates.approx_rolling_patient_reach(
        read_table(spark, data_dir, "operational_logs")
    )


def approx_lead_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of booking lead time per specialty and month."""
    lead_times_df = appointments(
        spark, data_dir, "specialty", "appointment_date", "lead_days"
    )
    return estimates.approx_lead_time_quantiles(lead_times_df)


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient IDs that account for at least 0.1% of all bookings."""
    return estimates.approx_frequent_patients(read_raw_appointments(spark, data_dir))


def billing_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample 20 completed visits per specialty and month, with sample weights, for a manual billing audit."""
    appointments_df = appointments(
        spark, data_dir, "specialty", "appointment_date", "status", "consultation_fee"
    )
    return estimates.billing_audit_sample(appointments_df)
