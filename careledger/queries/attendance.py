"""Patient attendance and retention queries."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import attendance
from careledger.queries._inputs import GAP_COLUMNS, appointments, patients


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a profile per patient with attendance, revenue, follow-up gaps, main specialty and retention risk."""
    appointments_df = appointments(spark, data_dir, *GAP_COLUMNS, "consultation_fee")
    return attendance.patient_profile(patients(spark, data_dir), appointments_df)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for patient cohorts, defined by the month of the first completed visit."""
    appointments_df = appointments(
        spark, data_dir, "patient_id", "appointment_date", "status", "consultation_fee"
    )
    return attendance.cohort_retention(appointments_df)


def reminder_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare no-show rates with and without a reminder, by channel and whether the patient prefers that channel."""
    appointments_df = appointments(
        spark, data_dir, "patient_id", "status", "channel_used", "reminder_sent"
    )
    return attendance.reminder_effect(appointments_df, patients(spark, data_dir))


def no_show_history_at_booking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient's point-in-time attendance history as of each booking date."""
    appointments_df = appointments(
        spark, data_dir, "patient_id", "booking_date", "appointment_date", "status"
    )
    return attendance.no_show_history_at_booking(appointments_df)
