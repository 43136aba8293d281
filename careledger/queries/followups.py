"""Follow-up lists for the front desk."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import followups
from careledger.queries._inputs import (
    FOLLOWUP_COLUMNS,
    GAP_COLUMNS,
    appointments,
    patients,
    read_raw_appointments,
    read_raw_patients,
)
from careledger.rules import REPORTING_DATE


def followups_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed visits that need a follow-up, and whether a reminder was sent."""
    due_df = followups.followups_due(appointments(spark, data_dir, *GAP_COLUMNS))
    return due_df.select(*followups.VISIT_COLUMNS, "reminder_sent")


def attach_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits that need a follow-up, with patient contact details where available."""
    return followups.attach_contacts(
        followups_due(spark, data_dir), patients(spark, data_dir)
    )


def followup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an issue record for each visit that needs a follow-up but had no reminder sent."""
    return followups.followup_gaps(appointments(spark, data_dir, *GAP_COLUMNS))


def followup_gap_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full call list of follow-up gaps, flagging those with no matching patient record."""
    appointments_df = appointments(spark, data_dir, *GAP_COLUMNS)
    return followups.followup_gap_contacts(
        appointments_df, patients(spark, data_dir), REPORTING_DATE
    )


def followup_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 oldest visits that need a follow-up, with contact details and an urgency flag."""
    appointments_df = appointments(spark, data_dir, *FOLLOWUP_COLUMNS)
    return followups.followup_actions(
        appointments_df, patients(spark, data_dir), REPORTING_DATE
    )


def contactable_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw follow-up gap to the name and channel of every matching patient row, including duplicates."""
    return followups.contactable_gaps(
        read_raw_appointments(spark, data_dir), read_raw_patients(spark, data_dir)
    )


def oldest_followup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 oldest raw follow-up gaps for registered patients."""
    return followups.oldest_followup_gaps(
        read_raw_appointments(spark, data_dir),
        read_raw_patients(spark, data_dir),
        REPORTING_DATE,
    )


def followup_return_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the return date for each visit that needs a follow-up, and classify it as returned, waiting or overdue."""
    return followups.followup_return_times(
        appointments(spark, data_dir, *FOLLOWUP_COLUMNS), REPORTING_DATE
    )
