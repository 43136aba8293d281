"""Queries over the appointment change feed and rebookings."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import changes
from careledger.plans import appointment_merge
from careledger.plans.workspace import Workspace
from careledger.queries._inputs import WEEKLY_COLUMNS, appointments
from careledger.sources.extracts import read_table


def merge_appointment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the appointment table, merge the change feed into it, and return the result."""
    workspace = Workspace.scratch(spark, "merge")
    appointment_merge.initialize_appointment_table(
        appointments(spark, data_dir, *changes.DETAILS), workspace
    )
    return appointment_merge.merge_updates(
        read_table(spark, data_dir, "appointment_updates"), workspace
    )


def refresh_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the weekly summary, recompute the weeks affected by the change feed, and return the table."""
    workspace = Workspace.scratch(spark, "refresh")
    appointment_merge.initialize_weekly_summary(
        appointments(spark, data_dir, *WEEKLY_COLUMNS), workspace
    )
    return appointment_merge.refresh_weekly_summary(
        read_table(spark, data_dir, "appointment_updates"), workspace
    )


def appointment_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each appointment's status history with validity periods (SCD Type 2)."""
    appointments_df = appointments(spark, data_dir, "status")
    updates_df = read_table(spark, data_dir, "appointment_updates")
    return appointment_merge.rebuild_status_history(
        appointments_df, updates_df, Workspace.scratch(spark, "history")
    )


def rebooking_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each rescheduled appointment to its final replacement, with the final status and total delay."""
    appointments_df = appointments(spark, data_dir, "appointment_date", "status")
    return changes.rebooking_chains(
        read_table(spark, data_dir, "rebookings"), appointments_df
    )
