"""Streaming queries that process all available input and return the final contents of their output tables."""

from pyspark.sql import DataFrame, SparkSession

from careledger.queries._inputs import patients
from careledger.sources.extracts import stream_table
from careledger.sources.scratch import new_scratch_path
from careledger.streaming import appointments, crm_feed, reconciliation


def stream_appointment_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of every appointment in the change feed."""
    updates_stream = stream_table(spark, data_dir, "appointment_updates")
    return appointments.keep_appointment_state(
        updates_stream, new_scratch_path(spark, "state")
    ).final()


def stream_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly KPIs from the operations log, with corrections replacing earlier records."""
    ops_stream = stream_table(spark, data_dir, "operational_logs")
    return appointments.keep_weekly_kpis(
        ops_stream, new_scratch_path(spark, "weekly_kpis")
    ).final()


def stream_repeat_no_show_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one retention alert per patient with two or more no-shows."""
    ops_stream = stream_table(spark, data_dir, "operational_logs")
    return appointments.keep_no_show_alerts(
        ops_stream, new_scratch_path(spark, "alerts")
    ).final()


def stream_followup_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the follow-up call queue enriched with patient contact details."""
    ops_stream = stream_table(spark, data_dir, "operational_logs")
    return appointments.keep_followup_queue(
        ops_stream, patients(spark, data_dir), new_scratch_path(spark, "queue")
    ).final()


def stream_scheduling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a patient has two or more completed appointments."""
    ops_stream = stream_table(spark, data_dir, "operational_logs")
    return appointments.keep_scheduling_conflicts(
        ops_stream, new_scratch_path(spark, "conflicts")
    ).final()


def stream_crm_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CRM feed volume, missing value counts and sync delay over one-day sliding windows."""
    crm_stream = stream_table(spark, data_dir, "crm_exports")
    return crm_feed.keep_feed_health(
        crm_stream, new_scratch_path(spark, "feed_health")
    ).final()


def stream_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations records that are not confirmed by the CRM within one day or that differ from the CRM record."""
    ops_stream = stream_table(spark, data_dir, "operational_logs")
    crm_stream = stream_table(spark, data_dir, "crm_exports")
    return reconciliation.keep_reconciling(
        ops_stream, crm_stream, new_scratch_path(spark, "reconciliation")
    ).final()
