"""Enrichment queries that derive tables from the appointment log."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import enrichment
from careledger.operators.unions import union_tables
from careledger.plans.source_extracts import write_source_extracts
from careledger.plans.workspace import Workspace
from careledger.queries._inputs import appointments, patients, read_raw_appointments
from careledger.sources.extracts import read_table


def source_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the appointment log as CRM and operations CSV extracts, and return the union of the stored extracts."""
    stored_extracts = write_source_extracts(
        read_raw_appointments(spark, data_dir), Workspace.scratch(spark, "extracts")
    )
    return union_tables(stored_extracts.values()).selectExpr(
        "source", "* EXCEPT (source)"
    )


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject defects into a copy of the appointments and report which ones reconciliation detects."""
    return enrichment.reconcile_injected_defects(
        appointments(spark, data_dir, "status", "revenue")
    )


def no_show_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag appointments booked by uninsured patients more than 18 days in advance."""
    return enrichment.flag_no_show_risk(
        appointments(spark, data_dir, "patient_id", "lead_days"),
        patients(spark, data_dir),
    )


def apply_fee_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each appointment's standard fee and the difference between the charged and standard fees."""
    appointments_df = appointments(
        spark, data_dir, "specialty", "status", "consultation_fee"
    )
    return enrichment.apply_fee_schedule(
        appointments_df, read_table(spark, data_dir, "fee_schedule")
    )


def assign_appointment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate business keys for appointments with a null ID."""
    return enrichment.assign_appointment_ids(read_raw_appointments(spark, data_dir))
