"""Individual reconciliation checks and their combined reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import reconciliation
from careledger.operators.cleaning import clean_appointments
from careledger.plans.clean_layer import CleanLayer, write_clean_layer
from careledger.plans.reconcile import run_reconciliation, summarise_issues
from careledger.plans.workspace import Workspace
from careledger.queries._inputs import (
    GAP_COLUMNS,
    appointments,
    read_ops_and_crm,
    read_raw_appointments,
)


def align_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join operations records to CRM records and add the three discrepancy flags."""
    return reconciliation.align_sources(*read_ops_and_crm(spark, data_dir))


def missing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations records with no status in the CRM."""
    return reconciliation.missing_status(align_sources(spark, data_dir))


def status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations records with a different status in the CRM."""
    return reconciliation.status_mismatches(align_sources(spark, data_dir))


def revenue_discrepancies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return operations records whose revenue differs from the CRM's by more than AED 1."""
    return reconciliation.revenue_discrepancies(align_sources(spark, data_dir))


def scheduling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return completed appointments where the patient completed two or more on the same day."""
    appointments_df = appointments(
        spark, data_dir, "patient_id", "appointment_date", "specialty", "status"
    )
    return reconciliation.scheduling_conflicts(appointments_df).drop("status")


def issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failed check without writing any output."""
    return reconciliation.issue_log(
        *read_ops_and_crm(spark, data_dir), appointments(spark, data_dir, *GAP_COLUMNS)
    )


def issue_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage share of each issue type."""
    issue_counts = reconciliation.count_issues_by_type(
        *read_ops_and_crm(spark, data_dir), appointments(spark, data_dir, *GAP_COLUMNS)
    )
    return reconciliation.issue_breakdown(issue_counts)


def recon_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total number of records compared and issues found."""
    ops_df, crm_df = read_ops_and_crm(spark, data_dir)
    issue_counts = reconciliation.count_issues_by_type(
        ops_df, crm_df, appointments(spark, data_dir, *GAP_COLUMNS)
    )
    return reconciliation.compute_reconciliation_totals(ops_df, issue_counts)


def reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the text summary for management and return the metrics for each summary line."""
    ops_df, crm_df = read_ops_and_crm(spark, data_dir)
    issue_counts = reconciliation.count_issues_by_type(
        ops_df, crm_df, appointments(spark, data_dir, *GAP_COLUMNS)
    )
    return summarise_issues(
        ops_df, issue_counts, Workspace.scratch(spark, "summary"), datetime.now()
    )


def reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the appointments, run the reconciliation step and return the persisted issue log."""
    workspace = Workspace.scratch(spark, "reconcile", "parquet")
    write_clean_layer(
        {
            "appointments_clean": clean_appointments(
                read_raw_appointments(spark, data_dir)
            )
        },
        workspace,
    )
    return run_reconciliation(
        *read_ops_and_crm(spark, data_dir), CleanLayer(workspace), datetime.now()
    ).issues
