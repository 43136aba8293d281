"""CRM reconciliation and repair queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import crm
from careledger.plans import crm_upkeep
from careledger.plans.workspace import Workspace
from careledger.queries._inputs import appointments, read_ops_and_crm

# Cutoff timestamps of the last two month-end runs.
MONTH_END_CUTOFFS = (
    datetime(2024, 12, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
)


def two_way_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each appointment's latest operations and CRM records in both directions, on all shared fields."""
    return crm.two_way_reconciliation(*read_ops_and_crm(spark, data_dir))


def status_agreement_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate operations status against CRM status."""
    return crm.status_agreement_matrix(*read_ops_and_crm(spark, data_dir))


def weekly_issue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discrepancy counts and disputed revenue per week and specialty."""
    return crm.weekly_issue_trend(*read_ops_and_crm(spark, data_dir))


def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly row counts and revenue across the appointments, the operations log and the CRM."""
    appointments_df = appointments(
        spark, data_dir, "appointment_date", "status", "consultation_fee"
    )
    return crm.monthly_control_totals(
        appointments_df, *read_ops_and_crm(spark, data_dir)
    )


def crm_sync_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the lag between logging an appointment and its first status in the CRM."""
    return crm.crm_sync_lag(*read_ops_and_crm(spark, data_dir))


def issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track issues across two month-end runs and classify each as new, open or resolved."""
    source_dfs = read_ops_and_crm(spark, data_dir)
    workspace = Workspace.scratch(spark, "issues")
    previous_cutoff, latest_cutoff = MONTH_END_CUTOFFS
    crm_upkeep.track_issues(*source_dfs, previous_cutoff, workspace)
    return crm_upkeep.track_issues(*source_dfs, latest_cutoff, workspace)


def crm_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the CRM, upsert corrections from the operations log, and return each row's old and new values."""
    ops_df, crm_df = read_ops_and_crm(spark, data_dir)
    workspace = Workspace.scratch(spark, "repair")
    crm_upkeep.initialize_crm_table(crm_df, workspace)
    return crm_upkeep.repair_crm(ops_df, workspace)
