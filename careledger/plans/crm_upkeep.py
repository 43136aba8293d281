"""Track reconciliation issues across runs and repair a stored copy of the CRM."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.crm import find_issues_before, get_latest_records, plan_repair
from careledger.operators.reconciliation import COMPARED_COLUMNS, JOIN_KEY
from careledger.plans.workspace import Workspace
from careledger.sources.scratch import checkpoint_dataframe
from careledger.sources.store import StoredTable


def track_issues(
    ops: DataFrame, crm: DataFrame, cutoff: datetime, workspace: Workspace
) -> DataFrame:
    """Merge the issues as of ``cutoff`` into the issues table and return all as ``new``, ``open`` or ``resolved``.

    Each row records the cutoff at which it was last evaluated. Rerunning that cutoff compares against the preceding
    run, so it is idempotent. Merging an earlier cutoff fails. ``cutoff`` should be timezone-aware.
    """
    table = StoredTable(workspace.spark, workspace.folder("crm/issues"))
    issue_keys = [JOIN_KEY, "issue_type"]
    current_issues = find_issues_before(ops, crm, cutoff)
    cutoff_ts = F.lit(cutoff)
    if not table.exists():
        return table.replace(
            current_issues.withColumns(
                {"issue_state": F.lit("new"), "judged_at": cutoff_ts}
            )
        ).drop("judged_at")

    state = F.col("issue_state")
    last_cutoff_ts = F.col("judged_at")
    in_previous_run = F.when(last_cutoff_ts == cutoff_ts, state != "new").otherwise(
        state != "resolved"
    )
    next_state = (
        F.when(
            last_cutoff_ts > cutoff_ts,
            F.raise_error(F.lit("a run with a later cut-off has been merged")),
        )
        .when(F.isnull("found_now"), "resolved")
        .when(in_previous_run, "open")
        .otherwise("new")
    )
    merged = table.read().join(
        current_issues.withColumn("found_now", F.lit(True)), issue_keys, "full"
    )
    updated_issues = merged.select(
        *issue_keys, next_state.alias("issue_state"), cutoff_ts.alias("judged_at")
    )
    return table.replace(updated_issues).drop("judged_at")


def get_crm_table(workspace: Workspace) -> StoredTable:
    """Return the stored copy of the CRM, with one status and revenue per appointment."""
    return StoredTable(workspace.spark, workspace.folder("crm/records"), [JOIN_KEY])


def get_repair_log_table(workspace: Workspace) -> StoredTable:
    """Return the audit log of repaired rows, with their old and new values."""
    return StoredTable(workspace.spark, workspace.folder("crm/repairs"))


def initialize_crm_table(crm: DataFrame, workspace: Workspace) -> None:
    """Overwrite the CRM table with the latest exported record for each appointment."""
    get_crm_table(workspace).replace(get_latest_records(crm, "synced_at"))


def repair_crm(ops: DataFrame, workspace: Workspace) -> DataFrame:
    """Correct the CRM table from the operations log and return the action taken for each appointment.

    Changes are logged before they are applied, under the table version they correct. If a repair fails before the
    upsert, the retry reuses the logged changes instead of logging duplicates.
    """
    table = get_crm_table(workspace)
    plan = checkpoint_dataframe(plan_repair(table.read(), ops))
    changes = get_repair_log_table(workspace).append(
        plan.filter("action IN ('inserted', 'updated')"), table.version()
    )
    table.upsert(changes.select(JOIN_KEY, *COMPARED_COLUMNS))
    return plan
