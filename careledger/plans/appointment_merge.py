"""Merge the change feed into the appointments, status history and weekly summary tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.operators.changes import (
    KEY,
    get_active_appointments,
    filter_newer_changes,
    status_history,
    build_initial_state,
)
from careledger.operators.summaries import (
    WEEK_KEYS,
    weekly_summary_columns,
    aggregate_weekly_sums,
)
from careledger.operators.unions import compute_net_sums, union_tables
from careledger.plans.workspace import Workspace
from careledger.sources.scratch import staged
from careledger.sources.store import StoredTable, overwrite_table


def get_appointment_table(workspace: Workspace) -> StoredTable:
    """Return the table of appointments with their latest change. ``get_active_appointments`` filters out soft deletes."""
    return StoredTable(workspace.spark, workspace.folder("merged/appointments"), [KEY])


def get_weekly_summary_table(workspace: Workspace) -> StoredTable:
    """Return the weekly summary table. A week with no remaining appointments keeps a row of zeros."""
    return StoredTable(
        workspace.spark, workspace.folder("merged/weekly_summary"), WEEK_KEYS
    )


def initialize_appointment_table(
    appointments: DataFrame, workspace: Workspace
) -> DataFrame:
    """Overwrite the table with a snapshot of one row per appointment and return the active appointments."""
    return get_active_appointments(
        get_appointment_table(workspace).replace(build_initial_state(appointments))
    )


def merge_updates(updates: DataFrame, workspace: Workspace) -> DataFrame:
    """Upsert a change feed batch into the appointments table and return the active appointments.

    Only changed rows are written. Batches may arrive out of order or be replayed. If the workspace has a weekly
    summary, it is refreshed too, because the appointments' previous weeks cannot be determined after the upsert.
    """
    table = get_appointment_table(workspace)
    if get_weekly_summary_table(workspace).exists():
        refresh_weekly_summary(updates, workspace)
    else:
        table.upsert(filter_newer_changes(table.read(), updates))
    return get_active_appointments(table.read())


def _build_summary_rows(sums: DataFrame, restated: bool, version: int) -> DataFrame:
    """Build summary table rows: the metrics, the underlying sums and the appointments table version they reflect."""
    metadata_columns = alias_columns(
        restated=F.lit(restated), sums=F.struct("*"), counted_version=F.lit(version)
    )
    return sums.select(*weekly_summary_columns(), *metadata_columns)


def initialize_weekly_summary(appointments: DataFrame, workspace: Workspace) -> None:
    """Overwrite both the appointments table and its weekly summary from a snapshot."""
    sums = aggregate_weekly_sums(initialize_appointment_table(appointments, workspace))
    get_weekly_summary_table(workspace).replace(
        _build_summary_rows(sums, False, get_appointment_table(workspace).version())
    )


def refresh_weekly_summary(updates: DataFrame, workspace: Workspace) -> DataFrame:
    """Apply a change feed batch, update only the affected weeks and return the summary.

    The appointments table is scanned once, for the keys in the batch. Weekly sums are updated incrementally by
    adding the new rows and subtracting the old ones.

    The summary is written before the appointments. If a run fails between the two writes, the next run detects that
    the summary version is ahead and recomputes those weeks, so no change is applied twice.
    """
    appointment_table = get_appointment_table(workspace)
    summary_table = get_weekly_summary_table(workspace)
    existing_rows = appointment_table.read()
    version = appointment_table.version()
    matched_rows = staged(
        existing_rows.join(updates.select(KEY).distinct(), KEY, "left_semi")
    )
    changes = staged(filter_newer_changes(matched_rows, updates))
    old_sums = aggregate_weekly_sums(get_active_appointments(matched_rows))
    new_sums = aggregate_weekly_sums(
        get_active_appointments(
            matched_rows.join(changes, KEY, "left_anti").unionByName(changes)
        )
    )

    # These DataFrames are small: at most two rows per calendar week.
    uncommitted_sums = (
        summary_table.read().filter(F.col("counted_version") > version).select("sums.*")
    )
    affected_weeks = F.broadcast(
        union_tables([old_sums, new_sums, uncommitted_sums]).select(*WEEK_KEYS)
    )
    base_sums = (
        summary_table.read().select("sums.*")
        if uncommitted_sums.isEmpty()
        else aggregate_weekly_sums(get_active_appointments(existing_rows))
    )
    # Adding and subtracting the uncommitted sums yields a row of zeros for any of those weeks with no appointments.
    sums = compute_net_sums(
        WEEK_KEYS,
        [
            base_sums.join(affected_weeks, list(WEEK_KEYS), "left_semi"),
            new_sums,
            uncommitted_sums,
        ],
        union_tables([old_sums, uncommitted_sums]),
    )

    summary_table.upsert(_build_summary_rows(sums, True, version + 1))
    appointment_table.upsert(changes)
    return (
        summary_table.read().filter("sums.bookings > 0").drop("sums", "counted_version")
    )


def rebuild_status_history(
    appointments: DataFrame, updates: DataFrame, workspace: Workspace
) -> DataFrame:
    """Rebuild the status history table from the appointment log and the full change feed, and return it."""
    return overwrite_table(
        status_history(appointments, updates), workspace.folder("merged/status_history")
    )
