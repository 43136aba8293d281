"""Change data capture (CDC) for appointments: updates, status history and rebookings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.columns import all_not_null, alias_columns
from careledger.operators.dedup import latest_per_key
from careledger.operators.graph import resolve_link_chains
from careledger.operators.joins import skew_join
from careledger.operators.ordering import (
    BLOCK_COLUMN,
    SEQUENCE_COLUMN,
    sort_into_blocks,
)
from careledger.operators.unions import union_tables
from careledger.schemas import APPOINTMENT_COLUMNS

KEY, *DETAILS = APPOINTMENT_COLUMNS
_IS_DELETE = f"change_type = '{rules.DELETE}'"


def build_initial_state(appointments: DataFrame) -> DataFrame:
    """Convert deduplicated appointments to the ``resolve_latest_changes`` schema, as rows any change supersedes."""
    return appointments.selectExpr(
        "*",
        "bigint(NULL) AS last_update_id",
        "timestamp(NULL) AS last_updated_at",
        "false AS is_deleted",
    )


def resolve_latest_changes(
    updates: DataFrame, value_columns: Sequence[str] = DETAILS
) -> DataFrame:
    """Return the latest state of each appointment in a batch or streaming change feed.

    Changes are ordered by ``updated_at``, then ``update_id``. A deleted appointment is kept as a tombstone with null
    values, so that an older, late-arriving change cannot restore it.
    """
    order_columns = ["updated_at", "update_id"]
    return latest_per_key(
        updates.select(KEY, *order_columns, "change_type", *value_columns),
        [KEY],
        order_columns,
    ).selectExpr(
        KEY,
        *(f"IF({_IS_DELETE}, NULL, {name}) AS {name}" for name in value_columns),
        "update_id AS last_update_id",
        "updated_at AS last_updated_at",
        f"{_IS_DELETE} AS is_deleted",
    )


def filter_newer_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest change per appointment, unless ``state`` already has that change or a newer one."""
    version = "struct(last_updated_at, last_update_id)"
    applied_versions = state.filter(all_not_null("last_update_id")).selectExpr(
        KEY, f"{version} AS applied"
    )
    return (
        resolve_latest_changes(
            updates, [name for name in DETAILS if name in state.columns]
        )
        .join(applied_versions, KEY, "left")
        .filter(f"applied IS NULL OR {version} > applied")
        .select(state.columns)
    )


def get_active_appointments(state: DataFrame) -> DataFrame:
    """Return the appointments in ``state`` that are not deleted, each with its ``last_update_id``."""
    return state.filter("NOT is_deleted").drop("is_deleted", "last_updated_at")


def status_history(appointments: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per appointment status period. ``appointments`` must be deduplicated.

    The initial status has an unknown start, so its ``valid_from`` is null. A delete closes a period without opening one.
    """
    initial_statuses = appointments.filter(all_not_null(KEY)).select(KEY, "status")
    changed_keys = updates.select(KEY).distinct()
    initial_events = initial_statuses.join(changed_keys, KEY, "left_semi").selectExpr(
        KEY, "struct(true AS open, status) AS state"
    )
    state_expr = f"struct(NOT {_IS_DELETE} AS open, IF({_IS_DELETE}, NULL, status) AS status) AS state"
    update_events = updates.selectExpr(
        KEY, "updated_at", "update_id", state_expr
    ).distinct()
    unchanged = initial_statuses.join(changed_keys, KEY, "left_anti").withColumn(
        "version_no", F.lit(1)
    )
    versions = union_tables(
        [
            _build_version_history(union_tables([initial_events, update_events])),
            unchanged,
        ]
    )
    return versions.withColumn("is_current", F.isnull("valid_to"))


def _build_version_history(events: DataFrame) -> DataFrame:
    """Collapse each appointment's events into validity periods.

    An appointment can have an unbounded number of events, so windows run within sorted blocks. Values that cross
    block boundaries are computed from one summary row per appointment and block.
    """
    events = sort_into_blocks(events, [KEY, "updated_at", "update_id"])
    block_keys = [KEY, BLOCK_COLUMN]
    block_window = Window.partitionBy(block_keys).orderBy(SEQUENCE_COLUMN)
    cross_block_window = Window.partitionBy(KEY).orderBy(BLOCK_COLUMN)

    entry_states = (
        events.groupBy(block_keys)
        .agg(F.max_by("state", SEQUENCE_COLUMN).alias("exit_state"))
        .select(
            *block_keys,
            F.lag("exit_state").over(cross_block_window).alias("entry_state"),
        )
        .filter(all_not_null("entry_state"))
    )
    transitions = (
        events.join(entry_states, block_keys, "left")
        .withColumn(
            "state_before", F.coalesce(F.lag("state").over(block_window), "entry_state")
        )
        .filter("state IS DISTINCT FROM state_before")
    )
    block_boundaries = (
        transitions.groupBy(block_keys)
        .agg(
            *alias_columns(
                starts=F.count_if("state.open"), first_turn=F.min("updated_at")
            )
        )
        .select(
            *block_keys,
            (F.sum("starts").over(cross_block_window) - F.col("starts")).alias(
                "earlier_starts"
            ),
            F.lead("first_turn").over(cross_block_window).alias("next_turn"),
        )
    )
    period_columns = alias_columns(
        version_no=(
            F.col("earlier_starts") + F.count_if("state.open").over(block_window)
        ).cast("int"),
        status="state.status",
        valid_from="updated_at",
        valid_to=F.coalesce(F.lead("updated_at").over(block_window), "next_turn"),
    )
    return (
        transitions.join(block_boundaries, block_keys)
        .select(KEY, *period_columns, "state.open")
        .filter("open")
        .drop("open")
    )


def rebooking_chains(rebookings: DataFrame, appointments: DataFrame) -> DataFrame:
    """Resolve each rebooked appointment to its final replacement, with the final status and the total delay.

    If an appointment has several replacements, the latest is used. A chain that enters a cycle is marked ``is_loop``.
    """
    links = latest_per_key(
        rebookings.filter(all_not_null("new_appointment_id")),
        [KEY],
        ["moved_at", "new_appointment_id"],
    )
    chains = resolve_link_chains(
        links.select(alias_columns(source=KEY, target="new_appointment_id"))
    )
    # Filter to the final appointments on their own key first, to avoid shuffling all other appointments a second time.
    final_appointments = appointments.join(
        chains.select(alias_columns(appointment_id="target")).distinct(), KEY
    ).select(
        alias_columns(
            final_appointment_id=KEY,
            final_status="status",
            final_date="appointment_date",
        )
    )
    chains_with_dates = chains.toDF(KEY, "final_appointment_id", "hops").join(
        appointments, KEY, "left"
    )
    return skew_join(
        chains_with_dates,
        final_appointments,
        ["final_appointment_id"],
        "left",
        spread_by=[KEY],
    ).selectExpr(
        KEY,
        "final_appointment_id",
        "int(hops) AS hops",
        "final_appointment_id IS NULL AS is_loop",
        "final_status",
        "datediff(final_date, appointment_date) AS days_postponed",
    )
