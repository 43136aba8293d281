"""Streaming reconciliation: each operations record should have a matching, consistent CRM record within a day.

Spark's stream-stream outer join requires a watermark and would drop late rows. Instead, both feeds are persisted on
arrival, and each micro-batch rechecks its appointments over the days around its records. Issues are reported
immediately and retracted if a confirmation arrives later.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.columns import all_not_null
from careledger.functions.dates import utc_date
from careledger.functions.numbers import floor_div
from careledger.operators.reconciliation import (
    COMPARED_COLUMNS,
    JOIN_KEY,
    explode_issue_types,
)
from careledger.sources.scratch import cached
from careledger.sources.store import StoredTable
from careledger.streaming.runner import (
    StreamingTable,
    filter_by_date_ranges,
    filter_by_matching_keys,
    start,
)

CONFIRM_WITHIN = timedelta(days=1)
# Sub-buckets per time bucket. Even for a skewed appointment, a task sees only one sub-bucket or one row per sub-bucket.
SPAN_PARTS = 1024

# Summary statistics required by the checks, as output column -> (aggregate function, input expression).
_DIGEST = {
    "any_blank": ("max", "status IS NULL"),
    "least_status": ("min", "status"),
    "greatest_status": ("max", "status"),
    "least_revenue": ("min", "revenue"),
    "greatest_revenue": ("max", "revenue"),
}


def union_feeds(ops: DataFrame, crm: DataFrame) -> DataFrame:
    """Union the operations and CRM feeds, dropping rows with a null join key. Supports batch and streaming input."""
    ops_df = ops.selectExpr(
        JOIN_KEY, "true AS is_ops", "logged_at AS recorded_at", *COMPARED_COLUMNS
    )
    crm_df = crm.selectExpr(
        JOIN_KEY, "false AS is_ops", "synced_at AS recorded_at", *COMPARED_COLUMNS
    )
    return ops_df.unionByName(crm_df).filter(all_not_null(JOIN_KEY))


def reconcile_records(
    records: DataFrame,
    within: timedelta = CONFIRM_WITHIN,
    tolerance: int = rules.REVENUE_TOLERANCE,
) -> DataFrame:
    """Flag issues per appointment and ``logged_at``, using all its CRM records at most ``within`` from that time.

    To avoid a pairwise join, time is split into buckets (``span``) as long as the confirmation window. Each window
    covers the tail of one bucket and the head of the next, so two running aggregates per bucket serve all windows that
    start in it. They are computed per sub-bucket (``part``) and seeded with the aggregates of the other sub-buckets.
    """
    within_micros = within // timedelta(microseconds=1)
    per_timestamp_df = records.groupBy(JOIN_KEY, "is_ops", "recorded_at").agg(
        *(
            F.expr(f"{agg_func}({input_expr}) AS {name}")
            for name, (agg_func, input_expr) in _DIGEST.items()
        )
    )
    bucketed_df = (
        per_timestamp_df.withColumn(
            "instant",
            F.expr(f"unix_micros(recorded_at) - IF(is_ops, {within_micros}, 0)"),
        )
        .withColumn(
            "side", F.expr("explode(IF(is_ops, array('ops'), array('tail', 'head')))")
        )
        .withColumn(
            "span",
            floor_div("instant", 2 * within_micros) - F.expr("IF(side = 'head', 1, 0)"),
        )
        .withColumn("into_span", F.pmod("instant", F.lit(2 * within_micros)))
        .withColumn(
            "part", F.expr(f"into_span DIV {2 * within_micros // SPAN_PARTS + 1}")
        )
    )

    # The tail side covers CRM records from the window start onward; the head side covers those up to the window end.
    part_aggs = []
    cumulative_exprs = []
    crm_window_exprs = []
    for name, (agg_func, _) in _DIGEST.items():
        operands = []
        for side, direction in (("tail", "DESC"), ("head", "ASC")):
            side_agg = f"{agg_func}(IF(side = '{side}', {name}, NULL))"
            side_column = f"{side}_{name}"
            preceding_window = f"PARTITION BY {JOIN_KEY}, span ORDER BY part {direction} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
            part_aggs.append(F.expr(f"{side_agg} AS {side_column}"))
            cumulative_exprs.append(
                f"{agg_func}({side_column}) OVER ({preceding_window}) AS {side_column}"
            )
            operands += [
                side_column,
                f"{side_agg} OVER (PARTITION BY {JOIN_KEY}, span, part ORDER BY into_span {direction})",
            ]
        crm_window_exprs.append(
            f"{'least' if agg_func == 'min' else 'greatest'}({', '.join(operands)}) AS crm_{name}"
        )

    part_keys = [JOIN_KEY, "span", "part"]
    per_part_df = bucketed_df.groupBy(part_keys).agg(
        F.bool_or("is_ops").alias("has_ops"), *part_aggs
    )
    cumulative_df = per_part_df.selectExpr(
        *part_keys, "has_ops", *cumulative_exprs
    ).filter("has_ops")
    status_columns = (
        "least_status, greatest_status, crm_least_status, crm_greatest_status"
    )
    statuses_differ = (
        f"any_blank OR least({status_columns}) < greatest({status_columns})"
    )
    revenue_diffs = (
        "crm_greatest_revenue - least_revenue, greatest_revenue - crm_least_revenue"
    )
    return (
        bucketed_df.join(cumulative_df, part_keys)
        .selectExpr("*", *crm_window_exprs)
        .filter("is_ops")
        .selectExpr(
            JOIN_KEY,
            "recorded_at AS logged_at",
            "crm_any_blank IS NOT FALSE AS status_missing",
            f"crm_least_status IS NOT NULL AND ({statuses_differ}) AS status_mismatch",
            f"greatest({revenue_diffs}, 0) > {tolerance} AS revenue_discrepancy",
        )
    )


def keep_reconciling(
    ops: DataFrame, crm: DataFrame, base_dir: str, every: str | None = None
) -> StreamingTable:
    """Maintain an issue log per operations record, with ``appointment_id``, ``logged_at`` and ``issue_type``."""
    records_table = StoredTable(
        ops.sparkSession, f"{base_dir}/records", ordered_by="day"
    )
    checks_table = StoredTable(
        ops.sparkSession, f"{base_dir}/checks", [JOIN_KEY, "logged_at"]
    )

    def reconcile_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_df = new_df = records_table.append(
            batch_df.withColumn("day", utc_date("recorded_at")), batch_id
        )
        if batch_id:
            # A new record affects operations records within a day of it, which need one more day of CRM records.
            with cached(new_df.select("day").distinct()) as days_df:
                ops_range_df, crm_range_df = (
                    filter_by_date_ranges(
                        records_table.read(),
                        "day",
                        days_df.select(
                            F.date_sub("day", margin), F.date_add("day", margin)
                        ),
                    )
                    for margin in (CONFIRM_WITHIN.days, 2 * CONFIRM_WITHIN.days)
                )
            affected_df = filter_by_matching_keys(
                ops_range_df.filter("is_ops").union(crm_range_df.filter("NOT is_ops")),
                new_df,
                [JOIN_KEY],
            )
        checks_table.upsert(reconcile_records(affected_df))

    query = start(union_feeds(ops, crm), base_dir, reconcile_batch, every)
    return StreamingTable(
        query,
        lambda: checks_table.read().select(
            JOIN_KEY, "logged_at", explode_issue_types()
        ),
    )
