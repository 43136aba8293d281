"""Reconcile the CRM against the operations log, report discrepancies and sync lag, and plan repairs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import earned
from careledger.functions.columns import any_of, all_not_null, alias_columns
from careledger.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    week_start,
    month_start,
    utc_date,
)
from careledger.functions.numbers import clip, sum_money, total
from careledger.operators.dedup import latest_per_key
from careledger.operators.joins import null_safe_join
from careledger.operators.quantiles import compute_daily_quantiles
from careledger.operators.reconciliation import (
    COMPARED_COLUMNS,
    JOIN_KEY,
    SOURCE_CHECKS,
    add_discrepancy_flags,
    count_aligned_pairs,
    explode_issue_types,
)
from careledger.operators.unions import union_tables, union_with_label
from careledger.sources.scratch import checkpoint_dataframe

SHARED_FIELDS = ("patient_id", "specialty", "appointment_date", "status", "revenue")
LAG_QUANTILES = {"median_lag_s": 0.5, "p95_lag_s": 0.95}


def get_latest_records(
    df: DataFrame, timestamp_column: str, columns: Sequence[str] = COMPARED_COLUMNS
) -> DataFrame:
    """Return the latest record per non-null appointment id, breaking ties by the greatest ``columns``, in order."""
    order_by = [timestamp_column, *columns]
    return latest_per_key(
        df.filter(all_not_null(JOIN_KEY)).select(JOIN_KEY, *order_by),
        [JOIN_KEY],
        order_by,
    ).drop(timestamp_column)


def two_way_reconciliation(
    ops: DataFrame, crm: DataFrame, tolerance: int = rules.REVENUE_TOLERANCE
) -> DataFrame:
    """Compare each appointment's latest records with a full outer join and list the fields that differ."""
    fields = [
        *COMPARED_COLUMNS,
        *(field for field in SHARED_FIELDS if field not in COMPARED_COLUMNS),
    ]
    latest_ops = get_latest_records(ops, "logged_at", fields).select(
        JOIN_KEY, F.struct(*fields).alias("ops")
    )
    latest_crm = get_latest_records(crm, "synced_at", fields).select(
        JOIN_KEY, F.struct(*fields).alias("crm")
    )
    diff_conditions = {
        field: f"ops.{field} IS DISTINCT FROM crm.{field}" for field in SHARED_FIELDS
    }
    diff_conditions["revenue"] = (
        f"coalesce(abs(ops.revenue - crm.revenue) > {tolerance}, {diff_conditions['revenue']})"
    )
    diff_fields_sql = ", ".join(
        f"IF({condition}, '{field}', NULL)"
        for field, condition in diff_conditions.items()
    )
    verdict_sql = """
        CASE WHEN crm IS NULL THEN 'ops_only' WHEN ops IS NULL THEN 'crm_only'
             WHEN differing != '' THEN 'different' ELSE 'equal'
        END AS verdict"""
    return (
        latest_ops.join(latest_crm, JOIN_KEY, "full")
        .selectExpr("*", f"concat_ws(',', {diff_fields_sql}) AS differing")
        .selectExpr("*", verdict_sql)
        .selectExpr(
            JOIN_KEY,
            "verdict",
            "IF(verdict = 'different', differing, NULL) AS differing_fields",
        )
    )


def status_agreement_matrix(ops: DataFrame, crm: DataFrame) -> DataFrame:
    """Cross-tabulate operations status against CRM status to show which statuses the CRM drops or maps incorrectly.

    Each side is pre-aggregated to one row per id and status, and pair counts are the product of the two row counts.
    """
    ops_counts = ops.groupBy(JOIN_KEY, *alias_columns(ops_status="status")).agg(
        *alias_columns(records=F.count("*"), amount=F.sum("revenue"))
    )
    crm_counts = crm.groupBy(JOIN_KEY, *alias_columns(crm_status="status")).agg(
        F.count("*").alias("partners")
    )
    pair_count, pair_revenue = (
        F.expr(f"{column} * coalesce(partners, 1)") for column in ("records", "amount")
    )
    matrix = checkpoint_dataframe(
        null_safe_join(ops_counts, crm_counts, [JOIN_KEY], "left")
        .groupBy("ops_status", "crm_status")
        .agg(
            *alias_columns(
                pair_count=F.sum(pair_count), ops_revenue=sum_money(pair_revenue)
            )
        )
    )
    status_totals = matrix.groupBy("ops_status").agg(
        F.sum("pair_count").alias("status_pairs")
    )
    return null_safe_join(matrix, status_totals, ["ops_status"], "inner").selectExpr(
        "ops_status",
        "crm_status",
        "pair_count",
        "pair_count / status_pairs AS share",
        "ops_revenue",
    )


def weekly_issue_trend(ops: DataFrame, crm: DataFrame) -> DataFrame:
    """Aggregate issue counts and disputed revenue between the CRM and operations by week and specialty."""
    group_keys = ["week_start", "specialty"]
    pair_count = F.col("pairs")
    is_missing, is_mismatch, is_discrepancy = flags = [
        F.col(flag) for flag in SOURCE_CHECKS.values()
    ]
    aggregates = alias_columns(
        pair_count=F.sum(pair_count),
        missing_statuses=total(F.when(is_missing, pair_count)),
        status_mismatches=total(F.when(is_mismatch, pair_count)),
        revenue_discrepancies=total(F.when(is_discrepancy, pair_count)),
        disputed_aed=sum_money(
            F.when(is_discrepancy, F.abs("revenue_diff") * pair_count)
        ),
        issue_share=total(F.when(any_of(flags), pair_count)) / F.sum(pair_count),
    )
    ops_with_week = ops.withColumn("week_start", week_start("appointment_date"))
    return (
        count_aligned_pairs(ops_with_week, crm, group_keys)
        .groupBy(group_keys)
        .agg(*aggregates)
    )


def monthly_control_totals(
    appointments: DataFrame, ops: DataFrame, crm: DataFrame
) -> DataFrame:
    """Return monthly record counts and revenue for all three systems side by side, for the financial close."""
    systems = {
        "appt": appointments.withColumn("revenue", earned()),
        "ops": ops,
        "crm": crm,
    }
    monthly_totals = {
        name: df.groupBy(month_start("appointment_date").alias("month_start")).agg(
            *alias_columns(records=F.count("*"), amount=F.sum("revenue"))
        )
        for name, df in systems.items()
    }
    return (
        union_with_label(monthly_totals, "system")
        .groupBy("month_start")
        .agg(
            *(
                total(F.expr(f"IF(system = '{name}', records, 0)")).alias(
                    f"{name}_rows"
                )
                for name in systems
            ),
            *(
                sum_money(F.expr(f"IF(system = '{name}', amount, 0)")).alias(
                    f"{name}_revenue"
                )
                for name in systems
            ),
        )
        .selectExpr(
            "*",
            "CAST(ops_revenue - appt_revenue AS decimal(18,2)) AS ops_minus_appt",
            "CAST(crm_revenue - ops_revenue AS decimal(18,2)) AS crm_minus_ops",
        )
    )


def crm_sync_lag(ops: DataFrame, crm: DataFrame) -> DataFrame:
    """Summarize the lag from an appointment's first operations log entry to its first CRM status, per UTC day."""
    events = union_tables(
        [
            ops.select(JOIN_KEY, "logged_at"),
            crm.filter(all_not_null("status")).select(JOIN_KEY, "synced_at"),
        ]
    )
    lags = checkpoint_dataframe(
        events.filter(all_not_null(JOIN_KEY))
        .groupBy(JOIN_KEY)
        .agg(*alias_columns(logged=F.min("logged_at"), synced=F.min("synced_at")))
        .filter(all_not_null("logged"))
        .select(
            alias_columns(
                log_date=utc_date("logged"),
                lag=clip(F.unix_micros("synced") - F.unix_micros("logged"), 0),
            )
        )
    )
    daily_stats = lags.groupBy("log_date").agg(
        F.count("*").alias("appointments"),
        F.count_if(F.isnull("lag")).alias("never_synced"),
        F.count_if(F.col("lag") > MICROS_PER_DAY).alias("over_one_day"),
        F.try_divide(
            F.sum(F.col("lag").cast("decimal(20,0)")).cast("double"), F.count("lag")
        ).alias("mean_lag_s"),
    )
    quantiles = compute_daily_quantiles(
        lags, "log_date", "lag", LAG_QUANTILES, bucket_width=10 * MICROS_PER_SECOND
    )
    lag_seconds = {
        name: F.col(name) / MICROS_PER_SECOND for name in ("mean_lag_s", *LAG_QUANTILES)
    }
    return daily_stats.join(quantiles, "log_date", "left").withColumns(lag_seconds)


def find_issues_before(ops: DataFrame, crm: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the issues found by comparing each system's latest records strictly before ``cutoff``."""

    def get_snapshot(df: DataFrame, timestamp_column: str) -> DataFrame:
        return get_latest_records(
            df.filter(F.col(timestamp_column) < F.lit(cutoff)), timestamp_column
        )

    pairs = get_snapshot(ops, "logged_at").join(
        get_snapshot(crm, "synced_at").toDF(JOIN_KEY, "crm_status", "crm_revenue"),
        JOIN_KEY,
        "left",
    )
    return add_discrepancy_flags(pairs).select(JOIN_KEY, explode_issue_types())


def plan_repair(
    stored_crm: DataFrame, ops: DataFrame, tolerance: int = rules.REVENUE_TOLERANCE
) -> DataFrame:
    """Plan a CRM upsert, returning each appointment's repaired values, old values and ``action``.

    ``stored_crm`` must have one row per appointment. A null in the operations log never overwrites a CRM value.
    """
    existing_crm = stored_crm.selectExpr(
        JOIN_KEY, "status AS old_status", "revenue AS old_revenue", "true AS in_crm"
    )
    latest_ops = get_latest_records(ops, "logged_at").withColumn("in_ops", F.lit(True))
    repaired_columns = {
        "status": F.coalesce("status", "old_status"),
        "revenue": F.expr(
            f"IF(old_revenue IS NULL OR abs(revenue - old_revenue) > {tolerance}, revenue, old_revenue)"
        ),
    }
    action_sql = """
        CASE WHEN in_crm IS NULL THEN 'inserted' WHEN in_ops IS NULL THEN 'crm_only'
             WHEN status <=> old_status AND revenue <=> old_revenue THEN 'unchanged' ELSE 'updated'
        END AS action"""
    merged = existing_crm.join(latest_ops, JOIN_KEY, "full").withColumns(
        repaired_columns
    )
    return merged.selectExpr(
        JOIN_KEY, *COMPARED_COLUMNS, "old_status", "old_revenue", action_sql
    )
