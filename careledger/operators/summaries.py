"""Summary aggregations over the clean layer.

They expect one row per appointment, count the fee of a completed visit as revenue, exclude groups with a null key
and round half to even. See ``careledger.operators.analytics`` for similar reports over the raw rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import earned, is_completed, is_no_show
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import week_start, week_label
from careledger.functions.numbers import (
    clip,
    exact_mean,
    exact_percent,
    exact_ratio,
    sum_money,
    rate_as_percent,
    round_half_even,
    total,
)
from careledger.operators.ordering import sort_and_limit
from careledger.operators.unions import union_with_label

WEEK_KEYS = ("year", "week")
STAFF_KEYS = ("staff_id", "staff_name", "role")


def _outcome_count_columns() -> list[Column]:
    return alias_columns(
        total_appts=F.count("appointment_id"),
        completed=F.count_if(is_completed()),
        no_shows=F.count_if(is_no_show()),
    )


def _rate(count_col: str) -> Column:
    return round_half_even(exact_percent(count_col, "total_appts"), 1)


def aggregate_weekly_sums(appointments: DataFrame) -> DataFrame:
    """Aggregate the exact per-week counts and sums used by the weekly summary. They are additive across batches."""
    aggregations = alias_columns(
        bookings=F.count("*"),
        earned=sum_money(earned()),
        lead_days=total(clip("lead_days", 0)),
        known_leads=F.count("lead_days"),
    )
    return (
        appointments.filter(all_not_null("appointment_date"))
        .groupBy(
            alias_columns(
                year=F.year("appointment_date"), week=week_start("appointment_date")
            )
        )
        .agg(*_outcome_count_columns(), *aggregations)
        .withColumn("week", week_label("week"))
    )


def weekly_summary_columns() -> list[Column]:
    """Return the columns that derive the weekly summary from the output of ``aggregate_weekly_sums``."""
    return [
        *map(F.col, (*WEEK_KEYS, "total_appts", "completed", "no_shows")),
        *alias_columns(
            revenue_aed=round_half_even("earned"),
            avg_lead_days=round_half_even(exact_ratio("lead_days", "known_leads"), 1),
            no_show_rate=_rate("no_shows"),
            completion_rate=_rate("completed"),
        ),
    ]


def weekly_summary(appointments: DataFrame) -> DataFrame:
    """Summarize volume, outcomes, revenue and lead time per week, oldest first. A week spanning New Year has two rows."""
    return (
        aggregate_weekly_sums(appointments)
        .select(weekly_summary_columns())
        .orderBy(*WEEK_KEYS)
    )


def recent_weeks(weekly_df: DataFrame, n: int = rules.RECENT_WEEKS) -> DataFrame:
    """Return the last ``n`` rows of the weekly summary, oldest first. Partial weeks count towards ``n``."""
    return sort_and_limit(weekly_df, [F.desc(key) for key in WEEK_KEYS], n=n).orderBy(
        *WEEK_KEYS
    )


def aggregate_specialty_totals(appointments: DataFrame) -> DataFrame:
    """Return the ``specialty_summary`` rows unsorted, with the unrounded ``exact_revenue`` used to rank them."""
    return (
        appointments.filter(all_not_null("specialty"))
        .groupBy("specialty")
        .agg(
            *_outcome_count_columns(),
            total(earned()).alias("exact_revenue"),
            round_half_even(total(earned())).alias("total_revenue"),
            round_half_even(exact_mean("consultation_fee")).alias("avg_fee"),
        )
        .withColumn("no_show_rate", _rate("no_shows"))
    )


def specialty_summary(appointments: DataFrame) -> DataFrame:
    """Summarize volume, outcomes, revenue and mean fee per specialty, highest revenue first."""
    return sort_and_limit(
        aggregate_specialty_totals(appointments),
        [F.desc("exact_revenue")],
        ["specialty"],
    ).drop("exact_revenue")


def staff_summary(staff: DataFrame) -> DataFrame:
    """Summarize workload and mean weekly metrics per staff member and role, highest SLA first.

    The means are unweighted and computed from weekly percentages that are already rounded.
    """
    aggregations = alias_columns(
        total_appts_handled=total("appointments_handled"),
        avg_sla_pct=round_half_even(exact_mean(rate_as_percent("sla_met_rate")), 1),
        total_escalations=total("escalations"),
        avg_followup_pct=round_half_even(
            exact_mean(rate_as_percent("followup_rate")), 1
        ),
        avg_handle_min=round_half_even(exact_mean("avg_handle_time_min"), 1),
    )
    staff_metrics = (
        staff.filter(all_not_null(*STAFF_KEYS)).groupBy(*STAFF_KEYS).agg(*aggregations)
    )
    return sort_and_limit(staff_metrics, [F.desc("avg_sla_pct")], STAFF_KEYS)


def quality_snapshot(appointments: DataFrame) -> DataFrame:
    """Return a one-row sanity check for a run: appointment count, no-show rate, revenue and date range."""
    return appointments.agg(
        F.count("*").alias("total_appts"),
        round_half_even(exact_percent(F.count_if(is_no_show()), F.count("*")), 1).alias(
            "no_show_rate_pct"
        ),
        round_half_even(total(earned())).alias("total_revenue"),
        F.min("appointment_date").alias("first_date"),
        F.max("appointment_date").alias("last_date"),
    )


def compute_stage_counts(
    tables: Mapping[str, DataFrame], control_columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Return each table's row count, column count and optional control total, for reconciliation between stages."""
    control_total_exprs = {
        name: f"coalesce(sum({column}), 0)"
        for name, column in (control_columns or {}).items()
    }
    table_counts = {
        name: df.selectExpr(
            "count(*) AS row_count",
            f"{len(df.columns)} AS column_count",
            f"CAST({control_total_exprs.get(name, 'NULL')} AS bigint) AS control_total",
        )
        for name, df in tables.items()
    }
    return union_with_label(table_counts, "table_name")
