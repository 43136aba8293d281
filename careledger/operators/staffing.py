"""Weekly staff performance over time: reporting gaps, SLA breach streaks and monthly ranks."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import week_start, week_starts_between, month_start
from careledger.functions.numbers import exact_percent, round_half_even, total
from careledger.operators.joins import skew_join


def build_staff_week_spine(staff: DataFrame, start: date, end: date) -> DataFrame:
    """Return one row per staff member and Monday from ``start`` to ``end``, exposing missing and duplicate reports."""
    reports = (
        staff.filter(all_not_null("staff_id"))
        .groupBy("staff_id", week_start("week_start").alias("week_start"))
        .agg(
            *alias_columns(
                reported_rows=F.count("*"),
                appointments_handled=F.sum("appointments_handled"),
            )
        )
    )
    staff_ids = staff.filter(all_not_null("staff_id")).select("staff_id").distinct()
    spine = staff_ids.withColumn(
        "week_start", F.explode(week_starts_between(F.lit(start), F.lit(end)))
    )
    return spine.join(reports, ["staff_id", "week_start"], "left").fillna(
        0, ["reported_rows"]
    )


def find_sla_breach_streaks(
    staff: DataFrame, threshold_pct: int = rules.SLA_AMBER_PCT
) -> DataFrame:
    """Find each staff member's consecutive weeks with mean SLA below ``threshold_pct``. A missing week ends a streak."""
    breach_weeks = (
        staff.filter(all_not_null("staff_id", "week_start", "sla_met_rate"))
        .groupBy("staff_id", week_start("week_start").alias("week"))
        .agg(
            F.expr(f"sum(sla_met_rate * 100) < count(*) * {threshold_pct} AS is_red"),
            F.min("sla_met_rate").alias("lowest_rate"),
            F.sum("escalations").alias("escalations"),
        )
        .filter("is_red")
    )
    # Gaps and islands: subtracting row_number() weeks maps all weeks of a streak to the same date.
    streak_key = F.date_sub(
        "week", 7 * F.row_number().over(Window.partitionBy("staff_id").orderBy("week"))
    )
    aggregations = alias_columns(
        first_week=F.min("week"),
        last_week=F.max("week"),
        week_count=F.count("*").cast("int"),
        lowest_rate=F.min("lowest_rate"),
        escalations=total("escalations"),
    )
    return (
        breach_weeks.withColumn("spell", streak_key)
        .groupBy("staff_id", "spell")
        .agg(*aggregations)
        .drop("spell")
    )


def staff_monthly_ranks(staff: DataFrame) -> DataFrame:
    """Rank staff per month and role by workload-weighted SLA, with the places gained since the previous month.

    Roles can be heavily skewed, so ranks are computed from a histogram of the scores, which have one decimal place.
    """
    scores = (
        staff.filter(
            all_not_null("staff_id", "role", "week_start", "sla_met_rate")
            & (F.col("appointments_handled") > 0)
        )
        .groupBy(month_start("week_start").alias("month_start"), "role", "staff_id")
        .agg(
            F.expr("sum(sla_met_rate * appointments_handled) AS met"),
            F.sum("appointments_handled").alias("handled"),
        )
        .withColumn("sla_pct", round_half_even(exact_percent("met", "handled"), 1))
        .drop("met")
    )
    score_keys = ["month_start", "role", "sla_pct"]
    higher_score_count_sql = (
        "sum(count) OVER (PARTITION BY month_start, role ORDER BY sla_pct DESC) - count"
    )
    ranks = (
        scores.groupBy(score_keys)
        .count()
        .selectExpr(*score_keys, f"int({higher_score_count_sql} + 1) AS role_rank")
    )
    month_window = Window.partitionBy("role", "staff_id").orderBy("month_start")
    ranked_last_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return skew_join(scores, ranks, score_keys, "inner", spread_by=["staff_id"]).select(
        *scores.columns,
        "role_rank",
        F.when(
            ranked_last_month,
            F.lag("role_rank").over(month_window) - F.col("role_rank"),
        ).alias("places_gained"),
    )
