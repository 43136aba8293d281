"""Appointment volume over time. Each function expects one row per appointment.

Rows are pre-aggregated by day or week, so window size depends on the date range, not on the number of appointments.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import earned, is_completed, is_no_show
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import week_start, week_starts_between, month_start
from careledger.functions.numbers import sum_money, percent, total
from careledger.operators.unions import compute_net_sums, union_tables
from careledger.sources.scratch import checkpoint_dataframe

WEEKS_PER_YEAR = 52

# Maps each cube dimension to the flag column that marks its subtotal rows.
CUBE_DIMENSIONS = {
    "month_start": "all_months",
    "specialty": "all_specialties",
    "channel_used": "all_channels",
}


def build_kpi_cube(appointments: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of month, specialty and channel, with subtotals and fees lost to no-shows.

    Rows are pre-aggregated at the finest grain, so only those aggregates are expanded into the eight grouping sets.
    """
    base_aggregates = (
        appointments.withColumn("month_start", month_start("appointment_date"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("total_appts"),
            F.count_if(is_completed()).alias("completed"),
            F.count_if(is_no_show()).alias("no_shows"),
            F.sum(earned()).alias("revenue_aed"),
            F.sum(F.when(is_no_show(), F.col("consultation_fee"))).alias(
                "lost_fees_aed"
            ),
        )
    )
    cube = base_aggregates.cube(*CUBE_DIMENSIONS).agg(
        *(
            (F.grouping(dimension) == 1).alias(flag)
            for dimension, flag in CUBE_DIMENSIONS.items()
        ),
        *(
            F.sum(count_col).alias(count_col)
            for count_col in ("total_appts", "completed", "no_shows")
        ),
        *(
            sum_money(amount_col).alias(amount_col)
            for amount_col in ("revenue_aed", "lost_fees_aed")
        ),
    )
    no_show_pct = percent("no_shows", "total_appts").alias("no_show_pct")
    return cube.select(*CUBE_DIMENSIONS.values(), *base_aggregates.columns, no_show_pct)


def weekly_kpis(records: DataFrame) -> DataFrame:
    """Compute unrounded volume, outcomes and stored revenue per Monday-to-Sunday week, with no split at New Year."""
    return (
        records.filter(all_not_null("appointment_date"))
        .groupBy(week_start("appointment_date").alias("week_start"))
        .agg(
            F.count("*").alias("total_appts"),
            F.count_if(is_completed()).alias("completed"),
            F.count_if(is_no_show()).alias("no_shows"),
            sum_money("revenue").alias("revenue_aed"),
        )
        .withColumn("no_show_pct", percent("no_shows", "total_appts"))
    )


def apply_weekly_kpi_changes(
    kpis: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Incrementally update ``weekly_kpis`` output with ``added`` records and previously counted ``removed`` records."""
    net_sums = compute_net_sums(
        ["week_start"],
        [kpis, weekly_kpis(added)],
        weekly_kpis(removed).drop("no_show_pct"),
    )
    return net_sums.filter("total_appts > 0").withColumn(
        "no_show_pct", percent("no_shows", "total_appts")
    )


def compute_specialty_weekly_trend(appointments: DataFrame) -> DataFrame:
    """Build a gap-filled weekly series per specialty with weekly change, year-ago volume and a rolling no-show rate."""
    weekly_counts = checkpoint_dataframe(
        appointments.filter(all_not_null("specialty", "appointment_date"))
        .groupBy("specialty", week_start("appointment_date").alias("week_start"))
        .agg(
            *alias_columns(total_appts=F.count("*"), no_shows=F.count_if(is_no_show()))
        )
    )
    week_starts = weekly_counts.agg(
        week_starts_between(F.min("week_start"), F.max("week_start"))
    ).scalar()
    specialties = (
        weekly_counts.select("specialty").distinct().withColumn("mondays", week_starts)
    )
    spine = specialties.select("specialty", F.explode("mondays").alias("week_start"))
    series = (
        union_tables([weekly_counts, spine])
        .groupBy("specialty", "week_start")
        .agg(
            *alias_columns(total_appts=total("total_appts"), no_shows=total("no_shows"))
        )
    )
    week_window = Window.partitionBy("specialty").orderBy("week_start")
    rolling_window = week_window.rowsBetween(1 - rules.RECENT_WEEKS, 0)
    return series.withColumns(
        {
            "change_on_week": F.col("total_appts")
            - F.lag("total_appts").over(week_window),
            "year_ago_appts": F.lag("total_appts", WEEKS_PER_YEAR).over(week_window),
            "no_show_pct_12w": percent(
                F.sum("no_shows").over(rolling_window),
                F.sum("total_appts").over(rolling_window),
            ),
        }
    )


def compute_booking_backlog(appointments: DataFrame) -> DataFrame:
    """Compute the count and total fees of booked, upcoming appointments per specialty and day.

    An appointment enters the backlog on its booking date and leaves on its appointment date. The backlog is the
    running total of these deltas, which avoids exploding each appointment into one row per day of lead time.
    """
    deltas = appointments.filter(
        "specialty IS NOT NULL AND booking_date < appointment_date"
    ).selectExpr(
        "specialty",
        "stack(2, booking_date, 1, consultation_fee, appointment_date, -1, -consultation_fee) AS (day, moved, fee)",
    )
    day_window = Window.partitionBy("specialty").orderBy("day")
    running_totals = (
        deltas.groupBy("specialty", "day")
        .agg(*alias_columns(moved=F.sum("moved"), fees=sum_money("fee")))
        .withColumns(
            {
                "waiting": F.sum("moved").over(day_window),
                "waiting_fees_aed": F.sum("fees")
                .over(day_window)
                .cast("decimal(18,2)"),
                "last_day": F.date_sub(F.lead("day").over(day_window), 1),
            }
        )
    )
    return running_totals.filter("waiting > 0").selectExpr(
        "specialty",
        "explode(sequence(day, last_day)) AS backlog_date",
        "waiting",
        "waiting_fees_aed",
    )
