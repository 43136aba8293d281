"""Build the weekly report sheets: rows in display order, with the values for colour scales, data bars and charts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import sla_band
from careledger.functions.display import csv_line, format_display_value
from careledger.operators.ordering import top_n_with_position, with_position
from careledger.operators.summaries import STAFF_KEYS, WEEK_KEYS, recent_weeks


def rank_recent_weeks(weekly_df: DataFrame, n: int = rules.RECENT_WEEKS) -> DataFrame:
    """Return the last ``n`` rows of the weekly summary with their ``position``, oldest first."""
    return top_n_with_position(recent_weeks(weekly_df, n), WEEK_KEYS, n)


def rank_specialties(totals: DataFrame) -> DataFrame:
    """Add a ``position`` by descending unrounded revenue to the output of ``aggregate_specialty_totals``."""
    return with_position(totals, [F.desc("exact_revenue"), "specialty"]).drop(
        "exact_revenue"
    )


def rank_staff(summary: DataFrame) -> DataFrame:
    """Add a ``position`` by descending average SLA to the staff summary."""
    return with_position(summary, [F.desc("avg_sla_pct"), *STAFF_KEYS])


def no_show_heat(weekly_df: DataFrame) -> DataFrame:
    """Map each week's no-show rate to a colour scale: 0 at the minimum, 0.5 at the median and 1 at the maximum.

    The window is unpartitioned, but the input has only one row per week.
    """
    # Use whole tenths of a percent so that the comparison with the median is exact.
    rate_tenths_sql = "round(no_show_rate * 10)"
    stats_df = weekly_df.selectExpr(
        "*",
        f"{rate_tenths_sql} AS rate",
        f"min({rate_tenths_sql}) OVER () AS lowest",
        f"median({rate_tenths_sql}) OVER () AS middle",
        f"max({rate_tenths_sql}) OVER () AS highest",
    )
    heat_sql = """
        CASE WHEN rate = middle THEN 0.5D
             WHEN rate < middle THEN 0.5D * (rate - lowest) / (middle - lowest)
             WHEN rate > middle THEN 0.5D + 0.5D * (rate - middle) / (highest - middle)
        END AS no_show_heat"""
    return stats_df.selectExpr(*weekly_df.columns, heat_sql)


def revenue_bar(specialties: DataFrame) -> DataFrame:
    """Add each row's data bar length: revenue min-max scaled to [0, 1], or 1 if all revenues are equal."""
    revenue_bounds = specialties.selectExpr(
        "named_struct('low', min(total_revenue), 'high', max(total_revenue))"
    ).scalar()
    bar_sql = "coalesce(try_divide(total_revenue - ends.low, ends.high - ends.low), 1D) AS revenue_bar"
    return specialties.withColumn("ends", revenue_bounds).selectExpr(
        *specialties.columns, bar_sql
    )


def build_weekly_kpi_sheet(
    weekly_df: DataFrame, n: int = rules.RECENT_WEEKS
) -> DataFrame:
    """Return the last ``n`` weeks in chart order, each with its no-show colour scale value."""
    return no_show_heat(rank_recent_weeks(weekly_df, n))


def build_specialty_sheet(totals: DataFrame) -> DataFrame:
    """Return specialties ranked by revenue, each with its revenue bar length."""
    return revenue_bar(rank_specialties(totals))


def staff_sheet(summary: DataFrame) -> DataFrame:
    """Return the full staff ranking with green, amber and red SLA bands."""
    return rank_staff(summary).withColumn("sla_band", sla_band("avg_sla_pct"))


def weekly_volume_series(
    weekly_df: DataFrame, n: int = rules.RECENT_WEEKS
) -> DataFrame:
    """Return the weekly volume chart points, oldest first. A week spanning New Year gives two with the same label."""
    return rank_recent_weeks(weekly_df, n).select("position", "week", "total_appts")


def render_sheet_cells(sheet: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    """Return one row per formatted cell. ``layout`` maps the displayed columns, in order, to their display formats."""
    formatted_values = F.array(
        *(
            format_display_value(column, display_format)
            for column, display_format in layout.items()
        )
    )
    return sheet.select("position", F.posexplode(formatted_values)).select(
        "position",
        F.expr("pos + 1 AS column_no"),
        F.get(F.lit(list(layout)), "pos").alias("column_name"),
        F.expr("col AS display"),
    )


def to_csv_lines(df: DataFrame) -> DataFrame:
    """Serialize each row to a ``csv_line``, keeping ``position`` as a separate column."""
    display_formats = {
        name: "decimal" if dtype == "double" else "plain"
        for name, dtype in df.drop("position").dtypes
    }
    return df.select(
        "position",
        csv_line(
            format_display_value(*column_format)
            for column_format in display_formats.items()
        ).alias("csv_line"),
    )


def to_csv_lines_with_header(df: DataFrame) -> DataFrame:
    """Return the output of ``to_csv_lines`` with a header line at ``position`` 0."""
    header = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(0), F.lit(",".join(df.drop("position").columns))
    )
    return header.union(to_csv_lines(df)).toDF("position", "csv_line")
