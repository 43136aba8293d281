"""Queries for the clean layer summaries and weekly report sheets."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import sheets, summaries
from careledger.queries._inputs import (
    SPECIALTY_COLUMNS,
    WEEKLY_COLUMNS,
    appointments,
    staff,
)


def weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, outcomes, revenue, lead time and rates by calendar year and week."""
    return summaries.weekly_summary(appointments(spark, data_dir, *WEEKLY_COLUMNS))


def recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last twelve weeks of the weekly summary, oldest first."""
    return summaries.recent_weeks(weekly_summary(spark, data_dir))


def specialty_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume, outcomes, recognised revenue, mean fee and no-show rate by specialty."""
    return summaries.specialty_summary(
        appointments(spark, data_dir, *SPECIALTY_COLUMNS)
    )


def staff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate workload, SLA, escalations, follow-up completion and handling time by staff member."""
    return summaries.staff_summary(staff(spark, data_dir))


def quality_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row data quality summary of the cleaned appointments."""
    return summaries.quality_snapshot(
        appointments(spark, data_dir, "appointment_date", "status", "consultation_fee")
    )


def weekly_kpi_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPIs for the last twelve weeks in chart order, with a no-show colour scale value for each week."""
    return sheets.build_weekly_kpi_sheet(weekly_summary(spark, data_dir))


def weekly_volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for the weekly volume chart."""
    return sheets.weekly_volume_series(weekly_summary(spark, data_dir))


def specialty_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank specialties by revenue and compute the length of each revenue data bar."""
    return sheets.build_specialty_sheet(
        summaries.aggregate_specialty_totals(
            appointments(spark, data_dir, *SPECIALTY_COLUMNS)
        )
    )


def staff_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all staff by SLA performance and assign green, amber or red ratings."""
    return sheets.staff_sheet(staff_summary(spark, data_dir))
