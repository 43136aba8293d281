"""Standard analytics reports on the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import analytics
from careledger.queries._inputs import read_raw_appointments, staff


def iso_weekly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment volume, outcomes and recorded revenue for the latest 12 ISO weeks."""
    return analytics.iso_weekly_kpis(read_raw_appointments(spark, data_dir))


def specialty_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment volume, outcomes, recorded revenue and average fee per specialty."""
    return analytics.specialty_performance(read_raw_appointments(spark, data_dir))


def staff_sla_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 staff members by average SLA rate."""
    return analytics.staff_sla_league(staff(spark, data_dir))


def no_show_by_lead_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-show rate per booking lead-time bucket."""
    return analytics.no_show_by_lead_bucket(read_raw_appointments(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return appointment volume and recorded revenue per month."""
    return analytics.monthly_revenue(read_raw_appointments(spark, data_dir))


def repeat_no_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with two or more no-shows."""
    return analytics.repeat_no_shows(read_raw_appointments(spark, data_dir))
