"""Time series queries over weekly staff performance."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import staffing
from careledger.queries._inputs import staff
from careledger.rules import REPORTING_DATE, REPORTING_START


def staff_week_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per staff member and week in the reporting period, with the number of records reported."""
    return staffing.build_staff_week_spine(
        staff(spark, data_dir), REPORTING_START, REPORTING_DATE
    )


def staff_sla_breach_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each staff member's streaks of consecutive weeks in the red SLA band."""
    return staffing.find_sla_breach_streaks(staff(spark, data_dir))


def staff_monthly_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank staff by workload-weighted SLA within each role and month, with the month-over-month rank change."""
    return staffing.staff_monthly_ranks(staff(spark, data_dir))
