"""Appointment volume trend queries."""

from pyspark.sql import DataFrame, SparkSession

from careledger.operators import trends
from careledger.queries._inputs import appointments


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for every combination of month, specialty and channel, including subtotals."""
    columns = (
        "appointment_date",
        "specialty",
        "channel_used",
        "status",
        "consultation_fee",
    )
    return trends.build_kpi_cube(appointments(spark, data_dir, *columns))


def specialty_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled weekly series per specialty, with prior-period comparisons and a rolling no-show rate."""
    return trends.compute_specialty_weekly_trend(
        appointments(spark, data_dir, "specialty", "appointment_date", "status")
    )


def booking_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of booked appointments and their fees for each specialty."""
    columns = ("specialty", "booking_date", "appointment_date", "consultation_fee")
    return trends.compute_booking_backlog(appointments(spark, data_dir, *columns))
