"""Model training and prediction queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from careledger.models import demand, no_show, odds_ratios, segments, staff_weeks
from careledger.queries._inputs import appointments, patients, staff
from careledger.rules import REPORTING_DATE
from careledger.sources.extracts import read_table
from careledger.sources.scratch import new_scratch_path

# Models train on data before these cutoff dates so predictions can be backtested against actuals.
SCORING_START_DATE = date(2024, 10, 1)
FORECAST_START_DATE = date(2024, 12, 2)


def no_show_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the no-show model, and return the predicted probability for each appointment in the last quarter."""
    appointments_df = appointments(spark, data_dir, *no_show.BOOKING_COLUMNS)
    return no_show.train_and_score(
        appointments_df,
        patients(spark, data_dir),
        SCORING_START_DATE,
        new_scratch_path(spark, "no_show"),
    )


def no_show_odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate no-show odds ratios for long lead time, lack of insurance, their interaction and reminders."""
    appointments_df = appointments(
        spark, data_dir, "patient_id", "lead_days", "status", "reminder_sent"
    )
    return odds_ratios.no_show_odds_ratios(appointments_df, patients(spark, data_dir))


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast appointment volume four weeks ahead for each specialty in the fee schedule."""
    history_df = appointments(spark, data_dir, "specialty", "appointment_date")
    return demand.weekly_demand_forecast(
        history_df, read_table(spark, data_dir, "fee_schedule"), FORECAST_START_DATE
    )


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patients into five segments by attendance frequency, reliability and recency."""
    appointments_df = appointments(
        spark, data_dir, "patient_id", "appointment_date", "status"
    )
    return segments.patient_segments(appointments_df, REPORTING_DATE)


def staff_sla_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how workload, handling time and escalations relate to weekly SLA performance for each role."""
    return staff_weeks.staff_sla_drivers(staff(spark, data_dir))


def staff_week_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staff weeks that deviate from the individual and role baselines, most anomalous first."""
    return staff_weeks.staff_week_anomalies(staff(spark, data_dir))
