"""Forecast weekly appointments per specialty.

Small specialties are too noisy to fit individually, so a damped trend is fitted to the clinic total and allocated
top-down by each specialty's recent share. All past weeks are used, with exponentially decaying weights.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import days_since
from careledger.functions.numbers import total
from careledger.operators.unions import union_tables
from careledger.sources.scratch import checkpoint_dataframe

HALF_LIFE_WEEKS = 6
# The fraction of the trend that carries over from one week to the next.
DAMPING = 0.9

_DECAY_WEIGHT_SQL = f"pow(0.5, weeks_ago / {HALF_LIFE_WEEKS})"


def _fit_clinic_trend(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares trend. Return one struct of last week's ``level``, ``slope`` and weighted ``volume``."""
    all_weeks = history.agg(F.max("weeks_ago").alias("span")).selectExpr(
        "explode(sequence(1, span)) AS weeks_ago"
    )
    weekly_totals = (
        union_tables([history, all_weeks])
        .groupBy("weeks_ago")
        .agg(total("count").alias("y"))
    )

    def weighted_mean(expr: str) -> str:
        return f"(sum({_DECAY_WEIGHT_SQL} * {expr}) / sum({_DECAY_WEIGHT_SQL}))"

    x = "(1 - weeks_ago)"
    covariance = (
        f"{weighted_mean(f'{x} * y')} - {weighted_mean(x)} * {weighted_mean('y')}"
    )
    slope = f"coalesce(try_divide({covariance}, {weighted_mean(f'{x} * {x}')} - {weighted_mean(x)} * {weighted_mean(x)}), 0)"
    level = f"{weighted_mean('y')} - {slope} * {weighted_mean(x)}"
    return weekly_totals.selectExpr(
        f"named_struct('level', {level}, 'slope', {slope}, 'volume', sum({_DECAY_WEIGHT_SQL} * y))"
    )


def weekly_demand_forecast(
    appointments: DataFrame, specialties: DataFrame, cutoff: date, weeks: int = 4
) -> DataFrame:
    """Forecast weekly appointments for each of ``specialties``, starting at ``cutoff``, which must be a Monday.

    Only appointments dated before the cutoff are used. A specialty with no history gets a forecast of 0.
    """
    if cutoff.weekday() != 0:
        raise ValueError(f"the cut-off {cutoff} is not a Monday")
    history = checkpoint_dataframe(
        appointments.filter(
            all_not_null("specialty") & (F.col("appointment_date") < F.lit(cutoff))
        )
        .groupBy(
            "specialty",
            F.ceil(days_since("appointment_date", cutoff) / 7).alias("weeks_ago"),
        )
        .count()
    )
    volumes = history.groupBy("specialty").agg(
        F.expr(f"sum({_DECAY_WEIGHT_SQL} * count) AS volume")
    )
    damped_horizon = f"{DAMPING} * (1 - pow({DAMPING}, weeks_ahead)) / (1 - {DAMPING})"
    forecast = f"greatest(try_divide(volume, clinic.volume) * (clinic.level + clinic.slope * {damped_horizon}), 0D)"
    week_start = F.date_add(F.lit(cutoff), F.expr("7 * (weeks_ahead - 1)"))
    return (
        specialties.select("specialty")
        .join(volumes, "specialty", "left")
        .withColumn("clinic", _fit_clinic_trend(history).scalar())
        .withColumn("weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
        .select(
            "specialty",
            *alias_columns(
                week_start=week_start,
                weeks_ahead="weeks_ahead",
                forecast_appts=F.expr(forecast),
            ),
        )
    )
