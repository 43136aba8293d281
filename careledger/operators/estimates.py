"""Single-pass sketches and samples with known error bounds and low memory use per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import is_completed
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import week_start, week_starts_between, month_start
from careledger.functions.numbers import clip, total
from careledger.operators.dedup import first_n_per_key
from careledger.session import get_shuffle_partitions
from careledger.sources.scratch import checkpoint_dataframe

# 2^14 HyperLogLog registers have a standard error of 0.8%, so an error of 5% is six standard errors away.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
LEAD_QUANTILES = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def _visit_sketch_aggregates() -> list[Column]:
    # Hash the id first, because the HLL sketch ignores empty strings.
    return alias_columns(
        visits=F.count("*"),
        patients=F.hll_sketch_agg(F.xxhash64("patient_id"), HLL_LG_CONFIG_K),
    )


def _estimate_distinct_patients() -> Column:
    return F.hll_sketch_estimate(
        F.hll_union_agg("patients", allowDifferentLgConfigK=True)
    )


def approx_distinct_patients(appointments: DataFrame) -> DataFrame:
    """Estimate distinct patients seen per month and specialty. Total rows have null keys and use merged sketches."""
    sketches = (
        appointments.filter(
            is_completed() & all_not_null("patient_id", "specialty", "appointment_date")
        )
        .groupBy(month_start("appointment_date").alias("month_start"), "specialty")
        .agg(*_visit_sketch_aggregates())
    )
    aggregates = alias_columns(
        visit_rows=F.sum("visits"), approx_patients=_estimate_distinct_patients()
    )
    return sketches.cube("month_start", "specialty").agg(*aggregates)


def approx_rolling_patient_reach(appointments: DataFrame) -> DataFrame:
    """Estimate distinct patients seen in a rolling 12-week window. Only weekly sketches are exploded, not visits."""
    weekly_sketches = checkpoint_dataframe(
        appointments.filter(
            is_completed() & all_not_null("patient_id", "appointment_date")
        )
        .groupBy(week_start("appointment_date").alias("week"))
        .agg(*_visit_sketch_aggregates())
    )
    calendar = weekly_sketches.agg(
        week_starts_between(F.min("week"), F.max("week")).alias("mondays")
    )
    window_end_weeks = week_starts_between(
        "week", F.date_add("week", 7 * (rules.RECENT_WEEKS - 1))
    )
    return (
        calendar.select(F.explode("mondays").alias("week_start"))
        .join(
            weekly_sketches.withColumn("week_start", F.explode(window_end_weeks)),
            "week_start",
            "left",
        )
        .groupBy("week_start")
        .agg(
            *alias_columns(
                visit_rows_12w=total("visits"),
                approx_patients_12w=_estimate_distinct_patients(),
            )
        )
    )


def approx_lead_time_quantiles(appointments: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per specialty and month. Negative lead times are clipped to 0."""
    quantiles = F.percentile_approx(
        clip("lead_days", 0), list(LEAD_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        appointments.filter(all_not_null("specialty", "appointment_date", "lead_days"))
        .groupBy("specialty", month_start("appointment_date").alias("month_start"))
        .agg(*alias_columns(appointments=F.count("*"), quantiles=quantiles))
        .withColumns(
            {
                name: F.get("quantiles", index)
                for index, name in enumerate(LEAD_QUANTILES)
            }
        )
        .drop("quantiles")
    )


def approx_frequent_patients(
    appointments: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find patient ids that appear in at least ``1 / inverse_support`` of the rows, without shuffling all ids.

    A frequent-items sketch returns at most ``inverse_support`` candidates, with no false negatives. The candidates
    are broadcast and counted in a second scan, which aggregates all other rows into a single group.
    """
    patient_ids = appointments.filter(all_not_null("patient_id")).select("patient_id")
    # Per-task sketches are merged in one place, so bound the task count by cluster size rather than data size.
    spark = patient_ids.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    sketch = patient_ids.coalesce(num_partitions).freqItems(
        ["patient_id"], 1 / inverse_support
    )
    candidates = sketch.selectExpr("explode(patient_id_freqItems) AS candidate")
    return (
        patient_ids.join(
            F.broadcast(candidates), F.expr("patient_id = candidate"), "left"
        )
        .groupBy("candidate")
        .count()
        .selectExpr(
            "candidate AS patient_id",
            "count AS approx_rows",
            "sum(count) OVER () AS total_rows",
        )
        .filter(
            f"patient_id IS NOT NULL AND approx_rows * {inverse_support} >= total_rows"
        )
    )


def billing_audit_sample(
    appointments: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible stratified sample of ``size`` completed visits per specialty and month, with weights.

    The visits with the lowest hash of seed and id are selected, so the sample does not depend on row order.
    """
    stratum_keys = ["specialty", "month_start"]
    visits = appointments.filter(
        is_completed() & all_not_null("appointment_id", "specialty", "appointment_date")
    ).select(
        "appointment_id",
        "specialty",
        month_start("appointment_date").alias("month_start"),
        "consultation_fee",
    )
    sampled = first_n_per_key(
        visits,
        stratum_keys,
        [F.xxhash64(F.lit(seed), "appointment_id"), "appointment_id"],
        size,
    )
    stratum_counts = visits.groupBy(stratum_keys).agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_counts, stratum_keys).selectExpr(
        *visits.columns,
        "stratum_rows",
        f"stratum_rows / least(stratum_rows, {size}) AS weight",
    )
