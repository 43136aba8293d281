"""Cluster patients by attendance frequency, reliability and recency to target outreach."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import is_no_show
from careledger.functions.columns import all_not_null
from careledger.functions.dates import days_since
from careledger.sources.scratch import checkpoint_dataframe

# Log-transform the count so that the walk-in account and other high-volume outliers do not form their own cluster.
CLUSTERING_FEATURES = (
    "ln(total_appts)",
    "no_show_share",
    "cancel_share",
    "days_since_last",
)


def compute_attendance_features(appointments: DataFrame, as_of: date) -> DataFrame:
    """Return each patient's appointment count, no-show and cancellation rates, and days since the last appointment."""
    return (
        appointments.filter(all_not_null("patient_id", "appointment_date"))
        .groupBy("patient_id")
        .agg(
            F.count("*").alias("total_appts"),
            (F.count_if(is_no_show()) / F.count("*")).alias("no_show_share"),
            (F.count_if(F.col("status") == rules.CANCELLED) / F.count("*")).alias(
                "cancel_share"
            ),
            days_since(F.max("appointment_date"), as_of).alias("days_since_last"),
        )
    )


def patient_segments(
    appointments: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each patient's features and k-means ``segment``, fitted on the standardised ``CLUSTERING_FEATURES``."""
    features = checkpoint_dataframe(compute_attendance_features(appointments, as_of))
    scales = features.selectExpr(
        *(
            f"struct(avg({x}) AS mean, IF(min({x}) < max({x}), 1 / stddev_pop({x}), 0) AS factor)"
            for x in CLUSTERING_FEATURES
        )
    ).first()
    if not any(scale.factor for scale in scales):
        return features.withColumn("segment", F.lit(0))
    scaled_features = F.array(
        *(
            (F.expr(x) - scale.mean) * scale.factor
            for x, scale in zip(CLUSTERING_FEATURES, scales)
        )
    )
    training_data = features.withColumn("features", array_to_vector(scaled_features))
    model = KMeans(
        k=num_segments, seed=seed, maxIter=100, tol=0.01, predictionCol="segment"
    ).fit(training_data)
    return model.transform(training_data).drop("features")
