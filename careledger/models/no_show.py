"""Predict the probability that a booking becomes a no-show.

The model is a logistic regression on features known before the appointment: lead time, reminder, specialty, and the
patient's age, insurance and attendance before the cutoff. Outcomes on or after the cutoff never leak into a feature.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.categories import has_attendance, is_no_show
from careledger.functions.columns import all_not_null, alias_columns
from careledger.functions.dates import lead_time
from careledger.functions.numbers import clip, indicator
from careledger.operators.joins import skew_join
from careledger.operators.unions import union_tables
from careledger.sources import files
from careledger.sources.scratch import checkpoint_dataframe, staged
from careledger.sources.store import StoredTable, overwrite_table, overwrite_tables

log = logging.getLogger(__name__)

BOOKING_COLUMNS = (
    "patient_id",
    "specialty",
    "appointment_date",
    "booking_date",
    "lead_days",
    "channel_used",
    "reminder_sent",
    "status",
)
PATIENT_COLUMNS = ("patient_id", "age", "insurance", "preferred_channel")
MAX_LEAD_DAYS = 60
# Smoothing constant: a patient's history gets a weight of 0.5 at this many appointments.
HISTORY_WEIGHT = 6
SCORE_BINS = 10_000

# Features are deliberately coarse. Identical rows are aggregated before fitting, which bounds the cost of the fit.
_IS_UNINSURED = f"insurance <=> '{rules.NO}'"
_IS_REMINDED = f"lower(trim(reminder_sent)) <=> '{rules.YES.lower()}'"
FEATURES = {
    "lead": "round(lead / 5)",
    "long_lead": f"double(lead > {rules.LONG_LEAD_DAYS})",
    "uninsured": f"double({_IS_UNINSURED})",
    "long_lead_uninsured": f"double(lead > {rules.LONG_LEAD_DAYS} AND {_IS_UNINSURED})",
    "reminded": f"double({_IS_REMINDED})",
    "reminded_as_preferred": f"double({_IS_REMINDED} AND lower(trim(channel_used)) = lower(preferred_channel))",
    "decades_over_forty": "round((age - 40) / 10)",
    "specialty": "string(pmod(xxhash64(lower(trim(specialty))), 1024))",
    "record_length": f"round(seen / (seen + {HISTORY_WEIGHT}), 1)",
    "record_misses": f"round(2 * missed / (seen + {HISTORY_WEIGHT}), 1)",
}


def _add_label(appointments: DataFrame) -> DataFrame:
    return appointments.withColumn(
        "label", F.when(has_attendance(), indicator(is_no_show()))
    )


def _join_patient_features(
    bookings: DataFrame, patients: DataFrame, attendance: DataFrame
) -> DataFrame:
    patient_features = patients.select(*PATIENT_COLUMNS).join(
        attendance, "patient_id", "full"
    )
    return skew_join(
        bookings, patient_features, ["patient_id"], "left", spread_by=["appointment_id"]
    )


def _build_features(bookings: DataFrame, *passthrough_columns: str) -> DataFrame:
    lead = clip(
        F.coalesce(lead_time("appointment_date", "booking_date"), "lead_days"),
        0,
        MAX_LEAD_DAYS,
    )
    return bookings.withColumn("lead", lead).selectExpr(
        *passthrough_columns, *(f"{sql} AS {name}" for name, sql in FEATURES.items())
    )


def train(
    appointments: DataFrame, patients: DataFrame, cutoff: date, model_dir: str
) -> None:
    """Train on all attended and missed appointments before ``cutoff`` and save the model to an empty ``model_dir``."""
    if files.list_names(appointments.sparkSession, model_dir):
        raise FileExistsError(
            f"{model_dir} is not empty, and the parts of two models must not be mixed"
        )
    examples = _add_label(appointments).filter(
        all_not_null("label") & (F.col("appointment_date") < F.lit(cutoff))
    )
    attendance_counts = examples.groupBy("patient_id").agg(
        *alias_columns(seen=F.count("*"), missed=F.sum("label"))
    )
    attendance = overwrite_table(attendance_counts, f"{model_dir}/attendance")

    # Exclude each example's own outcome from the patient's history to prevent target leakage.
    leave_one_out = {"seen": F.expr("seen - 1"), "missed": F.expr("missed - label")}
    features = _build_features(
        _join_patient_features(examples, patients, attendance).withColumns(
            leave_one_out
        ),
        "label",
    )
    # A pseudo-count of 0.5 per class keeps the fit defined when the training data has only one class or is empty.
    prior = appointments.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "0.5D AS weight"
    )
    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=15),
    ]
    weighted = union_tables([features.withColumn("weight", F.lit(1.0)), prior])
    training_data = checkpoint_dataframe(
        weighted.groupBy(features.columns).agg(F.sum("weight").alias("weight"))
    )
    Pipeline(stages=stages).fit(training_data).save(f"{model_dir}/regression")


def score(bookings: DataFrame, patients: DataFrame, model_dir: str) -> DataFrame:
    """Return each booking's ``no_show_probability`` from the model in ``model_dir``, with its ``label`` if known."""
    attendance = StoredTable(bookings.sparkSession, f"{model_dir}/attendance").read()
    passthrough_columns = ("appointment_id", "appointment_date", "label")
    features = _build_features(
        _join_patient_features(_add_label(bookings), patients, attendance),
        *passthrough_columns,
    )
    predictions = PipelineModel.load(f"{model_dir}/regression").transform(features)
    return predictions.select(
        *passthrough_columns,
        F.round(vector_to_array("probability")[1], 6).alias("no_show_probability"),
    )


def evaluate(scores: DataFrame) -> dict[str, DataFrame]:
    """Return the ``ranking`` (ROC AUC) and ``calibration`` (probability bins of 0.1) reports for the labelled scores.

    Both are computed from a histogram of ``SCORE_BINS`` bins, which avoids sorting the scores.
    """
    bin_aggregates = alias_columns(
        bookings=F.count("*"),
        missed=F.sum("label"),
        expected=F.sum("no_show_probability"),
    )
    bins = (
        scores.filter(all_not_null("label"))
        .groupBy(F.expr(f"floor(no_show_probability * {SCORE_BINS}) AS bin"))
        .agg(*bin_aggregates)
    )
    metrics = [
        F.expr("coalesce(sum(bookings), 0) AS bookings"),
        F.expr("sum(missed) / sum(bookings) AS no_show_share"),
        F.expr("sum(expected) / sum(bookings) AS mean_probability"),
    ]
    negatives_below = "sum(bookings - missed) OVER (ORDER BY bin) - (bookings - missed) / 2 AS outranked"
    auc = F.expr(
        "try_divide(sum(missed * outranked), double(sum(missed)) * sum(bookings - missed)) AS auc"
    )
    return {
        "ranking": bins.selectExpr("*", negatives_below).agg(*metrics, auc),
        "calibration": bins.groupBy(
            F.expr(f"int(bin * 10 / {SCORE_BINS}) / 10 AS from_probability")
        ).agg(*metrics),
    }


def train_and_score(
    appointments: DataFrame, patients: DataFrame, cutoff: date, model_dir: str
) -> DataFrame:
    """Train on appointments before ``cutoff``, score those on or after it, and save the evaluation reports."""
    appointments = staged(appointments)
    patients = staged(patients.select(*PATIENT_COLUMNS))
    train(appointments, patients, cutoff, model_dir)
    holdout = appointments.filter(F.col("appointment_date") >= F.lit(cutoff))
    scores = overwrite_table(score(holdout, patients, model_dir), f"{model_dir}/scores")
    reports = overwrite_tables(evaluate(scores), model_dir)
    log.info(
        "no-show model from %s on: %s", cutoff, reports["ranking"].first().asDict()
    )
    return scores.drop("label")
