"""Select labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import all_not_null
from careledger.llm.texts import select_corpus_columns

_SAMPLE_HASH_RANGE = 1 << 52


def held_out(id_col: str = "doc_id") -> Column:
    """Return true for the holdout set: a deterministic third of the ids, whose labels are reserved for evaluation."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def get_valid_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return the distinct pairs of ``doc_id`` and integer ``label``, dropping rows where either is null."""
    typed_labels = labels.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col(label_col).cast("int").alias("label"),
    )
    return typed_labels.filter(all_not_null("doc_id", "label")).distinct()


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` labels, adding the sampling key ``draw``, a hash of the id."""
    hashed_labels = labels.withColumn(
        "draw",
        F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE_HASH_RANGE)) / _SAMPLE_HASH_RANGE,
    )
    # Pre-filter so that only about twice the sample size reaches the single task that applies the limit.
    candidates = hashed_labels.filter(
        F.col("draw") * labels.count() < 2 * max_rows + 100
    )
    return candidates.orderBy("draw", "doc_id", "label").limit(max_rows)


def join_texts(sample: DataFrame, docs: DataFrame) -> DataFrame:
    """Join sampled labels to their full texts. The sample is bounded, so it is broadcast to avoid shuffling text."""
    return select_corpus_columns(docs).join(F.broadcast(sample), "doc_id")
