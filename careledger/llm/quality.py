"""A quality classifier trained on graded ratings, using ordinal regression on hashed text features.

Three feature groups share one weight vector: words, character shape 4-grams (capturing case, digits, symbols and
layout), and the distance to each word's previous occurrence (capturing repetition). Each feature value is the square
root of its relative frequency within its group, which normalizes for text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.llm.examples import get_valid_labels, sample_labels, join_texts
from careledger.llm.ordinal import SparseRows, fit_cumulative_link, tail_probability
from careledger.llm.texts import collect_arrow, list_array, map_texts, struct_array
from careledger.llm.words import (
    IDEOGRAPH,
    OTHER,
    splitmix64,
    split_characters,
    split_words,
)
from careledger.sources.scratch import staged

FEATURE_BITS = 18
SHAPE_NGRAM_LENGTH = 4
MAX_EXAMPLES = 8_000
MAX_ENTRIES = 3_000_000
L2_PENALTY = 0.03


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted model: hashed feature weights, ascending ``grades``, and the thresholds between adjacent grades."""

    weights: np.ndarray
    grades: tuple[int, ...]
    thresholds: tuple[float, ...]

    def score(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``expected_grade``, ``tail_probability`` and ``keep`` flag.

        ``tail_probability`` is P(grade >= ``min_grade``), and ``keep`` is true if it is at least ``min_probability``.
        Null text is scored as an empty string, and duplicate rows are preserved. If the model was trained on no
        ratings, both predictions are null and every row is kept.
        """
        score = F.col("score")
        grade_steps = zip(self.grades, self.grades[1:], self.thresholds)
        lowest_grade = F.lit(self.grades[0] if self.grades else None).cast("double")
        expected = sum(
            (
                (high - low) * tail_probability(score, threshold)
                for low, high, threshold in grade_steps
            ),
            lowest_grade,
        )
        return docs.select("doc_id", self._score().alias("score")).select(
            "doc_id",
            *alias_columns(
                expected_grade=expected, tail_probability=self._tail(score, min_grade)
            ),
            self._keeps(score, min_grade, min_probability).alias("keep"),
        )

    def select(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter to the rows that ``score`` marks as ``keep``, preserving all columns. Does not shuffle."""
        return docs.filter(self._keeps(self._score(), min_grade, min_probability))

    def _score(self) -> Column:
        weights = self.weights
        return map_texts(
            lambda texts: pa.array(
                extract_hashed_features(texts).times(weights, len(texts))
            ),
            "double",
        )

    def _tail(self, score: Column, min_grade: int) -> Column:
        if not self.grades:
            return F.lit(None).cast("double")
        num_lower_grades = sum(grade < min_grade for grade in self.grades)
        return tail_probability(
            score, (-np.inf, *self.thresholds, np.inf)[num_lower_grades]
        )

    def _keeps(self, score: Column, min_grade: int, min_probability: float) -> Column:
        return F.coalesce(self._tail(score, min_grade) >= min_probability, F.lit(True))


def train_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    grade_col: str = "quality",
    *,
    max_examples: int = MAX_EXAMPLES,
    max_entries: int = MAX_ENTRIES,
    penalty: float = L2_PENALTY,
) -> QualityModel:
    """Train a model on ``ratings``, which must have ``doc_id`` and an integer ``grade_col`` (any scale, higher is better).

    Fitting runs in a single process on a deterministic sample of whole documents, limited to ``max_examples`` ratings
    and ``max_entries`` feature values in total (12 bytes each). Ratings that are null or have no matching document are
    ignored. Identical ratings are deduplicated, while conflicting ratings for the same document are all used.
    """

    def featurize(texts: list[str]) -> pa.Array:
        rows, columns, values = extract_hashed_features(texts)
        return list_array(
            np.bincount(rows, minlength=len(texts)),
            struct_array(column=columns, value=values),
        )

    sample = join_texts(
        sample_labels(get_valid_labels(ratings, grade_col), max_examples), docs
    )
    sort_keys = ["draw", "doc_id", "label"]
    deduplicated = sample.groupBy(*sort_keys).agg(F.min("text").alias("text"))
    features = map_texts(featurize, "array<struct<column: int, value: float>>")
    examples = staged(deduplicated.select(*sort_keys, features.alias("entries")))
    # Keep the feature arrays out of the unpartitioned window; it only needs their sizes.
    sizes = examples.select(*sort_keys, F.size("entries").alias("size"))
    sizes = sizes.withColumn("total", F.sum("size").over(Window.orderBy(*sort_keys)))
    training_set = examples.join(
        F.broadcast(sizes.filter(F.col("total") <= max_entries)), sort_keys, "left_semi"
    )
    matrix, labels = collect_arrow(
        training_set.orderBy(*sort_keys), _build_feature_matrix
    )

    # Features absent from the training set are excluded from optimization and keep a weight of 0.
    active_mask = np.zeros(1 << FEATURE_BITS, bool)
    weights = np.zeros(1 << FEATURE_BITS, np.float32)
    active_mask[matrix.columns] = True
    matrix.columns[:] = (np.cumsum(active_mask, dtype=np.int32) - 1)[matrix.columns]
    grades, grade_indices = np.unique(labels, return_inverse=True)
    weights[active_mask], thresholds = fit_cumulative_link(
        matrix, active_mask.sum(), grade_indices, penalty
    )
    return QualityModel(weights, tuple(grades.tolist()), tuple(thresholds.tolist()))


def _build_feature_matrix(examples: pa.Table) -> tuple[SparseRows, list[int]]:
    entries = pc.list_flatten(examples["entries"])
    sizes = pc.list_value_length(examples["entries"]).to_numpy()
    columns, values = (
        np.require(field.to_numpy(), requirements="W") for field in entries.flatten()
    )
    rows = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return SparseRows(rows, columns, values), examples["label"].to_pylist()


def extract_hashed_features(texts: list[str]) -> SparseRows:
    """Return a sparse feature matrix with one row per text and its entries sorted by row."""
    words = split_words(texts)
    rows = words.rows()
    feature_groups = [
        (rows, words.hashes),
        _hash_shape_ngrams(texts),
        (rows, splitmix64(_repeat_distance_buckets(rows, words.hashes))),
    ]
    rows, columns, values = map(
        np.concatenate,
        zip(*(_sqrt_term_frequencies(*group) for group in feature_groups)),
    )
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        rows[order], columns[order].astype(np.int32), values[order].astype(np.float32)
    )


def _hash_shape_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of each character n-gram, with letters and digits mapped to character classes."""
    padding = SHAPE_NGRAM_LENGTH - 1
    _, code_points, char_classes, offsets = split_characters(
        ["\n" * padding + text for text in texts]
    )
    shapes = np.where(
        char_classes == OTHER, code_points + IDEOGRAPH + 1, char_classes
    ).astype(np.uint64)
    # Every text starts with the same padding, so an n-gram that overruns one text is independent of the next.
    shapes = np.concatenate([shapes, shapes[:padding]])
    multipliers = splitmix64(np.arange(SHAPE_NGRAM_LENGTH)) | 1
    hashes = sum(
        shapes[shift : shift + offsets[-1]] * multiplier
        for shift, multiplier in enumerate(multipliers)
    )
    return np.repeat(np.arange(len(texts)), np.diff(offsets)), hashes


def _repeat_distance_buckets(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the text, or 0 if there is none."""
    order = np.argsort(hashes, kind="stable")
    current, previous = order[1:], order[:-1]
    is_repeat = (hashes[current] == hashes[previous]) & (
        rows[current] == rows[previous]
    )
    buckets = np.zeros(len(hashes), np.int64)
    buckets[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[1]
    return buckets


def _sqrt_term_frequencies(rows: np.ndarray, hashes: np.ndarray) -> SparseRows:
    flat_indices, counts = np.unique(
        rows << FEATURE_BITS | (hashes >> 64 - FEATURE_BITS).view(np.int64),
        return_counts=True,
    )
    rows, columns = np.divmod(flat_indices, 1 << FEATURE_BITS)
    return SparseRows(rows, columns, np.sqrt(counts / np.bincount(rows, counts)[rows]))
