"""Toxicity detection by compression distance: flag passages that compress better with a dictionary of toxic text.

1. ``train_dictionaries`` builds one Zstandard dictionary from toxic documents and one from ordinary documents.
2. ``CompressionDictionaries.measure`` compresses every text with both and finds the window where the toxic dictionary
   saves the most bytes.
3. ``calibrate`` fits a model on all labelled documents that maps savings and text length to a toxicity probability.

Toxic text is mostly ordinary text with a few offensive words, which drives two design choices. First, Zstandard's
built-in trainer keeps frequent content, which is the same in both classes, so the dictionaries are built here from
discriminative words instead. Second, each word in a window is compressed as a separate frame, because in a shared
frame entropy coding and matches within the window affect the compressed size more than an offensive word does.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.llm.examples import get_valid_labels, sample_labels, join_texts
from careledger.llm.ordinal import SparseRows, fit_cumulative_link, tail_probability
from careledger.llm.texts import collect_arrow, let, list_array, map_texts, struct_array
from careledger.llm.words import splitmix64, positions_within_runs, split_words
from careledger.sources.scratch import staged

MAX_EXAMPLES = 15_000
DICTIONARY_BYTES = 1 << 16
WINDOW_WORDS = 256
DEFAULT_SCORE_THRESHOLD = 0.7

# The compressor's minimum match length, in bytes. Words are compressed with a space on each side.
MIN_MATCH_LENGTH = 6
# Prefix lengths used as stems, so that evidence is pooled across rare forms of the same word.
STEM_LENGTHS = range(4, 11)
# Longer words are excluded from the dictionaries but are still scored.
MAX_ENTRY_LENGTH = 40
# Number of most frequent words per class that are candidates for its dictionary.
MAX_CANDIDATE_WORDS = 300_000
_MAX_CACHED_WORDS = 500_000
_CALIBRATION_PENALTY = 0.1

# Features of a text's most toxic window, each with the cap above which it adds no information.
_FEATURE_CAPS = {"bytes_saved": 48, "words_saving": 12, "largest_saving": 8}
_FEATURE_NAMES = (*_FEATURE_CAPS, "words")


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the two Zstandard dictionaries."""

    toxic: bytes
    ordinary: bytes

    def measure(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its word count (``words``) and the features of its most toxic window.

        Sliding windows of ``WINDOW_WORDS`` words overlap by half and cover the whole text. ``bytes_saved`` is a
        window's compressed size with the ordinary dictionary, minus its size when each word may use the toxic
        dictionary instead. ``words_saving`` counts the distinct words that compress better that way, and
        ``largest_saving`` is the maximum saving for one word. All features are 0 if the text is null or has no words.
        """
        return docs.select("doc_id", self.figures().alias("figures")).select(
            "doc_id", "figures.*"
        )

    def figures(self) -> Column:
        """Return the features described in ``measure`` as a struct, computed from the ``text`` column."""
        return map_texts(
            _WindowFeatureExtractor(self),
            f"struct<{', '.join(f'{name}: long' for name in _FEATURE_NAMES)}>",
        )


@dataclass(frozen=True)
class Calibration:
    """Maps the features of a text's most toxic window to the probability that the text is toxic."""

    weights: tuple[float, ...]
    threshold: float

    def score(
        self, features_df: DataFrame, min_score: float = DEFAULT_SCORE_THRESHOLD
    ) -> DataFrame:
        """Add a ``score`` from 0 to 1 and a ``toxic`` flag that is true when the score is at least ``min_score``."""
        scored = features_df.withColumn(
            "score", self.probability(F.struct(*_FEATURE_NAMES))
        )
        return scored.withColumn("toxic", F.col("score") >= min_score)

    def probability(self, features: Column) -> Column:
        """Return the toxicity probability for a struct of features."""
        linear_predictor = sum(
            weight * F.log1p(level)
            for weight, level in zip(self.weights, _quantize_features(features))
        )
        return tail_probability(linear_predictor, self.threshold)


def drop_toxic(
    docs: DataFrame,
    dictionaries: CompressionDictionaries,
    calibration: Calibration,
    min_score: float = DEFAULT_SCORE_THRESHOLD,
) -> DataFrame:
    """Keep the rows that score below ``min_score``, with all their columns. Requires no shuffle."""
    return docs.filter(let(dictionaries.figures(), calibration.probability) < min_score)


def train_dictionaries(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = MAX_EXAMPLES,
) -> CompressionDictionaries:
    """Train both dictionaries on a deterministic sample of up to ``max_examples`` full documents per class.

    ``labels`` has a ``doc_id`` and a column named by ``label`` that is 1 for toxic and 0 for ordinary. Rows with any
    other value or no matching document are ignored, and duplicates count once. If either class is missing, both
    dictionaries are empty.

    The toxic dictionary contains words that are significantly more frequent in toxic documents. The ordinary dictionary
    contains similar words from ordinary documents, since only those could cause false positives. A word is counted once
    per distinct pair of neighbours, so that duplicates of one toxic document do not make all its words look toxic.
    """
    valid_labels = get_valid_labels(labels, label)
    toxic_sample, ordinary_sample = (
        sample_labels(valid_labels.filter(F.col("label") == value), max_examples)
        for value in (1, 0)
    )
    word_contexts = F.inline(
        map_texts(
            _extract_word_contexts, "array<struct<word: string, neighbours: int>>"
        )
    )
    occurrences = (
        join_texts(toxic_sample.union(ordinary_sample), docs)
        .select("label", word_contexts)
        .distinct()
    )
    class_aggregates = alias_columns(
        toxic=F.sum("label"), ordinary=F.sum(1 - F.col("label"))
    )
    counts = staged(
        occurrences.filter(F.length("word") <= MAX_ENTRY_LENGTH)
        .groupBy("word")
        .agg(*class_aggregates)
    )
    totals = counts.select(
        F.sum("toxic"), F.sum("ordinary"), F.count_if(F.col("toxic") > 0)
    ).first()
    if not all(totals):
        return CompressionDictionaries(b"", b"")
    toxic_candidates = _most_frequent_entries(
        _select_toxic_words(
            counts, totals[0] / (totals[0] + totals[1]), log(totals[2])
        ),
        "toxic",
    )
    toxic_entries = _truncate_to_dictionary_size(toxic_candidates)
    ordinary_entries = _truncate_to_dictionary_size(
        _find_overlapping_words(
            _most_frequent_entries(counts, "ordinary"), toxic_entries
        )
    )
    return CompressionDictionaries(
        b"\0".join(reversed(toxic_entries)), b"\0".join(reversed(ordinary_entries))
    )


def calibrate(
    features_df: DataFrame, labels: DataFrame, label: str = "toxic"
) -> Calibration:
    """Fit the threshold and feature weights by logistic regression on all labelled rows of ``features_df``.

    Spark counts the documents for each combination of quantized features, so the fit runs on a table of bounded size.
    With no toxic examples every text scores 0, and with only toxic examples every text scores 1.
    """
    labelled = features_df.select("doc_id", *_FEATURE_NAMES).join(
        get_valid_labels(labels, label).filter("label IN (0, 1)"), "doc_id"
    )
    histogram = labelled.groupBy(
        "label",
        *alias_columns(
            **dict(zip(_FEATURE_NAMES, _quantize_features(F.struct(*_FEATURE_NAMES))))
        ),
    ).count()
    table = np.array(sorted(histogram.collect()), np.int64).reshape(
        -1, len(_FEATURE_NAMES) + 2
    )
    classes = table[:, 0]
    levels = np.log1p(table[:, 1:-1])
    counts = table[:, -1]
    if len(set(classes)) < 2:
        return Calibration(
            (0.0,) * len(_FEATURE_NAMES), -np.inf if classes.any() else np.inf
        )
    features = SparseRows(*np.nonzero(levels), levels[np.nonzero(levels)])
    weights, thresholds = fit_cumulative_link(
        features, len(_FEATURE_NAMES), classes, _CALIBRATION_PENALTY, counts
    )
    return Calibration(tuple(weights.tolist()), float(thresholds[0]))


def _quantize_features(features: Column) -> list[Column]:
    """Quantize each feature to a few levels. Length is included because more windows mean more chance matches."""
    capped = [
        F.least(features[name], F.lit(cap)) for name, cap in _FEATURE_CAPS.items()
    ]
    return [
        *capped,
        F.ceil(F.log2(F.greatest(features["words"], F.lit(WINDOW_WORDS // 8)))),
    ]


def _extract_word_contexts(texts: list[str]) -> pa.Array:
    words = split_words(texts)
    positions = positions_within_runs(words.counts)
    prev_hashes = np.roll(words.hashes, 1) * (positions > 0)
    next_hashes = np.roll(words.hashes * (positions > 0), -1)
    word_strings = pa.array(words.spelling(np.arange(len(positions))), pa.string())
    return list_array(
        words.counts,
        struct_array(
            word=word_strings,
            neighbours=(splitmix64(prev_hashes) + next_hashes).astype(np.int32),
        ),
    )


def _select_toxic_words(
    counts: DataFrame, toxic_prior: float, min_log_likelihood_ratio: float
) -> DataFrame:
    """Select mostly toxic words that have a mostly toxic stem with a significant log-likelihood ratio."""
    terminated_word = F.concat("word", F.lit(" "))
    stems = F.array_distinct(
        F.array(
            terminated_word,
            *(F.substring(terminated_word, 1, length) for length in STEM_LENGTHS),
        )
    )
    stemmed = counts.withColumn("stem", F.explode(stems))
    toxic = F.col("toxic")
    ordinary = F.col("ordinary")
    toxic_rate = toxic / (toxic + ordinary)
    is_mostly_toxic = toxic_rate > (1 + toxic_prior) / 2
    ordinary_term = F.when(
        ordinary > 0, ordinary * F.log((1 - toxic_rate) / (1 - toxic_prior))
    ).otherwise(0)
    stem_counts = stemmed.groupBy("stem").agg(
        *alias_columns(toxic=F.sum(toxic), ordinary=F.sum(ordinary))
    )
    toxic_stems = stem_counts.filter(
        is_mostly_toxic
        & (
            toxic * F.log(toxic_rate / toxic_prior) + ordinary_term
            > min_log_likelihood_ratio
        )
    )
    return (
        stemmed.filter(is_mostly_toxic)
        .join(toxic_stems, "stem", "left_semi")
        .drop("stem")
        .distinct()
    )


def _most_frequent_entries(counts: DataFrame, column: str) -> list[bytes]:
    top_words = (
        counts.filter(F.col(column) > 0)
        .orderBy(F.desc(column), "word")
        .limit(MAX_CANDIDATE_WORDS)
    )
    return collect_arrow(
        top_words.select("word"),
        lambda table: [_pad_word(word.as_py()) for word in table["word"]],
    )


def _pad_word(word: str) -> bytes:
    """Surround a word with spaces and right-pad it to the minimum match length."""
    return f" {word} ".encode().ljust(MIN_MATCH_LENGTH)


def _truncate_to_dictionary_size(entries: list[bytes]) -> list[bytes]:
    return entries[
        : np.searchsorted(
            np.cumsum([len(entry) + 1 for entry in entries]), DICTIONARY_BYTES
        )
    ]


def _find_overlapping_words(ordinary: list[bytes], toxic: list[bytes]) -> list[bytes]:
    """For each substring of a toxic entry that the compressor could match, select the first ordinary word containing it."""

    def get_substrings(entry: bytes) -> set[bytes]:
        return {
            entry[start:end]
            for end in range(MIN_MATCH_LENGTH, len(entry) + 1)
            for start in range(end - MIN_MATCH_LENGTH + 1)
        }

    toxic_substrings = set().union(*map(get_substrings, toxic))
    toxic_entries = set(toxic)
    uncovered, selected = set(toxic_substrings), []
    for word in ordinary:
        has_overlap = any(
            word[end - MIN_MATCH_LENGTH : end] in toxic_substrings
            for end in range(MIN_MATCH_LENGTH, len(word) + 1)
        )
        if (
            has_overlap
            and word not in toxic_entries
            and (shared := get_substrings(word) & uncovered)
        ):
            uncovered -= shared
            selected.append(word)
    return selected


class _WindowFeatureExtractor:
    """Extracts window features from chunks of texts within one task, caching the compression savings per word."""

    def __init__(self, dictionaries: CompressionDictionaries) -> None:
        self._dictionaries = dictionaries
        self._compressors: list[zstandard.ZstdCompressor] = []
        self._known: dict[int, int] = {}

    def __call__(self, texts: list[str]) -> pa.Array:
        words = split_words(texts)
        hashes, first_indices, word_ids = np.unique(
            words.hashes, return_index=True, return_inverse=True
        )
        savings = np.array(
            [self._known.get(word_hash, -1) for word_hash in hashes.tolist()], np.int64
        )
        cache_misses = np.flatnonzero(savings < 0)
        savings[cache_misses] = self._savings(
            words.spelling(first_indices[cache_misses])
        )
        if len(self._known) < _MAX_CACHED_WORDS:
            self._known.update(
                zip(hashes[cache_misses].tolist(), savings[cache_misses].tolist())
            )

        match_indices = np.flatnonzero(savings[word_ids])
        half_windows = positions_within_runs(words.counts)[match_indices] // (
            WINDOW_WORDS // 2
        )
        windows: dict[tuple[int, int], list[int]] = {}
        for row, half_window, word_id in zip(
            words.rows()[match_indices].tolist(),
            half_windows.tolist(),
            word_ids[match_indices].tolist(),
        ):
            windows.setdefault((row, half_window), []).append(word_id)
            windows.setdefault((row, half_window - 1), []).append(word_id)
        max_features = [(0, 0, 0)] * len(texts)
        savings_by_word = savings.tolist()
        for (row, _), window_word_ids in windows.items():
            window_savings = [savings_by_word[word_id] for word_id in window_word_ids]
            max_features[row] = max(
                max_features[row],
                (sum(window_savings), len(set(window_word_ids)), max(window_savings)),
            )
        return struct_array(
            **dict(
                zip(_FEATURE_NAMES, [*np.array(max_features, np.int64).T, words.counts])
            )
        )

    def _savings(self, words: list[str]) -> list[int]:
        if not self._compressors:
            self._compressors = [
                _build_compressor(self._dictionaries.ordinary),
                _build_compressor(self._dictionaries.toxic),
            ]
        compress_ordinary, compress_toxic = (
            compressor.compress for compressor in self._compressors
        )
        # Add compressible padding. Without it, such a short frame would be stored raw regardless of the dictionary.
        frames = (b"\2" + _pad_word(word) + b"\3" * 24 for word in words)
        return [
            max(len(compress_ordinary(frame)) - len(compress_toxic(frame)), 0)
            for frame in frames
        ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY2,
        min_match=MIN_MATCH_LENGTH,
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=6,
    )
    # Padding gives every entry the same offset encoding cost, so the larger dictionary is not penalized.
    dictionary = zstandard.ZstdCompressionDict(
        b"\1" * 8 + content + b"\1" * DICTIONARY_BYTES,
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
