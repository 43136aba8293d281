"""Detect benchmark items in training documents, including exact, edited and partly paraphrased copies.

1. Scan the corpus once for word n-grams that occur in the benchmark.
2. Use every n-gram of an item as a seed, and join on the seeds to find candidate passages around each occurrence.
3. Align each candidate passage with the item using Smith-Waterman, allowing substitutions, insertions and deletions.

Even the most frequent n-gram may be the only one left in an edited copy, so hot keys are spread across tasks rather
than dropped. Identical texts are deduplicated before search and alignment. The benchmark can be arbitrarily large,
because only bounded-size Bloom filters are broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.llm.alignment import GAP_SCORE, MATCH_SCORE, align, score_upper_bound
from careledger.llm.bloom import BloomFilter
from careledger.llm.texts import list_array, map_texts, struct_array, sanitize_text
from careledger.llm.words import splitmix64, positions_within_runs, split_words
from careledger.operators.joins import null_safe_join, skew_join
from careledger.sources.scratch import staged


@dataclass(frozen=True)
class ContaminationConfig:
    """Thresholds for contamination detection. Matching ignores case, punctuation and whitespace.

    ``seed_words`` is the seed n-gram length: a passage is aligned if it shares that many consecutive words with any
    part of the item. Shorter items are skipped.

    An alignment is a match if it scores at least as high as an exact copy of ``min_share`` of the item. This threshold
    is capped at ``enough_words`` words, with a floor of ``min_words`` words or the whole item if that is shorter.
    """

    seed_words: int = 3
    min_share: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def __post_init__(self) -> None:
        if min(self.seed_words, self.min_words) < 1:
            raise ValueError("seed_words and min_words must be positive")

    def required_points(self, item_length: Column) -> Column:
        """Return the minimum raw alignment score needed to match an item of ``item_length`` words."""
        capped_words = F.least(item_length * self.min_share, F.lit(self.enough_words))
        return F.ceil(
            MATCH_SCORE
            * F.greatest(capped_words, F.least(item_length, F.lit(self.min_words)))
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per matching document and benchmark item. ``benchmark`` must have ``item_id`` and ``text``.

    The result has ``doc_id``, ``item_id``, the ``score`` of the best alignment (1 for a complete exact copy), and its
    zero-based ``start_word`` and ``end_word`` in the document. Ties go to the earliest alignment. Items with identical
    text are deduplicated, keeping the smallest id. Null and empty texts never match, and duplicate document rows are
    preserved.
    """
    doc_keys, matches = _find_matches(docs, benchmark, config)
    return skew_join(
        doc_keys, matches, ["text_key"], "inner", spread_by=["doc_id"]
    ).drop("text_key")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, a ``contaminated`` flag, and the ``item_id`` and ``score`` of its top match.

    Ties are broken by the smallest item id. Clean rows have a null item id and a score of 0. If the benchmark is
    empty, all rows are clean.
    """
    doc_keys, matches = _find_matches(docs, benchmark, config)
    top_item_id = F.min_by("item_id", F.struct(-F.col("score"), "item_id"))
    top_matches = matches.groupBy("text_key").agg(
        *alias_columns(item_id=top_item_id, score=F.max("score"))
    )
    flagged = skew_join(
        doc_keys, top_matches, ["text_key"], "left", spread_by=["doc_id"]
    )
    return flagged.selectExpr(
        "doc_id",
        "score IS NOT NULL AS contaminated",
        "item_id",
        "coalesce(score, 0) AS score",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop contaminated rows, preserving all columns. Rows that share an id are each checked by their own text."""
    doc_keys, matches = _find_matches(docs, benchmark, config)
    contaminated_hashes = matches.select("text_key").distinct()
    # Include doc_id in the anti-join key to avoid skew from heavily duplicated texts.
    contaminated_keys = staged(
        skew_join(
            doc_keys, contaminated_hashes, ["text_key"], "inner", spread_by=["doc_id"]
        )
    )
    keyed_docs = docs.select(
        "doc_id", _text_hash().alias("text_key"), F.struct("*").alias("row")
    )
    return null_safe_join(
        keyed_docs, contaminated_keys, ["doc_id", "text_key"], "left_anti"
    ).select("row.*")


def _text_hash() -> Column:
    return F.xxhash64(sanitize_text())


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the ``doc_id`` and ``text_key`` of every row, and the benchmark matches for each distinct text."""
    distinct_items = benchmark.groupBy(sanitize_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    items = staged(
        distinct_items.withColumns({"item_key": _text_hash(), "item": _word_hashes()})
    )
    all_ngrams = F.inline(_ngram_hashes(config.seed_words))
    item_ngrams = staged(
        items.select("item_key", F.size("item").alias("item_words"), all_ngrams)
    )

    candidate_ngrams = _ngram_hashes(
        config.seed_words, BloomFilter.of(item_ngrams, "gram")
    )
    doc_ngrams = staged(
        docs.select(
            "doc_id", *alias_columns(text_key=_text_hash(), grams=candidate_ngrams)
        )
    )
    hits = doc_ngrams.select("text_key", F.inline("grams")).distinct()
    passage_bounds = staged(
        _find_candidate_passages(hits, _build_seed_index(item_ngrams))
    )

    candidates = docs.select(_text_hash().alias("text_key"), "text")
    candidates = candidates.filter(
        BloomFilter.of(passage_bounds, "text_key").admits("text_key")
    ).dropDuplicates(["text_key"])
    tokenized = candidates.select("text_key", _word_hashes().alias("words"))
    passages = passage_bounds.join(tokenized, "text_key").selectExpr(
        "text_key",
        "item_key",
        "first",
        "slice(words, first + 1, last - first) AS passage",
    )
    item_thresholds = items.select(
        "item_key", "item", config.required_points(F.size("item")).alias("required")
    )
    pairs = skew_join(
        staged(passages),
        item_thresholds,
        ["item_key"],
        "inner",
        spread_by=["text_key", "first"],
    )
    aligned = pairs.mapInArrow(
        _align_candidates,
        "text_key long, item_key long, score double, start_word long, end_word long",
    )
    best_alignment = F.max_by(
        F.struct("score", "start_word", "end_word"),
        F.expr("(score, -start_word, -end_word)"),
    )
    matches = staged(
        aligned.groupBy("text_key", "item_key").agg(best_alignment.alias("best"))
    )
    matches_with_ids = skew_join(
        matches,
        items.select("item_key", "item_id"),
        ["item_key"],
        "inner",
        spread_by=["text_key"],
    )
    return doc_ngrams.drop("grams"), matches_with_ids.select(
        "text_key", "item_id", "best.*"
    )


def _word_hashes() -> Column:
    def hash_words(texts: list[str]) -> pa.Array:
        words = split_words(texts)
        return list_array(words.counts, words.hashes.view(np.int64))

    return map_texts(hash_words, "array<long>")


def _ngram_hashes(ngram_size: int, bloom_filter: BloomFilter | None = None) -> Column:
    """Return the hash (``gram``) and starting word position (``place``) of each n-gram in ``text``."""

    def hash_ngrams(texts: list[str]) -> pa.Array:
        words = split_words(texts)
        hashes = words.hashes
        for offset in range(1, ngram_size):
            hashes = splitmix64(hashes) + np.roll(words.hashes, -offset)
        hashes = hashes.view(np.int64)
        rows = words.rows()
        positions = positions_within_runs(words.counts)
        indices = (
            np.arange(len(hashes))
            if bloom_filter is None
            else np.flatnonzero(bloom_filter.may_hold(hashes))
        )
        indices = indices[
            positions[indices] + ngram_size <= words.counts[rows[indices]]
        ]
        ngrams = struct_array(
            gram=hashes[indices], place=positions[indices].astype(np.int32)
        )
        return list_array(np.bincount(rows[indices], minlength=len(texts)), ngrams)

    return map_texts(hash_ngrams, "array<struct<gram: long, place: int>>")


def _build_seed_index(item_ngrams: DataFrame) -> DataFrame:
    """Return each item's distinct n-grams with their ``earliest`` and ``latest`` positions in the item."""
    position_bounds = alias_columns(earliest=F.min("place"), latest=F.max("place"))
    return staged(
        item_ngrams.groupBy("item_key", "item_words", "gram").agg(*position_bounds)
    )


def _find_candidate_passages(hits: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the word ranges, from ``first`` (inclusive) to ``last`` (exclusive), that may contain a copy of an item.

    Each seed hit implies a start position for the copy. Hits with similar start positions are bucketed into one
    passage, padded on both sides to fit the rest of the item plus as many insertions as its match score could offset.
    """
    seed_hits = skew_join(
        hits,
        seeds,
        ["gram"],
        "inner",
        spread_by=["text_key", "place"],
        spread_right_by=["item_key"],
    )
    grouped_hits = seed_hits.groupBy(
        "text_key", "item_key", F.expr("(place - earliest) DIV item_words AS stretch")
    )
    padding_factor = 1 - MATCH_SCORE // GAP_SCORE
    start = F.expr(f"greatest(min(place - {padding_factor} * latest), 0)")
    end = F.expr(f"max(place + {padding_factor} * (item_words - earliest))")
    return grouped_hits.agg(*alias_columns(first=start, last=end)).drop("stretch")


def _align_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matches = []
        pairs = batch.select(["text_key", "item_key", "first", "required"]).to_pylist()
        for pair, *sequences in zip(pairs, batch["item"], batch["passage"]):
            item, passage = (sequence.values.to_numpy() for sequence in sequences)
            # The upper bound prunes most spurious seed hits without running a full alignment.
            if score_upper_bound(item.tolist(), passage.tolist()) < pair["required"]:
                continue
            raw_score, start, end = align(item, passage)
            if raw_score >= pair["required"]:
                span = {
                    "start_word": pair["first"] + start,
                    "end_word": pair["first"] + end,
                }
                keys = {"text_key": pair["text_key"], "item_key": pair["item_key"]}
                matches.append(
                    {**keys, "score": raw_score / (MATCH_SCORE * len(item)), **span}
                )
        if matches:
            yield pa.RecordBatch.from_pylist(matches)
