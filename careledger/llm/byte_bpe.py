"""Byte-level BPE as Spark expressions: encoding applies ranked merges to distinct words, and decoding concatenates.

Words are counted across the corpus, and the most frequent are encoded once into a size-bounded lookup table. Documents
are then encoded from that table within their partitions, and the few words it misses are encoded inline by the same
expression. Only word counts are shuffled. Python handles pre-tokenization and lookups; all merges run in Spark.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName, as_column, alias_columns
from careledger.llm.literals import array_literal
from careledger.llm.texts import (
    chunk_slices,
    select_corpus_columns,
    let,
    list_array,
    map_batches,
    sizes_to_offsets,
    struct_array,
    text_chunk_slices,
)
from careledger.llm.vocabularies import RankedBytes
from careledger.llm.word_split import TokenBoundaryFinder, split_by_pattern
from careledger.sources.scratch import staged

# These limits on word count and word length keep the lookup table under 150 MB, and usually at a quarter of that.
MAX_LOOKUP_WORDS = 1_000_000
MAX_LOOKUP_WORD_BYTES = 28
_RANK_BUCKETS = 1 << 14
_LOOKUP_CHUNK_BYTES = 4 << 20

# During merging, each piece is encoded as five hex digits and a comma. The digits hold a byte value or 256 + rank.
_PIECE_BYTES = 6


def encode(
    docs: DataFrame, vocabulary: RankedBytes, table_words: int = MAX_LOOKUP_WORDS
) -> DataFrame:
    """Return each row's ``doc_id`` and the ``token_ids`` of its full text, matching ``tiktoken`` for ordinary text.

    Null or empty text yields no tokens. Rows with null or duplicate ids are preserved. ``table_words`` caps the lookup
    table size, which affects performance but not the result. The documents are scanned twice.
    """
    corpus = select_corpus_columns(docs)
    encode_word = _build_word_encoder(docs.sparkSession, vocabulary)
    frequent_words = _most_frequent_words(corpus, vocabulary.pattern, table_words)
    lookup_files = _broadcast_as_parquet(
        frequent_words.select("word", encode_word(F.col("word")).alias("ids"))
    )
    segments = map_batches(
        corpus,
        lambda batches: _lookup_batches(batches, vocabulary, lookup_files.value),
        "doc_id long, stretches array<struct<ids: array<int>, parts: array<binary>>>",
    )

    def encode_segment(segment: Column) -> Column:
        return F.coalesce(
            F.flatten(F.transform(segment["parts"], encode_word)), segment["ids"]
        )

    return segments.select(
        "doc_id", F.flatten(F.transform("stretches", encode_segment)).alias("token_ids")
    )


def decode(
    token_ids: ColumnOrName, vocabulary: RankedBytes, spark: SparkSession | None = None
) -> Column:
    """Decode token ids to bytes. The result is binary because a slice of tokens may end mid-character.

    An empty array yields empty bytes and a null array yields null. Null or out-of-vocabulary ids decode to U+FFFD. The
    column must be used with DataFrames from ``spark``, which defaults to the active session.
    """
    return concat_pieces(token_ids, vocabulary.pieces(), spark or SparkSession.active())


def concat_pieces(
    indices: ColumnOrName, pieces: list[bytes | None], spark: SparkSession
) -> Column:
    """Concatenate the pieces at the given indices."""
    # ``array_join`` supports strings but not binary. Casting between the two preserves the bytes.
    piece_table = array_literal(spark, pa.array(pieces, pa.binary()), "string")
    replacement = F.lit("\N{REPLACEMENT CHARACTER}")
    decoded = F.transform(
        as_column(indices),
        lambda index: F.coalesce(F.get(piece_table, index), replacement),
    )
    return F.array_join(decoded, "").cast("binary")


def _build_rank_map(spark: SparkSession, vocabulary: RankedBytes) -> Column:
    """Map each pair to its merged piece. Spark map lookups are linear scans, so the map is bucketed by CRC32."""
    codes = {
        piece: piece[0] if len(piece) == 1 else 256 + rank
        for piece, rank in vocabulary.ranks.items()
    }
    if max(codes.values()) >= 16 ** (_PIECE_BYTES - 1):
        raise ValueError("the vocabulary has over a million ranks")
    buckets = [{} for _ in range(_RANK_BUCKETS)]
    for piece, code in codes.items():
        if merge_pair := vocabulary.halves(piece):
            pair_key = ",".join(f"{codes[part]:05X}" for part in merge_pair)
            buckets[zlib.crc32(pair_key.encode()) % _RANK_BUCKETS][pair_key] = code
    return array_literal(
        spark, pa.array(buckets, pa.map_(pa.string(), pa.int32())), "map<string, int>"
    )


def _build_word_encoder(
    spark: SparkSession, vocabulary: RankedBytes
) -> Callable[[Column], Column]:
    """Return a column function that encodes a word by merging its bytes until no adjacent pair has a rank.

    Each step merges all occurrences of the lowest-ranked pair, left to right. This is equivalent to merging them one at
    a time, because in a trained vocabulary a merge only enables higher-ranked merges. A long word therefore needs only
    one pass per distinct merge.
    """
    rank_map = _build_rank_map(spark, vocabulary)
    byte_ids = array_literal(
        spark, pa.array([vocabulary.ranks[bytes([byte])] for byte in range(256)]), "int"
    )

    def piece_offsets(pieces: Column) -> Column:
        return F.sequence(F.lit(1), F.length(pieces), F.lit(_PIECE_BYTES))

    def merge_best_pair(buckets: Column, pieces: Column) -> Column:
        def pair_at(offset: Column) -> Column:
            return F.substring(pieces, offset, 2 * _PIECE_BYTES - 1)

        def rank_at(offset: Column) -> Column:
            return F.get(
                buckets, F.crc32(pair_at(offset)).bitwiseAND(_RANK_BUCKETS - 1)
            )[pair_at(offset).cast("string")]

        def apply_merge(ranks: Column, min_rank: Column) -> Column:
            best_pair = pair_at(
                (
                    F.array_position(ranks, min_rank) * _PIECE_BYTES
                    - (_PIECE_BYTES - 1)
                ).cast("int")
            )
            merged = F.replace(
                pieces.cast("string"),
                best_pair.cast("string"),
                F.lpad(F.hex(min_rank), _PIECE_BYTES - 1, "0"),
            )
            return F.struct(
                *alias_columns(
                    pieces=F.coalesce(merged.cast("binary"), pieces),
                    done=min_rank.isNull(),
                )
            )

        return let(
            F.transform(piece_offsets(pieces), rank_at),
            lambda ranks: let(F.array_min(ranks), partial(apply_merge, ranks)),
        )

    def to_token_ids(state: Column) -> Column:
        def token_id_at(offset: Column) -> Column:
            code = F.conv(
                F.substring(state["pieces"], offset, _PIECE_BYTES - 1).cast("string"),
                16,
                10,
            ).cast("int")
            return let(code, lambda code: F.coalesce(F.get(byte_ids, code), code - 256))

        return F.transform(piece_offsets(state["pieces"]), token_id_at)

    def encode_word(word: Column, buckets: Column) -> Column:
        # ``aggregate`` cannot exit early and copies its state at every step. Nesting two aggregates cuts the no-op
        # steps for a fully merged word of length n from about n to about 2 * sqrt(n).
        steps = F.array_repeat(F.lit(0), F.sqrt(F.length(word)).cast("int") + 1)

        def run_step(state: Column, _: Column) -> Column:
            return F.when(state["done"], state).otherwise(
                let(state["pieces"], partial(merge_best_pair, buckets))
            )

        def run_round(state: Column, _: Column) -> Column:
            return F.when(state["done"], state).otherwise(
                F.aggregate(steps, state, run_step)
            )

        byte_pieces = F.regexp_replace(F.hex(word), "..", "000$0,").cast("binary")
        return F.aggregate(
            steps,
            F.struct(*alias_columns(pieces=byte_pieces, done=F.lit(False))),
            run_round,
            to_token_ids,
        )

    return lambda word: let(rank_map, partial(encode_word, word))


def _most_frequent_words(corpus: DataFrame, pattern: str, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent words. The cutoff uses a histogram of counts to avoid a sort."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.chunked_array(
                [chunk_words.flatten() for _, chunk_words in _split(batch, pattern)],
                pa.binary(),
            )
            yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "count"])

    word_counts = map_batches(corpus, count_words, "word binary, count long").filter(
        F.length("word") <= MAX_LOOKUP_WORD_BYTES
    )
    word_levels = staged(
        word_counts.groupBy("word").agg(F.expr("int(4 * log2(sum(count))) AS level"))
    )
    histogram = sorted(word_levels.groupBy("level").count().collect(), reverse=True)
    top_levels = [
        level
        for (level, _), total in zip(
            histogram, accumulate(size for _, size in histogram)
        )
        if total <= limit
    ]
    top_words = word_levels.filter(F.col("level").isin(top_levels)).select("word")
    return top_words.repartition(corpus.sparkSession.sparkContext.defaultParallelism)


def _split(batch: pa.RecordBatch, pattern: str) -> list[tuple[pa.Array, pa.ListArray]]:
    """Pre-tokenize a batch, returning the document ids and word lists of each chunk."""
    texts = batch["text"]
    return [
        (batch["doc_id"][rows], split_by_pattern(texts[rows].to_pylist(), pattern))
        for rows in text_chunk_slices(texts)
    ]


def _broadcast_as_parquet(df: DataFrame) -> Broadcast:
    """Broadcast a size-bounded table as Parquet bytes, which are a third of its size and are decoded only in tasks."""
    files = df.sparkSession.read.format("binaryFile").load(staged(df).inputFiles())
    return df.sparkSession.sparkContext.broadcast(
        [row.content for row in files.select("content").collect()]
    )


def _load_lookup_table(vocabulary: RankedBytes, files: list[bytes]) -> pa.Table:
    """Load the word-to-ids lookup table. Vocabulary entries come first, so an exact match encodes as one token."""
    schema = pa.schema({"word": pa.binary(), "ids": pa.list_(pa.int32())})
    vocab_table = pa.table(
        [list(vocabulary.ranks), [[rank] for rank in vocabulary.ranks.values()]],
        schema=schema,
    )
    encoded_tables = (
        pq.ParquetFile(pa.BufferReader(file)).read(use_threads=False).cast(schema)
        for file in files
    )
    return pa.concat_tables([vocab_table, *encoded_tables])


def _lookup_word_ids(
    words: pa.Array, lookup_table: pa.Table
) -> tuple[pa.Array, pa.ListArray]:
    """Return each word's index into the matched lookup entries (null on a miss), and those entries' token ids.

    Only the input words are put in a hash table. One built from the full lookup table would be several times its size.
    """
    dict_encoded = words.dictionary_encode()
    matched = lookup_table.filter(
        pc.is_in(lookup_table["word"], dict_encoded.dictionary)
    )
    return (
        pc.index_in(dict_encoded.dictionary, matched["word"]).take(
            dict_encoded.indices
        ),
        matched["ids"].combine_chunks(),
    )


def _lookup_batches(
    batches: Iterator[pa.RecordBatch], vocabulary: RankedBytes, files: list[bytes]
) -> Iterator[pa.RecordBatch]:
    lookup_table = _load_lookup_table(vocabulary, files)
    boundary_finder = TokenBoundaryFinder(vocabulary.ranks)
    for batch in batches:
        # Each lookup scans the whole table, so amortize it over many chunks.
        for rows in chunk_slices(
            pc.binary_length(batch["text"]).to_numpy(), _LOOKUP_CHUNK_BYTES
        ):
            chunks = _split(batch[rows], vocabulary.pattern)
            indices, matched_ids = _lookup_word_ids(
                pa.concat_arrays([words.flatten() for _, words in chunks]), lookup_table
            )
            for doc_ids, words in chunks:
                ids = matched_ids.take(indices[: len(words.values)])
                indices = indices[len(words.values) :]
                segments = _build_segments(
                    words.values, ids, words.offsets.to_numpy(), boundary_finder
                )
                yield pa.record_batch({"doc_id": doc_ids, "stretches": segments})


def _build_segments(
    words: pa.Array,
    ids: pa.ListArray,
    doc_offsets: np.ndarray,
    boundary_finder: TokenBoundaryFinder,
) -> pa.ListArray:
    """Split each document into segments: the ``ids`` of a run of matched words, or an unmatched word's ``parts``."""
    is_unmatched = ids.is_null().to_numpy(zero_copy_only=False)
    unmatched_indices = np.flatnonzero(is_unmatched)
    boundaries = np.unique(
        np.concatenate([doc_offsets, unmatched_indices, unmatched_indices + 1])
    )
    token_offsets = sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())[
        boundaries
    ]
    parts = boundary_finder.cut(words.take(unmatched_indices).to_pylist())
    segment_parts = parts.take(
        pa.array(
            np.searchsorted(unmatched_indices, boundaries[:-1]),
            mask=~is_unmatched[boundaries[:-1]],
        )
    )
    segments = struct_array(
        ids=list_array(np.diff(token_offsets), ids.flatten()), parts=segment_parts
    )
    return list_array(np.diff(np.searchsorted(boundaries, doc_offsets)), segments)
