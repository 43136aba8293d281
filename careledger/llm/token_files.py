"""Read and write token ids as Arrow stream files of fixed-length sequences that a trainer can memory-map.

A folder contains one ``.arrows`` shard per range of document ids, plus an ``_index`` table of the shards that is
written last. Documents are packed contiguously, each terminated by an end id, and may span sequence boundaries. Only
the last sequence of a shard is padded. Each row of a shard is one sequence:

==================  ==========================  =================================================
``input_ids``       fixed-size list of uint16   token ids; uint32 for larger vocabularies
``attention_mask``  fixed-size list of bool     false for padding
``doc_ids``         list of int64               the documents that start in this sequence
``doc_starts``      list of int32               their start offsets within the sequence
==================  ==========================  =================================================
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.llm.storage import open_input_file, require_empty_folder, writing
from careledger.llm.texts import select_corpus_columns, list_array, text_chunk_slices
from careledger.llm.vocabularies import TextEncoder
from careledger.sources.files import qualify_path

INDEX = "_index"
INDEX_SCHEMA = "file string, sequences long, tokens long, documents long"
TOKENS_PER_BATCH = 1 << 19


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    *,
    end_id: int,
    pad_id: int = 0,
    sequence_length: int = 2048,
) -> None:
    """Encode all documents and write their token ids to an empty ``folder``, in ascending ``doc_id`` order.

    Shuffles once and writes one shard per non-empty partition. Each task buffers one batch of sequences at a time.

    A null or empty text is written as just the end id, and a long text spans as many sequences as needed. Null ids
    sort first. Rows with duplicate ids are all written, ordered by text hash. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if sequence_length < 1 or not all(
        0 <= token <= np.iinfo(encoder.dtype).max for token in (end_id, pad_id)
    ):
        raise ValueError(
            f"sequence_length must be positive, and end_id and pad_id must fit {encoder.dtype}"
        )
    folder = require_empty_folder(spark, folder)
    # The encoder is as large as the vocabulary. Broadcasting lets workers reuse it and its word cache across tasks.
    broadcast_encoder = spark.sparkContext.broadcast(_PickledWithCode(encoder))

    def write_shard(doc_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = _encode_documents(doc_batches, broadcast_encoder.value, end_id)
        batches = _packed(
            documents, broadcast_encoder.value.dtype, sequence_length, pad_id
        )
        if (first_batch := next(batches, None)) is None:
            return
        file_name = f"shard-{TaskContext.get().partitionId():08d}.arrows"
        entry = {"file": file_name, "sequences": 0, "tokens": 0, "documents": 0}
        with writing(f"{folder}/{file_name}") as sink, pa.ipc.new_stream(
            sink, first_batch.schema
        ) as stream:
            for batch in chain([first_batch], batches):
                stream.write_batch(batch)
                entry["sequences"] += batch.num_rows
                entry["tokens"] += batch["attention_mask"].flatten().true_count
                entry["documents"] += len(batch["doc_ids"].flatten())
        yield pa.RecordBatch.from_pylist([entry])

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        select_corpus_columns(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(write_shard, INDEX_SCHEMA).write.parquet(f"{folder}/{INDEX}")


class _PickledWithCode:
    """Serializes a value with cloudpickle and unpickles as the value itself.

    A plain broadcast would require the value's class to be installed on the executors.
    """

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def _encode_documents(
    batches: Iterable[pa.RecordBatch], encoder: TextEncoder, end_id: int
) -> Iterator[tuple[int | None, bytes]]:
    end_bytes = np.array([end_id], encoder.dtype).tobytes()
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"]):
            encoded = encoder.encode(batch["text"][chunk].to_pylist())
            yield from zip(
                batch["doc_id"][chunk].to_pylist(), (ids + end_bytes for ids in encoded)
            )


def _packed(
    documents: Iterable[tuple[int | None, bytes]],
    dtype: np.dtype,
    length: int,
    pad_id: int,
) -> Iterator[pa.RecordBatch]:
    batch_bytes = max(TOKENS_PER_BATCH // length, 1) * length * dtype.itemsize
    buffer, doc_ids, starts = bytearray(), [], []
    for doc_id, ids in documents:
        doc_ids.append(doc_id)
        starts.append(len(buffer) // dtype.itemsize)
        buffer += ids
        while len(buffer) >= batch_bytes:
            yield _build_sequence_batch(
                np.frombuffer(buffer[:batch_bytes], dtype),
                doc_ids,
                starts,
                length,
                pad_id,
            )
            del buffer[:batch_bytes]
            doc_ids, starts = [], []
    if buffer:
        yield _build_sequence_batch(
            np.frombuffer(buffer, dtype), doc_ids, starts, length, pad_id
        )


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: list, starts: list[int], length: int, pad_id: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length), constant_values=pad_id)
    sequence_indices, doc_starts = np.divmod(np.array(starts, np.int32), length)
    docs_per_sequence = np.bincount(sequence_indices, minlength=len(padded) // length)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                np.arange(len(padded)) < len(ids), length
            ),
            "doc_ids": list_array(docs_per_sequence, pa.array(doc_ids, pa.int64())),
            "doc_starts": list_array(docs_per_sequence, doc_starts),
        }
    )


class TokenShard:
    """Random-access reader for one shard, without Spark. Opening a local file reads only the batch headers."""

    def __init__(self, path: str) -> None:
        self.table = pa.ipc.open_stream(open_input_file(path)).read_all()

    def __len__(self) -> int:
        return self.table.num_rows

    def __getitem__(self, sequence: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and bit-packed attention mask as zero-copy views of the memory-mapped file."""
        ids = self.table["input_ids"][sequence].values.to_numpy(zero_copy_only=True)
        return ids, self.table["attention_mask"][sequence].values


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shard index, with each shard's sizes and its global ``first_sequence`` and ``first_token`` offsets.

    The running totals are computed in a single partition, which holds only one row per shard.
    """
    shards = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/{INDEX}")
    return shards.selectExpr(
        "*",
        "sum(sequences) OVER (ORDER BY file) - sequences AS first_sequence",
        "sum(tokens) OVER (ORDER BY file) - tokens AS first_token",
    )


def _distribute_shards(spark: SparkSession, folder: str) -> DataFrame:
    index = read_index(spark, folder)
    with_paths = index.withColumn(
        "path", F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file")
    )
    return with_paths.repartition(max(index.count(), 1))


def _open_shards(
    entries: Iterable[pa.RecordBatch],
) -> Iterator[tuple[dict, pa.RecordBatchReader]]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in entries):
        with open_input_file(entry["path"]) as source:
            yield entry, pa.ipc.open_stream(source)


def read_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sequence as ``sequence`` (a zero-based index across shards), ``input_ids`` and ``attention_mask``."""

    def read_shards(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, batches in _open_shards(entries):
            first_sequence = entry["first_sequence"]
            for batch in batches:
                yield pa.record_batch(
                    {
                        "sequence": np.arange(
                            first_sequence, first_sequence + batch.num_rows
                        ),
                        "input_ids": batch["input_ids"].cast(pa.list_(pa.int32())),
                        "attention_mask": batch["attention_mask"].cast(
                            pa.list_(pa.bool_())
                        ),
                    }
                )
                first_sequence += batch.num_rows

    return _distribute_shards(spark, folder).mapInArrow(
        read_shards,
        "sequence long, input_ids array<int>, attention_mask array<boolean>",
    )


def read_documents(
    spark: SparkSession, folder: str, *, as_bytes: bool = False
) -> DataFrame:
    """Read each document as ``doc_id``, ``start`` (its global token offset) and ``token_ids`` (including the end id).

    ``token_ids`` is an array, or packed little-endian uint32 values if ``as_bytes`` is set. Documents are delimited by
    their stored start offsets, so the end id may also appear as a regular token. Raises an error if a shard's token
    count does not match the index.
    """

    def read_shards(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry, batches in _open_shards(entries):
            start = entry["first_token"]
            for doc_ids, offsets, ids in _reassemble_documents(batches):
                if as_bytes:
                    buffers = [
                        None,
                        pa.py_buffer(offsets.astype(np.int32) * 4),
                        pa.py_buffer(ids),
                    ]
                    token_ids = pa.Array.from_buffers(
                        pa.binary(), len(doc_ids), buffers
                    )
                else:
                    token_ids = list_array(np.diff(offsets), ids)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "token_ids": token_ids,
                    }
                )
                start += len(ids)
            if start != entry["first_token"] + entry["tokens"]:
                raise ValueError(
                    f"{entry['path']} does not hold the {entry['tokens']} ids that the index lists"
                )

    token_ids_type = "binary" if as_bytes else "array<int>"
    return _distribute_shards(spark, folder).mapInArrow(
        read_shards, f"doc_id long, start long, token_ids {token_ids_type}"
    )


def _reassemble_documents(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield groups of complete documents as (document ids, offsets, token ids).

    The last document of each batch is buffered because it may continue in the next batch.
    """
    doc_ids = pa.array([], pa.int64())
    starts = np.empty(0, np.int64)
    ids = np.empty(0, "<i4")
    for batch in batches:
        sequence_indices = batch["doc_starts"].value_parent_indices().to_numpy()
        batch_starts = (
            sequence_indices * batch["input_ids"].type.list_size
            + batch["doc_starts"].flatten().to_numpy()
        )
        unpadded = (
            batch["input_ids"]
            .flatten()
            .to_numpy()[: batch["attention_mask"].flatten().true_count]
        )
        doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
        starts = np.concatenate([starts, len(ids) + batch_starts])
        ids = np.concatenate([ids, unpadded.astype("<i4")])
        if len(starts) > 1:
            yield doc_ids[:-1], starts, ids[: starts[-1]]
            doc_ids, starts, ids = doc_ids[-1:], starts[:1], ids[starts[-1] :]
    if len(starts):
        yield doc_ids, np.array([0, len(ids)]), ids
