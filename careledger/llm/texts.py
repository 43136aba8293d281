"""Helpers for processing full texts in Spark expressions and Python UDFs, in batches of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName, as_column

# Small enough that the arrays derived from one chunk fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Transferring a batch to Python holds several copies of it in memory, all outside the executor's heap.
BATCH_BYTES = 1 << 22
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Result = TypeVar("Result")
TextFunction = Callable[[list[str]], pa.Array]


def sanitize_text(text: ColumnOrName = "text") -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def select_corpus_columns(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text``, to avoid name collisions with an operator's own columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it at each use in a lambda."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, lambda acc: body(acc))


def chunk_slices(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into contiguous slices, each exceeding ``limit`` by at most the size of its last row."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes, dtype=np.int64) - sizes) // limit, prepend=-1)
    )
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def text_chunk_slices(texts: pa.Array) -> list[slice]:
    """Return the ``chunk_slices`` of an Arrow array of non-null texts, based on their byte lengths."""
    return chunk_slices(pc.binary_length(texts).to_numpy())


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def list_array(sizes, values) -> pa.ListArray:
    """Build a list array by splitting ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def collect_arrow(df: DataFrame, convert: Callable[[pa.Table], Result]) -> Result:
    """Collect a bounded DataFrame, apply ``convert``, and release the memory that Arrow would otherwise retain."""
    result = convert(df.toArrow())
    pa.default_memory_pool().release_unused()
    return result


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a limit.

    The setting is not restored, because Spark only reads it when a DataFrame is evaluated. It does not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def release_memory_after(results: Iterator[Result]) -> Iterator[Result]:
    """Yield a task's results, then release unused memory to the OS, since the worker is reused for other tasks."""
    yield from results
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a bounded batch size."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: release_memory_after(function(batches)), schema
    )


def map_texts(
    function: TextFunction, return_type: str, text: ColumnOrName = "text"
) -> Column:
    """Apply ``function`` as an Arrow UDF that takes a chunk of texts and returns one ``return_type`` value per text."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            function(texts[chunk].to_pylist())
            for texts in batches
            for chunk in text_chunk_slices(texts)
        )

    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, return_type)(sanitize_text(text))
