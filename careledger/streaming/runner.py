"""Helpers for running streaming queries that maintain stored tables.

Rows can arrive weeks late and none may be dropped, so no job sets a watermark. State is therefore retained for the
lifetime of the job and stored on disk. Spark may replay the last micro-batch after a restart, so every write is
idempotent: either an upsert by key or an append keyed by batch ID.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from careledger.operators.joins import duplicate_salt_column, skew_join
from careledger.session import preferring, get_shuffle_partitions
from careledger.sources.store import StoredTable

STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_QUERY_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamingTable:
    """A started streaming query and a function that reads the current snapshot of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def deduplicate_stream(stream_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of ``columns`` once, in the micro-batch where it first appears."""
    # Streaming deduplication shuffles all copies of a row to one task, so deduplicate with a salt first to limit skew.
    salt = F.pmod(
        duplicate_salt_column(stream_df),
        F.lit(get_shuffle_partitions(stream_df.sparkSession)),
    )
    return (
        stream_df.select(*columns, salt.alias("_lane"))
        .dropDuplicates()
        .dropDuplicates(list(columns))
        .drop("_lane")
    )


def append_batch(
    history_table: StoredTable, batch_df: DataFrame, batch_id: int
) -> DataFrame:
    """Idempotently append a stateful stream's micro-batch to its history table and return the stored rows."""
    if history_table.version() >= batch_id:
        # The rows are already stored, but Spark only commits state for a batch that has been consumed.
        batch_df.write.format("noop").mode("append").save()
    return history_table.append(batch_df, batch_id)


def filter_by_matching_keys(
    history_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``history_df`` that match a row of ``new_df`` on ``keys``."""
    salted_df = history_df.withColumn("_row", duplicate_salt_column(history_df))
    return skew_join(
        salted_df, new_df.select(*keys).distinct(), keys, "inner", spread_by=["_row"]
    ).drop("_row")


def filter_by_date_ranges(
    history_df: DataFrame, date_column: str, ranges_df: DataFrame
) -> DataFrame:
    """Return the rows whose ``date_column`` falls within any inclusive (start, end) range in ``ranges_df``.

    The ranges are merged into a predicate that is pushed down to the Parquet scan. At most one range per calendar day
    is collected to the driver.
    """
    merged_ranges: list[list[date]] = []
    for start_date, end_date in sorted(
        ranges_df.toDF("first", "last").groupBy("first").agg(F.max("last")).collect()
    ):
        if merged_ranges and (start_date - merged_ranges[-1][1]).days <= 1:
            merged_ranges[-1][1] = max(merged_ranges[-1][1], end_date)
        else:
            merged_ranges.append([start_date, end_date])
    predicates = (
        f"{date_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        for start_date, end_date in merged_ranges
    )
    return history_df.filter(" OR ".join(predicates) or "false")


def start(
    stream_df: DataFrame,
    base_dir: str,
    on_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Pass each micro-batch's new and updated rows to ``on_batch``, resuming from the checkpoint in ``base_dir``.

    If ``every`` is a trigger interval such as ``"1 minute"``, the query runs until stopped. Otherwise it processes the
    available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{base_dir}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # A query copies the session config on startup, so the settings only need to apply while it starts.
    with _QUERY_START_LOCK, preferring(stream_df.sparkSession, STATE_STORE_CONF):
        return writer.foreachBatch(process_batch).start()
