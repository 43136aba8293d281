"""Streaming ingestion and health monitoring for the CRM feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.dates import utc_date
from careledger.functions.numbers import percent
from careledger.sources.delivered import (
    get_loaded_rows,
    assign_line_numbers,
    parse_lines,
    get_rejected_lines,
    to_feed_lines,
    with_read_order,
)
from careledger.sources.extracts import create_file_stream_reader
from careledger.sources.scratch import cached
from careledger.sources.store import StoredTable
from careledger.streaming.runner import StreamingTable, start


def read_landing_stream(
    spark: SparkSession, landing_dir: str, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of CSV files from a landing directory. Each file is read in a single micro-batch."""
    return to_feed_lines(
        create_file_stream_reader(spark, files_per_batch).text(landing_dir), feed
    )


def keep_ingesting(
    lines_df: DataFrame, feed: str, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Append parsed rows to ``<output_dir>/<feed>`` and rejected lines to ``<output_dir>/quarantine`` as files arrive.

    ``lines_df`` comes from ``read_landing_stream`` or from a table of numbered lines. All lines of a file must arrive
    in the same batch, since parsing depends on the file's header.
    """
    feed_table = StoredTable(lines_df.sparkSession, f"{output_dir}/{feed}")
    quarantine_table = StoredTable(lines_df.sparkSession, f"{output_dir}/quarantine")

    def load_batch(numbered_df: DataFrame, batch_id: int) -> None:
        with cached(parse_lines(numbered_df, [feed])) as parsed_df:
            feed_table.append(get_loaded_rows(parsed_df, feed), batch_id)
            quarantine_table.append(get_rejected_lines(parsed_df), batch_id)

    def number_and_load_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(with_read_order(batch_df)) as ordered_df:
            load_batch(assign_line_numbers(ordered_df), batch_id)

    on_batch = load_batch if "line_no" in lines_df.columns else number_and_load_batch
    return StreamingTable(
        start(lines_df.filter(F.col("feed") == feed), output_dir, on_batch, every),
        feed_table.read,
    )


def keep_feed_health(
    crm: DataFrame,
    output_dir: str,
    every: str | None = None,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingTable:
    """Track the feed's row count, null counts and maximum delay over sliding windows to detect sync outages."""
    missing_status_count = F.count_if(F.isnull("status"))
    metrics_df = crm.groupBy(F.window("synced_at", length, slide)).agg(
        F.count("*").alias("row_count"),
        missing_status_count.alias("missing_status"),
        F.count_if(F.isnull("revenue")).alias("missing_revenue"),
        percent(missing_status_count, F.count("*")).alias("missing_status_pct"),
        F.max(F.datediff(utc_date("synced_at"), "appointment_date")).alias(
            "max_delay_days"
        ),
    )
    windows_df = metrics_df.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
    table = StoredTable(crm.sparkSession, f"{output_dir}/windows", ["window_start"])
    return StreamingTable(
        start(
            windows_df, output_dir, lambda batch_df, _: table.upsert(batch_df), every
        ),
        table.read,
    )
