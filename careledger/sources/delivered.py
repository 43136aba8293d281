"""Parse CSV files delivered by branch clinics into typed rows, line by line.

Each file has its own header, and every line must be accounted for. Spark's CSV reader supports neither: it applies
one schema to all files and does not track line numbers. Files are therefore represented as rows of ``feed``,
``file_id``, ``line_no`` and ``line_text``, where line 1 is the header and no record spans multiple lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.functions.parsing import null_if_missing, parse_value, split_csv
from careledger.operators.joins import skew_join
from careledger.operators.unions import union_tables
from careledger.schemas import DATE, FEED_SCHEMAS, TEXT, merge_feed_schemas
from careledger.sources import files
from careledger.sources.extracts import read_table
from careledger.sources.scratch import staged

LOADED = "loaded"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_MALFORMED_REASON_SQL = """
    CASE WHEN header_width IS NULL THEN 'the file has no readable header'
         WHEN fields IS NULL THEN 'broken quoting'
         WHEN array_size(fields) != header_width
         THEN format_string('%d fields where the header has %d', array_size(fields), header_width)
    END"""


def to_feed_lines(text_df: DataFrame, feed: str) -> DataFrame:
    """Add the feed name and the file metadata needed for line numbering to batch or streaming text reader output.

    The file path is used as ``file_id``.
    """
    metadata_cols = alias_columns(
        feed=F.lit(feed),
        file_id="_metadata.file_path",
        split_start="_metadata.file_block_start",
    )
    return text_df.select(*metadata_cols, F.col("value").alias("line_text"))


def with_read_order(lines_df: DataFrame) -> DataFrame:
    """Add ``read_order`` to ``to_feed_lines`` output. Store or cache the result, as a rescan may split differently."""
    return lines_df.withColumn("read_order", F.monotonically_increasing_id())


def assign_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Derive ``line_no`` from ``with_read_order`` output, offsetting each split by the preceding lines in its file."""
    split_keys = ["file_id", "split_start"]
    split_stats_df = lines_df.groupBy(split_keys).agg(
        *alias_columns(size=F.count("*"), last=F.max("read_order"))
    )
    offsets_df = split_stats_df.selectExpr(
        *split_keys,
        "sum(size) OVER (PARTITION BY file_id ORDER BY split_start) - last AS shift",
    )
    return lines_df.join(offsets_df, split_keys).selectExpr(
        "file_id", "read_order + shift AS line_no", "feed", "line_text"
    )


def read_delivery(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a delivery's lines from the ``extract_lines`` table, falling back to files in per-feed subdirectories."""
    feeds = [
        feed for feed in FEED_SCHEMAS if files.exists(spark, f"{input_dir}/{feed}")
    ]
    if not feeds or files.exists(spark, f"{input_dir}/extract_lines.parquet"):
        return read_table(spark, input_dir, "extract_lines")
    feed_dfs = (
        to_feed_lines(spark.read.text(f"{input_dir}/{feed}"), feed) for feed in feeds
    )
    return union_tables(
        assign_line_numbers(staged(with_read_order(feed_df))) for feed_df in feed_dfs
    )


def map_fields_by_header(lines_df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Split the feeds' non-empty data lines into one string column per field of the merged feed schema.

    Values are looked up by header name and are null if the line's feed does not declare the column. ``layout_fault``
    holds the reason a line does not match its header, or null if it matches.
    """

    def header_index_sql(column: str) -> str:
        declaring_feeds = ", ".join(
            f"'{feed}'" for feed in feeds if column in FEED_SCHEMAS[feed].names
        )
        return f"IF(feed IN ({declaring_feeds}), int(array_position(names, '{column}')) - 1, -1)"

    file_keys = ["feed", "file_id"]
    columns = merge_feed_schemas(feeds).names
    lines_df = lines_df.filter(F.col("feed").isin(*feeds) & (F.col("line_text") != ""))
    headers_df = (
        lines_df.filter("line_no = 1")
        .select(*file_keys, split_csv("line_text").alias("names"))
        .selectExpr(
            *file_keys,
            "array_size(names) AS header_width",
            f"array({', '.join(map(header_index_sql, columns))}) AS places",
        )
    )
    joined_df = skew_join(
        lines_df.filter("line_no != 1"),
        headers_df,
        file_keys,
        "left",
        spread_by=["line_no"],
    )
    return joined_df.withColumn("fields", split_csv("line_text")).select(
        *lines_df.columns,
        F.expr(_MALFORMED_REASON_SQL).alias("layout_fault"),
        *(
            null_if_missing(f"get(fields, places[{i}])").alias(column)
            for i, column in enumerate(columns)
        ),
    )


def parse_lines(
    lines_df: DataFrame, feeds: Sequence[str], strict_dates: bool = False
) -> DataFrame:
    """Parse the data lines of all ``feeds`` in one pass into typed values, an ``outcome`` and any rejection ``reason``.

    With ``strict_dates``, a malformed date in a well-formed line fails the job. Cache the result before calling
    ``get_loaded_rows`` and ``get_rejected_lines`` so that each line is parsed only once.
    """
    schema = merge_feed_schemas(feeds)
    non_string_cols = [field.name for field in schema if field.dataType != TEXT]

    def parse_column(name: str) -> Column:
        data_type = schema[name].dataType
        return F.when(
            F.isnull("layout_fault"),
            parse_value(name, data_type, strict_dates and data_type == DATE),
        )

    parse_errors_sql = ", ".join(
        f"IF(typed_{name} IS NULL, concat('bad {name}: ', {name}), NULL)"
        for name in non_string_cols
    )
    return (
        map_fields_by_header(lines_df, feeds)
        .withColumns({f"typed_{name}": parse_column(name) for name in non_string_cols})
        .withColumn("value_fault", F.expr(f"concat_ws('; ', {parse_errors_sql})"))
        .selectExpr(
            "feed",
            "file_id",
            "line_no",
            f"CASE WHEN layout_fault IS NOT NULL THEN '{MALFORMED}' WHEN value_fault != '' THEN '{BAD_VALUE}'"
            f" ELSE '{LOADED}' END AS outcome",
            "coalesce(layout_fault, nullif(value_fault, '')) AS reason",
            "IF(layout_fault IS NULL AND value_fault = '', NULL, line_text) AS line_text",
            *(
                f"typed_{name} AS {name}" if name in non_string_cols else name
                for name in schema.names
            ),
        )
    )


def get_loaded_rows(parsed_df: DataFrame, feed: str) -> DataFrame:
    """Return the successfully parsed rows of one feed, with their file ID and line number."""
    return parsed_df.filter(f"feed = '{feed}' AND outcome = '{LOADED}'").select(
        "file_id", "line_no", *FEED_SCHEMAS[feed].names
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine, with their file ID, line number and rejection reason."""
    return parsed_df.filter(f"outcome != '{LOADED}'").select(
        "feed", "file_id", "line_no", "outcome", "reason", "line_text"
    )
