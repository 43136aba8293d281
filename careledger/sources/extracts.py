"""Read raw tables from an input directory using their declared schemas."""

import csv
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from careledger.functions.columns import alias_columns
from careledger.functions.parsing import (
    has_unclosed_quote,
    null_if_missing,
    parse_value,
)
from careledger.schemas import FEED_SCHEMAS, TABLE_SCHEMAS
from careledger.sources import files
from careledger.sources.scratch import checkpoint_dataframe
from careledger.sources.store import CSV_DIALECT

# Session config key that allows line breaks inside quoted fields of CSV extracts.
MULTI_LINE_CONF_KEY = "spark.careledger.csv.multiLine"
_MULTI_LINE_ERROR = f"a quoted field runs over the end of a line; pass --multi-line or set {MULTI_LINE_CONF_KEY}=true: "


def _require_columns(df: DataFrame, schema: StructType, path: str) -> None:
    missing_cols = [name for name in schema.names if name not in df.columns]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")


def _cast_to_schema(df: DataFrame, schema: StructType, path: str) -> DataFrame:
    _require_columns(df, schema, path)
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def with_file_position(df: DataFrame, data_type: str = "int") -> DataFrame:
    """Prepend a ``position`` column ordered by file name, then file offset. ``df`` must come directly from a file reader.

    The data is not shuffled. Each split numbers its own rows, offset by the row count of the preceding splits. Only
    those counts are moved to a single partition, and two numbers per split are broadcast.
    """
    metadata_cols = alias_columns(
        _file="_metadata.file_path",
        _start="_metadata.file_block_start",
        _read=F.monotonically_increasing_id(),
    )
    indexed_df = checkpoint_dataframe(df.select("*", *metadata_cols)).withColumn(
        "_split", F.xxhash64("_file", "_start")
    )
    split_stats_df = indexed_df.groupBy("_split", "_file", "_start").agg(
        *alias_columns(size=F.count("*"), last=F.max("_read"))
    )
    offsets_df = split_stats_df.selectExpr(
        "_split", "sum(size) OVER (ORDER BY _file, _start) - last AS _shift"
    )
    position = F.expr(f"CAST(_read + _shift AS {data_type}) AS position")
    return indexed_df.join(F.broadcast(offsets_df), "_split").select(
        position, *df.columns
    )


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read the ``<table>.parquet`` file or directory, falling back to ``<table>.csv`` for the five extracts.

    Fails fast if the table or a required column is missing.
    """
    path = f"{input_dir}/{table}.parquet"
    if files.exists(spark, path):
        return _cast_to_schema(spark.read.parquet(path), TABLE_SCHEMAS[table], path)
    if table in FEED_SCHEMAS and files.exists(spark, f"{input_dir}/{table}.csv"):
        return read_csv_table(spark, f"{input_dir}/{table}.csv", table)
    raise FileNotFoundError(f"{input_dir} holds no table {table}")


def read_extracts(
    spark: SparkSession, input_dir: str, tables: Iterable[str] = tuple(FEED_SCHEMAS)
) -> dict[str, DataFrame]:
    """Read the input extracts for a reporting run (all five by default), keyed by table name."""
    return {table: read_table(spark, input_dir, table) for table in tables}


def _read_single_line_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files with one record per line into string columns.

    Spark's reader would treat each line of a multi-line record as a separate record. It is therefore run without
    quoting or field splitting, only to validate and drop the headers, and each line is checked before parsing.
    """
    lines_df = spark.read.csv(
        path,
        sep="\x1e\x1f\x1e",
        quote="",
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    if not lines_df.columns:
        return lines_df
    column_names = next(csv.reader(lines_df.columns))
    error_expr = F.raise_error(F.concat(F.lit(_MULTI_LINE_ERROR), "line"))
    validated_df = lines_df.toDF("line").withColumn(
        "line", F.when(has_unclosed_quote("line"), error_expr).otherwise(F.col("line"))
    )
    options = {
        name: str(value) for name, value in CSV_DIALECT.items() if name != "header"
    } | {"mode": "FAILFAST"}
    fields = F.from_csv(
        "line",
        ", ".join(f"field_{i} string" for i in range(len(column_names))),
        options,
    )
    # The filter prevents column pruning from removing the validation when a query reads no columns.
    return (
        validated_df.filter("length(line) > 0")
        .select(fields.alias("fields"))
        .select("fields.*")
        .toDF(*column_names)
    )


def read_csv_table(
    spark: SparkSession, path: str, table: str, multi_line: bool | None = None
) -> DataFrame:
    """Read an extract from CSV files with identical headers, matching columns by name. A malformed line fails the job.

    By default, large files are split across tasks and a line break inside a quoted field is an error. ``multi_line``,
    which defaults to the session's ``MULTI_LINE_CONF_KEY`` setting, allows such fields but reads each file in one task.

    Extracts with a ``row_no`` column are parsed and numbered eagerly. For files with varying layouts or unreliable
    data quality, see ``careledger.sources.delivered``.
    """
    schema = FEED_SCHEMAS[table]
    if multi_line is None:
        multi_line = spark.conf.get(MULTI_LINE_CONF_KEY, "false").lower() == "true"
    if multi_line:
        raw_df = spark.read.csv(
            path, multiLine=True, enforceSchema=False, mode="FAILFAST", **CSV_DIALECT
        )
    else:
        raw_df = _read_single_line_csv(spark, path)
    _require_columns(raw_df, schema, path)
    parsed_df = raw_df.select(
        [
            parse_value(null_if_missing(field.name), field.dataType).alias(field.name)
            for field in schema
        ]
    )
    if "row_no" not in TABLE_SCHEMAS[table].names:
        return parsed_df
    return with_file_position(parsed_df, "bigint").withColumnRenamed(
        "position", "row_no"
    )


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips files over a week older than the newest."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<table>.parquet`` as a stream. If it is a directory, even an empty one, new files are picked up."""
    path = f"{input_dir}/{table}.parquet"
    schema = TABLE_SCHEMAS[table]
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{input_dir} holds no table {table}")
    try:
        _require_columns(spark.read.parquet(path), schema, path)
    except AnalysisException as error:
        is_empty_dir = error.getCondition() == "UNABLE_TO_INFER_SCHEMA"
        if not is_empty_dir:
            raise
    # The streaming file source rejects a single file path, but accepts a glob that matches one file.
    return (
        create_file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(f"{input_dir}/{{{table}.parquet}}")
    )
