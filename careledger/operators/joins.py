"""Joins that handle data skew, where one key, such as the walk-in account, holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import all_not_null
from careledger.session import get_shuffle_partitions
from careledger.sources.scratch import staged

# Minimum row count for a hot key. Kept low because a many-to-many join yields the product of both sides' counts.
HOT_ROWS = 1000
# Minimum target rows per salt bucket, and maximum salt buckets per key for each shuffle partition.
ROWS_PER_SLICE = 200
SLICES_PER_PARTITION = 4
# Hot keys are frequent throughout a table, so a 1 / COUNTED_PARTS sample is enough to detect them.
COUNTED_PARTS = 32
# Caps the broadcast list of hot keys. Any key beyond the cap has under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Equi-join on ``keys`` with null-safe equality, keeping the left side's key columns."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def duplicate_salt_column(df: DataFrame) -> Column:
    """Return a salt column for a DataFrame that may contain exact duplicate rows.

    Rows read directly from Parquet are hashed by file size and row index, others by their values and partition id.
    """
    try:
        metadata_fields = (
            df.select(df.metadataColumn("_metadata")).schema[0].dataType.names
        )
    except AnalysisException:
        metadata_fields = []
    if "row_index" in metadata_fields:
        return F.hash("_metadata.file_size", "_metadata.row_index")
    return F.hash(*df.columns, F.spark_partition_id())


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    spread_right_by: Sequence[str] = (),
    nulls_match: bool = False,
) -> DataFrame:
    """Run an ``inner`` or ``left`` equi-join, salting hot keys across tasks. The result matches a regular join.

    Salting is not needed for a side within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise each hot key's left
    rows are salted by a hash of ``spread_by``, columns that vary within a key, and its right rows are replicated to
    every salt bucket. Pass ``spread_right_by`` if the right side also has duplicate keys. Salts are deterministic and
    independent of row order, so a retried task produces the same buckets.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")

    def join(left_df: DataFrame, right_df: DataFrame, *salt_keys: str) -> DataFrame:
        join_keys = [*keys, *salt_keys]
        return (
            null_safe_join(left_df, right_df, join_keys, how)
            if nulls_match
            else left_df.join(right_df, join_keys, how)
        )

    if _is_broadcastable(right) or (
        (how == "inner" or not spread_right_by) and _is_broadcastable(left)
    ):
        return join(left, right)

    hot_keys = _find_hot_keys(left, keys, spread_by, multiplies=bool(spread_right_by))
    salted_left = _add_salt(left, keys, hot_keys, "_slice", spread_by).drop("_slices")
    replicated_right = _copy(right, keys, hot_keys, "_slice").drop("_slices")
    if not spread_right_by:
        return join(salted_left, replicated_right, "_slice").drop("_slice")

    hot_keys = _find_hot_keys(
        right if nulls_match else right.filter(all_not_null(*keys)),
        keys,
        spread_right_by,
        multiplies=True,
    )
    replicated_left = _copy(salted_left, keys, hot_keys, "_share")
    salted_right = _add_salt(
        replicated_right, keys, hot_keys, "_share", spread_right_by
    ).withColumnRenamed("_slices", "_partner_slices")
    # A key that is hot on the right always has a match, so drop unmatched replicas: their salt bucket was empty.
    joined = join(replicated_left, salted_right, "_slice", "_share").filter(
        "_slices IS NULL OR _partner_slices IS NOT NULL"
    )
    return joined.drop("_slice", "_share", "_slices", "_partner_slices")


def split_by_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    multiplies: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into hot-key rows and all other rows. All rows of a key go to the same output.

    ``spread_by`` names columns that vary within a key. Set ``multiplies`` to lower the hot-key threshold when
    downstream processing fans out rows.
    """
    # Materialize the hot keys so that both outputs use the same list.
    hot_keys = staged(_find_hot_keys(df, keys, spread_by, multiplies))
    if hot_keys.isEmpty():
        return df.limit(0), df
    broadcast_keys = F.broadcast(hot_keys.select(*keys))
    return null_safe_join(df, broadcast_keys, keys, "left_semi"), null_safe_join(
        df, broadcast_keys, keys, "left_anti"
    )


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(size_in_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str], multiplies: bool
) -> DataFrame:
    """Return the hot keys and their salt bucket counts (``_slices``). These affect join balance, never the result.

    The target bucket size is a fraction of the mean rows per task, or the square root of that mean for many-to-many
    joins (``multiplies``). The hot-key threshold therefore grows with the table size.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    # max(_rows) is the grand total, and the unpartitioned window only runs over the capped list of keys.
    rows_per_task_sql = f"max(_rows) OVER () / {num_partitions}"
    rows_per_bucket_sql = (
        f"sqrt({rows_per_task_sql})"
        if multiplies
        else f"{rows_per_task_sql} / {SLICES_PER_PARTITION}"
    )
    num_buckets_sql = f"least(ceil(_rows / greatest({rows_per_bucket_sql}, {ROWS_PER_SLICE})), {SLICES_PER_PARTITION * num_partitions})"
    return (
        df.filter(F.pmod(F.xxhash64(*spread_by), F.lit(COUNTED_PARTS)) == 0)
        .groupingSets([keys, []], *keys)
        .agg(
            F.expr(f"count(*) * {COUNTED_PARTS} AS _rows"),
            F.grouping_id().alias("_totalled"),
        )
        .filter(f"_rows >= {HOT_ROWS}")
        .orderBy(F.desc("_rows"), *keys)
        .limit(MAX_HOT_KEYS + 1)
        .selectExpr(*keys, "_totalled", f"{num_buckets_sql} AS _slices")
        .filter("_totalled = 0 AND _slices > 1")
        .drop("_totalled")
    )


def _add_salt(
    df: DataFrame,
    keys: Sequence[str],
    hot_keys: DataFrame,
    name: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Assign each hot-key row to one of its key's salt buckets, and all other rows to bucket 0."""
    salt = F.pmod(F.xxhash64(*spread_by), F.expr("coalesce(_slices, 1)"))
    return null_safe_join(df, F.broadcast(hot_keys), keys, "left").withColumn(
        name, salt
    )


def _copy(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, name: str
) -> DataFrame:
    """Replicate each hot-key row to all of its key's salt buckets, and assign all other rows to bucket 0."""
    exploded_salt = F.expr("explode(sequence(0, coalesce(_slices, 1) - 1))")
    return null_safe_join(df, F.broadcast(hot_keys), keys, "left").withColumn(
        name, exploded_salt
    )
