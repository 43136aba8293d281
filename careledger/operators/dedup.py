"""Deduplicate rows by key.

Each function reduces every key within its input partitions before the shuffle, so hot keys do not cause skew.
Null is treated as a regular key value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark plans this as a window group limit before and after the shuffle."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if 0 < threshold < n:
        raise ValueError(
            f"raise spark.sql.optimizer.windowGroupLimitThreshold to take {n} rows per key"
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def dedup_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key. Columns unused downstream are pruned from both the scan and the shuffle."""
    return first_n_per_key(df, keys, order_by, 1)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    """Return the row with the lowest ``order_column`` per key, dropping that column.

    Unlike ``dedup_first``, this packs all value columns into one struct. Every downstream branch therefore needs
    the same shuffle, which Spark runs once and reuses.
    """
    value_columns = [
        column for column in df.columns if column not in (*keys, order_column)
    ]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*value_columns), order_column).alias("_row"))
        .select(*keys, "_row.*")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, with nulls lowest. Also works on streams."""
    value_columns = [
        column for column in df.columns if column not in (*keys, *order_by)
    ]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("_row")
    )
    return latest.select(
        [column if column in keys else f"_row.{column}" for column in df.columns]
    )
