"""Sorting, top-k and row numbering without moving the whole table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName, alias_columns
from careledger.sources.scratch import checkpoint_dataframe

BLOCK_COLUMN = "_block"
SEQUENCE_COLUMN = "_sequence"


def sort_and_limit(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    tie_breakers: Sequence[str] = (),
    n: int | None = None,
) -> DataFrame:
    """Sort by ``order_by``, then by ``tie_breakers`` ascending with nulls last, and keep the first ``n`` rows.

    When ``n`` is set, each partition keeps only its top ``n`` rows, which avoids a full sort.
    """
    sorted_df = df.orderBy(*order_by, *map(F.asc_nulls_last, tie_breakers))
    return sorted_df if n is None else sorted_df.limit(n)


def top_n_with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows with a 1-based ``position`` prepended. Only these rows reach the window."""
    return sort_and_limit(df, order_by, n=n).select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def sort_into_blocks(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows into contiguous blocks of similar size, one per range partition.

    ``BLOCK_COLUMN`` holds the partition id and ``SEQUENCE_COLUMN`` increments by one within each block. The result is
    checkpointed because recomputing it could produce different partition boundaries.
    """
    index_columns = {
        BLOCK_COLUMN: F.spark_partition_id(),
        SEQUENCE_COLUMN: F.monotonically_increasing_id(),
    }
    return checkpoint_dataframe(df.orderBy(*order_by).withColumns(index_columns))


def with_position(
    df: DataFrame, order_by: Sequence[ColumnOrName], data_type: str = "int"
) -> DataFrame:
    """Prepend a consecutive, 1-based ``position`` column of type ``data_type``.

    Rows are numbered within each block and offset by the total size of the preceding blocks. Only the block sizes,
    one row per shuffle partition, are moved to a single partition and broadcast.
    """
    sorted_df = sort_into_blocks(df, order_by)
    block_stats = sorted_df.groupBy(BLOCK_COLUMN).agg(
        *alias_columns(size=F.count("*"), last=F.max(SEQUENCE_COLUMN))
    )
    offsets = block_stats.selectExpr(
        BLOCK_COLUMN, f"sum(size) OVER (ORDER BY {BLOCK_COLUMN}) - last AS _shift"
    )
    position = F.expr(f"CAST({SEQUENCE_COLUMN} + _shift AS {data_type}) AS position")
    return sorted_df.join(F.broadcast(offsets), BLOCK_COLUMN).select(
        position, *df.columns
    )
