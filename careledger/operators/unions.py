"""Helpers for unioning DataFrames by column name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(
    tables: Mapping[str | int, DataFrame], label_col: str
) -> DataFrame:
    """Union the tables, prepending a ``label_col`` column that identifies each row's source table."""
    return union_tables(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def compute_net_sums(
    keys: Sequence[str], added: Sequence[DataFrame], removed: DataFrame
) -> DataFrame:
    """Sum the ``added`` tables minus ``removed`` per key, for each non-key column of ``removed``, preserving types."""
    measure_dtypes = {name: dtype for name, dtype in removed.dtypes if name not in keys}
    negated_df = removed.withColumns({name: -F.col(name) for name in measure_dtypes})
    combined_df = union_tables(
        df.select(*keys, *measure_dtypes) for df in (*added, negated_df)
    )
    return combined_df.groupBy(*keys).agg(
        *(F.sum(name).cast(dtype).alias(name) for name, dtype in measure_dtypes.items())
    )
