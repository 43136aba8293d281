"""Test key violation counts on tables too large for a single task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from careledger.operators.quality import ROWS_PER_TASK, find_key_violations
from careledger.sources.scratch import staged
from tests.tables import make_df, values


def test_partition_count_scales_with_table_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "1")
    num_keys = 2 * ROWS_PER_TASK
    violations = find_key_violations(
        session.range(2 * num_keys).selectExpr(f"id % {num_keys} AS key"), ["key"]
    )
    partition_sizes = [
        count for _, count in values(violations.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == num_keys
    assert max(partition_sizes) <= ROWS_PER_TASK


@pytest.mark.parametrize("stored", [False, True])
def test_hot_null_and_rare_keys_are_counted_exactly(cluster_like, stored):
    rows = (
        [(f"K{n % 2900}", 1) for n in range(3000)]
        + [("hot", 1), (None, None)] * 4000
        + [("K1", None), ("K1", 2)]
    )
    df = make_df(cluster_like, "name string, part int", rows)
    expected = [
        (*key, "null_key" if None in key else "duplicate_key", count)
        for key, count in Counter(rows).items()
        if None in key or count > 1
    ]
    violations = find_key_violations(
        staged(df) if stored else df, ["name", "part"], rows_per_task=1000
    )
    assert Counter(values(violations)) == Counter(expected)
