"""Test the generic operators against brute-force implementations, on inputs with hot keys and nulls."""

import itertools
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from careledger.operators import similarity
from careledger.operators.dedup import (
    dedup_first,
    earliest_per_key,
    first_n_per_key,
    latest_per_key,
)
from careledger.operators.graph import find_connected_components, resolve_link_chains
from careledger.operators.joins import duplicate_salt_column, skew_join
from careledger.operators.ordering import sort_and_limit, with_position
from careledger.operators.quantiles import compute_daily_quantiles
from careledger.operators.similarity import find_pairs_within_one_edit
from careledger.sources.scratch import staged
from tests.tables import make_df, values


def largest_partition_share(df) -> float:
    sizes = Counter(values(df, F.spark_partition_id()))
    return max(sizes.values()) / sizes.total()


def test_dedup_keeps_one_row_per_key_across_partitions(cluster_like):
    rows = [
        ("a", 2, "late"),
        ("a", 1, None),
        (None, 4, "late"),
        (None, 3, "early"),
        ("b", 5, "only"),
    ]
    df = make_df(cluster_like, "key string, place int, note string", rows).repartition(
        3
    )
    first_notes = {"a": None, None: "early", "b": "only"}
    assert (
        dict(values(dedup_first(df, ["key"], ["place"]), "key", "note")) == first_notes
    )
    assert dict(values(earliest_per_key(df, ["key"], "place"))) == first_notes
    assert dict(values(latest_per_key(df, ["key"], ["note"]), "key", "place")) == {
        "a": 2,
        None: 4,
        "b": 5,
    }


def test_first_n_per_key_rejects_n_above_window_group_limit_threshold(spark):
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        first_n_per_key(spark.range(1), ["id"], ["id"], 5000)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_skew_join_matches_regular_join(cluster_like, how, nulls_match):
    left_keys = (
        ["left-hot"] * 2000
        + [None] * 3
        + ["right-hot", "right-hot", "plain", "left-only"]
    )
    right_keys = (
        ["right-hot"] * 2000
        + [None] * 2000
        + ["left-hot", "left-hot", "plain", "right-only"]
    )
    left = [(key, n) for n, key in enumerate(left_keys)]
    # Low cardinality leaves some of a hot key's salt buckets empty.
    right = [(key, n % 14) for n, key in enumerate(right_keys)]
    expected = Counter()
    for key, a in left:
        matches = [
            b
            for right_key, b in right
            if right_key == key and (nulls_match or key is not None)
        ]
        expected.update((key, a, b) for b in matches or [None] * (how == "left"))
    joined = skew_join(
        make_df(cluster_like, "key string, a int", left),
        make_df(cluster_like, "key string, b int", right),
        ["key"],
        how,
        spread_by=["a"],
        spread_right_by=["b"],
        nulls_match=nulls_match,
    )
    assert Counter(values(joined)) == expected


@pytest.mark.parametrize("hot_key", ["0L", "bigint(NULL)"])
def test_skew_join_distributes_hot_key_on_either_side(cluster_like, hot_key):
    skewed = cluster_like.range(40_000).selectExpr(
        f"IF(id < 32000, {hot_key}, id) AS key", "id AS a"
    )
    uniform = skewed.select("key").distinct().withColumn("b", F.hash("key"))
    options = {"keys": ["key"], "how": "left", "nulls_match": True}
    assert (
        largest_partition_share(skew_join(skewed, uniform, spread_by=["a"], **options))
        < 0.5
    )
    assert (
        largest_partition_share(
            skew_join(
                uniform, skewed, spread_by=["b"], spread_right_by=["a"], **options
            )
        )
        < 0.5
    )


@pytest.mark.parametrize("from_one_file", [False, True])
def test_skew_join_distributes_exact_duplicates(cluster_like, from_one_file):
    duplicates = cluster_like.range(40_000, numPartitions=100).select(
        F.lit(0).alias("key")
    )
    duplicates = staged(duplicates.coalesce(1)) if from_one_file else duplicates
    duplicates = duplicates.withColumn("a", duplicate_salt_column(duplicates))
    left = make_df(cluster_like, "key int, b int", [(0, 1), (1, 1)])
    joined = skew_join(
        left, duplicates, ["key"], "left", spread_by=["b"], spread_right_by=["a"]
    )
    assert joined.count() == 40_001
    assert largest_partition_share(joined) < 0.6


def test_skew_join_distributes_many_to_many_matches(cluster_like):
    left, right = (
        cluster_like.range(2000).selectExpr("id DIV 2000 AS key", f"id AS {name}")
        for name in "ab"
    )
    pairs = skew_join(
        left, right, ["key"], "inner", spread_by=["a"], spread_right_by=["b"]
    )
    sizes = values(pairs.groupBy(F.spark_partition_id()).count(), "count")
    assert sum(sizes) == 2000**2
    assert max(sizes) < 0.5 * sum(sizes)


def test_positions_are_consecutive_across_partitions(cluster_like):
    rng = random.Random(0)
    rows = [(rng.choice([1, 1, 1, 2, 3]), n) for n in rng.sample(range(900), 900)]
    df = make_df(cluster_like, "score int, id int", rows)
    expected = [
        (position, *row)
        for position, row in enumerate(
            sorted(rows, key=lambda row: (-row[0], row[1])), 1
        )
    ]
    ranked = with_position(df, [F.desc("score"), "id"])
    assert values(ranked) == expected
    assert largest_partition_share(ranked) < 0.4
    assert values(sort_and_limit(df, [F.desc("score")], ["id"], 3)) == [
        row[1:] for row in expected[:3]
    ]


def test_daily_quantiles_are_exact(cluster_like):
    rng = random.Random(0)
    daily_lags = {
        date(2024, 1, n): [
            rng.choice([0, rng.randrange(-50, 500)]) for _ in range(n**3)
        ]
        for n in range(1, 9)
    }
    rows = [(day, lag) for day, lags in daily_lags.items() for lag in (*lags, None)]
    levels = {"lowest": 0.0, "median": 0.5, "high": 0.95, "highest": 1.0}
    actual = compute_daily_quantiles(
        make_df(cluster_like, "day date, lag long", rows),
        "day",
        "lag",
        levels,
        bucket_width=16,
    )
    assert {day: quantiles for day, *quantiles in values(actual)} == {
        day: pytest.approx(np.quantile(lags, list(levels.values())))
        for day, lags in daily_lags.items()
    }


def test_connected_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(0)
    edges = list(itertools.pairwise(rng.sample(range(100), 100))) + [
        (399, n) for n in range(100, 300)
    ]
    edges += [
        (rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)
    ] + [(700, 700)]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        sorted(values(find_connected_components(make_df(spark, "a int, b int", edges))))
        == expected
    )


def test_resolve_link_chains_handles_long_paths_and_cycles(spark):
    links = {n: n + 1 for n in range(70)} | {n: 3 for n in range(100, 200)}
    cyclic_links = {300: 300, 301: 302, 302: 303, 303: 301} | {
        n: n - 1 for n in range(304, 600)
    }
    expected = {n: (70, 70 - n if n < 70 else 68) for n in links} | dict.fromkeys(
        cyclic_links, (None, None)
    )
    actual = values(
        resolve_link_chains(
            make_df(
                spark, "source int, target int", list((links | cyclic_links).items())
            )
        )
    )
    assert sorted(actual) == sorted(
        (source, *resolved) for source, resolved in expected.items()
    )


def test_one_edit_pairs_handle_very_long_strings(spark):
    random_text = "".join(random.Random(0).choices("abcdé", k=100_000))
    texts = [
        "a" * 100_000,
        "a" * 99_999,
        random_text,
        random_text[:51_200] + "x" + random_text[51_201:],
        random_text[2:],
    ]
    df = make_df(
        spark,
        "id int, block string, text string",
        [(n, "x", text) for n, text in enumerate(texts)],
    )
    assert sorted(values(find_pairs_within_one_edit(df))) == [
        (0, 1, "x", 1),
        (2, 3, "x", 1),
    ]


@pytest.mark.parametrize("chunk", [2, similarity.CHUNK])
def test_one_edit_pairs_match_brute_force(cluster_like, monkeypatch, chunk):
    monkeypatch.setattr(similarity, "CHUNK", chunk)

    def is_within_one_edit(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) <= 1
        short, long = sorted((a, b), key=len)
        return any(long[:n] + long[n + 1 :] == short for n in range(len(long)))

    rng = random.Random(0)
    texts = ["".join(rng.choices("aéè𠮷", k=rng.randrange(1, 6))) for _ in range(250)]
    rows = [(n, rng.choice("xxy"), text) for n, text in enumerate(texts)]
    rows += [
        (900, "x", "ab" * 1500 + "c"),
        (901, "x", "ab" * 1500 + "d"),
        (902, "x", "ab" * 1500 + "ef"),
    ]
    expected = [
        (id_a, id_b, block, int(a != b))
        for (id_a, block, a), (id_b, other_block, b) in itertools.combinations(rows, 2)
        if block == other_block and is_within_one_edit(a, b)
    ]
    assert (
        sorted(
            values(
                find_pairs_within_one_edit(
                    make_df(cluster_like, "id int, block string, text string", rows)
                )
            )
        )
        == expected
    )
