"""Iterative graph algorithms over ids: connected components and link chain resolution.

Both take a number of iterations roughly logarithmic in the longest path, and materialize each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.operators.joins import skew_join
from careledger.operators.unions import union_tables
from careledger.sources.scratch import staged


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its component, given undirected edges in columns ``a`` and ``b``.

    The minimum node is the ``root`` and has no row of its own. Each component is reduced to a star around its root
    using the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The edge count never grows, and no step collects a node's adjacency list.
    """
    parent_edges = staged(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS parent")
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = staged(
            _link_to_min_parent(staged(_shortcut_to_grandparents(parent_edges)))
        )
    return parent_edges.withColumnRenamed("parent", "root")


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    joined = skew_join(edges, grandparents, ["parent"], "left", spread_by=["node"])
    return joined.selectExpr("node", "coalesce(least, parent) AS parent").distinct()


def _link_to_min_parent(edges: DataFrame) -> DataFrame:
    joined = skew_join(
        edges, _get_min_parents(edges), ["node"], "inner", spread_by=["parent"]
    )
    return joined.selectExpr(
        "IF(parent = least, node, parent) AS node", "least AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(has_parent) AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def resolve_link_chains(edges: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its final ``target`` and number of ``hops``, given one outgoing edge per source.

    Both are null for a path that leads into a cycle. Uses pointer jumping: each iteration doubles the distance
    covered and rewrites only unresolved paths. A terminating path contains a terminating subpath of every shorter
    length, so once an iteration resolves nothing, all remaining paths lead into cycles.
    """
    resolved_dfs = []
    unresolved = staged(
        edges.selectExpr("source", "target", "1L AS hops", "false AS ended")
    )
    while True:
        successors = union_tables([unresolved, *resolved_dfs]).toDF(
            "target", "next_target", "next_hops", "next_ended"
        )
        extended_paths = staged(
            skew_join(
                unresolved, successors, ["target"], "left", spread_by=["source"]
            ).selectExpr(
                "source",
                "coalesce(next_target, target) AS target",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_ended, true) AS ended",
            )
        )
        resolved_dfs.append(extended_paths.filter("ended"))
        unresolved = extended_paths.filter("NOT ended")
        if not extended_paths.selectExpr(
            "bool_or(ended) AND NOT bool_and(ended)"
        ).first()[0]:
            return union_tables([*resolved_dfs, unresolved.select("source")]).drop(
                "ended"
            )
