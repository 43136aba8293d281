"""Near-duplicate detection with SimHash: texts match if their 64-bit fingerprints are within a small Hamming distance.

The search is exact, and its cost scales with the number of distinct fingerprints rather than quadratically:

1. Fingerprints are deduplicated, so documents with the same fingerprint are treated as a single point.
2. The bits are split into ``radius + 1`` bands, so two points within the radius match on at least one band. For each
   band, the points are hash-partitioned by band value into groups of about ``GROUP_POINTS``.
3. Each group is split into tiles by popcount, and skewed groups are split further by hash. Tile pairs whose popcounts
   differ by more than the radius cannot match and are pruned. The rest are compared exhaustively across many tasks.
4. Each task reduces its edges to a spanning forest, and the forests are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, pairwise, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName, alias_columns
from careledger.llm.texts import map_texts
from careledger.operators.graph import find_connected_components
from careledger.operators.joins import skew_join
from careledger.sources.scratch import staged

SHINGLE_WORDS = 3
RADIUS = 2
HASH_SEED = 42
GROUP_POINTS = 2048
TILE_POINTS = 512
_SHINGLES_AT_ONCE = 1 << 15


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash fingerprint of the full text as a 64-bit integer.

    The text is split on ASCII whitespace, and only A to Z are lowercased. A shingle is ``shingle_words`` consecutive
    words joined by spaces, or all words if there are fewer. A bit is set if it is set in the XXH64 hash of more than
    half the shingles, including duplicates. Null texts and texts with no words return zero.
    """

    def compute_fingerprints(texts: list[str]) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text, shingle_words) for text in texts], pa.int64()
        )

    return map_texts(compute_fingerprints, "long", text)


def _compute_fingerprint(text: str, shingle_words: int) -> int:
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(hash_batch := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(hash_batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hash_batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its connected component).

    Texts with no words are duplicates of each other. Duplicate input rows each produce an output row. Rows with a null
    id are matched like any other, and a component containing only such rows has a null id.
    """
    fingerprints = staged(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    return assign_components(fingerprints, radius)


def drop_near_duplicates(
    docs: DataFrame, radius: int = RADIUS, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep exactly one row per component, with all its columns: the row with the lowest id, nulls last.

    Ties on id are broken by a hash of the text. If both id and text are equal, an arbitrary row is kept.
    """
    key_columns = alias_columns(
        id=F.coalesce("doc_id", F.lit(np.iinfo(np.int64).max)),
        content=F.xxhash64("doc_id", "text"),
    )
    fingerprints = staged(
        docs.select(*key_columns, simhash("text", shingle_words).alias("fingerprint"))
    )
    points = staged(
        fingerprints.groupBy("fingerprint").agg(
            F.min(F.struct("id", "content")).alias("first")
        )
    )
    retained_keys = (
        _assign_roots(points, radius)
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select("first.*")
    )
    # Duplicates are dropped map-side before the shuffle, and the join reuses the resulting partitioning.
    deduplicated = docs.select(*key_columns, F.struct("*").alias("row")).dropDuplicates(
        ["id", "content"]
    )
    return deduplicated.join(retained_keys, ["id", "content"], "left_semi").select(
        "row.*"
    )


def assign_components(fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Return ``doc_id``, the 64-bit ``fingerprint`` and ``component_id`` for each row of a materialized DataFrame."""
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    min_doc_ids = (
        fingerprints.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    points = staged(_assign_roots(staged(min_doc_ids), radius))
    component_ids = points.groupBy("root").agg(F.min("first").alias("component_id"))
    labels = skew_join(
        points, component_ids, ["root"], "inner", spread_by=["fingerprint"]
    ).drop("root", "first")
    labelled = skew_join(
        fingerprints, labels, ["fingerprint"], "left", spread_by=["doc_id"]
    )
    return labelled.select(*fingerprints.columns, "component_id")


def _assign_roots(points: DataFrame, radius: int) -> DataFrame:
    """Add ``root``, the component's minimum fingerprint, to a materialized DataFrame of distinct fingerprints."""
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    edges = _build_tile_pairs(_build_tiles(points, radius), radius).mapInArrow(
        partial(_find_edges, radius=radius), "a long, b long"
    )
    roots = find_connected_components(edges).withColumnRenamed("node", "fingerprint")
    return points.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )


def _build_tiles(points: DataFrame, radius: int) -> DataFrame:
    """Partition fingerprints into tiles of up to about ``TILE_POINTS``.

    Tiles are keyed by ``group``, popcount (``ones``) and hash bucket (``slice``, out of ``slices``).
    """
    num_groups = max(ceil(points.count() / GROUP_POINTS), 1)
    bands = pairwise(64 * band // (radius + 1) for band in range(radius + 2))
    band_values = (
        F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - end), 64 - end + start)
        for start, end in bands
    )
    group_ids = [
        F.pmod(F.xxhash64(value), F.lit(num_groups)) + band * num_groups
        for band, value in enumerate(band_values)
    ]
    bucketed = points.select(
        "fingerprint",
        *alias_columns(
            group=F.explode(F.array(*group_ids)), ones=F.bit_count("fingerprint")
        ),
    )
    oversized_tiles = (
        bucketed.groupBy("group", "ones").count().filter(F.col("count") > TILE_POINTS)
    )
    skewed_groups = staged(
        oversized_tiles.groupBy("group").agg(
            F.ceil(F.max("count") / TILE_POINTS).alias("slices")
        )
    )
    sliced = skew_join(
        bucketed, skewed_groups, ["group"], "left", spread_by=["fingerprint"]
    ).fillna({"slices": 1})
    tiles = sliced.groupBy(
        "group",
        "ones",
        "slices",
        F.pmod(F.hash("fingerprint"), "slices").alias("slice"),
    )
    return staged(tiles.agg(F.collect_list("fingerprint").alias("points")))


def _build_tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return each unordered pair of tiles in the same group whose popcounts differ by at most the radius."""
    with_offsets = tiles.withColumn(
        "more", F.explode(F.sequence(F.lit(0), F.lit(radius)))
    )
    probe_tiles = with_offsets.selectExpr(
        "group",
        "ones + more AS ones",
        "explode(sequence(IF(more = 0, slice, 0), slices - 1)) AS slice",
        "points AS visitors",
    )
    return probe_tiles.join(tiles, ["group", "ones", "slice"]).select(
        "visitors", "points"
    )


def _find_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        forests = []
        for pair in zip(*batch.columns):
            left, right = (tile.values.to_numpy() for tile in pair)
            distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
            left_indices, right_indices = np.nonzero(
                (distances <= radius) & (distances > 0)
            )
            if len(left_indices):
                forests.append(
                    _spanning_forest(
                        np.stack([left[left_indices], right[right_indices]])
                    )
                )
        if forests:
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(forests))), ["a", "b"]
            )


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to a forest with the same connected components and fewer edges than nodes."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(endpoint_roots := roots[endpoints])):
        np.minimum.at(roots, endpoint_roots.max(axis=0), endpoint_roots.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    is_child = roots != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[roots[is_child]]])
