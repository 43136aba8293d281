"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random
from collections import Counter

import pytest
import xxhash

from careledger.llm import queries, simhash
from careledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    assign_components,
)
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.tables import make_df, values


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def expected_components(
    fingerprints: list[tuple[int | None, int]], radius: int
) -> list[tuple]:
    component_ids, unvisited = {}, {fp for _, fp in fingerprints}
    while unvisited:
        component = [unvisited.pop()]
        for fp in component:
            neighbors = {
                other for other in unvisited if (fp ^ other).bit_count() <= radius
            }
            unvisited -= neighbors
            component += neighbors
        doc_ids = [
            doc_id
            for doc_id, fp in fingerprints
            if fp in component and doc_id is not None
        ]
        component_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return [
        (doc_id, to_signed_int64(fp), component_ids[fp]) for doc_id, fp in fingerprints
    ]


def test_edge_case_documents_match_reference(spark):
    rows = make_edge_case_rows(40_000)
    expected = expected_components(
        [(doc_id, fingerprint(text)) for doc_id, text in rows], 2
    )
    assert Counter(values(find_near_duplicates(documents(spark, rows)))) == Counter(
        expected
    )


@pytest.mark.parametrize("radius", [0, 2])
def test_components_stay_connected_across_tiles_and_in_oversized_groups(
    cluster_like, monkeypatch, radius
):
    monkeypatch.setattr(simhash, "GROUP_POINTS", 100)
    monkeypatch.setattr(simhash, "TILE_POINTS", 16)
    rng = random.Random(radius)

    def flip_bits(fp: int, num_bits: int) -> int:
        return fp ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    fingerprints += [flip_bits(fp, rng.randrange(6)) for fp in fingerprints]
    fingerprints += [flip_bits(fingerprints[5], rng.randrange(6)) for _ in range(400)]
    for _ in range(6):
        fingerprints.append(flip_bits(fingerprints[-1], radius))
    rows = list(zip(rng.sample(range(5000), len(fingerprints)), fingerprints))
    df = make_df(
        cluster_like,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(fp)) for doc_id, fp in rows],
    )
    assert sorted(values(assign_components(df, radius))) == sorted(
        expected_components(rows, radius)
    )


def test_deduplication_keeps_one_full_row_per_component(spark):
    long_text, other_text, third_text = (
        generate_text(random.Random(seed), 6000) for seed in range(3)
    )
    rows = [
        (5, long_text),
        (3, long_text.replace(" ta ", "  TA\t") + " end"),
        (None, long_text),
        (8, other_text),
        (8, other_text),
        (8, third_text),
    ]
    docs = documents(spark, [*rows, (11, None), (10, " "), (None, "alone")])
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [rows[1], rows[3], rows[5], (10, " "), (None, "alone")]
    assert Counter(values(deduplicated_df, "doc_id", "text", "row")) == Counter(
        (*row, "theirs") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_sample_dataset_components_match_reference(spark, small_dir):
    fingerprints = [
        (doc_id, fingerprint(text))
        for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (doc_id, f"{fp % 2**64:016x}", component_id)
        for doc_id, fp, component_id in expected_components(fingerprints, 2)
    ]
    assert sorted(values(queries.simhash_components(spark, small_dir))) == sorted(
        expected
    )
