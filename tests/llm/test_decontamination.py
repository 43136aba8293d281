"""Test alignment against reference Smith-Waterman, and detection of injected leaks. All items are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.llm import queries
from careledger.llm.alignment import (
    GAP_SCORE,
    MATCH_SCORE,
    MISMATCH_SCORE,
    align,
    score_upper_bound,
)
from careledger.llm.bloom import BloomFilter
from careledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from careledger.llm.words import split_words
from tests.llm.samples import (
    WORDS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import make_df, values

BENCHMARK_ITEMS = [
    generate_text(random.Random(100 + n), length)
    for n, length in enumerate([40, 40, 16, 200])
]


def benchmark(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "item_id long, text string", list(rows))
    )


def reference_alignment_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (
            MATCH_SCORE if item[i] == passage[j] else MISMATCH_SCORE
        )
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP_SCORE, scores[i + 1, j] + GAP_SCORE
        )
    return scores.max()


def reference_normalized_score(item_text: str, doc_text: str) -> float:
    item_hashes, doc_hashes = (
        split_words([text]).hashes.tolist() for text in (item_text, doc_text)
    )
    return reference_alignment_score(item_hashes, doc_hashes) / (
        MATCH_SCORE * len(item_hashes)
    )


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=14)] * 2)
def test_alignment_matches_reference(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@settings(deadline=None, max_examples=1000)
@given(*[st.lists(st.integers(0, 7), max_size=14)] * 2)
def test_alignment_score_never_exceeds_upper_bound(item, passage):
    assert reference_alignment_score(item, passage) <= score_upper_bound(item, passage)


def test_split_words_ignores_case_punctuation_and_whitespace():
    words = split_words(["“Café”—it's  OPEN!", "", "café it s open", "漢字x"])
    assert words.counts.tolist() == [4, 0, 4, 3]
    assert words.hashes[:4].tolist() == words.hashes[4:8].tolist()
    assert len(set(split_words(WORDS).hashes)) == len(set(WORDS))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "id < 10000 AS member", "xxhash64(id) AS key"
    )
    hit_counts = Counter(
        values(
            keys_df.filter(
                BloomFilter.of(keys_df.filter("member"), "key").admits("key")
            ),
            "member",
        )
    )
    assert hit_counts[True] == 10_000
    assert hit_counts[False] < 30


def test_detects_edited_copies_and_ignores_incidental_overlap(cluster_like):
    rng = random.Random(0)
    words = BENCHMARK_ITEMS[0].split()
    leaks = [
        (0, BENCHMARK_ITEMS[0]),
        (0, ",\n".join(words).upper()),
        (
            0,
            " ".join(
                "changed" if index % 4 == 3 else word
                for index, word in enumerate(words)
            ),
        ),
        (
            0,
            " ".join(
                f"{word} added" if index % 3 == 2 else word
                for index, word in enumerate(words)
            ),
        ),
        (0, " ".join(word for index, word in enumerate(words) if index % 5)),
        (0, " ".join(words[25:] + words[:25])),
        (2, BENCHMARK_ITEMS[2]),
        (3, " ".join(BENCHMARK_ITEMS[3].split()[100:135])),
    ]
    clean_passages = [
        " ".join(words[:9]),
        " ".join(rng.sample(words, len(words))),
        *[""] * 150,
    ]
    passages = [passage for _, passage in leaks] + clean_passages
    rows = [
        (n, f"{generate_text(rng, 100)} {passage} {generate_text(rng, 100)}")
        for n, passage in enumerate(passages)
    ]
    matches = sorted(
        values(
            find_contamination(
                documents(cluster_like, rows),
                benchmark(cluster_like, enumerate(BENCHMARK_ITEMS)),
            )
        )
    )
    assert [row[:2] for row in matches] == [
        (n, item_id) for n, (item_id, _) in enumerate(leaks)
    ]
    assert matches[0] == (0, 0, 1, 100, 140)
    for doc_id, item_id, score, _, _ in matches:
        item_hashes, doc_hashes = (
            split_words([text]).hashes.tolist()
            for text in (BENCHMARK_ITEMS[item_id], rows[doc_id][1])
        )
        assert score == pytest.approx(
            reference_alignment_score(item_hashes, doc_hashes)
            / (MATCH_SCORE * len(item_hashes))
        )


def test_scores_match_reference_when_only_edited_copies_exist(cluster_like):
    rng = random.Random(0)
    items = [generate_text(rng, length) for length in (20, 30, 40, 50, 59)]
    # Synthetic case: the only copy of each item has three of every ten words replaced.
    copies = [
        [
            "changed" if n % 10 in (2, 5, 8) else word
            for n, word in enumerate(item.split())
        ]
        for item in items
    ]
    texts = [
        " ".join([generate_text(rng, 30), *copy, generate_text(rng, 30)])
        for copy in copies
    ]
    matches_df = find_contamination(
        documents(cluster_like, enumerate(texts)),
        benchmark(cluster_like, enumerate(items)),
    )
    expected = [
        (n, n, reference_normalized_score(item, texts[n]))
        for n, item in enumerate(items)
    ]
    assert sorted(values(matches_df, "doc_id", "item_id", "score")) == expected


def test_detects_copy_via_trigram_shared_by_all_documents(cluster_like):
    words = BENCHMARK_ITEMS[0].split()
    # Synthetic case: the copy preserves only the item's first trigram.
    edited_copy = " ".join(
        "changed" if n and n % 3 == 0 else word for n, word in enumerate(words)
    )
    rows = [
        (0, edited_copy),
        *((n, f"{n} {' '.join(words[:3])}") for n in range(1, 3000)),
    ]
    matches_df = find_contamination(
        documents(cluster_like, rows),
        benchmark(cluster_like, enumerate(BENCHMARK_ITEMS)),
    )
    assert values(matches_df, "doc_id", "item_id", "score") == [
        (0, 0, reference_normalized_score(BENCHMARK_ITEMS[0], edited_copy))
    ]


def test_copy_with_insertions_is_fully_aligned(spark):
    words = BENCHMARK_ITEMS[3].split()
    # Synthetic case: words are inserted everywhere except in the item's first or last trigram.
    padded_words = [word + " added" * (1 + n % 2) for n, word in enumerate(words)]
    texts = [
        " ".join(words[:2] + padded_words[2:]),
        " ".join(padded_words[:-3] + words[-3:]),
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)), benchmark(spark, [(3, BENCHMARK_ITEMS[3])])
    )
    assert sorted(values(matches_df, "doc_id", "score")) == [
        (n, reference_normalized_score(BENCHMARK_ITEMS[3], text))
        for n, text in enumerate(texts)
    ]


def test_thirteen_word_excerpt_is_flagged_regardless_of_item_length(spark):
    rng = random.Random(0)
    items = [generate_text(rng, 59), BENCHMARK_ITEMS[3]]
    excerpts = [
        items[item_id].split()[20 : 20 + length]
        for item_id, length in [(0, 25), (0, 13), (1, 13), (0, 12)]
    ]
    docs_df = documents(
        spark,
        [
            (n, " ".join(["before", *excerpt, "after"]))
            for n, excerpt in enumerate(excerpts)
        ],
    )
    benchmark_df = benchmark(spark, enumerate(items))
    expected = [
        (0, True, 0, 25 / 59),
        (1, True, 0, 13 / 59),
        (2, True, 1, 13 / 200),
        (3, False, None, 0),
    ]
    assert sorted(values(flag_contamination(docs_df, benchmark_df))) == expected
    assert values(drop_contaminated(docs_df, benchmark_df), "doc_id") == [3]


def test_detects_item_leaked_into_most_documents(spark):
    rng = random.Random(0)
    rows = [
        (
            n,
            f"{generate_text(rng, 30)} {BENCHMARK_ITEMS[1] if n % 3 else ''} {BENCHMARK_ITEMS[0] if n == 1 else ''}",
        )
        for n in range(300)
    ]
    actual = sorted(
        values(
            flag_contamination(
                documents(spark, rows), benchmark(spark, enumerate(BENCHMARK_ITEMS))
            )
        )
    )
    assert actual == [
        (n, True, int(n != 1), 1) if n % 3 else (n, False, None, 0) for n in range(300)
    ]


def test_edge_case_documents_are_filtered_by_text_not_id(spark):
    clean_rows = make_edge_case_rows()
    contaminated_rows = [
        (4, BENCHMARK_ITEMS[0]),
        (4, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (60, f"{clean_rows[9][1]} {BENCHMARK_ITEMS[2]}"),
        (61, "ha " * 5000),
    ]
    items = [
        *enumerate(BENCHMARK_ITEMS),
        (0, BENCHMARK_ITEMS[0]),
        (7, None),
        (8, ""),
        (9, "One"),
        (None, "ha " * 20),
    ]
    docs_df = documents(spark, clean_rows + contaminated_rows)
    filtered_df = drop_contaminated(docs_df, benchmark(spark, items))
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter(values(filtered_df, "doc_id", "text")) == Counter(clean_rows)


def test_empty_benchmark_flags_no_documents(spark):
    assert values(
        flag_contamination(
            documents(spark, [(1, BENCHMARK_ITEMS[0])]), benchmark(spark, [])
        )
    ) == [(1, False, None, 0)]


def test_sample_corpus_flags_match_verbatim_copies(spark, medium_dir):
    def read_word_hashes(table: str, id_column: str) -> dict[int, bytes]:
        return {
            row_id: split_words([text]).hashes.tobytes()
            for row_id, text in read_table_rows(medium_dir, table, id_column, "text")
        }

    items = read_word_hashes("benchmark", "item_id").values()
    verbatim_ids = {
        doc_id
        for doc_id, doc_hashes in read_word_hashes("documents", "doc_id").items()
        if any(item in doc_hashes for item in items)
    }
    assert verbatim_ids
    assert (
        set(
            values(
                queries.benchmark_contamination(spark, medium_dir).filter(
                    "contaminated"
                ),
                "doc_id",
            )
        )
        == verbatim_ids
    )
