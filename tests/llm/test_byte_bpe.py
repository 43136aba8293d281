"""Test byte-level BPE for parity with tiktoken and lossless round trips."""

import random
import string
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careledger.llm import byte_bpe, queries
from careledger.llm.vocabularies import SPLIT_PATTERN, RankedBytes
from careledger.llm.word_split import split_by_pattern
from tests.compare import get_physical_plan
from tests.llm.samples import documents, make_edge_case_rows, read_table_rows
from tests.tables import make_df, values


@pytest.mark.parametrize("table_words", [0, 300])
def test_encode_matches_tiktoken_and_round_trips(
    spark, vocabulary, encoding, table_words
):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices(alphabet, k=300))
        for alphabet in ("aab  ", "=-=. \n", "01 ", "éя漢 ", "ACGT") * 4
    ]
    random_texts += [
        "".join(rng.choices(alphabet, k=100_000))
        for alphabet in (string.ascii_lowercase, "的一是不了人我在有他")
    ]
    rows = [
        *make_edge_case_rows(5000),
        *enumerate(
            [*random_texts, "a" * 100_001, " " * 20_000 + "x", "ha" * 30_000], 100
        ),
    ]
    encoded_df = byte_bpe.encode(documents(spark, rows), vocabulary, table_words)
    actual = values(
        encoded_df.withColumn("decoded", byte_bpe.decode("token_ids", vocabulary))
    )
    expected = [
        (doc_id, tuple(encoding.encode_ordinary(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, tuple(ids), bytes(decoded)) for doc_id, ids, decoded in actual
    ) == Counter(expected)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(
            st.sampled_from("' \n\t\x1c\u00a0strevlmd1²-é漢\U000e0001")
            | st.characters(codec="utf-8")
        )
    )
)
def test_fast_path_split_matches_regex_split(texts):
    expected = split_by_pattern(
        texts, SPLIT_PATTERN.replace(r"\s", r"\p{WSpace}").replace(r"\S", r"\P{WSpace}")
    )
    assert split_by_pattern(texts, SPLIT_PATTERN).to_pylist() == expected.to_pylist()


def test_decode_preserves_partial_characters_and_replaces_unknown_ids(
    spark, vocabulary
):
    lead_byte_id = vocabulary.ranks[b"\xc3"]
    letter_id = vocabulary.ranks[b"a"]
    df = make_df(
        spark,
        "ids array<int>",
        [[[lead_byte_id]], [[]], [None], [[letter_id, -1, 10**6, None]]],
    )
    assert values(df, byte_bpe.decode("ids", vocabulary)) == [
        b"\xc3",
        b"",
        None,
        "a���".encode(),
    ]


def test_new_session_uses_vocabulary_without_inlining_it_in_plan(spark, vocabulary):
    session = spark.newSession()
    encoded_df = byte_bpe.encode(documents(session, [(1, "Unheardofword")]), vocabulary)
    decoded_df = encoded_df.select(
        byte_bpe.decode("token_ids", vocabulary, session).alias("decoded")
    )
    assert values(decoded_df) == [b"Unheardofword"]
    assert len(get_physical_plan(decoded_df)) < len(vocabulary.ranks)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert byte_bpe.encode(documents(spark, []), vocabulary).collect() == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="each single byte"):
        RankedBytes({b"a": 0})


def test_sample_corpus_is_encoded_without_shuffle(spark, small_dir, encoding):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(encoding.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    result_df = queries.byte_bpe_digests(spark, small_dir)
    input_rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert sorted(values(result_df)) == sorted(
        build_expected_row(*row) for row in input_rows
    )
    assert "Exchange" not in get_physical_plan(result_df)
