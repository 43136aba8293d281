"""Test MinHash estimates against exact Jaccard similarity."""

import random
import re

import numpy as np
import pytest

from careledger.llm.minhash import (
    MinHashConfig,
    fingerprint_to_hex,
    fingerprint_documents,
)
from tests.compare import get_physical_plan
from tests.llm.samples import WORDS, documents, make_edge_case_rows
from tests.tables import make_df, values


def jaccard(left: str, right: str) -> float:
    left_shingles, right_shingles = (
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for w in (left.split(), right.split())
    )
    return len(left_shingles & right_shingles) / len(left_shingles | right_shingles)


def estimate_similarities(spark, config: MinHashConfig, pairs) -> np.ndarray:
    pairs_df = make_df(spark, "a string, b string", pairs)
    return np.array(
        values(
            pairs_df,
            config.similarity(config.fingerprint("a"), config.fingerprint("b")),
        )
    )


@pytest.mark.parametrize(
    "kind",
    [MinHashConfig(), MinHashConfig(bins=256, bits=1), MinHashConfig(bins=64, bits=16)],
    ids=str,
)
@pytest.mark.parametrize("length", [14, 600], ids=["mostly empty bins", "full bins"])
def test_similarity_estimate_is_unbiased(spark, kind, length):
    rng, pairs = random.Random(0), []
    for _ in range(120):
        words = rng.choices(WORDS, k=length)
        prefix_length = rng.randrange(length * 2 // 3, length)
        pairs.append(
            (
                " ".join(words),
                " ".join(
                    words[:prefix_length] + rng.choices(WORDS, k=length - prefix_length)
                ),
            )
        )
    errors = estimate_similarities(spark, kind, pairs) - [
        jaccard(*pair) for pair in pairs
    ]
    assert abs(errors.mean()) < 0.02
    assert errors.std() < 0.09


def test_short_unrelated_texts_have_low_similarity(spark):
    assert (
        estimate_similarities(
            spark, MinHashConfig(), list(zip(WORDS[:600], WORDS[600:]))
        ).max()
        < 0.06
    )


def test_fingerprints_match_only_for_identical_normalized_text(spark):
    rows = [*make_edge_case_rows(), (70, "  two\nwords ")]
    result_df = fingerprint_documents(documents(spark, rows))
    actual = values(result_df, "text", fingerprint_to_hex("fingerprint"), "row")
    assert len(actual) == len(rows)
    assert all(
        re.fullmatch("[0-9a-f]{256}", fingerprint) and passthrough == "theirs"
        for _, fingerprint, passthrough in actual
    )
    pairs = {
        (tuple((text or "").lower().split()), fingerprint)
        for text, fingerprint, _ in actual
    }
    assert (
        len(pairs)
        == len({words for words, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_long_text_is_not_truncated(spark):
    prefix, left_suffix, right_suffix = (
        " ".join(random.Random(seed).choices(WORDS, k=30_000)) for seed in range(3)
    )
    pairs = [
        (f"{prefix} {left_suffix}", f"{prefix} {right_suffix}"),
        (None, ""),
        (None, "word"),
    ]
    assert estimate_similarities(spark, MinHashConfig(), pairs) == pytest.approx(
        [1 / 3, 1, 0], abs=0.12
    )


def test_handles_nulls_empty_input_and_invalid_bin_count(spark):
    assert values(
        make_df(spark, "mark array<long>", [[None]]),
        MinHashConfig().similarity("mark", "mark"),
    ) == [None]
    assert fingerprint_documents(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="powers of two"):
        MinHashConfig(bins=100)
