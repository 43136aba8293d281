"""Test the toxicity classifier on held-out documents. The insults are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest

from careledger.llm import queries
from careledger.llm.toxicity import calibrate, drop_toxic, train_dictionaries
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.tables import make_df, values

INSULTS = ["grubwit", "snorg", "blatherfiend", "wug", "zquirt"]
LABEL_SCHEMA = "doc_id long, toxic int"


def text(rng: random.Random, is_toxic: bool, num_words: int) -> str:
    words = generate_text(rng, num_words).split()
    for index in rng.sample(range(num_words), (2 + num_words // 50) * is_toxic):
        words[index] = rng.choice(INSULTS)
    # Randomly append a non-toxic word that contains an insult as a substring.
    return " ".join(words + ["grubwitness"] * rng.randrange(2))


@pytest.fixture(scope="module")
def trained(spark):
    rng = random.Random(0)
    docs = documents(
        spark,
        [(n, text(rng, n % 5 == 0, rng.choice([20, 100, 700]))) for n in range(500)],
    )
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 5 == 0)) for n in range(500)]
        + [(0, 1), (1, None), (2, 5), (None, 1)],
    )
    dictionaries = train_dictionaries(docs, labels)
    return dictionaries, calibrate(dictionaries.measure(docs), labels)


def score_documents(model, docs) -> list[tuple]:
    dictionaries, calibration = model
    return values(
        calibration.score(dictionaries.measure(docs)).orderBy("doc_id"),
        "doc_id",
        "score",
        "toxic",
    )


def test_dictionaries_contain_class_specific_words(trained):
    dictionaries, _ = trained
    assert set(dictionaries.toxic.replace(b"\0", b" ").decode().split()) == set(INSULTS)
    assert b" grubwitness " in dictionaries.ordinary


def test_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(spark):
    rng = random.Random(3)
    duplicated_words = f"{text(rng, True, 200)} harmlessly rare wording".split()
    texts = [text(rng, n % 4 == 0, 200) for n in range(200)] + [
        " ".join(duplicated_words[n:]) for n in range(100)
    ]
    labels = make_df(
        spark,
        LABEL_SCHEMA,
        [(n, int(n % 4 == 0 or n >= 200)) for n in range(len(texts))],
    )
    toxic_dictionary = train_dictionaries(
        documents(spark, enumerate(texts)), labels
    ).toxic
    assert set(toxic_dictionary.replace(b"\0", b" ").decode().split()) == set(INSULTS)


def test_classifies_held_out_documents(spark, trained):
    rng = random.Random(1)
    docs = documents(
        spark, [(n, text(rng, n % 2 == 0, rng.randrange(10, 900))) for n in range(200)]
    )
    assert (
        np.mean(
            [
                is_toxic == (doc_id % 2 == 0)
                for doc_id, _, is_toxic in score_documents(trained, docs)
            ]
        )
        >= 0.98
    )


def test_detects_toxic_passage_anywhere_in_long_text(spark, trained):
    long_text = generate_text(random.Random(2), 50_000)
    passage = " You GRUBWIT, you snorg! Zquirt, blatherfiend. "
    docs = documents(
        spark,
        enumerate(
            [
                long_text,
                passage + long_text,
                long_text + passage + long_text,
                long_text + passage,
            ]
        ),
    )
    assert [is_toxic for _, _, is_toxic in score_documents(trained, docs)] == [
        False,
        True,
        True,
        True,
    ]


def test_drop_toxic_preserves_edge_case_documents(spark, trained):
    rows = make_edge_case_rows()
    docs = documents(spark, [*rows, (4, "snorg grubwit wug")])
    assert all(0 <= score <= 1 for _, score, _ in score_documents(trained, docs))
    filtered_df = drop_toxic(docs, *trained)
    assert filtered_df.dtypes == docs.dtypes
    assert Counter(values(filtered_df, "doc_id", "text")) == Counter(rows)
    assert score_documents(trained, documents(spark, [])) == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 1)], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, [(1, "some text"), (2, None)])
    labels = make_df(spark, LABEL_SCHEMA, labels)
    dictionaries = train_dictionaries(docs, labels)
    actual = score_documents(
        (dictionaries, calibrate(dictionaries.measure(docs), labels)), docs
    )
    assert actual == [(1, score, bool(score)), (2, score, bool(score))]


def test_held_out_accuracy_on_sample_dataset(spark, medium_dir):
    rows = values(queries.toxicity_scores(spark, medium_dir))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, is_held_out, _, _ in rows
    )
    assert all(predicted == (score >= 0.7) for _, _, score, predicted in rows)
    labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    for label, min_recall in ((0, 0.97), (1, 0.7)):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in rows
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= min_recall
        )
