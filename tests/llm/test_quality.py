"""Test ordinal regression against known parameters, and the quality classifier on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from careledger.llm import queries
from careledger.llm.ordinal import SparseRows, fit_cumulative_link
from careledger.llm.quality import extract_hashed_features, train_quality_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.tables import make_df, values

GRADES = (1, 2, 4, 7)
RATING_SCHEMA = "doc_id long, stars int"


def generate_graded_text(rng: random.Random, grade: int) -> str:
    """Generate deliberately corrupted text, with a higher corruption rate for lower grades."""
    corruption_rate = 0.75 - 0.25 * GRADES.index(grade)
    return " ".join(
        f"{word.upper()}##" if rng.random() < corruption_rate else word
        for word in generate_text(rng, 120).split()
    )


@pytest.fixture(scope="module")
def rated() -> list[tuple[int, str, int]]:
    rng = random.Random(0)
    return [
        (n, generate_graded_text(rng, GRADES[n % 4]), GRADES[n % 4]) for n in range(800)
    ]


@pytest.fixture(scope="module")
def model(spark, rated):
    ratings = [(doc_id, grade) for doc_id, _, grade in rated[:600]] + [
        (0, 1),
        (1, None),
        (None, 2),
        (5000, 9),
    ]
    return train_quality_model(
        documents(spark, [row[:2] for row in rated]),
        make_df(spark, RATING_SCHEMA, ratings),
        "stars",
    )


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = [1.5, -0.7, 0]
    thresholds = [-2, -0.5, 0.2, 3]
    grades = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        SparseRows(*np.nonzero(features), features.ravel()), 3, grades, penalty=0.1
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        [*weights, *thresholds], abs=0.07
    )


def test_predicts_grades_for_held_out_documents(spark, rated, model):
    assert model.grades == GRADES
    assert list(model.thresholds) == sorted(model.thresholds)
    scored_df = model.score(
        documents(spark, [row[:2] for row in rated[600:]]), min_grade=3
    ).orderBy("doc_id")
    _, predicted_grades, tail_probs, keep_mask = map(np.array, zip(*values(scored_df)))
    true_grades = np.array([grade for _, _, grade in rated[600:]])
    assert np.abs(predicted_grades - true_grades).mean() < 0.3
    assert (keep_mask == (true_grades >= 3)).mean() >= 0.95
    assert (keep_mask == (tail_probs >= 0.5)).all()


def test_features_are_independent_of_other_texts_in_batch():
    texts = [*EDGE_CASE_TEXTS[1:], "one one Two"]
    batch_features = extract_hashed_features(texts)
    for row_index, text in enumerate(texts):
        for batch_array, single_array in zip(
            batch_features[1:], extract_hashed_features([text])[1:]
        ):
            assert (
                batch_array[batch_features.rows == row_index].tolist()
                == single_array.tolist()
            )


def test_score_and_select_agree_on_edge_case_documents(spark, model):
    docs_df = documents(spark, make_edge_case_rows())
    scored_rows = values(model.score(docs_df, 7))
    selected_df = model.select(docs_df, 7)
    assert len(scored_rows) == docs_df.count()
    assert all(
        1 <= predicted_grade <= 7 and 0 <= tail_prob <= 1
        for _, predicted_grade, tail_prob, _ in scored_rows
    )
    assert len({row[1:] for row in scored_rows if row[0] in (0, 1)}) == 1
    assert selected_df.dtypes == docs_df.dtypes
    assert Counter(values(selected_df, "doc_id")) == Counter(
        row[0] for row in scored_rows if row[3]
    )
    assert (model.select(docs_df, 1).count(), model.select(docs_df, 8).count()) == (
        len(scored_rows),
        0,
    )
    assert model.score(documents(spark, []), 7).isEmpty()


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (None, None, True)), ([(1, 3), (2, 3)], (3, 0, False))],
)
def test_predictions_are_constant_with_fewer_than_two_grades(spark, ratings, expected):
    docs_df = documents(spark, [(1, "some text"), (2, None)])
    scored_df = train_quality_model(
        docs_df, make_df(spark, RATING_SCHEMA, ratings), "stars"
    ).score(docs_df, 4)
    assert values(scored_df.drop("doc_id")) == [expected] * 2


@pytest.mark.parametrize("bound", [{"max_examples": 1}, {"max_entries": 200}])
def test_training_sample_respects_size_limits(spark, rated, bound):
    docs_df = documents(spark, [row[:2] for row in rated])
    ratings_df = make_df(spark, RATING_SCHEMA, [row[::2] for row in rated])
    assert len(train_quality_model(docs_df, ratings_df, "stars", **bound).grades) == 1


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    predictions = dict(
        values(
            queries.quality_grades(spark, medium_dir).filter("held_out"),
            "doc_id",
            "keep",
        )
    )
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    for grade in (0, 1):
        assert (
            np.mean(
                [
                    predictions[doc_id] == grade
                    for doc_id, label in labels
                    if doc_id in predictions and label == grade
                ]
            )
            >= 0.9
        )
