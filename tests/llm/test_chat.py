"""Test branch selection against leaf-to-root traversal, and formatting round trips. All chat turns are synthetic."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from careledger.llm.chat import (
    select_best_branches,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.compare import get_physical_plan
from tests.tables import make_df, values

MESSAGE_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURN_SCHEMA = (
    "tree_id long, branch int, branch_score double, turn long, role string, text string"
)


def make_messages_df(spark, rows):
    conflicting_columns = ("turn", "turns", "above", "total", "branch", "row")
    return make_df(spark, MESSAGE_SCHEMA, rows).withColumns(
        {name: F.lit("theirs") for name in conflicting_columns}
    )


def get_branch_paths(branches_df) -> dict[tuple, list]:
    rows = sorted(values(branches_df, "tree_id", "branch", "turn", "message_id"))
    return {
        key: [row[3] for row in group]
        for key, group in itertools.groupby(rows, lambda row: row[:2])
    }


@pytest.mark.parametrize("rank_by", ["mean", "sum"])
def test_selects_best_branches_in_wide_and_deep_trees(spark, rank_by):
    rng, rows, expected = random.Random(0), [], {}
    for tree_id, (size, max_parent_offset) in enumerate(
        [(1, 1), (2, 1), (16, 1), (17, 1), (30, 3), (60, 60), (200, 200)]
    ):
        parents = {
            n: rng.randrange(max(n - max_parent_offset, 0), n) if n else None
            for n in range(size)
        }
        scores = {n: rng.randrange(-2, 3) for n in parents}
        rows += [
            (tree_id, n, parent, "user", f"text {n}", scores[n])
            for n, parent in parents.items()
        ]
        paths = []
        for leaf in parents.keys() - parents.values():
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            paths.append(
                (
                    -sum(map(scores.get, path))
                    / (len(path) if rank_by == "mean" else 1),
                    leaf,
                    path,
                )
            )
        expected |= {
            (tree_id, rank): path
            for rank, (_, _, path) in enumerate(sorted(paths)[:3], 1)
        }
    assert (
        get_branch_paths(
            select_best_branches(make_messages_df(spark, rows), 3, rank_by)
        )
        == expected
    )


def test_handles_malformed_trees(cluster_like):
    rows = [
        (1, 10, 99, "user", "its parent is absent", None),
        (1, 11, 10, "assistant", "repeated", float("nan")),
        (1, 11, 10, "assistant", "repeated with another text", 0),
        (1, 12, 10, "assistant", "ties, but has the greater id", 0),
        (2, 1, 2, "user", "in a cycle", 5),
        (2, 2, 1, "user", "in a cycle", 5),
        (2, 3, 2, "user", "below a cycle", 5),
        (2, 4, 4, "user", "answers itself", 5),
        (2, 5, None, None, None, -1),
        (None, 1, None, "user", "in no tree", 1),
        (3, None, None, "user", "has no id", 1),
    ]
    actual = values(
        select_best_branches(make_messages_df(cluster_like, rows)),
        "tree_id",
        "turn",
        "branch_score",
        "text",
    )
    assert sorted(actual) == [
        (1, 0, 0, "its parent is absent"),
        (1, 1, 0, "repeated"),
        (2, 0, -1, None),
    ]


def test_applies_chat_template_and_computes_loss_spans(spark):
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, 1, 0.5, 1, "assistant", "𠮷 <|im_end|>"), (1, 1, 0.5, 0, "user", "Hi")],
    )
    ((text, (span,)),) = values(format_conversations(turns_df), "text", "loss_spans")
    assert (
        text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n𠮷 <\\|im_end|><|im_end|>\n"
    )
    assert text[span.start : span.end] == "𠮷 <\\|im_end|>"


@pytest.mark.parametrize("turns_per_row", [7, 10_000])
def test_formatted_turns_round_trip(spark, turns_per_row):
    fragments = [
        "",
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>",
        "<|im_start|>assistant",
        "<|lf|>",
        "<\\|",
        "$1",
        "𠮷",
    ]
    texts = [
        None,
        "long " * 200_000,
        *map("".join, itertools.product(fragments, repeat=2)),
    ]
    messages = [
        (role, text) for text in texts for role in ("assistant", text and text[:40])
    ]
    turns_df = make_df(
        spark,
        TURN_SCHEMA,
        [(1, 1, 0, turn, *message) for turn, message in enumerate(messages)],
    ).repartition(3)
    formatted_df = format_conversations(turns_df, turns_per_row=turns_per_row).orderBy(
        "part"
    )
    parts, loss_texts = zip(
        *values(
            formatted_df, parse_turns("text"), extract_loss_text("text", "loss_spans")
        )
    )
    assert [tuple(turn) for part in parts for turn in part] == [
        (role or "", text or "") for role, text in messages
    ]
    assert max(map(len, parts)) <= turns_per_row
    assert "".join(loss_texts) == "".join(
        text or "" for role, text in messages if role == "assistant"
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark):
    formatted_df = format_conversations(
        select_best_branches(make_messages_df(spark, []))
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(formatted_df))
    assert formatted_df.isEmpty()
