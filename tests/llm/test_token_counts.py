"""Test token attribution against a character-level reference implementation."""

import re
from collections import Counter

import pytest

from careledger.llm import queries
from careledger.llm.token_counts import (
    PARAGRAPH_BOUNDARY,
    ALLOCATION_RULES,
    count_field_tokens,
    count_section_tokens,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.tables import make_df, values


def expected_token_attribution(encoding, sections: list[str], rule: str) -> list[tuple]:
    """Return (index, start, end, allocated tokens, shared tokens, document tokens) for each section."""
    char_to_section = [index for index, section in enumerate(sections) for _ in section]
    byte_to_char = [
        char_index
        for char_index, char in enumerate("".join(sections))
        for _ in char.encode()
    ]
    tokens, allocated, shared, offset = (
        encoding.encode_ordinary("".join(sections)),
        Counter(),
        Counter(),
        0,
    )
    for token_bytes in encoding.decode_tokens_bytes(tokens):
        section_ids = [
            char_to_section[char_index]
            for char_index in sorted(
                set(byte_to_char[offset : offset + len(token_bytes)])
            )
        ]
        offset += len(token_bytes)
        targets_by_rule = {
            "first": section_ids[:1],
            "last": section_ids[-1:],
            "majority": [max(section_ids, key=section_ids.count)],
        }
        for target in targets_by_rule.get(rule, section_ids):
            allocated[target] += 1 / len(targets_by_rule.get(rule, section_ids))
        shared.update(set(section_ids) if len(set(section_ids)) > 1 else ())
    rows, start = [], 0
    for index, section in enumerate(sections):
        rows.append(
            (
                index,
                start,
                start + len(section),
                round(allocated[index], 6),
                shared[index],
                len(tokens),
            )
        )
        start += len(section)
    return rows


def split_lines(text: str | None) -> list[str]:
    return re.findall(r"[^\n]*\n|[^\n]+", text or "") or [""]


@pytest.mark.parametrize("rule", ALLOCATION_RULES)
def test_tokens_spanning_fields_follow_allocation_rule(
    spark, vocabulary, encoding, rule
):
    texts = [*EDGE_CASE_TEXTS[1:], "international understanding", "them"]
    splits = [(n, text, offset) for n, text in enumerate(texts) for offset in (1, 2, 7)]
    records = [
        (n, text[:offset], None, text[offset : offset + 2], text[offset + 2 :])
        for n, text, offset in splits
    ]
    fields = ["title", "note", "start", "body"]
    df = with_conflicting_columns(
        make_df(
            spark,
            f"doc_id long, {', '.join(f'{field} string' for field in fields)}",
            records,
        )
    )
    counts_df = count_field_tokens(df, fields, vocabulary, separator="", rule=rule)
    expected = [
        (doc_id, fields[row[0]], *row)
        for doc_id, *sections in records
        for row in expected_token_attribution(
            encoding, [section or "" for section in sections], rule
        )
    ]
    assert Counter(
        (*row[:5], round(row[5], 6), *row[6:]) for row in values(counts_df)
    ) == Counter(expected)


def test_edge_case_line_token_counts_match_reference(spark, vocabulary, encoding):
    rows = [*make_edge_case_rows(), (50, "\nstarts and ends with a break\n")]
    expected = [
        (doc_id, *row)
        for doc_id, text in rows
        for row in expected_token_attribution(encoding, split_lines(text), "majority")
    ]
    assert Counter(
        values(count_section_tokens(documents(spark, rows), vocabulary))
    ) == Counter(expected)


def test_paragraphs_include_trailing_blank_lines(spark, vocabulary):
    counts_df = count_section_tokens(
        documents(spark, [(1, "a\nb\n\n\nc\n\n")]), vocabulary, PARAGRAPH_BOUNDARY
    )
    assert values(counts_df, "start", "end") == [(0, 6), (6, 9)]


def test_handles_over_a_million_consecutive_spaces(spark, vocabulary):
    counts_df = count_section_tokens(
        documents(spark, [(1, " " * 1_100_000 + "x")]), vocabulary
    )
    ((end, n_tokens, doc_tokens),) = values(counts_df, "end", "n_tokens", "doc_tokens")
    assert (end, n_tokens) == (1_100_001, doc_tokens)


def test_empty_input_returns_no_rows_and_unknown_rule_raises(spark, vocabulary):
    assert count_section_tokens(documents(spark, []), vocabulary).isEmpty()
    with pytest.raises(ValueError, match="rule"):
        count_section_tokens(documents(spark, []), vocabulary, rule="nearest")


def test_sample_dataset_line_token_counts_sum_to_document_totals(
    spark, small_dir, encoding
):
    totals_df = (
        queries.line_token_counts(spark, small_dir).groupBy("doc_id").sum("n_tokens")
    )
    texts = read_table_rows(small_dir, "documents", "doc_id", "text")
    assert dict(values(totals_df)) == {
        doc_id: len(encoding.encode_ordinary(text)) for doc_id, text in texts
    }
