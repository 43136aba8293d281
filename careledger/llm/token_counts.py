"""Token counts for each field or section of a document.

Tokens can cross part boundaries, so encoding each part separately would not produce the tokens a model sees. Instead,
the whole document is encoded once and the tokens' character spans are joined to the parts' spans. A token that
overlaps several parts is allocated by one of these rules:

================  ==========================================================================
``first``         to the part containing its first character
``last``          to the part containing its last character
``majority``      to the part containing most of its characters, with ties to the earliest
``proportional``  to each part in proportion to its share of the token's characters
================  ==========================================================================

Under every rule, the per-part counts sum to the document total. Tokens are counted within a task, with no shuffle.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import alias_columns
from careledger.llm.texts import chunk_slices, sizes_to_offsets, sanitize_text
from careledger.llm.vocabularies import RankedBytes
from careledger.llm.words import positions_within_runs

ALLOCATION_RULES = ("first", "last", "majority", "proportional")

# Zero-width patterns that match at the start of a section.
LINE_BOUNDARY = r"(?<=\n)"
PARAGRAPH_BOUNDARY = r"(?<=\n\n)(?!\n)"

_COUNTS_SCHEMA = "doc_id long, section int, start long, end long, n_tokens double, shared_tokens long, doc_tokens long"


def count_section_tokens(
    docs: DataFrame,
    vocabulary: RankedBytes,
    boundary: str = LINE_BOUNDARY,
    rule: str = "majority",
) -> DataFrame:
    """Split each text on the regular expression ``boundary`` and return one row of token counts per section.

    The columns are ``doc_id``, ``section`` (zero-based), ``start`` and ``end`` (in code points), ``n_tokens`` (tokens
    allocated to the section), ``shared_tokens`` (tokens that also overlap another section) and ``doc_tokens`` (the
    document total). ``n_tokens`` is a double under the proportional rule and a long otherwise. A token that contains
    only some bytes of a character spans that whole character. A null or empty text yields one section with no tokens,
    and duplicate input rows produce duplicate output rows.
    """
    return _count_tokens(
        docs, F.split(sanitize_text(), rf"(?={boundary})(?!\z)"), vocabulary, rule
    )


def count_field_tokens(
    records: DataFrame,
    fields: Sequence[str],
    vocabulary: RankedBytes,
    separator: str = "\n",
    rule: str = "majority",
) -> DataFrame:
    """Count tokens per field for documents formed by concatenating the given columns.

    Returns the columns of ``count_section_tokens`` plus the ``field`` name. Each ``separator`` counts as part of the
    preceding field. Null fields are treated as empty.
    """
    suffixes = [separator] * (len(fields) - 1) + [""]
    parts = F.array(
        *(
            F.concat(sanitize_text(field), F.lit(suffix))
            for field, suffix in zip(fields, suffixes, strict=True)
        )
    )
    counts = _count_tokens(records, parts, vocabulary, rule)
    return counts.select(
        "doc_id",
        F.lit(list(fields))[F.col("section")].alias("field"),
        *counts.columns[1:],
    )


def _count_tokens(
    docs: DataFrame, parts: Column, vocabulary: RankedBytes, rule: str
) -> DataFrame:
    if rule not in ALLOCATION_RULES:
        raise ValueError(f"rule must be one of {ALLOCATION_RULES}")

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _SpanTokenizer(vocabulary)
        for batch in batches:
            byte_offsets = sizes_to_offsets(
                pc.binary_length(batch["parts"].values).to_numpy()
            )
            for chunk in chunk_slices(
                np.diff(byte_offsets[batch["parts"].offsets.to_numpy()])
            ):
                yield _count_chunk_tokens(
                    batch["doc_id"][chunk], batch["parts"][chunk], tokenizer, rule
                )

    counts = docs.select(
        *alias_columns(doc_id=F.col("doc_id").cast("long"), parts=parts)
    ).mapInArrow(count_partition, _COUNTS_SCHEMA)
    return (
        counts
        if rule == "proportional"
        else counts.withColumn("n_tokens", F.col("n_tokens").cast("long"))
    )


class _SpanTokenizer:
    def __init__(self, vocabulary: RankedBytes) -> None:
        self._vocabulary = vocabulary
        self._encoding = self._with_pattern(vocabulary.pattern)
        pieces = [piece or b"?" for piece in vocabulary.pieces()]
        is_char_start = np.frombuffer(b"".join(pieces), np.uint8) & 0xC0 != 0x80
        piece_offsets = sizes_to_offsets([len(piece) for piece in pieces])[:-1]
        self._characters_begun = np.add.reduceat(
            is_char_start.astype(np.int64), piece_offsets
        )
        self._starts_inside = ~is_char_start[piece_offsets]

    def spans(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end offsets in the concatenated texts, and the token count of each text."""
        encoded = [self._encode(text) for text in texts]
        ids = np.concatenate(encoded)
        offsets = sizes_to_offsets(self._characters_begun[ids])
        return (
            offsets[:-1] - self._starts_inside[ids],
            offsets[1:],
            np.array([len(tokens) for tokens in encoded]),
        )

    def _with_pattern(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=pattern,
            mergeable_ranks=self._vocabulary.ranks,
            special_tokens={},
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine overflows its stack on a run of about a million characters.
            fallback_encoding = self._with_pattern("(?s).+")
            words = regex.findall(self._vocabulary.pattern, text)
            return np.array(
                [
                    token
                    for word in words
                    for token in fallback_encoding.encode_ordinary(word)
                ],
                np.uint32,
            )


def _count_chunk_tokens(
    doc_ids: pa.Array, parts: pa.ListArray, tokenizer: _SpanTokenizer, rule: str
) -> pa.RecordBatch:
    starts, ends, doc_tokens = tokenizer.spans(
        pc.binary_join(parts.cast(pa.list_(pa.string())), "").to_pylist()
    )
    section_offsets = sizes_to_offsets(pc.utf8_length(parts.flatten()).to_numpy())
    allocated, shared = _allocate_tokens(starts, ends, section_offsets, rule)
    section_counts = pc.list_value_length(parts).to_numpy()
    doc_indices = np.repeat(np.arange(len(parts)), section_counts)
    doc_offsets = section_offsets[sizes_to_offsets(section_counts)[doc_indices]]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "section": positions_within_runs(section_counts).astype(np.int32),
            "start": section_offsets[:-1] - doc_offsets,
            "end": section_offsets[1:] - doc_offsets,
            "n_tokens": allocated,
            "shared_tokens": shared,
            "doc_tokens": doc_tokens[doc_indices],
        }
    )


def _allocate_tokens(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans to the sections delimited by ``offsets`` and return allocated and shared counts per section."""
    num_sections = len(offsets) - 1
    first = np.searchsorted(offsets, starts, "right") - 1
    last = np.searchsorted(offsets, ends, "left") - 1
    crossing_tokens = np.flatnonzero(first != last)
    sections_spanned = last[crossing_tokens] - first[crossing_tokens] + 1
    token_idx = np.repeat(crossing_tokens, sections_spanned)
    section_idx = first[token_idx] + positions_within_runs(sections_spanned)
    overlap = np.minimum(ends[token_idx], offsets[section_idx + 1]) - np.maximum(
        starts[token_idx], offsets[section_idx]
    )
    if rule == "proportional":
        weights = overlap / (ends[token_idx] - starts[token_idx])
    elif rule == "majority":
        weights = np.zeros(len(token_idx))
        weights[
            np.lexsort((section_idx, -overlap, token_idx))[
                sizes_to_offsets(sections_spanned)[:-1]
            ]
        ] = 1
    else:
        weights = section_idx == (first if rule == "first" else last)[token_idx]
    allocated = np.bincount(first[first == last], minlength=num_sections) + np.bincount(
        section_idx, weights, num_sections
    )
    return allocated.astype(np.float64), np.bincount(
        section_idx[overlap > 0], minlength=num_sections
    )
