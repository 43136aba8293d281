"""Smith-Waterman local alignment of two word sequences, with a linear gap penalty."""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

MATCH_SCORE = 2
MISMATCH_SCORE = -1
GAP_SCORE = -1


class Alignment(NamedTuple):
    """The score (``points``) of the best local alignment and its span in the passage."""

    points: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment of ``query`` and ``passage``, using memory linear in the passage length."""
    score, query_end, end = _find_best_cell(query, passage)
    _, _, length = _find_best_cell(query[:query_end][::-1], passage[:end][::-1])
    return Alignment(score, end - length, end)


def score_upper_bound(query: list[int], passage: list[int]) -> int:
    """Return a cheap upper bound on the alignment score.

    Only shared words can match, and two successive matches either form a shared bigram or are separated by an edit.
    """
    shared_words = sum(map(set(passage).__contains__, query))
    shared_bigrams = sum(map(set(pairwise(passage)).__contains__, pairwise(query)))
    return MATCH_SCORE * shared_words + max(MISMATCH_SCORE, GAP_SCORE) * max(
        shared_words - 1 - shared_bigrams, 0
    )


def _find_best_cell(query: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score, row and column of the scoring matrix's maximum, taking the first on a tie."""
    best = (0, 0, 0)
    row = np.zeros(len(passage) + 1, np.int64)
    gap_scores = GAP_SCORE * np.arange(len(row))
    for row_index, word in enumerate(query, 1):
        row[1:] = np.maximum(
            np.maximum(
                row[:-1] + np.where(passage == word, MATCH_SCORE, MISMATCH_SCORE),
                row[1:] + GAP_SCORE,
            ),
            0,
        )
        # Horizontal gaps depend on the cells to their left; a cumulative maximum resolves them in one pass.
        row = np.maximum.accumulate(row - gap_scores) + gap_scores
        if row[column_index := row.argmax()] > best[0]:
            best = (int(row[column_index]), row_index, int(column_index))
    return best
