"""Finding and hashing the words of many texts at once, inside a task."""

import unicodedata
from typing import NamedTuple

import numpy as np

from careledger.llm.texts import sizes_to_offsets

OTHER, LETTER, CAPITAL, DIGIT, IDEOGRAPH = range(5)

# Kana and the unified ideographs: scripts without spaces, in which each character counts as a word.
_CJK_RANGES = (range(0x3040, 0x3100), range(0x3400, 0xA000), range(0x20000, 0x32400))


def _build_character_types() -> np.ndarray:
    by_category = {"Lu": CAPITAL, "Nd": DIGIT} | dict.fromkeys(
        ("Ll", "Lt", "Lm", "Lo", "Mn", "Mc"), LETTER
    )
    categories = map(unicodedata.category, map(chr, range(_CJK_RANGES[-1].stop + 1)))
    kinds = np.array(
        [by_category.get(category, OTHER) for category in categories], np.uint8
    )
    for block in _CJK_RANGES:
        kinds[block.start : block.stop] = np.where(
            kinds[block.start : block.stop] == OTHER, OTHER, IDEOGRAPH
        )
    kinds[-1] = OTHER
    return kinds


_CHARACTER_TYPES = _build_character_types()


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers with the SplitMix64 function."""
    values = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


_POSITION_MULTIPLIERS = splitmix64(np.arange(64)) | 1


class CharacterBatch(NamedTuple):
    """Several texts as one, each followed by a line feed."""

    text: str
    points: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray


class WordBatch(NamedTuple):
    """The words of several texts in order: where they lie in ``text``, their hashes, and how many each text has."""

    text: str
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def spelling(self, chosen: np.ndarray) -> list[str]:
        """The words at the chosen indexes."""
        return [
            self.text[start:end]
            for start, end in zip(
                self.starts[chosen].tolist(), self.ends[chosen].tolist()
            )
        ]


def positions_within_runs(sizes: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given sizes, each element's place in its own run."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def split_characters(texts: list[str]) -> CharacterBatch:
    """The code points of the texts, with the kind of each."""
    text = "\n".join([*texts, ""])
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return CharacterBatch(
        text,
        points,
        _CHARACTER_TYPES.take(points, mode="clip"),
        sizes_to_offsets([len(one) + 1 for one in texts]),
    )


def split_words(texts: list[str]) -> WordBatch:
    """The lower-cased runs of letters and digits. Case, punctuation and spacing have no effect on their hashes."""
    text, points, kinds, offsets = split_characters([text.lower() for text in texts])
    inside = kinds != OTHER
    joining = inside & (kinds != IDEOGRAPH)
    breaks = np.concatenate([[True], ~(joining[1:] & joining[:-1]), [True]])
    starts = np.flatnonzero(inside & breaks[:-1])
    ends = np.flatnonzero(inside & breaks[1:]) + 1
    weighted = (
        points[inside]
        * _POSITION_MULTIPLIERS[positions_within_runs(ends - starts) & 63]
    )
    hashes = splitmix64(np.add.reduceat(weighted, sizes_to_offsets(ends - starts)[:-1]))
    return WordBatch(
        text, starts, ends, hashes, np.diff(np.searchsorted(starts, offsets))
    )
