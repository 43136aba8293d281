"""Vectorized pre-tokenization: split batches of texts into the words within which byte-level BPE merges."""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex

from careledger.llm.texts import list_array, sizes_to_offsets
from careledger.llm.vocabularies import SPLIT_PATTERN

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
_LONG_WORD_THRESHOLD = 256
_WORD_LIST_TYPE = pa.list_(pa.binary())


def _build_character_classes() -> np.ndarray:
    """Classify each code point in the first four Unicode planes. Later planes have no letters, numbers or whitespace."""
    characters = "".join(map(chr, range(0x40000)))
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_BLANK, r"\p{White_Space}+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


_CHARACTER_CLASSES = _build_character_classes()


def split_by_pattern(texts: list[str], pattern: str) -> pa.ListArray:
    """Return each text's matches of ``pattern`` as bytes, using a vectorized fast path for ``SPLIT_PATTERN``."""
    if pattern != SPLIT_PATTERN:
        return pa.array(
            [[match[0] for match in regex.finditer(pattern, text)] for text in texts],
            _WORD_LIST_TYPE,
        )
    joined = "".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    classes = _CHARACTER_CLASSES.take(code_points, mode="clip")

    # A word is a run of one character class. The last whitespace character before a word is split from its own run
    # and, if it is a space, becomes the word's prefix.
    boundaries = np.ones(len(code_points) + 1, bool)
    boundaries[1:-1] = classes[1:] != classes[:-1]
    is_leading_whitespace = boundaries[1:] & (classes == _BLANK)
    is_leading_whitespace[text_offsets[text_offsets > 0] - 1] = False
    boundaries[:-1] |= is_leading_whitespace
    boundaries[1:] &= ~(is_leading_whitespace & (code_points == ord(" ")))
    boundaries[text_offsets] = True
    for offset, text in zip(text_offsets.tolist(), texts):
        for match in _CONTRACTION_PATTERN.finditer(text) if "'" in text else ():
            if boundaries[offset + match.start()]:
                (
                    boundaries[offset + match.start() + 1],
                    boundaries[offset + match.end()],
                ) = (False, True)

    data = joined.encode()
    boundaries = np.flatnonzero(boundaries)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80)
    buffers = [
        None,
        pa.py_buffer(byte_offsets[boundaries].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return list_array(
        np.diff(np.searchsorted(boundaries, text_offsets)),
        pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers),
    )


class TokenBoundaryFinder:
    """Finds positions in a word that no token can span, so splitting there does not change the BPE result.

    A token spanning a position must either equal the byte bigram around it or contain one of the two trigrams around it.
    """

    def __init__(self, tokens: Iterable[bytes]) -> None:
        ngrams = {
            token[start : start + 3]
            for token in tokens
            for start in range(max(len(token) - 2, 1))
        }
        self._pairs, self._triples = (
            np.array(
                [int.from_bytes(ngram) for ngram in ngrams if len(ngram) == size],
                np.int32,
            )
            for size in (2, 3)
        )

    def cut(self, words: list[bytes]) -> pa.ListArray:
        """Return the parts of each word. Only long words are split, keeping merge cost roughly linear in word length."""
        return pa.array(
            [
                self._parts(word) if len(word) > _LONG_WORD_THRESHOLD else [word]
                for word in words
            ],
            _WORD_LIST_TYPE,
        )

    def _parts(self, word: bytes) -> list[bytes]:
        data = np.frombuffer(word, np.uint8).astype(np.int32)
        bigrams = data[:-1] << 8 | data[1:]
        is_known_trigram = np.pad(
            np.isin(bigrams[:-1] << 8 | data[2:], self._triples), 1
        )
        boundaries = (
            np.flatnonzero(
                ~(
                    np.isin(bigrams, self._pairs)
                    | is_known_trigram[:-1]
                    | is_known_trigram[1:]
                )
            )
            + 1
        )
        return [
            word[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(word)])
        ]
