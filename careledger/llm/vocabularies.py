"""Ready-made tokenizers. Their files are read once, where the application starts, and sent to the executors."""

import base64
import math
import os
from dataclasses import dataclass
from itertools import chain, filterfalse, pairwise
from pathlib import Path

import numpy as np
from tokenizers import AddedToken, Tokenizer

# The customary way to cut a text into the words within which byte-level BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# At about 130 bytes a word, these bound the memory of a worker's word cache.
MAX_CACHED_WORDS = 1_300_000
MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_CALL = 256
_WHITESPACE_TEST_TEXT = " One  word,\tthen two more .\n\nIt's 42 ! "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, which defaults to the environment variable ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class RankedBytes:
    """A byte-level BPE vocabulary: the rank of each piece, which is also its id, and the pattern of a word."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each single byte"
            )

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "RankedBytes":
        """Read a ``.tiktoken`` file, in which each line is a piece in base64 and its rank."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in lines}, pattern
        )

    def halves(self, piece: bytes) -> list[bytes]:
        """The two pieces whose merge makes this one, which a file of ranks leaves implicit; none if no merge does."""
        parts = [piece[place : place + 1] for place in range(len(piece))]
        while len(parts) > 2:
            ranks = [
                self.ranks.get(left + right, math.inf)
                for left, right in pairwise(parts)
            ]
            if min(ranks) == math.inf:
                return []
            place = ranks.index(min(ranks))
            parts[place] += parts.pop(place + 1)
        return parts if len(parts) == 2 else []

    def pieces(self) -> list[bytes | None]:
        """The piece of each id, or None for an id that is not in use."""
        by_rank = {rank: piece for piece, rank in self.ranks.items()}
        return [by_rank.get(rank) for rank in range(max(by_rank) + 1)]


class TextEncoder:
    """Encodes whole texts with a file of the ``tokenizers`` library. It adds no token, and never pads or truncates.

    As in that library, the string of a special token gets the token's id where it occurs in a text.
    """

    def __init__(self, path: str) -> None:
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 0xFFFF else "<u4"
        )

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as the bytes of an array of ``dtype``."""
        return [np.array(ids, self.dtype).tobytes() for ids in self._ids(texts)]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        # A task has one core, whereas the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class WordEncoder(TextEncoder):
    """Gives the same ids several times faster, for a tokenizer that drops white space and never merges across it.

    A text's ids are then those of its words in a row, so the library is asked only about words that are not in a
    bounded cache. A tokenizer to which spacing matters is refused.
    """

    def __init__(self, path: str, cached_words: int = MAX_CACHED_WORDS) -> None:
        super().__init__(path)
        expected = super().encode([_WHITESPACE_TEST_TEXT])
        # With the space as a token of its own, one call encodes many words and shows where each ends.
        self._tokenizer.add_tokens([AddedToken(" ", normalized=False)])
        self._space = self._tokenizer.token_to_id(" ")
        self._cached_words = cached_words
        self._known: dict[bytes, bytes] = {}
        if self.encode([_WHITESPACE_TEST_TEXT]) != expected:
            raise ValueError(f"{path} does not encode word by word; use TextEncoder")

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [text.encode().split() for text in texts]
        new = list(
            set(filterfalse(self._known.__contains__, chain.from_iterable(split)))
        )
        self._learn(new)
        encoded = [b"".join(map(self._known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > MAX_CACHED_WORD_BYTES:
                del self._known[word]
        # The later a word first turns up, the rarer it is, so the latest make way.
        while len(self._known) > self._cached_words:
            self._known.popitem()
        return encoded

    def _learn(self, words: list[bytes]) -> None:
        runs = (
            words[first : first + _WORDS_PER_CALL]
            for first in range(0, len(words), _WORDS_PER_CALL)
        )
        ids = np.fromiter(
            chain.from_iterable(
                self._ids([b" ".join([*run, b""]).decode() for run in runs])
            ),
            self.dtype,
        )
        packed, width = ids.tobytes(), self.dtype.itemsize
        spaces = [-width, *(np.flatnonzero(ids == self._space) * width).tolist()]
        self._known.update(
            zip(
                words,
                [packed[left + width : right] for left, right in pairwise(spaces)],
                strict=True,
            )
        )
