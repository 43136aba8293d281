"""Compact document fingerprints using b-bit one-permutation MinHash, with built-in expressions and no shuffle.

See Li, Owen and Zhang, "One Permutation Hashing" (2012); Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing" (2017); and Li and König, "b-Bit Minwise Hashing" (2010).
"""

import hashlib
import json
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName
from careledger.llm.texts import let, sanitize_text


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash parameters: ``bins`` bins of ``bits`` bits each, computed over shingles of ``shingle_words`` words.

    Text is lowercased and split on whitespace. A text with too few words is treated as a single shingle, so null,
    empty and blank texts share one distinct fingerprint. Fingerprints are comparable only if they use the same config.
    """

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if (
            self.bits not in (1, 2, 4, 8, 16)
            or self.bins.bit_count() != 1
            or self.bins * self.bits < 64
        ):
            raise ValueError(
                "bins and bits must be powers of two, bits at most 16, and their product at least 64"
            )
        if self.shingle_words < 1:
            raise ValueError("shingle_words must be positive")

    def fingerprint(self, text: ColumnOrName) -> Column:
        """Compute the fingerprint of the full text, packed into an array of 64-bit integers."""
        words = F.array_remove(F.split(F.lower(sanitize_text(text)), r"\s+"), "")
        minima = let(F.sort_array(let(words, self._shingle_hashes)), self._bin_minima)
        return let(let(minima, self._densified), self._packed)

    def similarity(self, left: ColumnOrName, right: ColumnOrName) -> Column:
        """Estimate the Jaccard similarity (0 to 1) of two texts' shingles. Returns null if either fingerprint is null.

        The estimate corrects for bins with different minima colliding with probability ``1 / 2 ** bits``.
        """
        low_bit_mask = sum(1 << shift for shift in range(0, 64, self.bits))

        def count_mismatches(left_word: Column, right_word: Column) -> Column:
            shifted = (
                F.shiftrightunsigned(left_word.bitwiseXOR(right_word), shift)
                for shift in range(self.bits)
            )
            folded = reduce(lambda a, b: a.bitwiseOR(b), shifted)
            return F.bit_count(
                folded if self.bits == 1 else folded.bitwiseAND(low_bit_mask)
            )

        mismatches = F.aggregate(
            F.zip_with(left, right, count_mismatches), F.lit(0), lambda acc, x: acc + x
        )
        estimate = 1 - mismatches / (self.bins * (1 - 2.0**-self.bits))
        return let(estimate, lambda value: F.when(value < 0, 0.0).otherwise(value))

    def _shingle_hashes(self, words: Column) -> Column:
        num_shingles = F.greatest(F.size(words) - self.shingle_words + 1, F.lit(1))
        shifted = (
            F.slice(words, offset + 1, num_shingles)
            for offset in range(self.shingle_words)
        )
        hashes = F.transform(
            F.arrays_zip(*shifted), lambda shingle: F.xxhash64(shingle)
        )
        return F.when(F.size(words) > 0, hashes).otherwise(
            F.array(F.xxhash64(F.lit("")))
        )

    def _bin(self, hash_value: Column) -> Column:
        """Return the bin index of a hash. Uses the leading bits so that sorting groups hashes by bin."""
        return F.shiftrightunsigned(hash_value, 65 - self.bins.bit_length())

    def _bin_minima(self, sorted_hashes: Column) -> Column:
        return F.filter(
            sorted_hashes,
            lambda value, i: ~self._bin(
                value.bitwiseXOR(F.get(sorted_hashes, i - 1))
            ).eqNullSafe(0),
        )

    def _densified(self, minima: Column) -> Column:
        """Return a value for every bin, filling each empty bin from the first non-empty bin in its probe sequence."""
        probes = F.from_json(
            F.lit(
                json.dumps([self._probes(bin_index) for bin_index in range(self.bins)])
            ),
            "array<array<int>>",
        )

        def fill_bins(nonempty_bins: Column) -> Column:
            def get_minimum(target_bin: Column) -> Column:
                return F.get(minima, F.array_position(nonempty_bins, target_bin) - 1)

            def get_bin_value(probe_order: Column, bin_index: Column) -> Column:
                # Rehash with the bin index so that bins filled from the same value have independent collisions.
                return F.xxhash64(
                    F.coalesce(
                        get_minimum(bin_index),
                        get_minimum(F.array_intersect(probe_order, nonempty_bins)[0]),
                    ),
                    bin_index,
                )

            return F.transform(probes, get_bin_value)

        return let(
            F.transform(minima, lambda value: self._bin(value).cast("int")), fill_bins
        )

    def _probes(self, bin_index: int) -> list[int]:
        """Return a bin's probe sequence: a permutation of all bins, built by hashing (bin, attempt) repeatedly."""
        seen_bins: dict[int, None] = {}
        for attempt in count():
            digest = hashlib.blake2b(
                f"{bin_index},{attempt}".encode(), digest_size=4
            ).digest()
            seen_bins[int.from_bytes(digest) % self.bins] = None
            if len(seen_bins) == self.bins:
                return list(seen_bins)

    def _packed(self, values: Column) -> Column:
        lanes = 64 // self.bits
        mask = (1 << self.bits) - 1

        def pack_word(start: Column) -> Column:
            shifted = (
                F.shiftleft(values[start + lane].bitwiseAND(mask), lane * self.bits)
                for lane in range(lanes)
            )
            return reduce(lambda a, b: a.bitwiseOR(b), shifted)

        return F.transform(
            F.sequence(F.lit(0), F.lit(self.bins - 1), F.lit(lanes)), pack_word
        )


def fingerprint_documents(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from ``text``. Duplicate rows are preserved."""
    return docs.withColumn("fingerprint", config.fingerprint("text"))


def fingerprint_to_hex(fingerprint: ColumnOrName) -> Column:
    """Format a fingerprint as a lowercase hex string."""
    return F.lower(
        F.array_join(
            F.transform(fingerprint, lambda word: F.lpad(F.hex(word), 16, "0")), ""
        )
    )
