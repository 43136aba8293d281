"""A size-bounded Bloom filter for pruning non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import ColumnOrName

# From 64 KB to 32 MB. Exceeding the capacity only raises the false positive rate, so more rows reach the join.
MIN_WORDS = 1 << 13
MAX_WORDS = 1 << 22
# A key's low bits select a 64-bit word, and the 6-bit fields at these offsets select the bits to set in it.
_BIT_SHIFTS = (40, 48, 56)


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter over 64-bit hash keys. False positives are possible, but false negatives are not."""

    words: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "BloomFilter":
        """Build a filter from a column of a materialized table. Spark sets the bits; only the words are collected."""
        num_words = min(max(1 << df.count().bit_length(), MIN_WORDS), MAX_WORDS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        words_df = df.groupBy(F.expr(f"int({key} & {num_words - 1}) AS word")).agg(
            F.expr(f"bit_or({mask_sql}) AS bits")
        )
        indices, values = (column.to_numpy() for column in words_df.toArrow().columns)
        words = np.zeros(num_words, np.int64)
        words[indices] = values
        return cls(words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that might be in the filter."""
        words = self.words[keys & len(self.words) - 1]
        return (
            np.bitwise_and.reduce(
                [words >> (keys >> shift & 63) for shift in _BIT_SHIFTS]
            )
            & 1
            == 1
        )

    def admits(self, key: ColumnOrName) -> Column:
        """Return whether the key might be in the filter. The key column must not contain nulls."""

        def probe(keys: pa.Array) -> pa.Array:
            return pa.array(self.may_hold(keys.to_numpy()))

        return F.arrow_udf(probe, "boolean")(key)
