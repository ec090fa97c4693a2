"""A Bloom filter backed by a small DataFrame, used to drop most unmatched rows before a shuffle join."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Caps the broadcast bitset at 16 MB. Above roughly 16 keys per word, the false positive rate exceeds 1/6.
MAX_WORDS = 1 << 21
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 16
_BITS_PER_KEY = 4


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) that stores each key's bits in one 64-bit word."""

    key: str
    n_words: int
    words: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_words: int = MAX_WORDS
    ) -> BloomFilter | None:
        """Build a filter from a materialized table's keys, or return None if the row count exceeds its capacity."""
        n_rows = df.count()
        if n_rows > MOST_KEYS_PER_WORD * max_words:
            return None
        n_words = min(n_rows // KEYS_PER_WORD + 1, max_words)
        words = df.groupBy(_word_index(key, n_words).alias("_word")).agg(
            bit_or(_bit_mask(key)).alias("_bits")
        )
        return cls(key, n_words, words)

    def sift(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives, without a shuffle."""
        all_bits_set = _bit_mask(self.key).bitwiseAND(bitwise_not("_bits")) == 0
        word_matches = col("_word") == _word_index(self.key, self.n_words)
        return df.join(broadcast(self.words), word_matches & all_bits_set, "left_semi")


def _word_index(key: str, n_words: int) -> Column:
    return shiftrightunsigned(xxhash64(key), 6 * _BITS_PER_KEY) % n_words


def _bit_mask(key: str) -> Column:
    positions = (
        shiftright(xxhash64(key), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
