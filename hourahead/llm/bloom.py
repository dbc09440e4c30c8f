"""A Bloom filter built with the DataFrame API, used to prefilter rows before a shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter uses one 64-bit word per key, capped at 32 MB so that it can be broadcast.
MAX_WORDS = 1 << 22
_WORDS_PER_ROW = 16
_BITS_PER_KEY = 4
_BIT_NUMBER_WIDTH = 6


class BloomFilter:
    """Approximate membership test of column `key` against a set of `n_keys` keys.

    There are no false negatives. The false positive rate is about 1 in 5,000 for up to 4 million
    keys, 1 in 30 for 35 million, and nearly 100% for a billion. Use it only as an optimization:
    downstream logic must handle false positives correctly.
    """

    def __init__(self, keys: DataFrame, key: str, n_keys: int):
        self._key = key
        self._n_rows = min(n_keys, MAX_WORDS) // _WORDS_PER_ROW + 1
        words = (
            F.bit_or(F.when(_word_number() == word_idx, _bit_mask()).otherwise(0))
            for word_idx in range(_WORDS_PER_ROW)
        )
        self._table = (
            self._hashed(keys).groupBy("_row").agg(F.array(*words).alias("_words"))
        )

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that is false where the key is definitely not in the filter."""
        joined_df = self._hashed(rows).join(F.broadcast(self._table), "_row", "left")
        may_match = (
            F.get("_words", _word_number())
            .bitwiseAND(_bit_mask())
            .eqNullSafe(_bit_mask())
        )
        return joined_df.select(*rows.columns, may_match.alias(flag_col))

    def filter(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self.mark(rows, "_passes").filter("_passes").drop("_passes")

    def _hashed(self, rows: DataFrame) -> DataFrame:
        hashed_df = rows.withColumn("_hash", F.xxhash64(self._key))
        row_idx = F.shiftright(F.shiftrightunsigned("_hash", 32) * self._n_rows, 32)
        return hashed_df.withColumn("_row", row_idx)


def _hash_field(index: int, n_values: int) -> Column:
    return (
        F.shiftright("_hash", index * _BIT_NUMBER_WIDTH)
        .bitwiseAND(n_values - 1)
        .cast("int")
    )


def _word_number() -> Column:
    return _hash_field(_BITS_PER_KEY, _WORDS_PER_ROW)


def _bit_mask() -> Column:
    one = F.lit(1).cast("long")
    bits = (
        F.call_function("shiftleft", one, _hash_field(i, 64))
        for i in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
