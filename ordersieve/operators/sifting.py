"""Use a Bloom filter to keep rows that cannot match out of a shuffle.

The filter size is capped by ``get_broadcast_limit``, and it stays selective up to about 100,000 keys
per megabyte of that limit. More keys raise the false positive rate, which costs time but does not
affect results.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from ordersieve.operators.skew import get_broadcast_limit
from ordersieve.workspace import checkpoint

_KEYS_PER_FILTER_WORD = 6
# Approximate size of one filter word, which is stored as a row in the broadcast hash table.
_BYTES_PER_FILTER_WORD = 64


def split_by_bloom_filter(
    df: DataFrame, key_hash: Column, lookup_hashes_df: DataFrame, expected_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose 64-bit hash may be in ``lookup_hashes_df`` and all other rows.

    ``lookup_hashes_df`` has one column and about ``expected_keys`` rows, and is evaluated eagerly.
    """
    max_words = max(get_broadcast_limit(df.sparkSession) // _BYTES_PER_FILTER_WORD, 1)
    num_words = min(expected_keys // _KEYS_PER_FILTER_WORD + 1, max_words)
    by_word = lookup_hashes_df.toDF("hashed").groupBy(
        pmod("hashed", num_words).alias("_word")
    )
    bloom_df = broadcast(
        checkpoint(by_word.agg(bit_or(_bloom_mask(col("hashed"))).alias("_bits")))
    )
    mask = _bloom_mask(key_hash)
    may_match = col("_word") == pmod(key_hash, num_words)
    may_match &= col("_bits").bitwiseAND(mask) == mask
    return df.join(bloom_df, may_match, "left_semi"), df.join(
        bloom_df, may_match, "left_anti"
    )


def _bloom_mask(key_hash: Column) -> Column:
    return reduce(
        Column.bitwiseOR,
        [_single_bit_mask(shiftright(key_hash, shift)) for shift in (40, 46, 52, 58)],
    )


def _single_bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with one bit set, at the position given by the low six bits of ``value``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
