"""Bloom filter utilities that separate the few rows that require a shuffle from the many that can skip it.

Keys are hashed into a fixed-size bitmap, which is broadcast. A false positive only causes a row to be shuffled
unnecessarily, so results remain exact even when the bitmap is saturated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum number of 64-bit words in the bitmap, stored one per row.
FILTER_WORDS = 2**21


def split_by_keys(
    rows: DataFrame, keys_df: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches with ``keys_df`` and definite non-matches."""
    cast_key_cols = [
        col(col_name).cast(rows.schema[col_name].dataType) for col_name in key_cols
    ]
    return _split_by_bloom_filter(
        rows, key_cols, keys_df.select(xxhash64(*cast_key_cols).alias("hash"))
    )


def split_duplicate_candidates(
    rows: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible duplicates and rows with a guaranteed unique key. ``rows`` should be a scan."""
    hash_counts_df = rows.groupBy(xxhash64(*key_cols).alias("hash")).count()
    return _split_by_bloom_filter(
        rows, key_cols, hash_counts_df.filter(col("count") > 1)
    )


def _split_by_bloom_filter(
    rows: DataFrame, key_cols: Sequence[str], hash_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    def word_index(key_hash: Column) -> Column:
        return pmod(shiftright(key_hash, 6), FILTER_WORDS)

    def bit_mask(key_hash: Column) -> Column:
        return call_function(
            "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
        )

    bitmap_df = hash_df.groupBy(word_index(col("hash")).alias("_word")).agg(
        bit_or(bit_mask(col("hash"))).alias("_bits")
    )
    joined_df = rows.join(
        broadcast(bitmap_df), word_index(xxhash64(*key_cols)) == col("_word"), "left"
    )
    is_bit_set = (
        coalesce("_bits", lit(0)).bitwiseAND(bit_mask(xxhash64(*key_cols))) != 0
    )
    return joined_df.filter(is_bit_set).drop("_word", "_bits"), joined_df.filter(
        ~is_bit_set
    ).drop("_word", "_bits")
