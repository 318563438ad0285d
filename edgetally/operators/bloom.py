"""Bloom filter for pruning most non-matching rows before a join shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words. The false positive rate is 3% at eight million keys.
_WORDS = 2**20
_BITS_PER_KEY = 4


def with_possible_match(
    rows: DataFrame, build_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true if the row's ``key`` may be in ``build_df``. There are no false negatives.

    Uses a blocked Bloom filter stored as a broadcast table of words. If the filter is saturated,
    most rows are flagged, which affects performance but not correctness.
    """
    word_index = F.pmod(F.hash(key), F.lit(_WORDS))
    bit_positions = [
        F.pmod(F.xxhash64(F.lit(seed), key), F.lit(64)).cast("int")
        for seed in range(_BITS_PER_KEY)
    ]
    mask = reduce(
        Column.bitwiseOR,
        [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ],
    )
    bloom_filter = build_df.groupBy(word_index.alias("bloom_word")).agg(
        F.bit_or(mask).alias("bloom_bits")
    )
    return (
        rows.withColumn("bloom_word", word_index)
        .join(F.broadcast(bloom_filter), "bloom_word", "left")
        .withColumn(flag_col, F.col("bloom_bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop("bloom_word", "bloom_bits")
    )
