"""A Bloom filter stored as a DataFrame, built with an aggregation and probed with a join.

Spark's built-in Bloom filter is a single value that one task merges and every task loads, which does not scale to
billions of keys. In this *split block* filter, each key sets two bits in each word of one 256-bit block.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadstead.functions.columns import quoted

WORDS = ("word_0", "word_1", "word_2", "word_3")

# Gives 16 bits per key (20 including the block index) and a false positive rate of about 0.13%.
KEYS_PER_BLOCK = 16


def _block(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks)).alias("block")


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's two-bit mask for each word. Each bit position comes from six bits of a second hash."""

    def bit_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64('bits', {quoted(key)}), {6 * index}) & 63))"

    return {
        word: F.expr(f"{bit_sql(2 * i)} | {bit_sql(2 * i + 1)}")
        for i, word in enumerate(WORDS)
    }


def required_blocks(distinct_keys: int) -> int:
    """Return the number of blocks needed for an approximate distinct key count."""
    return max(1, math.ceil(distinct_keys / KEYS_PER_BLOCK))


def build_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter with one row per non-empty block. Duplicate keys do not affect the result."""
    return df.groupBy(_block(key, num_blocks)).agg(
        *[F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()]
    )


def merge_filters(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the union of two Bloom filters of the same size."""
    return (
        left.unionByName(right)
        .groupBy("block")
        .agg(*[F.bit_or(word).alias(word) for word in WORDS])
    )


def false_positive_rate(bloom_df: DataFrame, num_blocks: int) -> float:
    """Estimate the filter's false positive rate from the number of bits set."""
    block_rate = math.prod((F.bit_count(word) / 64) ** 2 for word in WORDS)
    return (bloom_df.agg(F.sum(block_rate)).first()[0] or 0.0) / num_blocks


def probe_filter(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int, output_col: str
) -> DataFrame:
    """Add `output_col`: false if the key is definitely not in the filter, else true. `df` has one row per key."""
    might_contain = F.lit(True)
    for word, mask in _bit_masks(key).items():
        might_contain &= F.col(word).bitwiseAND(mask).eqNullSafe(mask)
    joined = df.select("*", _block(key, num_blocks)).join(bloom_df, "block", "left")
    return joined.select(*df.columns, might_contain.alias(output_col))
