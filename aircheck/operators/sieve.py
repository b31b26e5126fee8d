"""Bloom filter prefiltering to avoid unnecessary shuffles and sorts of wide rows.

The relevant keys are computed from the key columns alone and added to a bounded-size Bloom filter. There are no
false negatives, and false positives just go through the exact computation, so the filter never affects results.
At tens of millions of keys it saturates, matches most rows and no longer saves work.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.sources.workspace import checkpointed

FILTER_WORDS = 2**20


def reduce_duplicates(
    df: DataFrame,
    key_cols: Sequence[str],
    deduplicate: Callable[[DataFrame], DataFrame],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Apply ``deduplicate`` only to rows that may have duplicate keys, so the remaining rows skip the shuffle.

    ``deduplicate`` must process each key independently and leave rows with a unique key unchanged.
    ``df`` is scanned three times and must be deterministic.
    """
    key_hash = F.xxhash64(*key_cols)
    duplicate_hashes = (
        df.groupBy(key_hash.alias("_code")).count().filter(F.col("count") > 1)
    )
    candidates, unique_rows = _split_by_bloom_filter(
        df, key_hash, duplicate_hashes, num_words
    )
    return unique_rows.unionByName(deduplicate(candidates))


def prefilter_earliest(
    df: DataFrame, key_cols: Sequence[str], time: str, num_words: int = FILTER_WORDS
) -> DataFrame:
    """Keep rows whose ``time`` is null or the earliest for their key, plus false positives. Scans ``df`` twice."""
    key_hash = F.xxhash64(*key_cols, time)
    min_times = df.groupBy(*key_cols, F.isnull(time)).agg(F.min(time).alias(time))
    candidates, _ = _split_by_bloom_filter(
        df, key_hash, min_times.select(key_hash.alias("_code")), num_words
    )
    return candidates


def _split_by_bloom_filter(
    df: DataFrame, key_hash: Column, target_hashes: DataFrame, num_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key_hash`` may be in ``target_hashes._code`` and definite non-matches."""

    def word_index(hash_col: Column) -> Column:
        return F.pmod(hash_col, F.lit(num_words))

    def bit_mask(hash_col: Column) -> Column:
        positions = (
            F.shiftrightunsigned(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (46, 52, 58)
        )
        first, second, third = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        )
        return first.bitwiseOR(second).bitwiseOR(third)

    bloom = target_hashes.groupBy(word_index(F.col("_code")).alias("_word")).agg(
        F.bit_or(bit_mask(F.col("_code"))).alias("_bits")
    )
    probed = df.withColumn("_code", key_hash).join(
        F.broadcast(checkpointed(bloom)),
        word_index(F.col("_code")) == F.col("_word"),
        "left",
    )
    is_hit = F.coalesce("_bits", F.lit(0)).bitwiseAND(
        bit_mask(F.col("_code"))
    ) == bit_mask(F.col("_code"))
    return probed.filter(is_hit).select(*df.columns), probed.filter(~is_hit).select(
        *df.columns
    )
