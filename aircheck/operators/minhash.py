"""Set similarity search using MinHash LSH banding (Broder, 1997; Indyk and Motwani, 1998)."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.operators.joins import tiled_join
from aircheck.operators.ranking import top_k_per_group
from aircheck.operators.rows import with_column_evaluated_once
from aircheck.operators.similarity import jaccard
from aircheck.sources.workspace import checkpointed

TIER_GROWTH = 16


def find_similar_sets(
    item_features: DataFrame,
    k: int,
    threshold: float,
    miss_rate: float = 0.01,
    band_size: int = 3,
    tier_growth: int = TIER_GROWTH,
) -> DataFrame:
    """Find up to ``k`` matches per item with an exact ``jaccard`` similarity of at least ``threshold``.

    ``item_features`` has one row per (``item``, ``feature``). The only errors are false negatives: a pair exactly at
    the threshold shares no bucket with probability at most ``miss_rate``. A larger ``band_size`` reduces chance
    collisions but requires more bands.

    Each bucket's items are hashed into tiers that grow by a factor of ``tier_growth``. An item probes the tiers
    in order and stops early once it has ``k`` matches. A large cluster of near-duplicates therefore costs only a
    few comparisons per item, while an item with too few matches scans its buckets in full.
    """
    sets = checkpointed(
        item_features.groupBy("item").agg(
            F.collect_set(F.xxhash64("feature")).alias("features")
        )
    )
    num_bands = compute_band_count(band_size, threshold, miss_rate)
    entries = sets.withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(num_bands))))
    entries = checkpointed(
        entries.select(
            "item", F.size("features").alias("size"), _bucket(band_size).alias("bucket")
        )
    )
    bucket_sizes = checkpointed(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    (max_bucket_size,) = bucket_sizes.agg(F.max("count")).first()
    candidates = entries.join(bucket_sizes, "bucket").select(
        "bucket",
        F.col("item").alias("other"),
        F.col("size").alias("other_size"),
        F.pmod(F.xxhash64("item", "bucket"), F.col("count")).alias("seat"),
    )

    def probe_tier(probes: DataFrame, start: int, end: int) -> DataFrame:
        probes = probes.join(
            bucket_sizes.filter(F.col("count") > start), "bucket", "left_semi"
        )
        return _verified(
            probes,
            candidates.filter(F.col("seat").between(start, end - 1)),
            sets,
            threshold,
        )

    tier_end = tier_growth
    matches = _top_k_by_jaccard(probe_tier(entries, 0, tier_end), k)
    while tier_end < (max_bucket_size or 0):
        matches = checkpointed(matches)
        pending = entries.join(matches.filter(F.col("place") == k), "item", "left_anti")
        matches = _top_k_by_jaccard(
            matches.drop("place").unionByName(
                probe_tier(pending, tier_end, tier_end * tier_growth)
            ),
            k,
        )
        tier_end *= tier_growth
    return matches.drop("place")


def compute_band_count(band_size: int, threshold: float, miss_rate: float) -> int:
    """Return the number of bands needed to keep the false negative rate at ``threshold`` within ``miss_rate``."""
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie strictly between 0 and 1.")
    return math.ceil(math.log(miss_rate) / math.log1p(-(threshold**band_size)))


def _bucket(band_size: int) -> Column:
    def compute_minhash(hash_index: int) -> Column:
        return F.array_min(
            F.transform(
                "features",
                lambda feature: F.xxhash64(feature, "band", F.lit(hash_index)),
            )
        )

    return F.xxhash64(*map(compute_minhash, range(band_size)))


def _verified(
    probes: DataFrame, candidates: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    size = F.col("size")
    other_size = F.col("other_size")
    size_filtered = tiled_join(probes, candidates, ["bucket"]).filter(
        (F.col("item") != F.col("other"))
        & (F.least(size, other_size) / F.greatest(size, other_size) >= threshold)
    )
    pairs = size_filtered.select("item", "size", "other", "other_size").distinct()
    pairs_with_sets = pairs.join(sets.toDF("other", "other_features"), "other").join(
        sets, "item"
    )
    return (
        with_column_evaluated_once(
            pairs_with_sets,
            "shared",
            F.size(F.array_intersect("features", "other_features")),
        )
        .select(
            "item", "other", jaccard(F.col("shared"), size, other_size).alias("jaccard")
        )
        .filter(F.col("jaccard") >= threshold)
    )


def _top_k_by_jaccard(pairs: DataFrame, k: int) -> DataFrame:
    return top_k_per_group(pairs.distinct(), ["item"], [F.desc("jaccard"), "other"], k)
