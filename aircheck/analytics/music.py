"""Artist and track airplay reports. Names are matched exactly as stations provide them, without normalisation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions.content import MUSIC, airtime_s, get_credited_artists, is_type
from aircheck.functions.times import HOUR, floor_time, utc_date
from aircheck.operators.ranking import top_k_per_group

# 2**14 registers per sketch give a standard error of 0.8 %.
_HLL_LG_CONFIG_K = 14


def explode_artist_credits(broadcasts: DataFrame) -> DataFrame:
    """Explode music broadcasts into one row per credited ``artist``."""
    return broadcasts.filter(is_type(MUSIC)).withColumn(
        "artist", F.explode(get_credited_artists())
    )


def _filter_music_with_start_time(df: DataFrame) -> DataFrame:
    return df.filter(is_type(MUSIC) & F.isnotnull("broadcast_start"))


def get_top_artists(broadcasts: DataFrame, count: int = 10) -> DataFrame:
    """Return each station's ``count`` most played artists. A track's full airtime counts for every credited artist."""
    airplay = (
        explode_artist_credits(broadcasts)
        .groupBy("station_id", "artist")
        .agg(
            F.count("*").alias("plays"),
            airtime_s().alias("airtime_s"),
            F.count_distinct("current_track.id").alias("tracks"),
        )
    )
    ranked = top_k_per_group(
        airplay, ["station_id"], [F.desc("plays"), F.desc("airtime_s"), "artist"], count
    )
    return ranked.select(
        "station_id", "place", "artist", "plays", "airtime_s", "tracks"
    )


def compute_diversity(broadcasts: DataFrame) -> DataFrame:
    """Compute play counts and exact distinct artist and track counts per station and hour."""
    return (
        _filter_music_with_start_time(broadcasts)
        .select(
            "station_id",
            floor_time("broadcast_start", HOUR).alias("hour_start"),
            F.col("current_track.id").alias("track_id"),
            F.posexplode_outer(get_credited_artists()).alias("position", "artist"),
        )
        .groupBy("station_id", "hour_start")
        .agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("plays"),
            F.count_distinct("artist").alias("unique_artists"),
            F.count_distinct("track_id").alias("unique_tracks"),
        )
        .withColumn("artists_per_play", F.col("unique_artists") / F.col("plays"))
    )


def estimate_diversity(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct artist and track counts per ``station_brand``, daily and overall (period ``all``).

    HyperLogLog sketches ignore duplicates, so the snapshots need no deduplication, and the overall estimate is the
    union of the daily sketches. Only sketches are shuffled.
    """

    def estimate_cardinality(sketch_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(sketch_col)).alias(sketch_col)

    return (
        _filter_music_with_start_time(snapshots)
        .withColumn("artist", F.explode_outer("current_track.artists"))
        .groupBy("station_brand", utc_date("broadcast_start").alias("day"))
        .agg(
            F.hll_sketch_agg(
                F.nullif(F.col("artist"), F.lit("")), _HLL_LG_CONFIG_K
            ).alias("artists"),
            # HLL sketches skip empty strings, so add a prefix to ensure an empty track ID is still counted.
            F.hll_sketch_agg(
                F.concat(F.lit("#"), "current_track.id"), _HLL_LG_CONFIG_K
            ).alias("tracks"),
        )
        .withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("station_brand", "period")
        .agg(estimate_cardinality("artists"), estimate_cardinality("tracks"))
    )
