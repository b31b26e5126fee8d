"""Content-based and collaborative filtering recommendations from themes and airplay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.music import explode_artist_credits
from aircheck.functions.times import HOUR, period_number
from aircheck.ingest.stations import attach_network
from aircheck.operators.joins import join_aggregate, tiled_join
from aircheck.operators.minhash import find_similar_sets
from aircheck.operators.products import top_k_dot_products
from aircheck.operators.similarity import find_nearest_neighbours
from aircheck.sources.workspace import checkpointed


def _explode_show_themes(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate show snapshots, then explode them into show (``item``) and theme (``feature``) rows."""
    shows = snapshots.select(
        *columns, F.col("current_show.show_id").alias("item"), "themes"
    )
    return (
        shows.filter(F.isnotnull("item"))
        .distinct()
        .select(*columns, "item", F.explode("themes").alias("feature"))
    )


def find_similar_shows(
    snapshots: DataFrame, stations: DataFrame, count: int = 5
) -> DataFrame:
    """Return each show's ``count`` exact nearest neighbours within its network, by theme similarity."""
    show_features = attach_network(
        _explode_show_themes(snapshots, "station_id"), stations
    )
    return find_nearest_neighbours(
        show_features, count, scope=["network_id"]
    ).withColumnsRenamed(
        {"item": "show_id", "other": "similar_show_id", "shared": "shared_themes"}
    )


def find_similar_shows_approx(
    snapshots: DataFrame, count: int = 5, threshold: float = 0.5
) -> DataFrame:
    """Return up to ``count`` similarly themed shows per show across all networks. MinHash may miss some matches."""
    return find_similar_sets(
        _explode_show_themes(snapshots).distinct(), count, threshold
    ).withColumnsRenamed({"item": "show_id", "other": "similar_show_id"})


def _build_station_hour_key() -> Column:
    return F.struct(period_number("broadcast_start", HOUR).alias("hour"), "station_id")


def find_related_artists(
    broadcasts: DataFrame, count: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return each artist's ``count`` nearest neighbours by station-hour overlap."""
    plays = explode_artist_credits(broadcasts).filter(F.isnotnull("broadcast_start"))
    artist_features = plays.select(
        F.col("artist").alias("item"), _build_station_hour_key().alias("feature")
    )
    return find_nearest_neighbours(
        artist_features, count, min_shared=min_shared
    ).withColumnsRenamed(
        {"item": "artist", "other": "related_artist", "shared": "shared_slots"}
    )


def recommend_artists(broadcasts: DataFrame, count: int = 10) -> DataFrame:
    """Recommend the top ``count`` unplayed artists for each station, based on its airplay.

    Uses item-based collaborative filtering (Sarwar et al., 2001) with cosine similarity over station hours.
    A station's preference for an artist is its log-scaled play count, and a candidate's score is the sum of
    preference times similarity over all artists the station plays. Popular artists make the station-artist score
    matrix nearly dense, so only the top scores are materialised. ``because_of`` is the played artist with the
    largest contribution through a single station hour, with ties broken by ascending name.
    """
    plays = checkpointed(
        explode_artist_credits(broadcasts).select(
            "station_id", "broadcast_start", "artist"
        )
    )
    slots = (
        plays.filter(F.isnotnull("broadcast_start"))
        .select("artist", _build_station_hour_key().alias("slot"))
        .distinct()
    )
    weights = slots.groupBy("artist").agg(F.pow(F.count("*"), -0.5).alias("weight"))
    # Assign IDs in name order so that breaking ties by ID is equivalent to breaking them by name.
    artists = checkpointed(
        weights.orderBy("artist").withColumn("via", F.monotonically_increasing_id())
    )
    log_play_counts = plays.groupBy("station_id", "artist").agg(
        F.log1p(F.count("*")).alias("value")
    )
    preferences = checkpointed(
        log_play_counts.join(artists, "artist").withColumnRenamed("station_id", "row")
    )
    similarities = checkpointed(
        _compute_cosine_similarities(
            checkpointed(join_aggregate(slots, artists, "artist").drop("artist"))
        )
    )

    top_scores = top_k_dot_products(
        preferences.select("row", "via", "value"), similarities, count
    )
    recommendations = top_scores.join(
        artists.select(
            F.col("via").alias("column"), "artist", F.col("weight").alias("reach")
        ),
        "column",
    )
    seed_artists = preferences.select(
        "row",
        "via",
        (-F.col("value") * F.col("weight")).alias("cost"),
        F.col("artist").alias("by"),
    )
    return (
        recommendations.join(seed_artists, "row")
        .join(similarities.select("via", "column"), ["via", "column"])
        .groupBy(F.col("row").alias("station_id"), "place", "artist", "score")
        .agg(
            F.min_by("by", F.struct(F.col("cost") * F.col("reach"), "by")).alias(
                "because_of"
            )
        )
    )


def _compute_cosine_similarities(artist_slots: DataFrame) -> DataFrame:
    """Compute cosine similarity (``value``) for each artist pair (``via``, ``column``) sharing a station hour."""
    other_slots = artist_slots.select(
        "slot", F.col("via").alias("column"), F.col("weight").alias("other_weight")
    )
    pairs = tiled_join(artist_slots, other_slots, ["slot"]).filter(
        F.col("via") != F.col("column")
    )
    return pairs.groupBy("via", "column").agg(
        F.sum(F.col("weight") * F.col("other_weight")).alias("value")
    )
