"""Editorial analytics for episodes: person mentions, sentiment and new podcast detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.search import tokenize_episodes
from aircheck.functions.text import tokens
from aircheck.ingest.history import SNAPSHOT_ORDER
from aircheck.operators.ranking import earliest


def find_person_mentions(episodes: DataFrame, personalities: DataFrame) -> DataFrame:
    """Find episodes whose title or description contains a person's full name as an exact phrase.

    Text and name tokens are joined on the term, then grouped by the implied start position of the name. A group
    containing every token of the name is a match. This avoids a cross join between texts and names.
    """
    name_tokens = personalities.select(
        "person_id", tokens("full_name").alias("name")
    ).select(
        "person_id",
        F.size("name").alias("words"),
        F.posexplode("name").alias("offset", "term"),
    )
    return (
        tokenize_episodes(episodes)
        .join(name_tokens, "term")
        .groupBy(
            "person_id",
            "words",
            "episode_id",
            "show_id",
            "in_title",
            F.col("position") - F.col("offset"),
        )
        .count()
        .filter(F.col("count") == F.col("words"))
        .groupBy("person_id", "episode_id", "show_id")
        .agg(
            F.bool_or("in_title").alias("in_title"),
            F.bool_or(~F.col("in_title")).alias("in_description"),
        )
    )


def sentiment(episodes: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each description by summing its word polarities, and label it positive, negative or neutral."""
    score = F.col("score")
    return (
        episodes.filter(F.isnotnull("description"))
        .select("episode_id", F.explode_outer(tokens("description")).alias("word"))
        .join(lexicon.select("word", "polarity"), "word", "left")
        .groupBy("episode_id")
        .agg(
            F.count("word").alias("tokens"),
            F.count("polarity").alias("scored_tokens"),
            F.coalesce(F.sum("polarity"), F.lit(0)).alias("score"),
        )
        .withColumn(
            "sentiment",
            F.when(score > 0, "positive")
            .when(score < 0, "negative")
            .otherwise("neutral"),
        )
    )


def find_new_podcasts(snapshots: DataFrame, registry: DataFrame) -> DataFrame:
    """Find podcast episodes missing from the registry, using the earliest snapshot of each."""
    podcasts = snapshots.filter(F.isnotnull("podcast_episode.id")).withColumn(
        "podcast_id", F.col("podcast_episode.id")
    )
    return (
        earliest(podcasts, ["podcast_id"], SNAPSHOT_ORDER)
        .join(registry, "podcast_id", "left_anti")
        .select(
            "podcast_id",
            F.col("snapshot_time").alias("first_seen"),
            "station_id",
            "current_show.show_id",
            "podcast_episode.title",
            "podcast_episode.audio_url",
            F.col("podcast_episode.duration").alias("duration_s"),
        )
    )
