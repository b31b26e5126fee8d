"""Airtime reports for stations and brands. All reports count deduplicated broadcasts, not snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.analytics.monitoring import build_percentile_exprs
from aircheck.functions.content import (
    BLANK,
    MUSIC,
    SHOW,
    airtime_s,
    duration_s,
    is_located,
    is_type,
)
from aircheck.functions.times import (
    HOUR,
    add_seconds,
    period_number,
    period_start,
    utc_date,
)
from aircheck.operators.rows import explode_range
from aircheck.sources.workspace import checkpointed

_CONTENT_TYPE_BY_ALIAS = {"shows": SHOW, "tracks": MUSIC, "blanks": BLANK}


def _build_type_count_exprs(*aliases: str) -> list[Column]:
    return [
        F.count_if(is_type(_CONTENT_TYPE_BY_ALIAS[alias])).alias(alias)
        for alias in aliases
    ]


def compute_airtime_metrics(
    broadcasts: DataFrame, by: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Compute counts and total and mean durations per group. Overlapping broadcasts are each counted in full."""
    return broadcasts.groupBy(*by).agg(
        F.count("*").alias("broadcasts"),
        *_build_type_count_exprs("shows"),
        F.count(duration_s()).alias("timed"),
        airtime_s().alias("airtime_s"),
        F.avg(duration_s()).alias("mean_duration_s"),
        F.avg(F.when(is_type(SHOW), duration_s())).alias("mean_show_duration_s"),
    )


def brand_airtime(broadcasts: DataFrame) -> DataFrame:
    """Compute station counts, broadcast counts and airtime per ``station_brand`` and content type."""
    return broadcasts.groupBy("station_brand", "content_type").agg(
        F.count_distinct("station_id").alias("stations"),
        F.count("*").alias("broadcasts"),
        airtime_s().alias("airtime_s"),
        F.avg(duration_s()).alias("mean_duration_s"),
    )


def compute_music_talk_ratio(
    broadcasts: DataFrame, by: Sequence[str] = ("station_id",)
) -> DataFrame:
    """Compute music-to-talk ratios per group, by count and airtime. Blanks are reported but excluded from both."""
    totals = broadcasts.groupBy(*by).agg(
        *_build_type_count_exprs("tracks", "shows", "blanks"),
        airtime_s(is_type(MUSIC)).alias("music_s"),
        airtime_s(is_type(SHOW)).alias("talk_s"),
        airtime_s(is_type(BLANK)).alias("blank_s"),
    )
    return totals.withColumns(
        {
            "count_ratio": F.try_divide("tracks", "shows"),
            "airtime_ratio": F.try_divide("music_s", "talk_s"),
        }
    )


def compute_content_distribution(broadcasts: DataFrame) -> DataFrame:
    """Count broadcasts by station and content type, with subtotals and each row's share of its parent level."""
    counts = checkpointed(broadcasts.groupBy("station_id", "content_type").count())
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("broadcasts"))
    is_subtotal = F.col("level") == "station"
    station_total = F.max("broadcasts").over(Window.partitionBy("station_id"))
    by_station = (
        counts.groupingSets(
            [["station_id", "content_type"], ["station_id"]],
            "station_id",
            "content_type",
        )
        .agg(
            F.when(F.grouping("content_type") == 1, "station")
            .otherwise("detail")
            .alias("level"),
            F.sum("count").alias("broadcasts"),
        )
        .withColumn(
            "share",
            F.col("broadcasts")
            / F.when(is_subtotal, total.scalar()).otherwise(station_total),
        )
    )
    grand_total = total.withColumns({"level": F.lit("total"), "share": F.lit(1.0)})
    return by_station.unionByName(grand_total, allowMissingColumns=True).select(
        "level", "station_id", "content_type", "broadcasts", "share"
    )


def compute_start_time_histogram(
    broadcasts: DataFrame, period_s: int = HOUR
) -> DataFrame:
    """Count broadcast starts per period, zero-filling missing periods between the first and the last."""
    counts = checkpointed(
        broadcasts.filter(F.isnotnull("broadcast_start"))
        .groupBy(period_number("broadcast_start", period_s).alias("period"))
        .agg(
            F.count("*").alias("broadcasts"),
            *_build_type_count_exprs(*_CONTENT_TYPE_BY_ALIAS),
        )
    )
    bounds = counts.agg(F.min("period").alias("first"), F.max("period").alias("last"))
    return (
        explode_range(bounds, "period", F.col("first"), F.col("last"))
        .join(counts, "period", "left")
        .select(
            period_start(F.col("period"), period_s).alias("period_start"),
            "broadcasts",
            *_CONTENT_TYPE_BY_ALIAS,
        )
        .fillna(0)
    )


def compute_hourly_airtime(
    broadcasts: DataFrame, by: Sequence[str] = ("station_brand", "content_type")
) -> DataFrame:
    """Compute airtime in seconds per hour and group, splitting each broadcast across the hours it spans."""
    valid_broadcasts = broadcasts.filter(
        F.col("broadcast_end") > F.col("broadcast_start")
    )
    first = period_number("broadcast_start", HOUR)
    last = period_number(add_seconds("broadcast_end", -1), HOUR)
    hour = F.col("hour")
    overlap_start = F.greatest(F.unix_seconds("broadcast_start"), hour * HOUR)
    overlap_end = F.least(F.unix_seconds("broadcast_end"), (hour + 1) * HOUR)
    return (
        explode_range(valid_broadcasts, "hour", first, last)
        .groupBy(period_start(hour, HOUR).alias("hour_start"), *by)
        .agg(
            F.sum(overlap_end - overlap_start).alias("airtime_s"),
            F.count("*").alias("broadcasts"),
        )
    )


def compute_geo_distribution(broadcasts: DataFrame) -> DataFrame:
    """Compute the count, airtime and share of station airtime per local station, location and content type."""
    totals = (
        broadcasts.filter(is_located())
        .groupBy("station_id", "geo_location.lat", "geo_location.lon", "content_type")
        .agg(F.count("*").alias("broadcasts"), airtime_s().alias("airtime_s"))
    )
    station_airtime = F.sum("airtime_s").over(Window.partitionBy("station_id"))
    return totals.withColumn(
        "airtime_share", F.try_divide("airtime_s", station_airtime)
    )


def compute_podcast_availability(
    broadcasts: DataFrame, by: Sequence[str] = ("station_id", "current_show.show_id")
) -> DataFrame:
    """Compute the count and share of shows with a podcast, and the mean podcast duration, per group."""
    return (
        broadcasts.filter(is_type(SHOW))
        .groupBy(*by)
        .agg(
            F.count("*").alias("shows"),
            F.count_if("has_podcast").alias("with_podcast"),
            (F.count_if("has_podcast") / F.count("*")).alias("podcast_share"),
            F.avg(
                F.when(F.col("has_podcast"), F.col("podcast_episode.duration"))
            ).alias("mean_episode_s"),
        )
    )


def compute_duration_quantiles(
    broadcasts: DataFrame, by: Sequence[str] = ("station_brand", "content_type")
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 of non-null durations per group."""
    return (
        broadcasts.filter(duration_s().isNotNull())
        .groupBy(*by)
        .agg(
            F.count("*").alias("broadcasts"),
            *build_percentile_exprs(duration_s(), 50, 90, 99),
        )
    )


def weekly_shows(broadcasts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute counts, airtime and podcast share per show and UTC week, with the title and RSS URL from ``catalog``."""
    week_start = F.trunc(utc_date("broadcast_start"), "week")
    weekly = (
        broadcasts.filter(
            F.isnotnull("broadcast_start") & F.isnotnull("current_show.show_id")
        )
        .groupBy(week_start.alias("week_start"), "current_show.show_id")
        .agg(
            F.count("*").alias("broadcasts"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct("current_show.id").alias("episodes"),
            airtime_s().alias("airtime_s"),
            (F.count_if("has_podcast") / F.count("*")).alias("podcast_share"),
        )
    )
    joined = weekly.join(
        catalog.select("show_id", F.col("title").alias("catalog_title"), "rss_url"),
        "show_id",
        "left",
    )
    return joined.select(
        "week_start", "show_id", "catalog_title", "rss_url", *weekly.columns[2:]
    )
