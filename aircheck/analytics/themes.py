"""Theme distributions, trends and station coverage. Duplicate themes within a broadcast are counted once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.themes import (
    THEME_LEVELS,
    extract_categories,
    get_themes_at_level,
)
from aircheck.functions.times import (
    DAY,
    HOUR,
    floor_time,
    hour_of_day,
    period_number,
    period_start,
    utc_date,
)
from aircheck.ingest.stations import attach_network
from aircheck.operators.joins import join_aggregate, tiled_join
from aircheck.operators.rows import explode_range, union_all
from aircheck.operators.similarity import jaccard
from aircheck.sources.workspace import checkpointed

GRAIN_DAYS = {"day": 1, "week": 7}

# Day number of 1970-01-05, the first Monday after the epoch.
_FIRST_MONDAY_EPOCH_DAY = 4


def explode_themes() -> Column:
    """Return a generator expression that yields one row per distinct ``theme`` of a broadcast."""
    return F.explode(F.array_distinct("themes")).alias("theme")


def count_labels(
    df: DataFrame, group_col: str, labels: Column, label_col: str
) -> tuple[DataFrame, DataFrame]:
    """Compute the row ``count`` per group and label, and the ``total`` of labelled rows per group, in one pass."""
    counts = checkpointed(
        df.select(group_col, F.posexplode(labels).alias("position", label_col))
        .groupBy(group_col, label_col)
        .agg(
            F.count("*").alias("count"),
            F.count_if(F.col("position") == 0).alias("firsts"),
        )
    )
    return counts.drop("firsts"), counts.groupBy(group_col).agg(
        F.sum("firsts").alias("total")
    )


def compute_theme_distribution(broadcasts: DataFrame) -> DataFrame:
    """Count broadcasts per theme and hierarchy level, with their share of all broadcasts with a theme at that level."""
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            get_themes_at_level("themes", level).alias("cut"),
        )
        for level in THEME_LEVELS
    ]
    themes_by_level = broadcasts.filter(F.size("themes") > 0).select(
        F.inline(F.array(*levels))
    )
    counts, totals = count_labels(themes_by_level, "level", F.col("cut"), "theme")
    return join_aggregate(counts, totals, "level").select(
        "level",
        "theme",
        F.col("count").alias("broadcasts"),
        (F.col("count") / F.col("total")).alias("share"),
    )


def compute_hour_of_day_distribution(broadcasts: DataFrame) -> DataFrame:
    """Compute the broadcast count and share per top-level category and hour of day, including zero counts."""
    broadcasts_with_hour = broadcasts.filter(F.isnotnull("broadcast_start")).withColumn(
        "hour_of_day", hour_of_day("broadcast_start")
    )
    counts, totals = count_labels(
        broadcasts_with_hour, "hour_of_day", extract_categories("themes"), "category"
    )
    count = F.coalesce("count", F.lit(0))
    return (
        explode_range(
            counts.select("category").distinct(), "hour_of_day", F.lit(0), F.lit(23)
        )
        .join(counts, ["hour_of_day", "category"], "left")
        .join(totals, "hour_of_day", "left")
        .select(
            "hour_of_day",
            "category",
            count.alias("broadcasts"),
            (count / F.col("total")).alias("share"),
        )
    )


def _count_themes_per_period(broadcasts: DataFrame, period_seconds: int) -> DataFrame:
    """Count broadcasts per theme and period. Those with no theme count under null, as they can extend the time range."""
    return checkpointed(
        broadcasts.filter(F.isnotnull("broadcast_start"))
        .withColumn("theme", F.explode_outer(F.array_distinct("themes")))
        .groupBy(
            "theme", period_number("broadcast_start", period_seconds).alias("period")
        )
        .count()
    )


def _with_period_change(counts: DataFrame) -> DataFrame:
    """Zero-fill each theme's ``broadcasts`` over the full time range and add the period-over-period ``change``."""
    min_period, max_period = (
        F.lit(period).cast("bigint")
        for period in counts.agg(F.min("period"), F.max("period")).first()
    )
    theme_counts = counts.filter(F.isnotnull("theme"))
    zero_counts = explode_range(
        theme_counts.select("theme").distinct(), "period", min_period, max_period
    ).withColumn("count", F.lit(0))
    filled_counts = (
        union_all(zero_counts, theme_counts)
        .groupBy("theme", "period")
        .agg(F.sum("count").alias("broadcasts"))
    )
    previous_count = F.lag("broadcasts").over(
        Window.partitionBy("theme").orderBy("period")
    )
    return filled_counts.withColumn("change", F.col("broadcasts") - previous_count)


def compute_hourly_theme_trends(broadcasts: DataFrame) -> DataFrame:
    """Count broadcasts per theme for every hour in the history, with the hour-over-hour change."""
    start = period_start(F.col("period"), HOUR).alias("hour_start")
    return _with_period_change(_count_themes_per_period(broadcasts, HOUR)).select(
        start, "theme", "broadcasts", "change"
    )


def compute_theme_trends(
    broadcasts: DataFrame, grains: Sequence[str] = tuple(GRAIN_DAYS)
) -> DataFrame:
    """Count broadcasts per theme for every period in the history, with the period-over-period change.

    ``grains`` accepts ``day`` and ``week``. Hourly periods are keyed by timestamp rather than date; see
    :func:`compute_hourly_theme_trends`.
    """
    if not grains or not set(grains) <= set(GRAIN_DAYS):
        raise ValueError(f"Choose grains among {', '.join(GRAIN_DAYS)}.")
    daily_counts = _count_themes_per_period(broadcasts, DAY)

    def build_time_series(grain: str, days: int) -> DataFrame:
        periods = _with_period_change(
            daily_counts.withColumn(
                "period", F.floor((F.col("period") - _FIRST_MONDAY_EPOCH_DAY) / days)
            )
        )
        start = F.date_from_unix_date(
            (F.col("period") * days + _FIRST_MONDAY_EPOCH_DAY).cast("int")
        ).alias("period_start")
        return periods.select(
            F.lit(grain).alias("grain"), start, "theme", "broadcasts", "change"
        )

    return union_all(
        *(
            build_time_series(grain, days)
            for grain, days in GRAIN_DAYS.items()
            if grain in grains
        )
    )


def build_theme_vocabulary(
    snapshots: DataFrame, catalog_themes: DataFrame
) -> DataFrame:
    """Return each observed theme with its first and last seen times, station count and catalogue membership."""
    observed_themes = (
        snapshots.select(
            "station_id", "snapshot_time", F.explode("themes").alias("theme")
        )
        .groupBy("theme")
        .agg(
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.count_distinct("station_id").alias("stations"),
        )
    )
    return observed_themes.join(
        catalog_themes.withColumn("in_catalog", F.lit(True)), "theme", "left"
    ).fillna(False, "in_catalog")


def detect_special_coverage(broadcasts: DataFrame, min_stations: int = 5) -> DataFrame:
    """Find themes that at least ``min_stations`` stations start airing in the same hour.

    A low ``episodes`` count indicates a relayed show rather than an event.
    """
    return (
        broadcasts.filter(F.isnotnull("broadcast_start"))
        .select(
            floor_time("broadcast_start", HOUR).alias("hour_start"),
            "station_id",
            "current_show.id",
            explode_themes(),
        )
        .groupBy("hour_start", "theme")
        .agg(
            F.count_distinct("station_id").alias("stations"),
            F.count("*").alias("broadcasts"),
            F.count_distinct("id").alias("episodes"),
        )
        .filter(F.col("stations") >= min_stations)
    )


def compute_station_theme_overlap(
    broadcasts: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute the daily Jaccard similarity of station pairs in the same network that share a theme.

    The theme is part of the join key, so pairs with no overlap are never generated.
    A tiled join handles skew from themes carried by many stations in a network.
    """
    station_themes = (
        attach_network(broadcasts.filter(F.isnotnull("broadcast_start")), stations)
        .select(
            "network_id",
            "station_id",
            utc_date("broadcast_start").alias("broadcast_date"),
            explode_themes(),
        )
        .distinct()
        .withColumn(
            "size",
            F.count("*").over(Window.partitionBy("broadcast_date", "station_id")),
        )
        .transform(checkpointed)
    )
    left_df, right_df = (
        station_themes.withColumnsRenamed(
            {"station_id": f"station_{side}", "size": f"size_{side}"}
        )
        for side in "ab"
    )
    return (
        tiled_join(left_df, right_df, ["network_id", "broadcast_date", "theme"])
        .filter(F.col("station_a") < F.col("station_b"))
        .groupBy("broadcast_date", "station_a", "station_b", "network_id")
        .agg(
            F.count("*").alias("shared_themes"),
            jaccard(F.count("*"), F.max("size_a"), F.max("size_b")).alias("jaccard"),
        )
    )
