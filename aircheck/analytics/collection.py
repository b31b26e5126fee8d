"""Collector health and API usage reports. Most take the outcomes or summaries from ``ingest.responses``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.times import DAY, MINUTE, period_number, utc_date
from aircheck.ingest.history import BROADCAST_KEY
from aircheck.ingest.responses import is_request_accepted
from aircheck.operators.joins import tiled_join
from aircheck.operators.sequences import with_preceding_max, with_running_sum
from aircheck.sources.workspace import checkpointed

DAILY_QUOTA = 1000
POLL_INTERVAL_SECONDS = 5 * MINUTE

_CYCLE_KEY = ["network_id", "cycle_id"]


def compute_cycle_stats(summaries: DataFrame) -> DataFrame:
    """Count polled and successful stations, documents and requests per cycle, with cumulative requests per network."""
    per_station = summaries.groupBy(*_CYCLE_KEY, "station_id").agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("finished_at"),
        F.sum("documents").alias("documents"),
        F.count_if(is_request_accepted()).alias("requests"),
    )
    cycles = per_station.groupBy(*_CYCLE_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("finished_at").alias("finished_at"),
        F.count("*").alias("stations_polled"),
        F.count_if(F.col("documents") > 0).alias("stations_ok"),
        F.sum("documents").alias("documents"),
        F.sum("requests").alias("requests"),
    )
    return with_running_sum(
        checkpointed(cycles),
        "network_id",
        "started_at",
        "cycle_id",
        "requests",
        "total_requests",
    )


def find_stations_without_documents(
    summaries: DataFrame, stations: DataFrame
) -> DataFrame:
    """Find monitored stations with no documents in a polling cycle of their network, with their response counts."""
    polled = checkpointed(
        summaries.groupBy(*_CYCLE_KEY, "station_id").agg(
            F.count("*").alias("responses"), F.sum("documents").alias("documents")
        )
    )
    monitored = stations.filter("monitored").select("network_id", "station_id")
    expected = tiled_join(
        monitored, polled.select(*_CYCLE_KEY).distinct(), ["network_id"]
    )
    return (
        expected.join(polled, [*_CYCLE_KEY, "station_id"], "left")
        .fillna(0, ["responses", "documents"])
        .filter(F.col("documents") == 0)
        .drop("documents")
    )


def compute_step_quality(summaries: DataFrame) -> DataFrame:
    """Count dropped grid elements, and retained steps that needed a default value, per station."""
    empty_shows = F.col("grid_length") - F.col("null_steps") - F.col("documents")
    return (
        summaries.filter(F.col("grid_length") > 0)
        .groupBy("station_id")
        .agg(
            F.sum("grid_length").alias("elements"),
            F.sum("null_steps").alias("null_steps"),
            F.sum(empty_shows).alias("empty_shows"),
            F.sum("documents").alias("kept"),
            *(
                F.sum(name).alias(name)
                for name in ("no_id", "no_bound", "untitled_blanks")
            ),
        )
    )


def compute_poll_health(outcomes: DataFrame, stations: DataFrame) -> DataFrame:
    """Count polls that returned steps per station, and flag station IDs the API always rejects with HTTP 400."""
    has_steps = F.col("grid_length") > 0
    counts = outcomes.groupBy("station_id").agg(
        F.count("*").alias("polls"),
        F.count_if(F.col("http_status") == 400).alias("bad_requests"),
        F.count_if(has_steps).alias("productive"),
        (F.count_if(has_steps) / F.count("*")).alias("productive_share"),
        F.max(F.when(has_steps, F.col("fetched_at"))).alias("last_productive_at"),
    )
    return counts.withColumn(
        "is_invalid", F.col("bad_requests") == F.col("polls")
    ).join(stations.select("station_id", "monitored"), "station_id", "left")


def compute_quota_usage(
    responses: DataFrame,
    quota: int = DAILY_QUOTA,
    poll_seconds: int = POLL_INTERVAL_SECONDS,
) -> DataFrame:
    """Compute quota usage, throttling and projected full-day request volume per network and day."""
    is_throttled = F.col("http_status") == 429
    return (
        responses.select("response_id", *_CYCLE_KEY, "fetched_at", "http_status")
        .distinct()
        .groupBy("network_id", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("cycle_id").alias("cycles"),
            F.count_if(is_request_accepted()).alias("requests"),
            F.count_if(is_throttled).alias("throttled"),
            F.min(F.when(is_throttled, F.col("fetched_at"))).alias(
                "first_throttled_at"
            ),
        )
        .withColumn("quota_share", F.col("requests") / quota)
        .withColumn(
            "projected_requests",
            F.col("requests") / F.col("cycles") * (DAY / poll_seconds),
        )
    )


def build_polling_plan(
    outcomes: DataFrame, stations: DataFrame, quota: int = DAILY_QUOTA
) -> DataFrame:
    """Flag the monitored stations ``worth_polling`` and compute each network's shortest interval within the quota.

    A station is excluded from polling if it was polled but never returned a step. Intervals round up to whole minutes.
    """
    empty_flags = compute_poll_health(outcomes, stations).select(
        "station_id", (F.col("productive") == 0).alias("barren")
    )
    candidates = (
        stations.filter("monitored")
        .join(empty_flags, "station_id", "left")
        .select(
            "network_id",
            "station_id",
            F.coalesce(~F.col("barren"), F.lit(True)).alias("worth_polling"),
        )
    )
    networks = candidates.groupBy("network_id").agg(
        F.count_if("worth_polling").alias("kept_stations")
    )
    interval_minutes = F.ceil(F.col("kept_stations") * (DAY // MINUTE) / quota)
    return (
        candidates.join(networks, "network_id")
        .withColumn(
            "interval_s", F.when(F.col("worth_polling"), MINUTE * interval_minutes)
        )
        .withColumn("daily_requests", F.coalesce(DAY / F.col("interval_s"), F.lit(0.0)))
    )


def estimate_cache_savings(snapshots: DataFrame) -> DataFrame:
    """Estimate cache hits per station, assuming each fetched response is cached until its on-air step ends.

    ``stale_polls`` counts hits where the actual poll returned a newer step than the cached response. A poll made
    after all earlier responses expire is a guaranteed miss, so the cache is simulated independently from each one.
    """
    polls = checkpointed(
        snapshots.groupBy(F.col("snapshot_time").alias("time"), "station_id").agg(
            F.max(F.when(F.col("is_current"), F.col("broadcast_end"))).alias(
                "valid_until"
            ),
            F.max("broadcast_start").alias("newest_start"),
        )
    )
    polls = with_preceding_max(
        polls, "station_id", "time", F.col("valid_until"), "covered_until"
    )
    guaranteed_miss_time = F.when(
        F.coalesce(F.col("time") > F.col("covered_until"), F.lit(True)), F.col("time")
    )
    polls = with_preceding_max(
        polls, "station_id", "time", guaranteed_miss_time, "last_sure_fetch"
    )

    def build_state(cached: Column, hits: Column, stale: Column) -> Column:
        return F.struct(
            cached.alias("cached"), hits.alias("hits"), stale.alias("stale")
        )

    def update_state(acc: Column, poll: Column) -> Column:
        cached = acc["cached"]
        hits = acc["hits"]
        stale = acc["stale"]
        stale_delta = F.when(
            poll["newest_start"] > cached["newest_start"], 1
        ).otherwise(0)
        hit_state = F.when(
            poll["time"] <= cached["valid_until"],
            build_state(cached, hits + 1, stale + stale_delta),
        )
        return hit_state.otherwise(build_state(poll, hits, stale))

    remaining_polls = F.slice("run", 2, F.size("run"))
    return (
        polls.groupBy("station_id", F.coalesce(guaranteed_miss_time, "last_sure_fetch"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("time", "valid_until", "newest_start"))
            ).alias("run")
        )
        .withColumn(
            "replay",
            F.aggregate(
                remaining_polls,
                build_state(F.get("run", 0), F.lit(0), F.lit(0)),
                update_state,
            ),
        )
        .groupBy("station_id")
        .agg(
            F.sum(F.size("run")).alias("polls"),
            F.sum("replay.hits").alias("cacheable_polls"),
            F.sum("replay.stale").alias("stale_polls"),
        )
        .withColumn("saved_share", F.col("cacheable_polls") / F.col("polls"))
    )


def estimate_interval_savings(
    snapshots: DataFrame, interval_seconds: int = 15 * MINUTE
) -> DataFrame:
    """Estimate polls saved and broadcasts missed per station when downsampling to the first poll of each interval."""
    bucketed = snapshots.withColumn(
        "span", period_number("snapshot_time", interval_seconds)
    )
    polls = (
        bucketed.groupBy("station_id", "span")
        .agg(F.count_distinct("snapshot_time").alias("polls"))
        .groupBy("station_id")
        .agg(F.sum("polls").alias("polls"), F.count("*").alias("polls_kept"))
        .withColumn("saved_share", 1 - F.col("polls_kept") / F.col("polls"))
    )
    first_poll_time = F.min("first_seen").over(Window.partitionBy("span", "station_id"))
    coverage = (
        bucketed.groupBy("span", *BROADCAST_KEY)
        .agg(F.min("snapshot_time").alias("first_seen"))
        .withColumn("seen", F.col("first_seen") == first_poll_time)
        .groupBy(*BROADCAST_KEY)
        .agg(F.bool_or("seen").alias("seen"))
        .groupBy("station_id")
        .agg(
            F.count("*").alias("broadcasts"),
            F.count_if(~F.col("seen")).alias("broadcasts_missed"),
        )
    )
    return polls.join(coverage, "station_id")
