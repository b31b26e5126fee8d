"""Operational metrics: topic throughput, delivery latency, outages and activity anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.content import duration_s
from aircheck.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    seconds_between,
    utc_date,
)
from aircheck.ingest.history import transitions
from aircheck.operators.rows import explode_range
from aircheck.operators.sequences import merge_runs, build_partial_runs

OUTAGE_THRESHOLD_SECONDS = 15 * MINUTE

# Approximate quantiles have a relative rank error of at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000


def build_percentile_exprs(seconds: Column, *percentiles: int) -> list[Column]:
    """Build approximate percentile aggregates (e.g. ``p50_s``) that share one mergeable, bounded-size sketch."""
    estimates = F.percentile_approx(
        seconds.cast("double"), [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile}_s")
        for index, percentile in enumerate(percentiles)
    ]


def delay_s() -> Column:
    """Return the delivery latency in seconds, from ``snapshot_time`` to ``received_at``."""
    return seconds_between("snapshot_time", "received_at")


def compute_topic_throughput(messages: DataFrame) -> DataFrame:
    """Compute message, redelivery and distinct key counts, and payload sizes in bytes, per arrival hour."""
    size_bytes = F.coalesce(F.octet_length("msg_value"), F.lit(0)).cast("bigint")
    return (
        messages.withColumns(
            {"hour_start": floor_time("received_at", HOUR), "size": size_bytes}
        )
        .groupBy("msg_offset", "msg_key", "hour_start", "size")
        .count()
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.col("count") - 1).alias("redeliveries"),
            F.count_distinct("msg_key").alias("distinct_keys"),
            F.sum("size").alias("total_bytes"),
            F.avg("size").alias("mean_bytes"),
            F.max("size").alias("max_bytes"),
        )
    )


def compute_delivery_latency(snapshots: DataFrame) -> DataFrame:
    """Compute the delivery count, exact maximum latency and approximate latency percentiles per day."""
    return (
        snapshots.select("seq", "snapshot_time", "received_at")
        .distinct()
        .groupBy(utc_date("snapshot_time").alias("snapshot_date"))
        .agg(
            F.count("*").alias("deliveries"),
            F.max(delay_s()).alias("max_s"),
            *build_percentile_exprs(delay_s(), 50, 95, 99),
        )
    )


def compute_network_volume(snapshots: DataFrame, stations: DataFrame) -> DataFrame:
    """Count documents, polls and active stations per network and day, for monitored stations only."""
    monitored = stations.filter("monitored").select("station_id", "network_id")
    per_station = (
        snapshots.groupBy("snapshot_time", "station_id")
        .agg(
            F.count_distinct(F.struct("step_id", "broadcast_start")).alias("documents")
        )
        .groupBy("station_id", utc_date("snapshot_time").alias("snapshot_date"))
        .agg(F.sum("documents").alias("documents"), F.count("*").alias("polls"))
    )
    per_network = (
        per_station.join(monitored, "station_id")
        .groupBy("network_id", "snapshot_date")
        .agg(
            F.sum("documents").alias("documents"),
            F.sum("polls").alias("polls"),
            F.count("*").alias("active_stations"),
        )
    )
    return per_network.join(
        monitored.groupBy("network_id").agg(F.count("*").alias("monitored_stations")),
        "network_id",
    )


def detect_outages(
    snapshots: DataFrame, max_gap: int = OUTAGE_THRESHOLD_SECONDS
) -> DataFrame:
    """Sessionize each station's polls, splitting on gaps over ``max_gap`` seconds, with the outage after each run."""
    poll_count = F.count_distinct("snapshot_time").alias("polls")
    runs = build_partial_runs(
        snapshots, "station_id", "snapshot_time", max_gap, poll_count
    )
    return merge_runs(
        runs, "station_id", max_gap, F.sum("polls").alias("polls")
    ).withColumn("outage_s", seconds_between("run_end", "back_at"))


def count_schedule_gaps(broadcasts: DataFrame, tolerance_s: int = 1) -> DataFrame:
    """Count gaps and overlaps between consecutive broadcasts per station and day.

    The tolerance is needed because shows are often listed as ending one second before the next one starts.
    """
    gap = F.unix_seconds("next_start") - F.unix_seconds("broadcast_end")
    return (
        transitions(broadcasts, max_gap=None)
        .filter(duration_s().isNotNull())
        .groupBy("station_id", utc_date("broadcast_start").alias("broadcast_date"))
        .agg(
            F.count("*").alias("handovers"),
            F.count_if(gap > tolerance_s).alias("gaps"),
            F.sum(F.when(gap > tolerance_s, gap).otherwise(0)).alias("gap_s"),
            F.count_if(gap < 0).alias("overlaps"),
            F.sum(F.when(gap < 0, -gap).otherwise(0)).alias("overrun_s"),
        )
    )


def detect_activity_anomalies(
    broadcasts: DataFrame, z_threshold: int = 3, baseline_days: int = 7
) -> DataFrame:
    """Find station days whose broadcast count has an absolute z-score above ``z_threshold`` against preceding days."""
    day_window = Window.partitionBy("station_id").orderBy("day")
    active_days = (
        broadcasts.filter(F.isnotnull("broadcast_start"))
        .groupBy("station_id", period_number("broadcast_start", DAY).alias("day"))
        .count()
        .withColumn(
            "days_until_next",
            F.coalesce(F.lead("day").over(day_window) - F.col("day"), F.lit(1)),
        )
    )
    all_days = explode_range(
        active_days, "offset", F.lit(0), F.col("days_until_next") - 1
    ).select(
        "station_id",
        (F.col("day") + F.col("offset")).alias("day"),
        F.when(F.col("offset") == 0, F.col("count")).otherwise(0).alias("broadcasts"),
    )

    # Square and cross-multiply the z-score test so rounding errors can't flag a day exactly at the threshold.
    baseline_window = day_window.rowsBetween(-baseline_days, -1)
    count = F.col("broadcasts").cast("decimal(14, 0)")
    total = F.sum(count).over(baseline_window)
    scaled_diff = baseline_days * count - total
    scaled_variance = (
        baseline_days * F.sum(count * count).over(baseline_window) - total * total
    )
    is_anomaly = (
        (baseline_days - 1) * scaled_diff * scaled_diff
        > z_threshold**2 * baseline_days * scaled_variance
    )
    return (
        all_days.withColumns(
            {
                "unusual": is_anomaly
                & (F.count("*").over(baseline_window) == baseline_days),
                "baseline_mean": F.avg("broadcasts").over(baseline_window),
                "baseline_sd": F.sqrt(
                    scaled_variance.cast("double")
                    / (baseline_days * (baseline_days - 1))
                ),
            }
        )
        .filter("unusual")
        .select(
            "station_id",
            F.date_from_unix_date(F.col("day").cast("int")).alias("broadcast_date"),
            "broadcasts",
            "baseline_mean",
            "baseline_sd",
            F.try_divide(
                F.col("broadcasts") - F.col("baseline_mean"), "baseline_sd"
            ).alias("z_score"),
        )
    )
