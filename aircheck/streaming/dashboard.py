"""Streaming job that updates the live dashboard from snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.analytics.documents import matching
from aircheck.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    period_number,
    period_start,
)
from aircheck.ingest.history import DOCUMENT_KEY
from aircheck.jobs.dashboard import (
    VIEW_WINDOW_MINUTES,
    compute_panel_counts_by_minute,
    save_panels,
)
from aircheck.operators.joins import cap_task_count
from aircheck.operators.rows import estimate_input_bytes
from aircheck.streaming.job import StreamJob
from aircheck.streaming.windows import WindowTables

_USED = (
    *DOCUMENT_KEY,
    "seq",
    "received_at",
    "content_type",
    "themes",
    "is_local_station",
    "geo_location",
)
_FACTS_PER_TASK = 200_000
# Spark estimates the selected columns' share of the compressed files. The same rows are many times larger in a sort.
_INPUT_BYTES_PER_TASK = 1 << 20


class LiveDashboard(StreamJob):
    """Refreshes the panels on every minute boundary, using the data received by then for the last 15 minutes.

    The ``history`` table stores every refresh, and each panel's table stores the refresh after the latest arrival.
    A row's arrival and poll times determine which refreshes include it, so delivery order doesn't matter. Each row
    is stored once per hour in which it is visible, and all refreshes in an hour are aggregated together.
    """

    cycle_seconds = MINUTE

    def __init__(
        self,
        snapshots: DataFrame,
        output: str,
        split: str = "hour",
        station_id: str | None = None,
        content_type: str | None = None,
        theme: str | None = None,
    ):
        def compute_history(facts_df: DataFrame) -> DataFrame:
            filtered_df = matching(facts_df, theme, content_type=content_type)
            counts_df = compute_panel_counts_by_minute(
                filtered_df, "window_start", max(facts_df.rdd.getNumPartitions(), 1)
            )
            refresh_at = period_start(
                period_number("window_start", MINUTE) + F.col("minute"), MINUTE
            )
            return counts_df.select(
                refresh_at.alias("window_start"),
                "panel",
                "label",
                "documents",
                "broadcasts",
            )

        super().__init__(
            matching(snapshots, station_id=station_id).select(*_USED), output
        )
        self._tables = WindowTables(
            _explode_by_hour(self.stream),
            output,
            _filter_visible_rows,
            {"history": compute_history},
            split,
            HOUR,
        )

    def process(self, batch_df: DataFrame) -> None:
        self._tables.update(_explode_by_hour(batch_df), self.is_catching_up)
        if not self.is_catching_up:
            self._show_newest()

    def settle(self) -> None:
        self._tables.settle()
        self._show_newest()

    def result(self) -> DataFrame:
        return self._tables.read().withColumnRenamed("window_start", "refresh_at")

    def _show_newest(self) -> None:
        (latest_minute,) = (
            self._tables.newest_facts().agg(F.max("first_minute")).first()
        )
        latest_df = self._tables.read_window(
            period_start(F.lit(latest_minute).cast("bigint"), MINUTE)
        )
        save_panels(
            latest_df.withColumnRenamed("window_start", "refresh_at"), self.output
        )


def _last_visible_minute() -> Column:
    return period_number("snapshot_time", MINUTE) + VIEW_WINDOW_MINUTES


def _explode_by_hour(snapshots: DataFrame) -> DataFrame:
    """Emit each row once per hour in which a refresh includes it, with that hour as ``window_start``."""
    available_at = F.greatest("received_at", "snapshot_time")
    first_minute = period_number(available_at, MINUTE) + (
        floor_time(available_at, MINUTE) < available_at
    ).cast("int")
    visible_df = snapshots.withColumn("first_minute", first_minute).filter(
        F.col("first_minute") <= _last_visible_minute()
    )
    hours = F.sequence(
        *(
            F.floor(minute * MINUTE / HOUR)
            for minute in (F.col("first_minute"), _last_visible_minute())
        )
    )
    hourly_df = visible_df.withColumn("hour", F.explode(hours))
    return hourly_df.withColumn("window_start", period_start(F.col("hour"), HOUR)).drop(
        "hour", "received_at"
    )


def _visible_minutes_mask() -> Column:
    """Return a bitmask of the minutes in the hour at which a row is the latest visible version of its document."""
    start_minute = period_number("window_start", MINUTE)

    def mask_before(minute: Column) -> Column:
        bit_index = F.least(
            F.greatest(minute - start_minute, F.lit(0)), F.lit(HOUR // MINUTE)
        )
        return (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
            - 1
        )

    visible_mask = mask_before(_last_visible_minute() + 1) - mask_before(
        F.col("first_minute")
    )
    version_window = Window.partitionBy(*DOCUMENT_KEY, "window_start").orderBy(
        F.desc("seq")
    )
    superseded_mask = F.bit_or(visible_mask).over(
        version_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return visible_mask.bitwiseAND(F.bitwise_not(F.coalesce(superseded_mask, F.lit(0))))


def _filter_visible_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows visible in at least one refresh, adding a ``minutes`` bitmask of those refreshes.

    Rows are repartitioned by hour and station, so most aggregation is local to a task. The partition count is derived
    from the input file size, so only non-file sources need a row count first.
    """
    spark = rows.sparkSession
    input_bytes = estimate_input_bytes(rows)
    estimated_partitions = (
        rows.count() // _FACTS_PER_TASK
        if input_bytes is None
        else input_bytes // _INPUT_BYTES_PER_TASK
    )
    num_partitions = cap_task_count(
        spark, max(estimated_partitions + 1, spark.sparkContext.defaultParallelism)
    )
    return (
        rows.withColumn("window_start", floor_time("window_start", HOUR))
        .repartition(num_partitions, "window_start", "station_id")
        .withColumn("minutes", _visible_minutes_mask())
        .filter(F.col("minutes") != 0)
    )
