"""Streaming jobs that track each step's first occurrence and the step currently on air."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.functions.content import title
from aircheck.functions.times import utc_date
from aircheck.operators.ranking import earliest, latest
from aircheck.operators.sieve import prefilter_earliest
from aircheck.sources.tables import Table
from aircheck.sources.workspace import cached
from aircheck.streaming.job import StreamJob, is_late


class FirstSightings(StreamJob):
    """Appends the first occurrence of each broadcast to the ``first_sightings`` table as a full document.

    A step keeps reappearing for its duration plus an hour, and durations are unbounded, so no watermark is safe.
    The table itself is the deduplication state: a micro-batch scans only its own range of start times.
    """

    _KEY = ("broadcast_start", "step_id", "station_id")

    def __init__(self, snapshots: DataFrame, output: str):
        valid_df = snapshots.filter(F.isnotnull("broadcast_start") & ~is_late())
        super().__init__(
            valid_df.withColumn("broadcast_date", utc_date("broadcast_start")), output
        )
        self.table = Table(
            self.spark,
            f"{output}/first_sightings",
            self.stream.schema,
            "broadcast_date",
        )

    def process(self, batch_df: DataFrame) -> None:
        # Most rows are duplicates. Prefilter them so that a task doesn't have to sort its entire input.
        candidates_df = prefilter_earliest(batch_df, self._KEY, "received_at")
        with cached(
            earliest(candidates_df, self._KEY, ["received_at", "seq"])
        ) as earliest_df:
            self.table.append(self.table.unseen(earliest_df, self._KEY))

    def result(self) -> DataFrame:
        return self.table.read()


class NowPlaying(StreamJob):
    """Maintains the ``now_playing`` table, with the latest on-air step for each station.

    The state store holds one row per station, so a late row never overwrites a newer one. A step remains in the
    table after it ends, so readers should check ``broadcast_end``.
    """

    output_mode = "update"

    _ORDER = ("snapshot_time", "broadcast_start", "step_id", "seq")

    def __init__(self, snapshots: DataFrame, output: str):
        step = F.struct(
            *self._ORDER, "content_type", title().alias("title"), "broadcast_end"
        )
        latest_df = (
            snapshots.filter("is_current")
            .groupBy("station_id")
            .agg(F.max(step).alias("step"))
            .select(
                "station_id",
                "step.*",
                utc_date("step.snapshot_time").alias("snapshot_date"),
            )
        )
        super().__init__(latest_df, output)
        self.table = Table(
            self.spark, f"{output}/now_playing", latest_df.schema, "snapshot_date"
        )

    def process(self, batch_df: DataFrame) -> None:
        self.table.recover()
        self.table.rewrite(
            self.table.partitions(),
            lambda existing_df: latest(
                existing_df.unionByName(batch_df), ["station_id"], self._ORDER
            ),
        )

    def result(self) -> DataFrame:
        return self.table.read()
