"""Outage alerts for stations that have stopped sending data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.monitoring import OUTAGE_THRESHOLD_SECONDS
from aircheck.functions.times import add_seconds, seconds_between, utc_date
from aircheck.ingest.stations import filter_monitored
from aircheck.operators.rows import empty_dataframe
from aircheck.operators.sequences import merge_runs, build_partial_runs
from aircheck.sources.tables import NULL_PARTITION, Table
from aircheck.sources.workspace import cached
from aircheck.streaming.job import StreamJob, is_late


class OfflineAlerts(StreamJob):
    """Maintains the ``alerts`` table, with one row per outage longer than ``silence_seconds`` at a monitored station.

    The current event time is the latest poll across all stations, so an alert is raised while the outage is ongoing.
    ``recovered_at`` is set when the station recovers, and the alert is retracted if delayed rows fill the gap.

    State is stored in ``runs``, each station's contiguous runs of polls. Both tables are partitioned by the date on
    which the gap after a run ended. A micro-batch cannot affect an outage that ended before its earliest row, so it
    rewrites only the partitions from that date onward and the outages that are still open.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        stations: DataFrame,
        output: str,
        silence_seconds: int = OUTAGE_THRESHOLD_SECONDS,
    ):
        super().__init__(
            snapshots.filter(~is_late()).select("station_id", "snapshot_time"), output
        )
        self._stations = stations
        self._silence = silence_seconds
        empty_runs_df = self._joined(
            self._short_runs(empty_dataframe(self.spark, self.stream.schema))
        )
        self._runs = Table(
            self.spark, f"{output}/runs", empty_runs_df.schema, "recovered_date"
        )
        self.alerts = Table(
            self.spark,
            f"{output}/alerts",
            self._alerts(empty_runs_df).schema,
            "recovered_date",
        )

    def process(self, batch_df: DataFrame) -> None:
        with cached(self._short_runs(batch_df)) as new_runs_df:
            (min_date,) = new_runs_df.agg(
                utc_date(F.min("run_start")).cast("string")
            ).first()
            if min_date is None:
                return

            def get_affected_partitions(table: Table) -> set[str]:
                table.recover()
                return {
                    day
                    for day in table.partitions()
                    if day == NULL_PARTITION or day >= min_date
                }

            self._runs.rewrite(
                get_affected_partitions(self._runs),
                lambda runs_df: self._joined(
                    runs_df.select(new_runs_df.columns).union(new_runs_df)
                ),
            )
        runs_df = self._runs.read(get_affected_partitions(self._runs))
        self.alerts.rewrite(
            get_affected_partitions(self.alerts), lambda _: self._alerts(runs_df)
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("recovered_date")

    def _short_runs(self, polls_df: DataFrame) -> DataFrame:
        return build_partial_runs(
            polls_df, "station_id", "snapshot_time", self._silence
        )

    def _joined(self, runs_df: DataFrame) -> DataFrame:
        return merge_runs(runs_df, "station_id", self._silence).withColumn(
            "recovered_date", utc_date("back_at")
        )

    def _alerts(self, runs_df: DataFrame) -> DataFrame:
        max_event_time = runs_df.agg(F.max("run_end")).scalar()
        outages_df = runs_df.filter(
            seconds_between("run_end", F.coalesce("back_at", max_event_time))
            > self._silence
        )
        return filter_monitored(outages_df, self._stations).select(
            "station_id",
            F.col("run_end").alias("last_seen"),
            add_seconds("run_end", self._silence).alias("alert_at"),
            F.col("back_at").alias("recovered_at"),
            "recovered_date",
        )
