"""Append-only window results, emitted once per window, for consumers that cannot handle updates."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.airtime import compute_airtime_metrics
from aircheck.functions.times import utc_date
from aircheck.ingest.history import BROADCAST_KEY, SNAPSHOT_ORDER
from aircheck.operators.ranking import latest
from aircheck.sources.files import Folder
from aircheck.sources.tables import Table
from aircheck.sources.workspace import cached
from aircheck.streaming.job import LATENESS_SECONDS, StreamJob, is_late
from aircheck.streaming.windows import WINDOW_SECONDS, window_start


class ClosedWindowMetrics(StreamJob):
    """Appends each station's on-air metrics to the ``results`` table once the watermark has closed their window.

    The watermark is the latest poll time minus the allowed lateness. It advances after each live micro-batch, but
    only at the end of a backfill, where rows arrive out of order, so backfill results do not depend on batch
    boundaries. Rows are buffered in the ``sightings`` table; late arrivals for closed windows go to ``turned_away``.
    """

    def __init__(self, snapshots: DataFrame, output: str):
        on_air = snapshots.filter(~is_late() & F.col("is_current"))
        columns = (*BROADCAST_KEY, *SNAPSHOT_ORDER, "content_type", "broadcast_end")
        input_df = _with_window_day(on_air.select(window_start(), *columns))
        super().__init__(input_df, output)
        self.table = Table(
            self.spark,
            f"{output}/results",
            _compute_metrics(input_df).schema,
            "window_day",
        )
        self.turned_away = Table(
            self.spark, f"{output}/turned_away", input_df.schema, "window_day"
        )
        self._sightings = Table(
            self.spark, f"{output}/sightings", input_df.schema, "window_day"
        )
        self._watermarks = Folder(self.spark, f"{output}/watermarks")
        self._open_from = max(map(int, self._watermarks.names()), default=None)

    def process(self, batch: DataFrame) -> None:
        with cached(batch.distinct()) as distinct_rows:
            late_rows = self._sightings.unseen(
                distinct_rows.filter(~self._is_open()), ["seq"]
            )
            self.turned_away.append(self.turned_away.unseen(late_rows, ["seq"]))
            self._sightings.append(distinct_rows.filter(self._is_open()))
        if not self.is_catching_up:
            self.settle()

    def settle(self) -> None:
        pending_rows = self._sightings.read().filter(self._is_open())
        (max_event_time,) = pending_rows.agg(
            F.max(F.unix_seconds("snapshot_time"))
        ).first()
        if max_event_time is None:
            return
        watermark = (
            (max_event_time - LATENESS_SECONDS) // WINDOW_SECONDS * WINDOW_SECONDS
        )
        with cached(
            _compute_metrics(
                pending_rows.filter(F.unix_seconds("window_start") < watermark)
            )
        ) as final_metrics:
            self.table.append(
                self.table.unseen(final_metrics, ["window_start", "station_id"])
            )
        self._watermarks.mark(str(watermark))
        self._open_from = watermark

    def result(self) -> DataFrame:
        return self.table.read().drop("window_day")

    def _is_open(self) -> Column:
        if self._open_from is None:
            return F.lit(True)
        watermark = datetime.fromtimestamp(self._open_from, UTC)
        return (F.col("window_day") >= watermark.date()) & (
            F.col("window_start") >= watermark
        )


def _with_window_day(df: DataFrame) -> DataFrame:
    return df.withColumn("window_day", utc_date("window_start"))


def _compute_metrics(snapshots: DataFrame) -> DataFrame:
    steps = latest(snapshots, [*BROADCAST_KEY, "window_start"], SNAPSHOT_ORDER)
    return _with_window_day(
        compute_airtime_metrics(steps, by=["window_start", "station_id"])
    )
