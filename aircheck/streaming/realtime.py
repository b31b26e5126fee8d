"""Five real-time analytics views computed in a single pass over the topic."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.themes import explode_themes
from aircheck.functions.content import SHOW, is_on_air, is_type
from aircheck.functions.times import seconds_between
from aircheck.ingest import messages
from aircheck.ingest.history import BROADCAST_KEY
from aircheck.jobs.history import quarantine_invalid_messages
from aircheck.operators.ranking import latest
from aircheck.operators.rows import ensure_min_partitions
from aircheck.sources.workspace import cached, run_concurrently
from aircheck.streaming.job import StreamJob, is_late
from aircheck.streaming.lateness import append_late_rows
from aircheck.streaming.windows import WindowTables, window_start


def _unpivot_metrics(
    steps: DataFrame, subject: Column, /, **metrics: Column
) -> DataFrame:
    """Aggregate ``metrics`` and unpivot to one row per window, metric and subject, dropping rows with nulls."""
    return (
        steps.groupBy("window_start", subject.alias("subject"))
        .agg(
            *(
                agg_expr.cast("double").alias(metric)
                for metric, agg_expr in metrics.items()
            )
        )
        .unpivot(["window_start", "subject"], list(metrics), "metric", "amount")
        .select("window_start", "metric", "subject", "amount")
        .dropna()
    )


def station_metrics(steps: DataFrame) -> DataFrame:
    """Compute the step count and mean step duration per station."""
    duration_seconds = seconds_between("broadcast_start", "broadcast_end")
    mean_duration = F.avg(F.when(duration_seconds >= 0, duration_seconds))
    return _unpivot_metrics(
        steps, F.col("station_id"), steps=F.count("*"), mean_duration_s=mean_duration
    )


def theme_trends(steps: DataFrame) -> DataFrame:
    """Count the steps tagged with each theme."""
    return _unpivot_metrics(
        steps.select("window_start", explode_themes()),
        F.col("theme"),
        theme=F.count("*"),
    )


def geography(steps: DataFrame) -> DataFrame:
    """Count steps per local station and content type."""
    subject = F.concat("station_id", F.lit(":"), "content_type")
    return _unpivot_metrics(
        steps.filter("is_local_station"), subject, local_steps=F.count("*")
    )


def podcast_availability(steps: DataFrame) -> DataFrame:
    """Compute the share of each station's shows that have a podcast."""
    share = F.count_if("has_podcast") / F.count("*")
    return _unpivot_metrics(
        steps.filter(is_type(SHOW)), F.col("station_id"), podcast_share=share
    )


def live_detection(steps: DataFrame) -> DataFrame:
    """Count the shows on air at poll time for each station."""
    live_shows_df = steps.filter(is_type(SHOW) & is_on_air(F.col("snapshot_time")))
    return _unpivot_metrics(live_shows_df, F.col("station_id"), live_shows=F.count("*"))


class RealtimeAnalytics(StreamJob):
    """Maintains one table per view. Invalid messages go to ``rejects`` and late ones to ``late_messages``."""

    VIEWS = (
        station_metrics,
        theme_trends,
        geography,
        podcast_availability,
        live_detection,
    )

    def __init__(self, topic: DataFrame, output: str, split: str = "hour"):
        super().__init__(topic, output)
        views = {view.__name__: view for view in self.VIEWS}
        self._tables = WindowTables(
            self._sightings(messages.decode(topic)),
            output,
            self._one_per_step,
            views,
            split,
        )

    def process(self, batch_df: DataFrame) -> None:
        with cached(messages.decode(ensure_min_partitions(batch_df))) as decoded_df:
            late_df = messages.get_valid_documents(decoded_df).filter(is_late())
            run_concurrently(
                self.spark,
                lambda: self._tables.update(
                    self._sightings(decoded_df), self.is_catching_up
                ),
                lambda: quarantine_invalid_messages(
                    decoded_df, f"{self.output}/rejects"
                ),
                lambda: append_late_rows(
                    late_df, f"{self.output}/late_messages", "msg_offset"
                ),
            )

    def settle(self) -> None:
        self._tables.settle()

    def result(self) -> DataFrame:
        return self._tables.read()

    @staticmethod
    def _sightings(decoded_df: DataFrame) -> DataFrame:
        required_columns = (
            "snapshot_time",
            "broadcast_end",
            "content_type",
            "themes",
            "is_local_station",
            "has_podcast",
        )
        return (
            messages.get_valid_documents(decoded_df)
            .filter(~is_late())
            .select(window_start(), "msg_offset", *BROADCAST_KEY, *required_columns)
        )

    @staticmethod
    def _one_per_step(observations_df: DataFrame) -> DataFrame:
        return latest(observations_df, [*BROADCAST_KEY, "window_start"], ["msg_offset"])
