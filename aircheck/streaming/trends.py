"""Five-minute window reports over a snapshot stream. Late rows are excluded; ``streaming.lateness`` tracks them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aircheck.analytics import airtime
from aircheck.analytics.theme_network import count_theme_pairs
from aircheck.functions.content import is_located
from aircheck.ingest.history import BROADCAST_KEY, DOCUMENT_KEY, SNAPSHOT_ORDER
from aircheck.operators.ranking import latest, top_k_per_group
from aircheck.streaming.job import is_late
from aircheck.streaming.windows import Transform, WindowJob, window_start


def _filter_on_time(snapshots: DataFrame, *columns: Column | str) -> DataFrame:
    return snapshots.filter(~is_late()).select(window_start(), *columns)


def _step_job(
    snapshots: DataFrame, output: str, columns: list[str], view: Transform, split: str
) -> WindowJob:
    """Build a job that applies ``view`` to the latest snapshot of each step in each window."""

    def deduplicate_steps(df: DataFrame) -> DataFrame:
        return latest(df, [*BROADCAST_KEY, "window_start"], SNAPSHOT_ORDER)

    return WindowJob(
        _filter_on_time(snapshots, *BROADCAST_KEY, *SNAPSHOT_ORDER, *columns),
        output,
        deduplicate_steps,
        view,
        split,
    )


def station_activity(
    snapshots: DataFrame, output: str, split: str = "hour"
) -> WindowJob:
    """Compute exact counts of polls, documents, steps and on-air steps per window and station.

    Rows are repartitioned by window and station, so deduplication and aggregation share a single shuffle.
    Rows with a null station are excluded.
    """
    group_keys = ["window_start", "station_id"]
    step_keys = [*BROADCAST_KEY, "window_start"]

    def view(documents: DataFrame) -> DataFrame:
        step_window = Window.partitionBy(*step_keys).orderBy("snapshot_time")
        is_last = F.lead("snapshot_time").over(step_window).isNull()
        flags = {
            "is_last": is_last,
            "has_aired": F.bool_or("is_current").over(step_window),
        }
        return (
            documents.filter(F.isnotnull("station_id"))
            .withColumns(flags)
            .groupBy(*group_keys)
            .agg(
                F.count_distinct("snapshot_time").alias("polls"),
                F.count("*").alias("documents"),
                F.count_if("is_last").alias("steps"),
                F.count_if(F.col("is_last") & F.col("has_aired")).alias("on_air_steps"),
            )
        )

    def deduplicate_documents(df: DataFrame) -> DataFrame:
        return latest(
            df.repartition(*group_keys), [*step_keys, "snapshot_time"], ["is_current"]
        )

    return WindowJob(
        _filter_on_time(snapshots, *DOCUMENT_KEY, "is_current"),
        output,
        deduplicate_documents,
        view,
        split,
    )


def music_talk_balance(
    snapshots: DataFrame, output: str, split: str = "hour"
) -> WindowJob:
    """Compute the music-to-talk ratio per window and station. Polls cover the last hour, so each window does too."""

    def view(steps: DataFrame) -> DataFrame:
        return airtime.compute_music_talk_ratio(
            steps, ["window_start", "station_id"]
        ).drop("blank_s")

    return _step_job(snapshots, output, ["content_type", "broadcast_end"], view, split)


def on_air_metrics(snapshots: DataFrame, output: str, split: str = "hour") -> WindowJob:
    """Compute the count and durations of on-air steps per window and station."""

    def view(steps: DataFrame) -> DataFrame:
        return airtime.compute_airtime_metrics(steps, ["window_start", "station_id"])

    return _step_job(
        snapshots.filter("is_current"),
        output,
        ["content_type", "broadcast_end"],
        view,
        split,
    )


def podcasts_on_air(
    snapshots: DataFrame, output: str, split: str = "hour"
) -> WindowJob:
    """Count the on-air shows that are also available as podcasts in each window."""

    def view(steps: DataFrame) -> DataFrame:
        return airtime.compute_podcast_availability(steps, ["window_start"])

    on_air = snapshots.filter("is_current").withColumn(
        "podcast_episode", F.struct("podcast_episode.duration")
    )
    return _step_job(
        on_air, output, ["content_type", "has_podcast", "podcast_episode"], view, split
    )


def theme_trends(
    snapshots: DataFrame, output: str, split: str = "hour", count: int = 5
) -> WindowJob:
    """Rank the top ``count`` themes per window by on-air steps, with each theme's share of all themed steps."""

    def view(steps: DataFrame) -> DataFrame:
        themed_steps = F.sum("firsts").over(Window.partitionBy("window_start"))
        counts = (
            steps.select(
                "window_start",
                F.posexplode(F.array_distinct("themes")).alias("position", "theme"),
            )
            .groupBy("window_start", "theme")
            .agg(
                F.count("*").alias("steps"),
                F.count_if(F.col("position") == 0).alias("firsts"),
            )
            .withColumn("share", F.col("steps") / themed_steps)
        )
        ranked = top_k_per_group(
            counts, ["window_start"], [F.desc("steps"), "theme"], count
        )
        return ranked.select("window_start", "place", "theme", "steps", "share")

    return _step_job(snapshots.filter("is_current"), output, ["themes"], view, split)


def theme_pairs(snapshots: DataFrame, output: str, split: str = "hour") -> WindowJob:
    """Count the on-air steps in which each pair of themes co-occurs, per window."""

    def view(steps: DataFrame) -> DataFrame:
        return count_theme_pairs(steps, "steps", by=["window_start"])

    return _step_job(snapshots.filter("is_current"), output, ["themes"], view, split)


def geo_patterns(snapshots: DataFrame, output: str, split: str = "hour") -> WindowJob:
    """Count local stations' on-air steps per window, one-degree grid cell and content type."""

    def view(steps: DataFrame) -> DataFrame:
        cell_columns = [
            F.floor(f"geo_location.{axis}").cast("int").alias(f"{axis}_cell")
            for axis in ("lat", "lon")
        ]
        return (
            steps.filter(is_located())
            .groupBy("window_start", *cell_columns, "content_type")
            .agg(
                F.count("*").alias("steps"),
                F.count_distinct("station_id").alias("stations"),
            )
        )

    columns = ["content_type", "is_local_station", "geo_location"]
    return _step_job(snapshots.filter("is_current"), output, columns, view, split)


def popular_episodes(
    snapshots: DataFrame, output: str, split: str = "hour", min_stations: int = 3
) -> WindowJob:
    """Emit an alert for each episode airing on at least ``min_stations`` stations in the same window."""

    def aggregate_first_seen(df: DataFrame) -> DataFrame:
        return df.groupBy("window_start", "episode_id", "station_id").agg(
            F.min("first_seen").alias("first_seen")
        )

    def view(airings: DataFrame) -> DataFrame:
        return (
            airings.groupBy("window_start", "episode_id")
            .agg(
                F.count("*").alias("stations"), F.min("first_seen").alias("first_seen")
            )
            .filter(F.col("stations") >= min_stations)
        )

    episode_id = F.col("current_show.id")
    on_air = snapshots.filter(F.col("is_current") & episode_id.isNotNull())
    on_time = _filter_on_time(
        on_air,
        episode_id.alias("episode_id"),
        "station_id",
        F.col("snapshot_time").alias("first_seen"),
    )
    return WindowJob(on_time, output, aggregate_first_seen, view, split)
