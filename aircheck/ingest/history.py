"""Three deduplicated views of the snapshot log, which has one row per step per poll, plus resends and duplicates.

* A **document** is one step in one poll. The last write wins.
* A **broadcast** is one step across all polls. The latest poll wins, regardless of arrival order.
* An **episode** is one edition of a show across all stations and airings. The latest poll wins.

Every key is finer-grained than a station, so hot stations do not cause skew. Each key starts with its most
selective column, which lets Spark's sort resolve most comparisons on the key prefix alone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.functions.times import HOUR
from aircheck.operators.ranking import latest
from aircheck.operators.sequences import with_successor
from aircheck.operators.sieve import reduce_duplicates

BROADCAST_KEY = ("step_id", "broadcast_start", "station_id")
DOCUMENT_KEY = ("snapshot_time", *BROADCAST_KEY)
SNAPSHOT_ORDER = ("snapshot_time", "seq")

MAX_TRANSITION_SECONDS = 2 * HOUR


def documents(snapshots: DataFrame, wide: bool = False) -> DataFrame:
    """Return the last written row for each step in each poll.

    Set ``wide`` when most columns are needed: it adds a pass over the keys to avoid shuffling documents that have
    no duplicates.
    """
    if wide:
        return reduce_duplicates(snapshots, DOCUMENT_KEY, documents)
    return latest(snapshots, DOCUMENT_KEY, ["seq"])


def broadcasts(
    snapshots: DataFrame, order_cols: Sequence[str] = SNAPSHOT_ORDER
) -> DataFrame:
    """Return the latest snapshot of each step."""
    return latest(snapshots, BROADCAST_KEY, order_cols)


def get_broadcasts_with_poll_stats(snapshots: DataFrame) -> DataFrame:
    """Return broadcasts with ``first_seen``, ``last_seen`` and a distinct count of ``polls``, using one shuffle.

    A broadcast is only listed while on air and for an hour afterwards, so the collected set of poll times is bounded.
    """
    return (
        snapshots.groupBy(*BROADCAST_KEY)
        .agg(
            F.max_by(F.struct(*snapshots.columns), F.struct(*SNAPSHOT_ORDER)).alias(
                "latest"
            ),
            F.min("snapshot_time").alias("first_seen"),
            F.max("snapshot_time").alias("last_seen"),
            F.size(F.collect_set("snapshot_time")).cast("bigint").alias("polls"),
        )
        .select("latest.*", "first_seen", "last_seen", "polls")
    )


def transitions(
    broadcasts_df: DataFrame, max_gap: int | None = MAX_TRANSITION_SECONDS
) -> DataFrame:
    """Return broadcasts that have a successor on the same station, adding ``next_type`` and ``next_start``."""
    return with_successor(
        broadcasts_df.filter(F.isnotnull("broadcast_start")),
        group="station_id",
        time="broadcast_start",
        tie_break=["step_id"],
        columns={"next_type": "content_type", "next_start": "broadcast_start"},
        max_gap=max_gap,
    )


def episodes(snapshots: DataFrame) -> DataFrame:
    """Return the latest ``show_id``, ``title`` and ``description`` for each ``episode_id``."""
    episode_snapshots = snapshots.filter(F.isnotnull("current_show.id")).select(
        F.col("current_show.id").alias("episode_id"),
        "current_show.show_id",
        "current_show.title",
        "current_show.description",
        *SNAPSHOT_ORDER,
    )
    return latest(episode_snapshots, ["episode_id"], SNAPSHOT_ORDER).drop(
        *SNAPSHOT_ORDER
    )
