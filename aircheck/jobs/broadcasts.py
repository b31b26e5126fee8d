"""Build the broadcasts table, either as a full refresh or incrementally by arrival date."""

import logging
from collections.abc import Iterable
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aircheck.analytics.airtime import weekly_shows
from aircheck.functions.content import duration_s, title
from aircheck.functions.times import utc_date
from aircheck.ingest.catalog import shows
from aircheck.ingest.history import (
    BROADCAST_KEY,
    SNAPSHOT_ORDER,
    get_broadcasts_with_poll_stats,
)
from aircheck.operators.ranking import latest
from aircheck.sources.files import Folder
from aircheck.sources.tables import Table, save
from aircheck.sources.workspace import new_run_dir

log = logging.getLogger(__name__)

_LOADS_SCHEMA = "load_date date, inserted bigint, updated bigint, stale bigint, stored bigint, is_open boolean"
_CLOSED_PREDICATE = "is_open IS NOT TRUE"
_UNDATED_PREFIX = "undated-"


def build_broadcasts(snapshots: DataFrame, output: str) -> DataFrame:
    """Write the ``broadcasts`` table with one full document per broadcast, partitioned by start date."""
    broadcasts = get_broadcasts_with_poll_stats(snapshots).withColumns(
        {
            "title": title(),
            "duration_s": duration_s(),
            "broadcast_date": utc_date("broadcast_start"),
        }
    )
    return save(broadcasts, f"{output}/broadcasts", "broadcast_date")


def report_weekly_shows(
    catalog_responses: DataFrame, output: str, stored: DataFrame | None = None
) -> DataFrame:
    """Overwrite the ``weekly_shows`` table with a report on the ``broadcasts`` table in the same output directory."""
    stored = stored or catalog_responses.sparkSession.read.parquet(
        f"{output}/broadcasts"
    )
    return save(
        weekly_shows(stored, shows(catalog_responses)), f"{output}/weekly_shows"
    )


class BroadcastLoader:
    """Upserts snapshots into the ``broadcasts`` table by UTC arrival date and logs each day in ``loads``.

    A day is logged only after its merge, and merges are idempotent, so a run can be interrupted at any point. The
    next run resumes from the first day that isn't logged.

    The table is partitioned by ``shelf``, and a load rewrites only the affected partitions. The partition value is
    the broadcast's start date. Broadcasts without a start time use their first arrival date, as ``undated-<day>``,
    so that no partition grows without bound.
    """

    def __init__(self, snapshots: DataFrame, output: str):
        self._spark = snapshots.sparkSession
        arrival_day = utc_date("received_at")
        start_day = utc_date("broadcast_start")
        partition = F.coalesce(
            start_day.cast("string"),
            F.concat(F.lit(_UNDATED_PREFIX), arrival_day.cast("string")),
        )
        self._arrivals = snapshots.withColumns(
            {
                "first_load_date": arrival_day,
                "load_date": arrival_day,
                "broadcast_date": start_day,
                "shelf": partition,
            }
        )
        self.table = Table(
            self._spark, f"{output}/broadcasts", self._arrivals.schema, "shelf"
        )
        self._loads = Table(
            self._spark,
            f"{output}/loads",
            StructType.fromDDL(_LOADS_SCHEMA),
            "load_date",
        )

    def run(self, until: date | None = None) -> DataFrame:
        """Load pending days through ``until``, the last day with complete data, and return the load log.

        Without ``until``, the latest day may still receive rows, so it stays open and the next run merges it again.
        """
        self._loads.recover()
        watermark, stored = (
            self._loads.read()
            .filter(_CLOSED_PREDICATE)
            .agg(F.max("load_date"), F.max("stored"))
            .first()
        )
        pending, stored = self._arrivals, stored or 0
        if watermark:
            pending = pending.filter(
                F.col("received_at") >= _get_next_midnight(watermark)
            )
        if until:
            pending = pending.filter(F.col("received_at") < _get_next_midnight(until))
        daily_latest = latest(pending, [*BROADCAST_KEY, "load_date"], SNAPSHOT_ORDER)
        staging_dir = Folder(self._spark, new_run_dir(self._spark, "arrivals"))
        candidates = save(self._shelved(daily_latest), staging_dir.path, "load_date")
        daily_stats = candidates.groupBy(F.col("load_date").cast("string")).agg(
            F.count("*"), F.collect_set(self.table.partition_name())
        )
        loads = sorted(daily_stats.collect())
        for day, count, partitions in loads:
            self.merge(candidates.filter(F.col("load_date") == day), partitions)
            stored = self._log(
                day,
                count,
                partitions,
                stored,
                is_open=not until and day == loads[-1][0],
            )
            log.info("Loaded the %d broadcasts that arrived on %s", count, day)
        staging_dir.remove()
        return self.report()

    def reload(self, day: date) -> None:
        """Reprocess the snapshots that arrived on ``day``, whether or not the day is logged."""
        arrivals = self._arrivals.filter(F.col("load_date") == day)
        candidates = self._shelved(latest(arrivals, BROADCAST_KEY, SNAPSHOT_ORDER))
        self.merge(candidates, self.table.partitions_of(candidates))

    def merge(self, candidates: DataFrame, partitions: Iterable[str]) -> None:
        """Upsert one row per broadcast into ``partitions``. An older snapshot never overwrites a newer one."""
        first_load_date = F.min("first_load_date").over(
            Window.partitionBy(*BROADCAST_KEY)
        )

        def upsert(stored: DataFrame) -> DataFrame:
            combined = stored.unionByName(candidates).withColumn(
                "first_load_date", first_load_date
            )
            return latest(combined, BROADCAST_KEY, SNAPSHOT_ORDER)

        self.table.rewrite(partitions, upsert)

    def report(self) -> DataFrame:
        """Return one row per loaded day with its inserted, updated and stale counts and the resulting table size."""
        return self._loads.read().drop("is_open")

    def _shelved(self, candidates: DataFrame) -> DataFrame:
        """Assign all candidates for a broadcast to its existing partition, or else that of its earliest arrival."""
        self.table.recover()
        undated = self.table.read(
            name for name in self.table.partitions() if name.startswith(_UNDATED_PREFIX)
        )
        existing_keys = undated.select(
            *BROADCAST_KEY, "shelf", F.lit(False).alias("_is_new")
        )
        combined = candidates.withColumn("_is_new", F.lit(True)).unionByName(
            existing_keys, allowMissingColumns=True
        )
        earliest = F.min(F.struct("_is_new", "shelf")).over(
            Window.partitionBy(*BROADCAST_KEY)
        )
        return (
            combined.withColumn("shelf", earliest["shelf"])
            .filter("_is_new")
            .drop("_is_new")
        )

    def _log(
        self,
        day: str,
        num_candidates: int,
        partitions: Iterable[str],
        stored: int,
        is_open: bool,
    ) -> int:
        """Log a day's load and return the table's new row count.

        Counts are computed from the merged rows, so repeating a merge produces the same counts.
        """
        counts = F.count_if(F.col("first_load_date") == day), F.count_if(
            F.col("load_date") == day
        )
        inserted, upserted = self.table.read(partitions).agg(*counts).first()
        values = zip(
            self._loads.schema,
            (
                day,
                inserted,
                upserted - inserted,
                num_candidates - upserted,
                stored + inserted,
                is_open,
            ),
        )
        log_cols = [
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in values
        ]
        self._loads.rewrite(
            [day], lambda _: self._spark.range(1, numPartitions=1).select(*log_cols)
        )
        return stored + inserted


def _get_next_midnight(day: date) -> datetime:
    """Return the UTC midnight that ends ``day``.

    A filter on the stored timestamp is pushed down to the scan, whereas a filter on the derived date is not.
    """
    return datetime.combine(day + timedelta(days=1), time(), UTC)
