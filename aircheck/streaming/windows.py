"""Per-window result tables that are exact after every micro-batch, regardless of arrival order.

Most window reports aggregate twice: first to one row per step, then to counts or ranks. Spark chains stateful
aggregations only in append mode, which delays the latest windows and drops rows behind the watermark, a common
case in a backfill. The first aggregation is therefore persisted in a table instead of the state store. A live
micro-batch recomputes only the affected windows. A backfill only appends, and builds the results once at
the end. See ``streaming.watermarked`` for the append-only variant that emits each window once.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions.times import MINUTE, floor_time, to_iso, utc_date
from aircheck.operators.rows import empty_dataframe, union_all
from aircheck.sources.tables import Table
from aircheck.sources.workspace import cached, run_concurrently
from aircheck.streaming.job import StreamJob

WINDOW_SECONDS = 5 * MINUTE

# Dirty marker for a fact partition appended to since its last compaction. Rewriting the partition clears it.
_UNSETTLED = "_UNSETTLED"

Transform = Callable[[DataFrame], DataFrame]

# A micro-batch rewrites every result partition it affects. Hourly partitions keep rewrites small for a live
# stream; daily partitions produce fewer files for a backfill.
PARTITION_TRANSFORMS = {
    "hour": lambda timestamp: F.substring_index(to_iso(timestamp), ":", 1),
    "day": utc_date,
}


def window_start() -> Column:
    """Return the start of the clock-aligned tumbling window that contains the row's ``snapshot_time``."""
    return floor_time("snapshot_time", WINDOW_SECONDS).alias("window_start")


class WindowTables:
    """Maintains a ``facts`` table and one result table per entry in ``views``, each with a ``window_start`` column.

    ``reduce_fn`` reduces rows with the schema of ``sample_df`` to facts with the same columns. It must be idempotent:
    reducing facts together with duplicates of their source rows must return the same facts. Each view maps the facts
    of a set of windows to their results. Extra columns derived by ``reduce_fn`` reach the views but are not stored.

    Overlapping windows can share facts. With ``span_seconds`` (at most one hour), a fact applies to all windows
    that start in the same clock-aligned span, and those windows are recomputed together.
    """

    def __init__(
        self,
        sample_df: DataFrame,
        output: str,
        reduce_fn: Transform,
        views: Mapping[str, Transform],
        split: str,
        span_seconds: int = 1,
    ):
        self._spark = sample_df.sparkSession
        self._condense = reduce_fn
        self._views = views
        self._split = split
        self._span = F.unix_seconds(floor_time("window_start", span_seconds))
        self._settled_at = ""
        self._partition = f"window_{split}"
        empty_df = empty_dataframe(self._spark, sample_df.schema)
        self._facts = self._table(f"{output}/facts", empty_df)
        empty_facts = reduce_fn(empty_df)
        self._results = {
            name: self._table(f"{output}/{name}", view(empty_facts))
            for name, view in views.items()
        }

    def update(self, batch: DataFrame, defer_refresh: bool = False) -> None:
        """Append a batch and refresh its windows. With ``defer_refresh``, the refresh may wait for :meth:`settle`."""
        with cached(self._condense(batch), fill=False) as new_facts:
            window_starts = self._partitioned(
                new_facts.select("window_start").distinct()
            )
            partition_by_span = dict(
                window_starts.select(self._span, self._facts.partition_name()).collect()
            )
            if not partition_by_span:
                return
            spans = list(partition_by_span)
            affected_partitions = set(partition_by_span.values())
            append_facts = partial(self._facts.append, self._as_stored(new_facts))
            self._facts.recover()
            if affected_partitions.isdisjoint(self._facts.partitions()):
                run_concurrently(
                    self._spark,
                    append_facts,
                    *self._refreshes(new_facts, affected_partitions, F.lit(True)),
                )
            else:
                append_facts()
                self._facts.mark(affected_partitions, _UNSETTLED)
                if not defer_refresh:
                    self._refresh_windows(affected_partitions, self._span.isin(spans))
        if not defer_refresh and max(affected_partitions) != self._settled_at:
            self.settle()
            self._settled_at = max(affected_partitions)

    def settle(self) -> None:
        """Rebuild the results of dirty partitions and compact their facts."""
        self._facts.recover()
        if dirty_partitions := self._facts.marked(self._facts.partitions(), _UNSETTLED):
            with cached(
                self._condense(self._facts.read(dirty_partitions).drop(self._partition))
            ) as facts:
                run_concurrently(
                    self._spark, *self._refreshes(facts, dirty_partitions, F.lit(True))
                )
                self._facts.rewrite(dirty_partitions, lambda _: self._as_stored(facts))

    def newest_facts(self) -> DataFrame:
        """Read the latest two fact partitions, which give a lookback of at least one hour."""
        return self._facts.read(sorted(self._facts.partitions())[-2:])

    def read(self) -> DataFrame:
        """Return the union of all result tables."""
        return union_all(*(table.read() for table in self._results.values())).drop(
            self._partition
        )

    def read_window(self, start: Column) -> DataFrame:
        """Read all results for the window starting at the constant ``start``, scanning only its partition."""
        in_window = (
            F.col(self._partition) == PARTITION_TRANSFORMS[self._split](start)
        ) & (F.col("window_start") == start)
        return union_all(
            *(table.read().filter(in_window) for table in self._results.values())
        ).drop(self._partition)

    def _refresh_windows(self, partitions: set[str], in_span: Column) -> None:
        with cached(
            self._condense(
                self._facts.read(partitions).filter(in_span).drop(self._partition)
            )
        ) as facts:
            run_concurrently(self._spark, *self._refreshes(facts, partitions, in_span))

    def _refreshes(
        self, facts: DataFrame, partitions: set[str], in_span: Column
    ) -> list[Callable[[], None]]:
        def refresh(name: str) -> None:
            results = self._partitioned(self._views[name](facts))
            self._results[name].rewrite(
                partitions,
                lambda existing: existing.filter(~in_span).unionByName(results),
            )

        return [partial(refresh, name) for name in self._views]

    def _as_stored(self, facts: DataFrame) -> DataFrame:
        return self._partitioned(facts).select(*self._facts.schema.names)

    def _partitioned(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self._partition, PARTITION_TRANSFORMS[self._split]("window_start")
        )

    def _table(self, path: str, df: DataFrame) -> Table:
        return Table(self._spark, path, self._partitioned(df).schema, self._partition)


class WindowJob(StreamJob):
    """Streaming job that maintains a single result table from rows with a ``window_start`` column."""

    def __init__(
        self,
        input_df: DataFrame,
        output: str,
        reduce_fn: Transform,
        view: Transform,
        split: str,
    ):
        super().__init__(input_df, output)
        self._tables = WindowTables(
            input_df, output, reduce_fn, {"results": view}, split
        )

    def process(self, batch: DataFrame) -> None:
        self._tables.update(batch, self.is_catching_up)

    def settle(self) -> None:
        self._tables.settle()

    def result(self) -> DataFrame:
        return self._tables.read()
