"""Parquet table writes that are safe to rerun after a failure at any point.

A table is a plain directory partitioned by one column, with a single writer at a time. Partitions are identified by
their string value. They are calendar periods, so a set of partitions is always small.

With ``regroup``, rows are rebalanced by the partition column before writing, which spreads a large partition over
many tasks and produces evenly sized files. Without it there is no shuffle, and each task writes one file for every
partition it has rows for.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aircheck.operators.joins import null_safe_anti_join
from aircheck.operators.ranking import latest
from aircheck.operators.rows import empty_dataframe
from aircheck.operators.sieve import reduce_duplicates
from aircheck.sources.files import Folder
from aircheck.sources.workspace import TemporaryDefault

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Metadata stored alongside the data. Spark's readers skip names that start with an underscore.
_STAGED = "_STAGED"
_PUBLISHED = "_PUBLISHED"
_EMPTIED = "_EMPTIED"
_EXPIRED = "_EXPIRED"
_HAS_OVERWRITTEN_ROWS = "_HAS_OVERWRITTEN_ROWS"

# Number of partitions a task writes concurrently. With a single writer it would first sort, and spill, all its rows.
_MAX_CONCURRENT_WRITERS = TemporaryDefault(
    "spark.sql.maxConcurrentOutputFileWriters", "20"
)


def _write_partitioned(
    rows: DataFrame,
    path: str,
    partition: str,
    regroup: bool,
    mode: str,
    **options: object,
) -> None:
    with _MAX_CONCURRENT_WRITERS.applied(rows.sparkSession):
        writer = (
            rows.hint("rebalance", partition) if regroup else rows
        ).write.partitionBy(partition)
        writer.options(**options).parquet(path, mode=mode)


def save(
    rows: DataFrame, path: str, partition: str | None = None, regroup: bool = True
) -> DataFrame:
    """Overwrite the whole table with ``rows`` and return a DataFrame that reads it back."""
    if partition:
        _write_partitioned(
            rows, path, partition, regroup, "overwrite", partitionOverwriteMode="static"
        )
    else:
        rows.write.parquet(path, mode="overwrite")
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def filter_expired_partitions(rows: DataFrame, folder: Folder) -> DataFrame:
    """Exclude partitions that :meth:`Table.drop` left on disk. ``rows`` must be read directly from ``folder``."""
    expired = [] if folder.is_file() else (folder / _EXPIRED).names()
    partition_value = F.regexp_extract("_metadata.file_path", "=([^/]*)/[^/]*$", 1)
    return rows.filter(~partition_value.isin(expired)) if expired else rows


class Table:
    """A Parquet table partitioned by the column ``partition``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.partition = partition
        self._created: set[str] = set()

    def partitions(self) -> set[str]:
        """Return the table's active (non-expired) partitions."""
        return self._on_disk() - set((self.folder / _EXPIRED).names())

    def expired(self) -> set[str]:
        """Return the partitions that were dropped but are still on disk."""
        return self._on_disk() & set((self.folder / _EXPIRED).names())

    def partition_name(self) -> Column:
        """Return an expression for a row's partition value as a string."""
        return F.coalesce(F.col(self.partition).cast("string"), F.lit(NULL_PARTITION))

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition values in ``rows``."""
        return {
            name for (name,) in rows.select(self.partition_name()).distinct().collect()
        }

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to the given partitions."""
        return self._scan(self._held(partitions))

    def unseen(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the table. Appending only these makes a replay idempotent.

        The first key column must be a non-null number or timestamp. The scan is pruned to that column's range and
        the partitions in ``rows``, so the cost scales with the size of ``rows`` rather than the table.
        """
        if not self.partitions():
            return rows
        range_key = F.col(key[0]).cast("bigint")
        stats_df = rows.agg(
            F.collect_set(self.partition_name()), F.min(range_key), F.max(range_key) + 1
        )
        partitions, *bounds = stats_df.first()
        lower, upper = (
            F.lit(bound).cast(self.schema[key[0]].dataType) for bound in bounds
        )
        return null_safe_anti_join(
            rows, self.read(partitions).filter(F.col(key[0]).between(lower, upper)), key
        )

    def append(self, rows: DataFrame, regroup: bool = True) -> None:
        """Append ``rows`` to the table."""
        self._write(rows, "append", regroup)

    def rewrite(
        self,
        partitions: Iterable[str],
        transform: Callable[[DataFrame], DataFrame],
        regroup: bool = True,
    ) -> None:
        """Replace the given partitions with the result of applying ``transform`` to their rows.

        Partition directories are swapped one at a time, so a failure midway could lose rows. The new rows are
        therefore fully staged first, and :meth:`recover` completes an interrupted swap.
        """
        self.recover()
        target_partitions = self._held(partitions)
        transformed_df = transform(self._scan(target_partitions))
        if not target_partitions:
            self.append(transformed_df, regroup)
            return
        staging_table = self._staging(uuid.uuid4().hex)
        staging_table.append(transformed_df, regroup)
        for empty_partition in target_partitions - staging_table.partitions():
            (staging_table.folder / _EMPTIED).mark(empty_partition)
        staging_table.folder.mark(_STAGED)
        self._publish(staging_table)
        staging_table.folder.remove()

    def recover(self) -> None:
        """Complete a rewrite that an earlier run staged but didn't finish publishing."""
        for name in (self.folder / _STAGED).names():
            staging_table = self._staging(name)
            if staging_table.folder.has(_STAGED) and not staging_table.folder.has(
                _PUBLISHED
            ):
                self._publish(staging_table)

    def drop(self, partitions: Iterable[str]) -> list[str]:
        """Drop partitions and return the paths of the directories left on disk.

        Only directories created by this instance are deleted. Older ones are marked as expired, which hides
        them from :meth:`read`, and are left for storage lifecycle rules to delete.
        """
        dropped = self._held(partitions)
        for value in dropped & self._created:
            self._folder_of(value).remove()
        for value in dropped - self._created:
            (self.folder / _EXPIRED).mark(value)
        return [
            self._folder_of(value).path for value in sorted(dropped - self._created)
        ]

    def mark(self, partitions: Iterable[str], marker: str) -> None:
        """Write a marker to each of the given partitions. It remains until the partition is rewritten."""
        for value in partitions:
            self._folder_of(value).mark(marker)

    def marked(self, partitions: Iterable[str], marker: str) -> set[str]:
        """Return the subset of ``partitions`` that contain the marker."""
        return {value for value in partitions if self._folder_of(value).has(marker)}

    def _on_disk(self) -> set[str]:
        prefix = f"{self.partition}="
        partition_dirs = [name for name in self.folder.names() if "=" in name]
        if not all(name.startswith(prefix) for name in partition_dirs):
            raise ValueError(f"{self.folder.path} is not split by {self.partition}.")
        return {name.removeprefix(prefix) for name in partition_dirs}

    def _held(self, partitions: Iterable[str] | None) -> set[str]:
        return (
            self.partitions()
            if partitions is None
            else self.partitions() & set(partitions)
        )

    def _folder_of(self, value: str) -> Folder:
        return self.folder / f"{self.partition}={value}"

    def _scan(self, partitions: set[str]) -> DataFrame:
        if not partitions:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        paths = [self._folder_of(value).path for value in sorted(partitions)]
        return reader.parquet(*paths).select(*self.schema.names)

    def _write(self, rows: DataFrame, mode: str, regroup: bool) -> None:
        existing_partitions = self._on_disk()
        options = {
            "partitionOverwriteMode": "dynamic",
            # Use a unique attempt ID: Hadoop commits all task output under this ID, even that of a killed job.
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31,
        }
        _write_partitioned(
            rows, self.folder.path, self.partition, regroup, mode, **options
        )
        self._created |= self._on_disk() - existing_partitions

    def _staging(self, name: str) -> "Table":
        return Table(
            self.spark, (self.folder / _STAGED / name).path, self.schema, self.partition
        )

    def _publish(self, staging_table: "Table") -> None:
        """Move staged partitions into place. Partitions from an earlier run are overwritten through Spark instead."""
        preexisting_partitions = self._on_disk() - self._created
        for value in sorted(staging_table.partitions() - preexisting_partitions):
            if value in self._created:
                self._folder_of(value).remove()
            staging_table._folder_of(value).move_to(self._folder_of(value))
            self._created.add(value)
        if staging_table.partitions():
            self._write(staging_table.read(), "overwrite", regroup=False)
        for value in (staging_table.folder / _EMPTIED).names():
            save(self._scan(set()).drop(self.partition), self._folder_of(value).path)
        staging_table.folder.mark(_PUBLISHED)


class KeyedTable(Table):
    """A table that keeps the row with the highest ``version`` for each ``key``. A key never changes partition."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition: str,
        key: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, path, schema, partition)
        self.key = key
        self.version = version

    def resolve(self, rows: DataFrame) -> DataFrame:
        """Return the latest row for each key. Filters on key or partition columns can still be pushed down."""
        return latest(rows, [*self.key, self.partition], self.version)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the latest row for each key. Only partitions that may contain superseded rows need a shuffle."""
        active_partitions = self._held(partitions)
        dirty_partitions = self.marked(active_partitions, _HAS_OVERWRITTEN_ROWS)
        compacted_df = self._scan(active_partitions - dirty_partitions)
        return (
            compacted_df.unionByName(self.resolve(self._scan(dirty_partitions)))
            if dirty_partitions
            else compacted_df
        )

    def read_all_versions(self) -> DataFrame:
        """Read all stored rows, including superseded versions."""
        return super().read()

    def newer(self, rows: DataFrame, version_column: str) -> DataFrame:
        """Return the rows whose key has no stored row with an equal or higher ``version_column``."""
        existing_df = self.read_all_versions().select(
            F.struct(*self.key).alias("_key"), F.col(version_column).alias("_held")
        )
        return rows.join(
            existing_df,
            (F.struct(*self.key) == F.col("_key"))
            & (F.col(version_column) <= F.col("_held")),
            "left_anti",
        )

    def extend(self, changelog_df: DataFrame) -> None:
        """Append changelog rows newer than the stored version, skipping expired partitions. Keys may repeat."""
        self.recover()
        updates_df = self.newer(
            changelog_df.filter(~self.partition_name().isin(*self.expired())),
            *self.version,
        )
        affected_partitions = self.partitions_of(updates_df)
        self._created |= affected_partitions - self._on_disk()
        self.mark(affected_partitions, _HAS_OVERWRITTEN_ROWS)
        self.append(updates_df, regroup=False)

    def upsert(self, rows: DataFrame) -> None:
        """Upsert by appending (merge-on-read), so the cost is independent of table size, as streaming requires.

        Superseded rows stay on disk, filtered out by :meth:`read`, until :meth:`compact` removes them.
        """
        self.recover()
        if self.partitions():
            self.mark(self._held(self.partitions_of(rows)), _HAS_OVERWRITTEN_ROWS)
        self.append(self.resolve(rows))

    def compact(self) -> None:
        """Deduplicate partitions that may contain superseded rows. Only rows with duplicate keys are shuffled."""
        self.recover()
        if dirty_partitions := self.marked(self.partitions(), _HAS_OVERWRITTEN_ROWS):
            self.rewrite(
                dirty_partitions,
                lambda rows: reduce_duplicates(rows, self.key, self.resolve),
                regroup=False,
            )
