"""Streaming ingestion: publish responses to the topic, then load the topic into the index and the snapshot log."""

from collections.abc import Callable
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aircheck.functions.times import to_iso, utc_date
from aircheck.ingest import messages
from aircheck.ingest.enrich import enrich
from aircheck.ingest.responses import is_request_accepted, normalize_responses
from aircheck.jobs.history import drop_expired_partitions, quarantine_invalid_messages
from aircheck.operators.rows import empty_dataframe, ensure_min_partitions
from aircheck.operators.sequences import with_running_sum
from aircheck.sources.inputs import table_path
from aircheck.sources.schemas import TABLES
from aircheck.sources.tables import KeyedTable, Table
from aircheck.sources.workspace import cached, checkpointed, run_concurrently
from aircheck.streaming.job import StreamJob

_PUBLISHED = (
    f"{TABLES['topic_messages']}, response_id bigint, step_pos int, snapshot_date date"
)


class Publisher(StreamJob):
    """Normalizes landed responses and appends each document to the ``topic`` table as a keyed message.

    A response's messages are written to one file, in grid order, so each response is published atomically. The
    topic itself therefore records what was published, and duplicates are detected however late they arrive. It has
    the columns of ``topic_messages``, so downstream jobs can stream from it.

    ``forward`` is also called with each batch of new messages, for example to send them to a broker. It runs before
    the table is written, so delivery is at-least-once: after a failure it may receive a batch twice.

    Offsets continue from the highest in the topic. A message's arrival time is its micro-batch timestamp, which Spark
    preserves on replay. With ``backdate`` the poll time is used instead, so that old polls don't count as late.
    """

    def __init__(
        self,
        responses: DataFrame,
        stations: DataFrame,
        output: str,
        forward: Callable[[DataFrame], None] | None = None,
        backdate: bool = False,
    ):
        time_columns = {
            "snapshot_date": utc_date("fetched_at"),
            "published_at": F.current_timestamp(),
        }
        super().__init__(
            responses.filter(is_request_accepted()).withColumns(time_columns), output
        )
        self._stations = stations
        self._forward = forward
        self._backdate = backdate
        self.topic = Table(
            self.spark,
            f"{output}/topic",
            StructType.fromDDL(_PUBLISHED),
            "snapshot_date",
        )
        (self._next_offset,) = (
            self.topic.read().agg(F.coalesce(F.max("msg_offset") + 1, F.lit(0))).first()
        )

    def process(self, batch_df: DataFrame) -> None:
        timestamp_row = batch_df.select(F.unix_micros("published_at")).first()
        if timestamp_row is None:
            return
        received_at = (
            F.col("snapshot_time")
            if self._backdate
            else F.timestamp_micros(F.lit(timestamp_row[0]))
        )
        envelope = {"received_at": received_at, "polled_at": F.col("snapshot_time")}
        documents_df = normalize_responses(
            self.topic.unseen(batch_df, ["response_id"]), self._stations
        )
        new_messages_df = self._numbered(
            checkpointed(messages.encode(documents_df.withColumns(envelope)))
        )
        if self._forward:
            self._forward(new_messages_df)
        self.topic.append(new_messages_df, regroup=False)

    def result(self) -> DataFrame:
        return self.topic.read()

    def _numbered(self, messages_df: DataFrame) -> DataFrame:
        """Assign each response, in poll order, a contiguous offset range large enough for its grid."""
        grid_sizes_df = messages_df.groupBy("response_id", "polled_at").agg(
            (F.max("step_pos") + 1).alias("size")
        )
        running_totals_df = with_running_sum(
            grid_sizes_df.withColumn("all", F.lit(0)),
            "all",
            "polled_at",
            "response_id",
            "size",
            "end",
        )
        start_offsets_df = running_totals_df.select(
            "response_id",
            (F.col("end") - F.col("size") + self._next_offset).alias("first"),
        )
        self._next_offset += grid_sizes_df.agg(F.sum("size")).first()[0] or 0
        return (
            messages_df.join(start_offsets_df, "response_id")
            .withColumns(
                {
                    "msg_offset": F.col("first") + F.col("step_pos"),
                    "snapshot_date": utc_date("polled_at"),
                }
            )
            .select(*self.topic.schema.names)
            .sortWithinPartitions(
                "snapshot_date", "received_at", "response_id", "step_pos"
            )
        )


class SnapshotLog(StreamJob):
    """Appends each valid message once to the typed ``snapshots`` log, so ``output`` can serve as a data directory.

    Invalid messages are quarantined in ``rejects``.
    """

    def __init__(self, topic: DataFrame, output: str):
        super().__init__(topic, output)
        schema = self._snapshots(messages.decode(topic)).schema
        self.table = Table(
            self.spark, table_path(output, "snapshots"), schema, "snapshot_date"
        )

    def process(self, batch_df: DataFrame) -> None:
        with cached(
            messages.decode(batch_df.dropDuplicates(["msg_offset"]))
        ) as decoded_df:
            quarantine_invalid_messages(decoded_df, f"{self.output}/rejects")
            self.table.append(self.table.unseen(self._snapshots(decoded_df), ["seq"]))

    def result(self) -> DataFrame:
        return self.table.read()

    @staticmethod
    def _snapshots(decoded_df: DataFrame) -> DataFrame:
        snapshots_df = messages.documents_to_snapshots(
            messages.get_valid_documents(decoded_df)
        )
        return snapshots_df.withColumn("snapshot_date", utc_date("snapshot_time"))


class Indexer(StreamJob):
    """Enriches messages and upserts them into the date-partitioned ``index`` table; invalid ones go to ``rejects``.

    The key is ``document_id`` (station and poll time), so steps from the same poll overwrite each other. With
    ``keep_every_step`` the ID also includes the step. The highest offset is kept, regardless of arrival order.

    Micro-batch writes are append-only. The table is compacted once per arrival date and after catching up. With
    ``retention_days``, older partitions are dropped, counting back from the batch's median arrival date, capped at
    the current date. With ``debug``, the executors pass every event to ``printer`` as JSON.
    """

    def __init__(
        self,
        topic: DataFrame,
        brand_rules: DataFrame,
        output: str,
        keep_every_step: bool = False,
        retention_days: int | None = None,
        debug: bool = False,
        printer: Callable[[str], None] = print,
    ):
        super().__init__(topic, output)
        self._brand_rules = brand_rules
        self._keep_every_step = keep_every_step
        self._retention_days = retention_days
        self._printer = printer if debug else None
        self._compacted_on = date.min
        schema = self._enriched(
            messages.decode(empty_dataframe(self.spark, topic.schema))
        ).schema
        self.index = _index_table(self.spark, output, schema)

    def process(self, batch_df: DataFrame) -> None:
        with cached(messages.decode(ensure_min_partitions(batch_df))) as decoded_df:
            (batch_date,) = decoded_df.agg(
                utc_date(F.percentile_approx("received_at", 0.5))
            ).first()
            if batch_date is None:
                return
            enriched_df = self._enriched(decoded_df)
            run_concurrently(
                self.spark,
                lambda: self.index.upsert(enriched_df),
                lambda: quarantine_invalid_messages(
                    decoded_df, f"{self.output}/rejects"
                ),
            )
            if printer := self._printer:
                enriched_df.select(F.to_json(F.struct("*"))).foreach(
                    lambda event: printer(event[0])
                )
        if self._retention_days:
            drop_expired_partitions(
                self.index,
                min(batch_date, datetime.now(UTC).date()),
                self._retention_days,
            )
        if batch_date > self._compacted_on:
            self.index.compact()
            self._compacted_on = batch_date

    def result(self) -> DataFrame:
        return self.index.read()

    def settle(self) -> None:
        self.index.compact()

    def _enriched(self, decoded_df: DataFrame) -> DataFrame:
        enriched_df = enrich(
            messages.get_valid_documents(decoded_df),
            self._brand_rules,
            keep_verbatim=["document_id"],
        )
        if not self._keep_every_step:
            return enriched_df
        step_key = F.to_json(F.array("step_id", to_iso("broadcast_start")))
        return enriched_df.withColumn(
            "document_id", F.concat("document_id", F.lit("_"), step_key)
        )


def read_index(spark: SparkSession, output: str) -> DataFrame:
    """Read the current documents from the index that an :class:`Indexer` maintains in ``output``."""
    return _index_table(
        spark, output, spark.read.parquet(f"{output}/index").schema
    ).read()


def _index_table(spark: SparkSession, output: str, schema: StructType) -> KeyedTable:
    # The ID already determines the poll time. Including the time in the key enables predicate pushdown on it.
    key = ["snapshot_time", "document_id"]
    return KeyedTable(
        spark, f"{output}/index", schema, "snapshot_date", key, ["msg_offset"]
    )
