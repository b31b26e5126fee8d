"""Jobs that maintain the document history, which is partitioned by the UTC date of the poll."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aircheck.functions.times import utc_date
from aircheck.ingest import messages
from aircheck.ingest.enrich import enrich
from aircheck.ingest.history import DOCUMENT_KEY, documents
from aircheck.operators.rows import union_all
from aircheck.operators.sieve import reduce_duplicates
from aircheck.sources.tables import KeyedTable, Table, save
from aircheck.sources.workspace import checkpointed

log = logging.getLogger(__name__)

RETENTION_DAYS = 7


def _with_snapshot_date(df: DataFrame) -> DataFrame:
    return df.withColumn("snapshot_date", utc_date("snapshot_time"))


def append_to_daily_store(snapshots: DataFrame, path: str) -> KeyedTable:
    """Append the new rows of ``snapshots`` to the date-partitioned store at ``path`` and return the store."""
    dated_snapshots = _with_snapshot_date(snapshots)
    store = KeyedTable(
        dated_snapshots.sparkSession,
        path,
        dated_snapshots.schema,
        "snapshot_date",
        DOCUMENT_KEY,
        ["seq"],
    )
    store.extend(dated_snapshots)
    return store


def drop_expired_partitions(
    store: Table, today: date, days: int = RETENTION_DAYS
) -> date:
    """Drop partitions older than the last ``days`` days (including ``today``) and return the earliest retained date."""
    if days < 1:
        raise ValueError("Retention has to keep at least one day.")
    cutoff_date = today - timedelta(days=days - 1)
    for folder in store.drop(
        day for day in store.partitions() if day < cutoff_date.isoformat()
    ):
        log.warning(
            "%s has expired and is no longer read; an earlier run wrote it, so it stays on disk",
            folder,
        )
    return cutoff_date


def apply_retention(
    store: KeyedTable, today: date, days: int = RETENTION_DAYS
) -> DataFrame:
    """Drop expired partitions and compact the rest to remove superseded rows.

    Returns each partition's row counts before and after, both read from the store. ``left_on_disk`` flags dropped
    partitions whose files were not deleted because an earlier run wrote them.
    """
    store.recover()
    counts_before = checkpointed(
        store.read_all_versions()
        .groupBy("snapshot_date")
        .agg(F.count("*").alias("rows_before"))
    )
    cutoff_date = drop_expired_partitions(store, today, days)
    store.compact()

    counts_after = (
        store.read_all_versions()
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_distinct("station_id").alias("stations_after"),
        )
    )
    action = F.when(F.col("snapshot_date") < cutoff_date, "dropped").otherwise("kept")
    return (
        counts_before.join(counts_after, "snapshot_date", "left")
        .fillna(0)
        .select(
            "snapshot_date",
            action.alias("action"),
            "rows_before",
            "rows_after",
            "stations_after",
        )
        .withColumn("left_on_disk", store.partition_name().isin(*store.expired()))
    )


def merge_messages(snapshots: DataFrame, topic: DataFrame, output: str) -> DataFrame:
    """Upsert the topic's valid messages into the date-partitioned ``documents`` table and quarantine invalid ones.

    Missing documents from ``snapshots`` are also inserted. The table key preserves every step of a poll. Messages take
    precedence over snapshots, and later offsets over earlier ones. Only partitions with new rows are rewritten.
    ``action`` records whether each document was kept, inserted or updated relative to the snapshots.
    """
    history = _with_snapshot_date(messages.snapshots_to_decoded(snapshots)).withColumns(
        {"msg_offset": F.lit(None).cast("bigint"), "action": F.lit("kept")}
    )
    spark = snapshots.sparkSession
    version_cols = ["msg_offset", "seq"]
    table = KeyedTable(
        spark,
        f"{output}/documents",
        history.schema,
        "snapshot_date",
        DOCUMENT_KEY,
        version_cols,
    )
    # A message inherits the seq of the snapshot it supersedes, which preserves lineage to both sources.
    last_seq = F.max("seq").over(Window.partitionBy(*DOCUMENT_KEY, "snapshot_date"))
    action = (
        F.when(F.isnull("msg_offset"), "kept")
        .when(F.isnull("seq"), "inserted")
        .otherwise("updated")
    )

    def resolve_versions(df: DataFrame) -> DataFrame:
        resolved = table.resolve(df.withColumn("last_seq", last_seq))
        return resolved.withColumn("seq", F.col("last_seq")).drop("last_seq")

    def upsert(updates: DataFrame, version_col: str) -> None:
        # Keys alone identify the changed partitions. Within those, a row that isn't new cannot supersede a stored one.
        changed_partitions = table.partitions_of(table.newer(updates, version_col))

        def merge_with_existing(existing: DataFrame) -> DataFrame:
            candidates = union_all(
                existing,
                updates.filter(table.partition_name().isin(*changed_partitions)),
            )
            return reduce_duplicates(
                candidates, DOCUMENT_KEY, resolve_versions
            ).withColumn("action", action)

        if changed_partitions:
            table.rewrite(changed_partitions, merge_with_existing, regroup=False)

    table.recover()
    upsert(history, "seq")
    decoded = checkpointed(messages.decode(topic))
    quarantine_invalid_messages(decoded, f"{output}/rejects")
    upsert(_with_snapshot_date(messages.get_valid_documents(decoded)), "msg_offset")
    return table.read()


def quarantine_invalid_messages(decoded: DataFrame, path: str) -> Table:
    """Append invalid messages to the quarantine table, partitioned by received date, skipping known offsets."""
    rejects = messages.get_rejected_messages(decoded).withColumn(
        "received_date", utc_date("received_at")
    )
    table = Table(decoded.sparkSession, path, rejects.schema, "received_date")
    table.append(table.unseen(rejects, ["msg_offset"]))
    return table


def reindex(snapshots: DataFrame, brand_rules: DataFrame, output: str) -> DataFrame:
    """Apply the streaming enrichment to the stored history and write the date-partitioned ``enriched`` table."""
    enriched = enrich(
        messages.snapshots_to_decoded(documents(snapshots, wide=True)),
        brand_rules,
        keep_verbatim=DOCUMENT_KEY,
    )
    return save(enriched, f"{output}/enriched", "snapshot_date", regroup=False)


def combine_sources(snapshots: DataFrame, topic: DataFrame, output: str) -> DataFrame:
    """Union all stored rows and valid messages into the date-partitioned ``collection`` table, keeping duplicates."""
    combined = union_all(
        snapshots.withColumn("source", F.lit("stored")),
        messages.get_valid_documents(messages.decode(topic)).withColumn(
            "source", F.lit("topic")
        ),
    )
    return save(
        _with_snapshot_date(combined),
        f"{output}/collection",
        "snapshot_date",
        regroup=False,
    )
