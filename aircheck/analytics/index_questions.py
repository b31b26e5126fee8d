"""Operational queries on the live index, returning ``question``, ``place``, ``term`` and ``documents`` columns."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.documents import summarize_documents, filter_recent_documents
from aircheck.operators.ranking import top

FACETS = ("content_type", "station_brand")


def summary(
    index: DataFrame,
    now: datetime | None = None,
    minutes: int = 5,
    facets: Sequence[str] = FACETS,
    count: int = 10,
) -> DataFrame:
    """Return document counts, the most frequent values of the ``facets``, and the IDs of recent documents.

    Recent documents are at most ``minutes`` older than ``now``, which defaults to the latest poll time.
    """
    if now is None:
        (latest_micros,) = index.agg(F.unix_micros(F.max("snapshot_ts"))).first()
        now = F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
    counts = summarize_documents(index, facets, count, location="location").replace(
        "total", "count", "facet"
    )
    recent = get_latest_document_ids(
        filter_recent_documents(index, now, minutes), "recent", count
    )
    return recent.unionByName(counts.withColumnRenamed("facet", "question"))


def get_latest_document_ids(
    documents: DataFrame, query_name: str, count: int
) -> DataFrame:
    """Return the IDs of the latest ``count`` documents, each with the total input row count."""
    total = documents.agg(F.count("*")).scalar().alias("documents")
    latest_docs = top(documents, [F.desc("snapshot_ts"), "document_id"], count)
    return latest_docs.select(
        F.lit(query_name).alias("question"),
        "place",
        F.col("document_id").alias("term"),
        total,
    )
