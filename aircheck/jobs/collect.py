"""Backfill jobs that process raw schedule responses."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.analytics.airtime import brand_airtime
from aircheck.functions.times import utc_date
from aircheck.ingest import messages
from aircheck.ingest.enrich import enrich
from aircheck.ingest.history import broadcasts
from aircheck.ingest.responses import (
    FAILED,
    classify_with_location,
    extract_documents,
    normalize_responses,
)
from aircheck.operators.ranking import top_k_per_group
from aircheck.sources.tables import save
from aircheck.sources.workspace import cached, run_concurrently

log = logging.getLogger(__name__)

GRID_ORDER = ("snapshot_time", "response_id", "step_pos")


def collect_snapshots(
    responses: DataFrame, stations: DataFrame, output: str
) -> DataFrame:
    """Write and return ``snapshots``, partitioned by date, and write failures with reasons to ``failed_responses``."""
    with cached(classify_with_location(responses, stations)) as classified:
        failed = classified.filter(F.col("outcome") == FAILED)
        failures = failed.select(
            "response_id", "station_id", "fetched_at", "http_status", "reason"
        )
        documents = extract_documents(classified).withColumn(
            "snapshot_date", utc_date("snapshot_time")
        )
        saved_snapshots, _ = run_concurrently(
            responses.sparkSession,
            lambda: save(documents, f"{output}/snapshots", "snapshot_date"),
            lambda: save(failures, f"{output}/failed_responses"),
        )
    return saved_snapshots


def report_brand_airtime(
    responses: DataFrame, stations: DataFrame, brand_rules: DataFrame, output: str
) -> DataFrame:
    """Encode responses as messages, then write the date-partitioned ``documents`` table and ``brand_airtime``.

    Each document retains its response ID and grid position, so the steps of a poll don't overwrite each other. Both
    tables are overwritten, which makes the job idempotent.
    """
    encoded = messages.encode(normalize_responses(responses, stations))
    enriched = enrich(
        messages.get_valid_documents(messages.decode(encoded)),
        brand_rules,
        as_of="snapshot_time",
        keep_verbatim=("station_id", "step_id"),
    )
    saved_docs = save(enriched, f"{output}/documents", "snapshot_date")
    return save(
        brand_airtime(broadcasts(saved_docs, GRID_ORDER)), f"{output}/brand_airtime"
    )


def export_samples(
    responses: DataFrame, stations: DataFrame, output: str, count: int = 2
) -> DataFrame:
    """Export each station's first ``count`` documents as JSON Lines, then read back, validate and return them."""
    samples = top_k_per_group(
        normalize_responses(responses, stations),
        ["station_id"],
        GRID_ORDER,
        count,
        "sample_no",
    )
    path = f"{output}/samples"
    messages.encode(samples, extra_fields=["sample_no"]).select("msg_value").write.mode(
        "overwrite"
    ).text(path)

    lines = responses.sparkSession.read.text(path).toDF("msg_value")
    parsed = messages.decode(
        lines.withColumn(
            "sample_no", F.get_json_object("msg_value", "$.sample_no").cast("int")
        )
    )
    written_count, invalid_count = parsed.agg(F.count("*"), F.count("reason")).first()
    if invalid_count:
        raise ValueError(
            f"{invalid_count} of the {written_count} lines in {path} don't parse back."
        )
    log.info("Exported %d documents to %s", written_count, path)
    return messages.get_valid_documents(parsed)
