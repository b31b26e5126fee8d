"""Parse and audit long schedule fetches, which use cursor-based pagination."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions.content import MUSIC, SHOW, is_type
from aircheck.functions.json import (
    try_cast_variant,
    is_non_empty_object,
    parse_object,
    extract_string,
)
from aircheck.ingest import steps
from aircheck.operators.chains import BROKEN, traverse_chains
from aircheck.operators.ranking import latest
from aircheck.operators.rows import with_column_evaluated_once

FETCH_KEY = ("station_id", "range_start", "range_end")

_RESPONSE_SCHEMA = """struct<
    errors: variant, data: struct<paginatedGrid: struct<cursor: string, node: struct<steps: array<variant>>>>>"""


def _get_latest_pages(responses: DataFrame, **columns: Column) -> DataFrame:
    """Return the latest successful response per fetch and cursor, pruning its body to ``columns`` before shuffling."""
    valid_pages = (
        with_column_evaluated_once(
            responses, "answer", parse_object("body", _RESPONSE_SCHEMA)
        )
        .withColumn("page", F.col("answer.data.paginatedGrid"))
        .filter(F.isnull("answer.errors") & F.isnotnull("page"))
        .withColumns(columns)
        .drop("body", "answer", "page")
    )
    return latest(valid_pages, ["after_cursor", *FETCH_KEY], ["fetched_at", "page_id"])


def explode_page_steps(responses: DataFrame) -> DataFrame:
    """Return one row per non-empty step on each page, including pages from incomplete fetches."""
    step = F.col("step")
    title = F.when(is_type(SHOW), extract_string(step["diffusion"], "$.title")).when(
        is_type(MUSIC), extract_string(step["track"], "$.title")
    )
    return (
        _get_latest_pages(responses, elements=F.col("page.node.steps"))
        .select(
            "page_id",
            "station_id",
            F.posexplode("elements").alias("step_pos", "element"),
        )
        .filter(is_non_empty_object(F.col("element")))
        .withColumn("step", try_cast_variant(F.col("element"), steps.STEP_SCHEMA))
        .withColumn("content_type", steps.content_type(step))
        .select(
            "page_id",
            "step_pos",
            "station_id",
            extract_string(step["id"]).alias("step_id"),
            "content_type",
            title.alias("title"),
            steps.bound(step["start"]).alias("broadcast_start"),
            steps.bound(step["end"]).alias("broadcast_end"),
        )
    )


def audit_pagination(responses: DataFrame) -> DataFrame:
    """Traverse each fetch's cursor chain from its first page and classify it as complete, broken or cyclic."""
    links = _get_latest_pages(
        responses,
        node=F.col("after_cursor"),
        next=F.col("page.cursor"),
        weight=F.coalesce(F.array_size("page.node.steps"), F.lit(0)).cast("bigint"),
    )
    chains = traverse_chains(links, FETCH_KEY).withColumnsRenamed(
        {"visited": "pages", "weight": "elements", "unvisited": "stray_pages"}
    )
    return (
        responses.select(*FETCH_KEY)
        .distinct()
        .join(chains, list(FETCH_KEY), "left")
        .fillna({"status": BROKEN, "pages": 0, "elements": 0, "stray_pages": 0})
    )
