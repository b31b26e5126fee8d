"""Build dimensions from landed catalogue responses: brands, their stations, shows, episodes and taxonomies.

The same entity can appear in many responses. All of its values, including nulls, come from its latest entry.
Failed responses are ignored, so they never overwrite existing data.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.functions import themes
from aircheck.functions.json import parse_object
from aircheck.functions.times import from_epoch
from aircheck.ingest.responses import is_request_accepted
from aircheck.ingest.steps import TAXONOMIES_SCHEMA
from aircheck.operators.ranking import latest, top_k_per_group
from aircheck.operators.rows import with_column_evaluated_once

_RADIO_FIELDS = "id: string, title: string, description: string, liveStream: string"

# Schema of "data.<query name>" in the response to each catalogue query.
_PAYLOAD_SCHEMAS = {
    "brands": """array<struct<
        id: string, title: string, baseline: string, description: string,
        websiteUrl: string, playerUrl: string, liveStream: string>>""",
    "brand": f"""struct<
        {_RADIO_FIELDS}, localRadios: array<struct<{_RADIO_FIELDS}>>, webRadios: array<struct<{_RADIO_FIELDS}>>>""",
    "showByUrl": f"""struct<
        id: string, title: string, url: string, standFirst: string,
        podcast: struct<rss: string, itunes: string>, taxonomiesConnection: {TAXONOMIES_SCHEMA}>""",
    "diffusionsOfShowByUrl": """struct<edges: array<struct<node: struct<
        id: string, title: string, url: string, published_date: string,
        podcastEpisode: struct<url: string, playerUrl: string, duration: bigint>>>>>""",
    "taxonomies": """struct<edges: array<struct<node: struct<
        id: string, path: string, type: string, title: string, standFirst: string>>>>""",
}


def _explode_entries(
    responses: DataFrame, query_name: str, entries: Column
) -> DataFrame:
    """Explode ``entries``, an array expression over each successful response's ``payload``, into ``entry`` rows."""
    parsed = parse_object(
        "body",
        f"struct<errors: variant, data: struct<{query_name}: {_PAYLOAD_SCHEMAS[query_name]}>>",
    )
    return (
        with_column_evaluated_once(
            responses.filter(
                (F.col("query_name") == query_name) & is_request_accepted()
            ),
            "answer",
            parsed,
        )
        .filter(F.isnull("answer.errors"))
        .select(
            "fetch_id",
            "fetched_at",
            "query_arg",
            F.col("answer.data")[query_name].alias("payload"),
        )
        .select("*", F.posexplode(entries).alias("position", "entry"))
    )


def _get_latest_entries(
    entries: DataFrame, key_cols: Sequence[str], **columns: Column
) -> DataFrame:
    """Select ``columns`` from the latest entry per key, dropping entries with a null in any key column."""
    order_cols = ["fetched_at", "fetch_id", "position"]
    flattened = (
        entries.withColumns(columns)
        .drop("payload", "entry")
        .dropna(subset=list(key_cols))
    )
    return latest(flattened, key_cols, order_cols).select(*columns)


def brands(responses: DataFrame) -> DataFrame:
    """Return one row per brand with its description and links."""
    return _get_latest_entries(
        _explode_entries(responses, "brands", F.col("payload")),
        ["brand_id"],
        brand_id=F.col("entry.id"),
        title=F.col("entry.title"),
        baseline=F.col("entry.baseline"),
        description=F.col("entry.description"),
        website_url=F.col("entry.websiteUrl"),
        player_url=F.col("entry.playerUrl"),
        live_stream=F.col("entry.liveStream"),
        fetched_at=F.col("fetched_at"),
    )


def extract_brand_stations(responses: DataFrame) -> DataFrame:
    """Return each brand and its local and web stations, including stations omitted from later responses."""

    def with_kind(kind: str, stations: Column) -> Column:
        labelled = F.transform(
            stations, lambda station: station.withField("kind", F.lit(kind))
        )
        return F.coalesce(labelled, F.array())

    stations = F.concat(
        with_kind(
            "brand", F.array(F.col("payload").dropFields("localRadios", "webRadios"))
        ),
        with_kind("local", F.col("payload.localRadios")),
        with_kind("web", F.col("payload.webRadios")),
    )
    return _get_latest_entries(
        _explode_entries(responses, "brand", stations),
        ["station_id", "brand_id", "kind"],
        brand_id=F.col("payload.id"),
        kind=F.col("entry.kind"),
        station_id=F.col("entry.id"),
        title=F.col("entry.title"),
        description=F.col("entry.description"),
        live_stream=F.col("entry.liveStream"),
    )


def shows(responses: DataFrame) -> DataFrame:
    """Return one row per show with its feed links and themes."""
    return _get_latest_entries(
        _explode_entries(responses, "showByUrl", F.array("payload")),
        ["show_id"],
        show_id=F.col("entry.id"),
        title=F.col("entry.title"),
        url=F.col("entry.url"),
        description=F.col("entry.standFirst"),
        rss_url=F.col("entry.podcast.rss"),
        store_url=F.col("entry.podcast.itunes"),
        themes=themes.extract_theme_paths(F.col("entry.taxonomiesConnection.edges")),
    )


def taxonomies(responses: DataFrame) -> DataFrame:
    """Return all themes, tags and dossiers. Themes also include their depth, top-level category and parent."""
    path = F.when(
        (F.col("entry.type") == "theme") & (F.col("entry.path") != ""),
        F.col("entry.path"),
    )
    return _get_latest_entries(
        _explode_entries(responses, "taxonomies", F.col("payload.edges.node")),
        ["taxonomy_id"],
        taxonomy_id=F.col("entry.id"),
        path=F.col("entry.path"),
        kind=F.col("entry.type"),
        title=F.col("entry.title"),
        summary=F.col("entry.standFirst"),
        depth=themes.depth(path),
        category=themes.get_ancestor_path(path, 1),
        parent_path=themes.parent(path),
    )


def extract_listed_themes(responses: DataFrame) -> DataFrame:
    """Return the distinct ``theme`` paths across all taxonomy responses."""
    entries = _explode_entries(responses, "taxonomies", F.col("payload.edges.node"))
    return (
        entries.filter(F.col("entry.type") == "theme")
        .select(F.col("entry.path").alias("theme"))
        .distinct()
    )


def extract_show_episodes(responses: DataFrame) -> DataFrame:
    """Return the latest record of each episode per ``show_url`` across all episode lookups."""
    published_epoch = F.regexp_extract(
        "entry.published_date", r"^[+-]?\d+\z", 0
    ).try_cast("bigint")
    return _get_latest_entries(
        _explode_entries(
            responses, "diffusionsOfShowByUrl", F.col("payload.edges.node")
        ),
        ["episode_id", "show_url"],
        show_url=F.col("query_arg"),
        episode_id=F.col("entry.id"),
        title=F.col("entry.title"),
        url=F.col("entry.url"),
        published_at=from_epoch(published_epoch),
        audio_url=F.col("entry.podcastEpisode.url"),
        player_url=F.col("entry.podcastEpisode.playerUrl"),
        duration_s=F.col("entry.podcastEpisode.duration"),
    )


def get_recent_episodes(episodes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` latest episodes per show from :func:`extract_show_episodes`. Null dates sort last."""
    return top_k_per_group(
        episodes, ["show_url"], [F.desc_nulls_last("published_at"), "episode_id"], limit
    )
