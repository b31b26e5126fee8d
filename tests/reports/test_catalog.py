"""Tests for catalog ingestion from synthetic API responses, with hand-computed expected values."""

import json

from aircheck.ingest import catalog
from tests.builders import NOON, at, epoch, make_dataframe
from tests.compare import assert_rows


def answer(
    query_name: str, payload: object, errors: list | None = None, **fields
) -> dict:
    body = {"data": {query_name: payload}} | ({"errors": errors} if errors else {})
    return {
        "query_name": query_name,
        "fetched_at": NOON,
        "http_status": 200,
        "body": json.dumps(body),
        **fields,
    }


def landed(spark, *responses: dict):
    return make_dataframe(
        spark,
        "catalog_responses",
        [{"fetch_id": fetch_id, **row} for fetch_id, row in enumerate(responses)],
    )


def edges(*nodes: dict | None) -> dict:
    return {"edges": [{"node": node} for node in nodes]}


def test_brand_takes_all_fields_from_latest_valid_record(spark):
    responses_df = landed(
        spark,
        answer("brands", [{"id": "A", "title": "tied", "baseline": "gone"}]),
        answer(
            "brands",
            [
                {"id": "A", "title": "earlier in the list"},
                None,
                {},
                {"id": "A", "title": "kept"},
            ],
        ),
        answer("brands", [{"id": "A", "title": "older"}], fetched_at=at(-1)),
        answer(
            "brands",
            [{"id": "A", "title": "refused"}],
            fetched_at=at(1),
            http_status=400,
        ),
        answer(
            "brands",
            [{"id": "A", "title": "failed"}],
            errors=["partial"],
            fetched_at=at(1),
        ),
    )
    assert_rows(
        catalog.brands(responses_df).select("brand_id", "title", "baseline"),
        ("A", "kept", None),
    )


def test_station_is_retained_when_missing_from_later_response(spark):
    responses_df = landed(
        spark,
        answer(
            "brand", {"id": "A", "localRadios": [{"id": "A1"}, None], "webRadios": None}
        ),
        answer("brand", {"id": "A", "localRadios": [], "webRadios": [{"id": "A1"}]}),
        answer("brand", None),
    )
    stations_df = catalog.extract_brand_stations(responses_df).select(
        "brand_id", "kind", "station_id"
    )
    assert_rows(
        stations_df, ("A", "brand", "A"), ("A", "local", "A1"), ("A", "web", "A1")
    )


def test_show_themes_preserve_source_order(spark):
    nodes = [{"type": "theme", "path": path} for path in ("b", "", None, "a", "b")] + [
        {"type": "tag", "path": "c"}
    ]
    tagged_show = {
        "id": "s",
        "podcast": {"rss": "feed"},
        "taxonomiesConnection": edges(*nodes),
    }
    shows_df = catalog.shows(
        landed(
            spark, answer("showByUrl", tagged_show), answer("showByUrl", {"id": "bare"})
        )
    )
    assert_rows(
        shows_df.select("show_id", "rss_url", "themes"),
        ("s", "feed", ["b", "a", "b"]),
        ("bare", None, []),
    )


def test_hierarchy_columns_are_populated_only_for_themes(spark):
    entries = [
        ("deep", "theme", "a/b/c"),
        ("top", "theme", "a"),
        ("empty", "theme", ""),
        ("tag", "tag", "a/b"),
    ]
    nodes = edges(
        *(dict(zip(("id", "type", "path"), entry)) for entry in entries), None
    )
    taxonomies_df = catalog.taxonomies(landed(spark, answer("taxonomies", nodes)))
    assert_rows(
        taxonomies_df.select("taxonomy_id", "depth", "category", "parent_path"),
        ("deep", 3, "a", "a/b"),
        ("top", 1, "a", None),
        ("empty", None, None, None),
        ("tag", None, None, None),
    )


def test_recent_episodes_break_ties_by_id_and_sort_null_dates_last(spark):
    published_dates = {
        "z": None,
        "a": "soon",
        "c": str(epoch()),
        "b": str(epoch()),
        "d": str(epoch(1)),
    }
    nodes = edges(
        *(
            {"id": episode_id, "published_date": published}
            for episode_id, published in published_dates.items()
        )
    )
    episodes_df = catalog.extract_show_episodes(
        landed(spark, *[answer("diffusionsOfShowByUrl", nodes, query_arg="url")] * 2)
    )
    assert_rows(
        catalog.get_recent_episodes(episodes_df, 4).select("place", "episode_id"),
        *enumerate("dbca", start=1)
    )
