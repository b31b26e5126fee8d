"""Tests for the physical plan properties that queries need in order to scale on a large cluster."""

import re

import pytest

from aircheck.analytics import airtime
from aircheck.analytics.documents import matching, filter_recent_documents
from aircheck.ingest.history import get_broadcasts_with_poll_stats
from aircheck.ingest.stations import attach_location
from aircheck.jobs.broadcasts import build_broadcasts
from aircheck.jobs.history import append_to_daily_store
from aircheck.jobs.search_index import SearchIndex
from aircheck.plans import collection, enrichment, episodes, index, schedule
from aircheck.sources.inputs import read_table
from aircheck.streaming.ingest import Indexer, read_index
from tests.builders import NOON, make_broadcast, make_dataframe, message


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.fixture
def without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_broadcasts_are_partially_deduplicated_before_shuffle_and_nested_fields_are_pruned(
    spark, small_data, plan_of
):
    plan = plan_of(schedule.podcast_availability(spark, small_data))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert (
        "current_show:struct<show_id:string>" in plan
        and "podcast_episode:struct<duration:bigint>" in plan
    )


def test_now_playing_pushes_down_time_filter(spark, small_data, plan_of):
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(snapshot_time",
        plan_of(index.now_playing(spark, small_data)),
    )


def test_time_filter_prunes_daily_store_partitions(
    spark, small_data, tmp_path, plan_of
):
    store = append_to_daily_store(
        read_table(spark, small_data, "snapshots"), str(tmp_path)
    )
    plan = plan_of(filter_recent_documents(store.read(), NOON, minutes=5))
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ >= 2026-03-13", plan)


@pytest.mark.parametrize(
    "query",
    [
        collection.normalize_show_steps,
        collection.step_quality_report,
        enrichment.enrich_track_fields,
    ],
)
def test_json_is_parsed_once(spark, small_data, plan_of, query):
    assert plan_of(query(spark, small_data)).count("from_json(") == 1


def test_quota_report_prunes_body_column(spark, small_data, plan_of):
    assert "body" not in plan_of(collection.api_quota_usage(spark, small_data))


@pytest.mark.parametrize(
    "query",
    [
        index.grid_range_lookup,
        collection.silent_stations,
        episodes.personality_mentions,
        episodes.search_highlights,
    ],
)
def test_queries_use_equi_joins_without_forced_broadcast(
    without_broadcasts, small_data, plan_of, query
):
    plan = plan_of(query(without_broadcasts, small_data))
    assert not re.search("Cartesian|NestedLoop|BroadcastExchange|EvalPython", plan)


def test_location_join_avoids_shuffle_or_salts_join_key(
    without_broadcasts, small_data, plan_of
):
    responses_df, stations_df = (
        read_table(without_broadcasts, small_data, name)
        for name in ("grid_responses", "stations")
    )
    assert "hashpartitioning" not in plan_of(attach_location(responses_df, stations_df))
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)",
        plan_of(attach_location(responses_df, stations_df, max_broadcast=0)),
    )
    assert len(shuffle_keys) == 2 and all("_salt" in key for key in shuffle_keys)


def test_broadcasts_with_poll_stats_use_one_scan_and_one_shuffle(
    without_broadcasts, small_data, plan_of
):
    plan = plan_of(
        get_broadcasts_with_poll_stats(
            read_table(without_broadcasts, small_data, "snapshots")
        )
    )
    assert plan.count("ReadSchema") == plan.count("hashpartitioning") == 1


def test_report_on_stored_broadcasts_prunes_partitions_and_columns(
    spark, tmp_path, plan_of
):
    broadcasts_df = build_broadcasts(
        make_dataframe(
            spark, "snapshots", [make_broadcast(0, 1), make_broadcast(24, 25)]
        ),
        str(tmp_path),
    )
    plan = plan_of(
        airtime.compute_airtime_metrics(
            broadcasts_df.filter("broadcast_date = '2026-03-13'")
        )
    )
    assert re.search(r"PartitionFilters: .*broadcast_date#\d+ = 2026-03-13", plan)
    assert "current_show" not in plan and "Window" not in plan


def test_live_index_prunes_partitions_and_pushes_down_filters(spark, tmp_path, plan_of):
    messages_df = make_dataframe(
        spark, "topic_messages", [message(content_type="show")]
    )
    Indexer(
        messages_df, make_dataframe(spark, "brand_rules", []), str(tmp_path)
    ).process(messages_df)
    filtered_df = matching(
        filter_recent_documents(read_index(spark, str(tmp_path)), NOON, minutes=5),
        content_type="show",
    )
    plan = plan_of(filtered_df)
    assert re.search(r"PartitionFilters: .*snapshot_date#\d+ >= 2026-03-13", plan)
    assert re.search(r"PushedFilters: .*EqualTo\(content_type,show\)", plan)
    assert filtered_df.count() == 1


def test_search_reads_only_shard_containing_term(spark, tmp_path, plan_of):
    note = {
        "note_id": 1,
        "episode_no": 1,
        "revised_at": NOON,
        "title": "orgue viole luth harpe flute cor tambour",
    }
    search_index = SearchIndex(spark, str(tmp_path))
    search_index.load(
        make_dataframe(spark, "episode_notes", [note]),
        make_dataframe(spark, "lexicon", []),
    )
    postings_df = search_index.postings_for(spark.sql("SELECT 'luth' AS term"))
    assert re.search(r"PushedFilters: .*EqualTo\(term,luth\)", plan_of(postings_df))
    assert (
        postings_df.count()
        == len(postings_df.inputFiles())
        == 1
        < len(list(tmp_path.glob("terms/shard=*")))
    )
