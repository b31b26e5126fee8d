"""Streaming results don't depend on batch boundaries, row order, restarts or replayed batches."""

import json
import re
import time
from datetime import UTC, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from aircheck.analytics.airtime import brand_airtime
from aircheck.analytics.documents import (
    matching,
    get_latest_documents,
    summarize_documents,
    filter_recent_documents,
)
from aircheck.ingest import messages
from aircheck.ingest.history import BROADCAST_KEY, broadcasts
from aircheck.ingest.responses import normalize_responses
from aircheck.ingest.stations import attach_brand
from aircheck.plans import collection_sql, enrichment_sql, streams, streams_sql
from aircheck.sources.inputs import read_table, stream_path
from aircheck.sources.tables import Table
from aircheck.streaming import dashboard, sightings, trends, watermarked
from aircheck.streaming.dashboard import LiveDashboard
from aircheck.streaming.ingest import Indexer, Publisher, SnapshotLog, read_index
from aircheck.streaming.job import is_late
from aircheck.streaming.lateness import LatenessAudit
from aircheck.streaming.offline import OfflineAlerts
from aircheck.streaming.realtime import RealtimeAnalytics
from aircheck.streaming.sightings import FirstSightings, NowPlaying
from tests.builders import (
    NOON,
    arrow_table,
    at,
    make_dataframe,
    write_stream_file,
    message,
    response,
    snapshot,
    station,
)
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql


class StreamHarness:
    """Run a streaming job on a source directory, recreating the job for each delivery to simulate a restart."""

    def __init__(self, spark, base_dir: Path, table: str, job_factory, *lookups):
        self.table = table
        self.source = base_dir / "source"
        self.output = str(base_dir / "output")
        self.new_job = lambda: job_factory(
            stream_path(spark, str(self.source), table), *lookups, self.output
        )

    def deliver(self, *rows: dict):
        write_stream_file(self.source, arrow_table(self.table, list(rows)))
        return self.new_job().drain()

    def deliver_roughly(self, data_dir: str):
        """Deliver a shuffled table in three batches; the second is processed, fails before commit, and is replayed."""
        rows = pq.read_table(f"{data_dir}/{self.table}.parquet")
        batch_size = rows.num_rows // 3
        write_stream_file(self.source, rows[:batch_size])
        self.new_job().drain()

        write_stream_file(self.source, rows[batch_size : 2 * batch_size])
        failing_job = self.new_job()
        original_process = failing_job.process

        def process_then_fail(batch_df):
            original_process(batch_df)
            raise OSError("stopped before the commit")

        failing_job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="stopped before the commit"):
            failing_job.drain()

        write_stream_file(self.source, rows[2 * batch_size :])
        return self.new_job().drain()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (trends.station_activity, streams_sql.STREAM_STATION_ACTIVITY),
        (trends.music_talk_balance, streams_sql.STREAM_MUSIC_TALK_RATIO),
        (trends.theme_trends, streams_sql.STREAM_THEME_TRENDS),
        (trends.theme_pairs, streams_sql.STREAM_THEME_COOCCURRENCE),
        (trends.geo_patterns, streams_sql.STREAM_GEO_PATTERNS),
        (trends.popular_episodes, streams_sql.STREAM_POPULAR_SHOW_ALERTS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_window_reports_match_sql(spark, tmp_path, awkward_data, job, sql):
    result_df = StreamHarness(
        spark, tmp_path, "snapshots", partial(job, split="day")
    ).deliver_roughly(awkward_data)
    assert_tables_equal(result_df, run_sql(sql, awkward_data))


def test_lateness_audit_writes_late_rows_exactly_once(spark, tmp_path, awkward_data):
    harness = StreamHarness(
        spark, tmp_path, "snapshots", partial(LatenessAudit, split="day")
    )
    assert_tables_equal(
        harness.deliver_roughly(awkward_data),
        run_sql(streams_sql.STREAM_LATE_DATA, awkward_data),
    )
    late_df = read_table(spark, awkward_data, "snapshots").filter(is_late()).distinct()
    assert_tables_equal(
        spark.read.parquet(f"{harness.output}/late_rows").drop("snapshot_date"), late_df
    )


def test_realtime_analytics_writes_one_table_per_report(spark, tmp_path, awkward_data):
    harness = StreamHarness(
        spark, tmp_path, "topic_messages", partial(RealtimeAnalytics, split="day")
    )
    assert_tables_equal(
        harness.deliver_roughly(awkward_data),
        run_sql(streams_sql.STREAM_REALTIME_ANALYTICS, awkward_data),
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{harness.output}/geography").select("metric").distinct()
    ) == [("local_steps",)]
    late_df = messages.get_valid_documents(
        messages.decode(read_table(spark, awkward_data, "topic_messages"))
    ).filter(is_late())
    stored_late_df = spark.read.parquet(f"{harness.output}/late_messages")
    assert_tables_equal(
        stored_late_df.select("msg_offset"), late_df.select("msg_offset").distinct()
    )


def test_now_playing_matches_sql(spark, tmp_path, awkward_data):
    expected = run_sql(streams_sql.STREAM_NOW_PLAYING, awkward_data)
    result_df = StreamHarness(spark, tmp_path, "snapshots", NowPlaying).deliver_roughly(
        awkward_data
    )
    assert_tables_equal(result_df.select(expected.schema.names), expected)


def test_offline_alerts_match_sql(spark, tmp_path, awkward_data):
    harness = StreamHarness(
        spark,
        tmp_path,
        "snapshots",
        OfflineAlerts,
        read_table(spark, awkward_data, "stations"),
    )
    assert_tables_equal(
        harness.deliver_roughly(awkward_data),
        run_sql(streams_sql.STREAM_OFFLINE_ALERTS, awkward_data),
    )


def test_indexer_compacts_index_and_writes_rejects_exactly_once(
    spark, tmp_path, awkward_data
):
    harness = StreamHarness(
        spark,
        tmp_path,
        "topic_messages",
        Indexer,
        read_table(spark, awkward_data, "brand_rules"),
    )
    harness.deliver_roughly(awkward_data)
    expected = run_sql(streams_sql.STREAM_ENRICH_INDEX, awkward_data)
    assert_tables_equal(
        spark.read.parquet(f"{harness.output}/index").select(expected.schema.names),
        expected,
    )
    rejects_df = spark.read.parquet(f"{harness.output}/rejects").drop("received_date")
    assert_tables_equal(
        rejects_df, run_sql(enrichment_sql.MESSAGE_REJECTS, awkward_data)
    )


def test_each_step_is_published_once_and_in_grid_order(spark, tmp_path, awkward_data):
    stations_df = read_table(spark, awkward_data, "stations")
    harness = StreamHarness(spark, tmp_path, "grid_responses", Publisher, stations_df)
    expected_df = messages.encode(
        normalize_responses(
            read_table(spark, awkward_data, "grid_responses"), stations_df
        )
    )
    assert_tables_equal(
        harness.deliver_roughly(awkward_data).select(expected_df.columns), expected_df
    )

    seen_response_ids = set()
    for file in Path(harness.output, "topic").rglob("*.parquet"):
        sort_keys = [
            (row["received_at"], row["response_id"], row["step_pos"])
            for row in pq.read_table(file).to_pylist()
        ]
        response_ids = {response_id for _, response_id, _ in sort_keys}
        assert sort_keys == sorted(sort_keys) and seen_response_ids.isdisjoint(
            response_ids
        )
        seen_response_ids |= response_ids


def test_chained_streams_build_report_from_responses(spark, tmp_path, awkward_data):
    harness = StreamHarness(
        spark,
        tmp_path,
        "grid_responses",
        Publisher,
        read_table(spark, awkward_data, "stations"),
    )
    Path(harness.output, "topic").mkdir(parents=True)
    snapshot_log = SnapshotLog(
        stream_path(spark, f"{harness.output}/topic", "topic_messages"),
        f"{tmp_path}/log",
    )
    query = snapshot_log.start(interval_seconds=1)
    try:
        # Deliver in ID order: for polls with equal timestamps, the stream keeps the later message and SQL the higher ID.
        responses = (
            pq.read_table(f"{awkward_data}/grid_responses.parquet")
            .sort_by("response_id")
            .to_pylist()
        )
        for batch in (
            responses[: len(responses) // 2],
            responses[len(responses) // 3 :],
        ):
            harness.deliver(*batch)
            query.processAllAvailable()
    finally:
        query.stop()
    report_df = brand_airtime(
        attach_brand(
            broadcasts(snapshot_log.drain()),
            read_table(spark, awkward_data, "brand_rules"),
        )
    )
    assert_tables_equal(
        report_df, run_sql(collection_sql.RESPONSES_TO_BRAND_AIRTIME, awkward_data)
    )


def test_published_columns_match_message_payload(spark, small_data):
    published = streams.stream_collect_publish(spark, small_data).collect()
    assert published
    for row in published:
        document = json.loads(row.msg_value)
        assert row.msg_key == document["station_id"]
        for name in ("step_id", "snapshot_time", "broadcast_start", "broadcast_end"):
            assert row[name] == document[name]


def test_published_ids_and_times_match_sql(spark, awkward_data):
    def iso_sql(name: str) -> str:
        return f"replace(strftime({name}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '') AS {name}"

    sql = f"""SELECT response_id, step_pos, station_id AS msg_key, step_id,
        {iso_sql("snapshot_time")}, {iso_sql("broadcast_start")}, {iso_sql("broadcast_end")}
        FROM ({collection_sql.COLLECT_SNAPSHOTS})"""
    assert_tables_equal(
        streams.stream_collect_publish(spark, awkward_data).drop("msg_value"),
        run_sql(sql, awkward_data),
    )


def test_first_sightings_emits_one_source_row_per_broadcast(
    spark, tmp_path, awkward_data
):
    eligible_df = (
        read_table(spark, awkward_data, "snapshots")
        .filter(~is_late())
        .dropna(subset="broadcast_start")
    )
    keys_df = eligible_df.select(*BROADCAST_KEY).distinct()
    sightings_df = StreamHarness(
        spark, tmp_path, "snapshots", FirstSightings
    ).deliver_roughly(awkward_data)
    assert_tables_equal(sightings_df.select(*BROADCAST_KEY), keys_df)
    assert sightings_df.select(eligible_df.columns).exceptAll(eligible_df).isEmpty()
    assert_tables_equal(
        streams.stream_first_sightings(spark, awkward_data).select(*BROADCAST_KEY),
        keys_df,
    )


def test_first_sighting_is_final_regardless_of_step_duration(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "snapshots", FirstSightings)
    harness.deliver(snapshot(seq=5))
    harness.deliver(snapshot(seq=6, step_id="other", snapshot_time=at(days=2)))
    sightings_df = harness.deliver(
        snapshot(seq=1, snapshot_time=at(-300)),
        snapshot(seq=7, snapshot_time=at(days=2)),
    )
    assert to_sorted_rows(sightings_df.select("seq")) == [(5,), (6,)]


def test_offline_alert_opens_closes_and_is_retracted(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "snapshots",
        OfflineAlerts,
        make_dataframe(spark, "stations", [station("ALPHA")]),
    )
    assert harness.deliver(
        snapshot(), snapshot(station_id="OTHER", snapshot_time=at(900))
    ).isEmpty()
    alert = ("ALPHA", NOON, at(900))
    assert to_sorted_rows(
        harness.deliver(snapshot(station_id="OTHER", snapshot_time=at(901)))
    ) == [(*alert, None)]
    assert to_sorted_rows(harness.deliver(snapshot(snapshot_time=at(1500)))) == [
        (*alert, at(1500))
    ]
    assert harness.deliver(snapshot(snapshot_time=at(700))).isEmpty()


def test_correction_can_empty_window_without_affecting_others(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, "snapshots", trends.theme_trends)
    harness.deliver(
        *(
            snapshot(snapshot_time=at(seconds), themes=["news"])
            for seconds in (0, 300, 3600)
        )
    )
    corrected_df = harness.deliver(
        snapshot(snapshot_time=at(300)), snapshot(snapshot_time=at(3600))
    )
    assert to_sorted_rows(corrected_df) == [(NOON, 1, "news", 1, 1.0)]


@pytest.mark.parametrize(
    ("keep_every_step", "kept"), [(False, ["c"]), (True, ["a", "b", "c"])]
)
def test_poll_steps_share_document_id_unless_keep_every_step(
    spark, tmp_path, keep_every_step, kept
):
    job_factory = partial(Indexer, keep_every_step=keep_every_step)
    harness = StreamHarness(
        spark,
        tmp_path,
        "topic_messages",
        job_factory,
        make_dataframe(spark, "brand_rules", []),
    )
    index_df = harness.deliver(*(message(step_id=step_id) for step_id in "abc"))
    assert sorted(row.step_id for row in index_df.collect()) == kept


def test_debug_mode_prints_every_event(spark, tmp_path):
    def print_to_file(event):
        with open(tmp_path / "printed", "a") as log_file:
            print(event, file=log_file)

    job_factory = partial(Indexer, debug=True, printer=print_to_file)
    harness = StreamHarness(
        spark,
        tmp_path,
        "topic_messages",
        job_factory,
        make_dataframe(spark, "brand_rules", []),
    )
    harness.deliver(*(message(step_id=str(i)) for i in range(30)))
    assert (tmp_path / "printed").read_text().count(
        '"document_id":"ALPHA_2026-03-13T12:00:00+00:00"'
    ) == 30


def test_index_supports_count_filter_and_recency_queries_after_restart_with_new_options(
    spark, tmp_path
):
    rules_df = make_dataframe(
        spark,
        "brand_rules",
        [{"rule_no": ord(name), "id_prefix": name, "brand": name} for name in "AB"],
    )
    local_station = {"station_id": "B_WEST", "geo_location": {"lat": 1.0, "lon": 2.0}}
    every_step_harness = StreamHarness(
        spark,
        tmp_path,
        "topic_messages",
        partial(Indexer, keep_every_step=True),
        rules_df,
    )
    every_step_harness.deliver(
        message(step_id=None, **local_station), message(step_id="", **local_station)
    )
    harness = StreamHarness(spark, tmp_path, "topic_messages", Indexer, rules_df)
    harness.deliver(
        *(message(snapshot_time=at(seconds).isoformat()) for seconds in (-301, 60))
    )

    index_df = read_index(spark, harness.output)
    assert to_sorted_rows(
        summarize_documents(index_df, ["station_brand"], location="location")
    ) == [
        ("station_brand", "A", 2, 1),
        ("station_brand", "B", 2, 2),
        ("total", "all", 4, 1),
        ("total", "with_location", 2, 2),
    ]
    assert matching(index_df, station_brand=["B", "C"]).count() == 2
    latest_df = get_latest_documents(
        filter_recent_documents(index_df, NOON, minutes=5),
        count=1,
        tie_break="msg_offset",
    )
    assert to_sorted_rows(latest_df.select("snapshot_ts", "total_hits")) == [
        (at(60), 3)
    ]


def test_index_retention_uses_arrival_time_not_outlier_poll_time(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "topic_messages",
        partial(Indexer, retention_days=7),
        make_dataframe(spark, "brand_rules", []),
    )
    index_df = harness.deliver(
        *(message(snapshot_time=at(days=days).isoformat()) for days in (-7, -6, 365))
    )
    assert to_sorted_rows(index_df.select("index_day")) == [
        ("2026.03.07",),
        ("2027.03.13",),
    ]


def test_running_publisher_forwards_new_responses(spark, tmp_path):
    forwarded = []
    job_factory = partial(
        Publisher, forward=lambda batch_df: forwarded.extend(batch_df.collect())
    )
    harness = StreamHarness(
        spark,
        tmp_path,
        "grid_responses",
        job_factory,
        make_dataframe(spark, "stations", []),
    )
    harness.source.mkdir()
    query = harness.new_job().start(interval_seconds=1)
    try:
        write_stream_file(
            harness.source,
            arrow_table("grid_responses", [response({"id": "a"}, {"id": "b"})]),
        )
        deadline = time.monotonic() + 60
        while not forwarded and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert [row.step_pos for row in forwarded] == [0, 1]


def test_closed_window_is_final_and_rows_behind_watermark_are_recorded(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "snapshots", watermarked.ClosedWindowMetrics
    )
    assert harness.deliver(snapshot(), snapshot()).isEmpty()
    closed_windows = [(NOON, "ALPHA", 1, 0, 1, 1200, 1200.0, None)]
    assert (
        to_sorted_rows(harness.deliver(snapshot(snapshot_time=at(900))))
        == closed_windows
    )

    write_stream_file(
        harness.source, arrow_table("snapshots", [snapshot(step_id="straggler")])
    )
    job = harness.new_job()
    query = job.start(interval_seconds=0)
    query.processAllAvailable()
    query.stop()
    assert to_sorted_rows(job.turned_away.read().select("step_id")) == [("straggler",)]
    assert to_sorted_rows(job.result()) == closed_windows


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (watermarked.ClosedWindowMetrics, streams_sql.STREAM_CLOSED_WINDOW_METRICS),
        (
            partial(trends.on_air_metrics, split="day"),
            streams_sql.STREAM_BROADCAST_METRICS,
        ),
    ],
    ids=["closed", "revised"],
)
def test_out_of_order_multi_batch_backfill_is_complete_and_compacted(
    spark, tmp_path, awkward_data, job, sql
):
    rows = pq.read_table(f"{awkward_data}/snapshots.parquet")
    for batch_index in range(4):
        write_stream_file(tmp_path / "source", rows[batch_index::4])
    result_df = job(
        stream_path(spark, f"{tmp_path}/source", "snapshots", max_files=1),
        str(tmp_path),
    ).drain()
    assert_tables_equal(result_df, run_sql(sql, awkward_data))
    if job is not watermarked.ClosedWindowMetrics:
        facts_df = spark.read.parquet(f"{tmp_path}/facts").select(
            "window_start", *BROADCAST_KEY
        )
        assert facts_df.count() == facts_df.distinct().count()


def test_multi_batch_backfill_reads_facts_once(
    spark, tmp_path, awkward_data, monkeypatch
):
    rows = pq.read_table(f"{awkward_data}/snapshots.parquet")
    for batch_index in range(20):
        write_stream_file(tmp_path / "source", rows[batch_index::20])
    fact_row_counts, original_read = [], Table.read

    def read_spy(table, partitions=None):
        df = original_read(table, partitions)
        if table.folder.path.endswith("/facts"):
            fact_row_counts.append(df.count())
        return df

    monkeypatch.setattr(Table, "read", read_spy)
    source = stream_path(spark, f"{tmp_path}/source", "snapshots", max_files=1)
    result_df = trends.on_air_metrics(source, str(tmp_path), split="day").drain()
    assert_tables_equal(
        result_df, run_sql(streams_sql.STREAM_BROADCAST_METRICS, awkward_data)
    )
    assert (tmp_path / "checkpoint/commits/19").exists()
    assert len(fact_row_counts) == 1 and 0 < fact_row_counts[0] <= rows.num_rows


def test_running_dashboard_shows_refresh_after_latest_arrival(spark, tmp_path):
    harness = StreamHarness(
        spark, tmp_path, "snapshots", partial(LiveDashboard, theme="news")
    )
    harness.deliver(
        snapshot(themes=["news"]), snapshot(step_id="other", themes=["arts"])
    )
    write_stream_file(
        harness.source,
        arrow_table(
            "snapshots",
            [snapshot(themes=["news"], content_type="show", received_at=at(61))],
        ),
    )
    job = harness.new_job()
    query = job.start(interval_seconds=0)
    query.processAllAvailable()
    query.stop()
    assert to_sorted_rows(spark.read.parquet(f"{harness.output}/content")) == [
        (at(120), "content", "show", 1, 1)
    ]
    labels_by_refresh = dict(
        to_sorted_rows(
            job.result().filter("panel = 'content'").select("refresh_at", "label")
        )
    )
    assert labels_by_refresh == {
        at(minutes=minute): "blank" if minute < 2 else "show" for minute in range(16)
    }


def test_offsets_are_unique_and_ordered_for_large_ids_and_grids(spark, tmp_path):
    harness = StreamHarness(
        spark,
        tmp_path,
        "grid_responses",
        Publisher,
        make_dataframe(spark, "stations", []),
    )
    harness.deliver(
        response(*[{}] * 10_003, response_id=2**62),
        response({}, {}, response_id=2**62 + 1),
    )
    topic_rows = (
        harness.deliver(response({}, response_id=1)).orderBy("msg_offset").collect()
    )
    assert [row.msg_offset for row in topic_rows] == list(range(10_006))
    assert [row.step_pos for row in topic_rows] == [*range(10_003), 0, 1, 0]


def test_future_dated_poll_does_not_expire_data_and_delayed_poll_is_flagged_late(
    spark, tmp_path
):
    poll_times = [datetime.now(UTC) + timedelta(days=days) for days in (0, 365, -1)]
    harness = StreamHarness(
        spark,
        tmp_path,
        "grid_responses",
        Publisher,
        make_dataframe(spark, "stations", []),
    )
    harness.deliver(*(response({}, fetched_at=poll_time) for poll_time in poll_times))
    topic_stream = stream_path(spark, f"{harness.output}/topic", "topic_messages")
    assert (
        Indexer(
            topic_stream,
            make_dataframe(spark, "brand_rules", []),
            f"{tmp_path}/index",
            retention_days=7,
        )
        .drain()
        .count()
        == 3
    )
    RealtimeAnalytics(topic_stream, f"{tmp_path}/live").drain()
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/live/late_messages").select("snapshot_time")
    ) == [(poll_times[2],)]


def test_dashboard_stores_row_once_per_window_hour_and_counts_every_refresh(
    spark, tmp_path
):
    make_poll = partial(snapshot, snapshot_time=at(minutes=50))
    rows = [
        make_poll(seq=1, themes=["news", "news"]),
        make_poll(seq=3, received_at=at(minutes=62), content_type="show"),
        snapshot(seq=4, snapshot_time=at(minutes=10), themes=["news"]),
        make_poll(seq=2, received_at=at(minutes=63), content_type="music"),
        snapshot(seq=5, snapshot_time=at(30, minutes=15)),
        make_poll(seq=6, received_at=at(minutes=66)),
    ]
    harness = StreamHarness(spark, tmp_path, "snapshots", LiveDashboard)
    harness.deliver(*rows[:3])
    history_df = harness.deliver(*rows[2:])
    write_stream_file(tmp_path / "snapshots.parquet", arrow_table("snapshots", rows))
    assert_tables_equal(
        history_df, run_sql(streams_sql.STREAM_DASHBOARD_REFRESH, str(tmp_path))
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{harness.output}/facts").select("seq")
    ) == [(1,), (1,), (3,), (4,), (5,)]


def test_sightings_are_deduplicated_before_sorting_full_rows(
    spark, tmp_path, monkeypatch
):
    sorted_row_counts = []
    original_earliest = sightings.earliest

    def earliest_spy(df, *order_by):
        sorted_row_counts.append(df.count())
        return original_earliest(df, *order_by)

    monkeypatch.setattr(sightings, "earliest", earliest_spy)
    polls = [
        snapshot(step_id=step, snapshot_time=at(minutes=-age))
        for age in range(50)
        for step in ("a", None)
    ]
    sightings_df = StreamHarness(spark, tmp_path, "snapshots", FirstSightings).deliver(
        *polls
    )
    assert sorted(row.seq for row in sightings_df.collect()) == [
        row["seq"] for row in polls[-2:]
    ]
    assert sorted_row_counts == [2]


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan node names of each table's latest append, excluding nodes upstream of a cache."""
    plans, original_append = {}, Table.append

    def get_node_names(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return get_node_names(plan.executedPlan())
        children = plan.children()
        return [
            plan.nodeName(),
            *(
                name
                for i in range(children.size())
                for name in get_node_names(children.apply(i))
            ),
        ]

    def append_spy(table, df, *options):
        plans[Path(table.folder.path).name] = get_node_names(
            df._jdf.queryExecution().executedPlan()
        )
        original_append(table, df, *options)

    monkeypatch.setattr(Table, "append", append_spy)
    return plans


def test_station_activity_aggregates_in_one_pass_without_extra_shuffle(
    spark, tmp_path, written_plans
):
    duplicate_row = snapshot(step_id="a", is_current=False)
    activity_df = StreamHarness(
        spark, tmp_path, "snapshots", trends.station_activity
    ).deliver(
        duplicate_row,
        duplicate_row,
        snapshot(step_id="a", is_current=True),
        snapshot(step_id="a", is_current=False, snapshot_time=at(60)),
        *(
            snapshot(
                step_id=None,
                broadcast_start=None,
                is_current=None,
                snapshot_time=at(seconds),
            )
            for seconds in (0, 90)
        ),
        snapshot(station_id="BETA", is_current=None),
        snapshot(station_id=None),
    )
    assert to_sorted_rows(activity_df) == [
        (NOON, "ALPHA", 3, 4, 2, 1),
        (NOON, "BETA", 1, 1, 1, 0),
    ]
    assert written_plans["results"].count("InMemoryTableScan") == 1
    assert "Exchange" not in written_plans["results"]


def test_dashboard_reads_batch_once_and_prunes_history_partitions(
    spark, tmp_path, written_plans, monkeypatch
):
    saved_panels = []
    monkeypatch.setattr(
        dashboard, "save_panels", lambda counts_df, _: saved_panels.append(counts_df)
    )
    duplicate_row = snapshot(step_id=None, broadcast_start=None)
    rows = [
        duplicate_row,
        duplicate_row,
        snapshot(themes=["news"]),
        snapshot(snapshot_time=at(days=-1)),
    ]
    write_stream_file(tmp_path / "snapshots.parquet", arrow_table("snapshots", rows))
    job = LiveDashboard(
        stream_path(spark, f"{tmp_path}/snapshots.parquet", "snapshots"),
        f"{tmp_path}/output",
    )
    query = job.start(interval_seconds=0)
    query.processAllAvailable()
    query.stop()

    assert_tables_equal(
        job.result(), run_sql(streams_sql.STREAM_DASHBOARD_REFRESH, str(tmp_path))
    )
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    assert "Window" not in written_plans["history"]
    assert "minutes" not in spark.read.parquet(f"{job.output}/facts").columns
    assert to_sorted_rows(saved_panels[-1].filter("panel = 'station'")) == [
        (NOON, "station", "ALPHA", 2, 2)
    ]
    assert re.search(
        r"PartitionFilters: \[[^]]*window_hour",
        saved_panels[-1]._jdf.queryExecution().executedPlan().toString(),
    )


def test_micro_batch_does_not_call_count_to_materialize_cache(
    spark, tmp_path, monkeypatch
):
    count_calls = []
    monkeypatch.setattr(
        type(spark.range(0)), "count", lambda df: count_calls.append(df)
    )
    harness = StreamHarness(spark, tmp_path, "snapshots", trends.station_activity)
    assert harness.deliver(snapshot(received_at=at(601))).isEmpty()
    assert to_sorted_rows(harness.deliver(snapshot())) == [(NOON, "ALPHA", 1, 1, 1, 1)]
    assert not count_calls
