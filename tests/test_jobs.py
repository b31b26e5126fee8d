"""Tests for the persisted output and idempotency of the batch jobs."""

import json
from datetime import date
from functools import partial

import pytest

from aircheck.ingest.history import broadcasts, documents
from aircheck.jobs import collect, episodes, history
from aircheck.jobs.broadcasts import BroadcastLoader
from aircheck.jobs.dashboard import refresh_dashboard
from aircheck.plans import collection_sql, enrichment_sql
from aircheck.sources.files import Folder
from aircheck.sources.inputs import read_path, read_table
from aircheck.sources.schemas import DOCUMENT_FIELDS
from tests.builders import NOON, at, make_dataframe, message, snapshot
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql
from tests.shuffles import TITLE_BYTES, measure_shuffle_bytes, wide_snapshot


@pytest.fixture
def table(spark, awkward_data):
    return partial(read_table, spark, awkward_data)


@pytest.fixture
def wide_log(spark):
    """Return 200 wide snapshot rows, where the last five overwrite the first five."""
    return make_dataframe(
        spark, "snapshots", [wide_snapshot(i, step_id=str(i % 195)) for i in range(200)]
    )


def stop(*_):
    raise OSError("stopped")


def test_collect_writes_all_document_fields_and_reports_failures(
    spark, table, awkward_data, tmp_path
):
    collect.collect_snapshots(table("grid_responses"), table("stations"), str(tmp_path))
    assert set(DOCUMENT_FIELDS) <= set(
        spark.read.parquet(f"{tmp_path}/snapshots").columns
    )
    failures_sql = f"SELECT response_id, reason FROM ({collection_sql.CLASSIFY_RESPONSES}) WHERE outcome = 'failed'"
    failures_df = spark.read.parquet(f"{tmp_path}/failed_responses").select(
        "response_id", "reason"
    )
    assert_tables_equal(failures_df, run_sql(failures_sql, awkward_data))


def test_pipeline_preserves_all_steps_and_is_idempotent(
    spark, table, awkward_data, tmp_path
):
    for _ in range(2):
        collect.report_brand_airtime(
            table("grid_responses"),
            table("stations"),
            table("brand_rules"),
            str(tmp_path),
        )
    expected = run_sql(
        f"SELECT response_id, step_pos FROM ({collection_sql.COLLECT_SNAPSHOTS})",
        awkward_data,
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/documents").select("response_id", "step_pos"),
        expected,
    )


def test_exports_samples_as_json_lines_with_unescaped_unicode(table, tmp_path):
    exported_df = collect.export_samples(
        table("grid_responses"), table("stations"), str(tmp_path)
    )
    text = "".join(file.read_text("utf-8") for file in tmp_path.glob("samples/part-*"))
    samples = [json.loads(line) for line in text.splitlines()]
    assert len(samples) == exported_df.count() and all(
        "themes" in sample for sample in samples
    )
    assert "TALVREPAYS_ÎLE" in text


def test_merge_recovers_from_interruption_and_is_idempotent(
    spark, table, awkward_data, tmp_path, monkeypatch
):
    merge = partial(
        history.merge_messages,
        table("snapshots"),
        table("topic_messages"),
        str(tmp_path),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", stop)
        merge()
    expected = run_sql(enrichment_sql.MERGE_STEP_DOCUMENTS, awkward_data)
    for _ in range(2):
        merge()
        assert_tables_equal(
            spark.read.parquet(f"{tmp_path}/documents").select(expected.schema.names),
            expected,
        )
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects").drop("received_date")
    assert_tables_equal(
        rejects_df, run_sql(enrichment_sql.MESSAGE_REJECTS, awkward_data)
    )


def test_retention_preserves_all_fields_and_rerun_rewrites_no_files(
    spark, table, tmp_path
):
    snapshots_df = table("snapshots")
    today = date(2026, 3, 15)
    history.apply_retention(
        history.append_to_daily_store(snapshots_df, str(tmp_path)), today
    )
    expected_df = documents(snapshots_df).filter(
        snapshots_df.snapshot_time >= at(days=-4.5)
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)).drop("snapshot_date"), expected_df
    )

    files_before = set(tmp_path.rglob("*.parquet"))
    history.apply_retention(
        history.append_to_daily_store(snapshots_df, str(tmp_path)), today
    )
    assert set(tmp_path.rglob("*.parquet")) == files_before


def test_retention_rejects_zero_day_period(spark, tmp_path):
    store = history.append_to_daily_store(
        make_dataframe(spark, "snapshots", [snapshot()]), str(tmp_path)
    )
    with pytest.raises(ValueError, match="at least one day"):
        history.apply_retention(store, NOON.date(), days=0)
    assert store.read().count() == 1


def test_daily_load_resumes_and_late_rows_do_not_overwrite_newer_data(
    spark, tmp_path, monkeypatch
):
    rows = [
        snapshot(step_id="a"),
        snapshot(step_id=None, broadcast_start=None),
        snapshot(step_id="a", snapshot_time=at(-300), received_at=at(days=1)),
        snapshot(step_id=None, broadcast_start=None, snapshot_time=at(days=1)),
        snapshot(step_id="b", received_at=at(days=1)),
        snapshot(step_id="b", received_at=at(days=3)),
    ]
    snapshots_df = make_dataframe(spark, "snapshots", rows)
    make_loader = partial(BroadcastLoader, snapshots_df, str(tmp_path))
    assert make_loader().run(until=date(2026, 3, 13)).count() == 1

    failing_loader = make_loader()
    original_merge = failing_loader.merge
    monkeypatch.setattr(
        failing_loader, "merge", lambda *args: stop(original_merge(*args))
    )
    with pytest.raises(OSError, match="stopped"):
        failing_loader.run()

    loader = make_loader()
    assert to_sorted_rows(loader.run()) == [
        (date(2026, 3, 13), 2, 0, 0, 2),
        (date(2026, 3, 14), 1, 1, 1, 3),
        (date(2026, 3, 16), 0, 1, 0, 3),
    ]
    rows_before = to_sorted_rows(loader.table.read())
    loader.reload(date(2026, 3, 13))
    assert to_sorted_rows(loader.table.read()) == rows_before
    assert_tables_equal(
        loader.table.read().select(snapshots_df.columns), broadcasts(snapshots_df)
    )


def test_dashboard_refresh_applies_filters_and_overwrites_previous_output(
    spark, tmp_path
):
    rows = [
        snapshot(station_id="ALPHA", content_type="show", themes=["news"]),
        snapshot(station_id="BETA", content_type="show", themes=["news"]),
        snapshot(station_id="BETA", content_type="show", themes=["arts"]),
    ]
    refresh = partial(
        refresh_dashboard, make_dataframe(spark, "snapshots", rows), str(tmp_path), NOON
    )
    for filters, expected_labels in [
        ({}, ["ALPHA", "BETA"]),
        ({"theme": "news"}, ["ALPHA"]),
        ({"station_id": "BETA"}, ["BETA"]),
        ({"content_type": "music"}, []),
    ]:
        refresh(**filters)
        assert (
            sorted(
                row.label for row in spark.read.parquet(f"{tmp_path}/station").collect()
            )
            == expected_labels
        )


def test_rerun_with_updated_registry_finds_no_new_podcasts(spark, table, tmp_path):
    new_podcasts_df = episodes.register_podcasts(
        table("snapshots"), table("known_episodes"), str(tmp_path)
    )
    assert sorted(row.podcast_id for row in new_podcasts_df.collect()) == ["P", "q"]
    registry_df = spark.read.parquet(f"{tmp_path}/registry")
    assert episodes.register_podcasts(
        table("snapshots"), registry_df, str(tmp_path)
    ).isEmpty()
    registry_rows = spark.read.parquet(f"{tmp_path}/registry").collect()
    assert sorted(row.podcast_id for row in registry_rows) == ["P", "gone", "p", "q"]


def test_second_retention_run_adds_new_partitions_and_drops_expired_ones(
    spark, tmp_path
):
    rows = [snapshot(snapshot_time=at(days=day)) for day in range(3)]
    for input_rows, today in [(rows[:2], date(2026, 3, 14)), (rows, date(2026, 3, 15))]:
        store = history.append_to_daily_store(
            make_dataframe(spark, "snapshots", input_rows), str(tmp_path)
        )
        report_df = history.apply_retention(store, today, days=2)
    assert to_sorted_rows(report_df) == [
        (date(2026, 3, 13), "dropped", 1, 0, 0, True),
        (date(2026, 3, 14), "kept", 1, 1, 1, False),
        (date(2026, 3, 15), "kept", 1, 1, 1, False),
    ]
    stored_df = read_path(spark, str(tmp_path), "snapshots")
    assert to_sorted_rows(stored_df.select("snapshot_time")) == [
        (at(days=1),),
        (at(days=2),),
    ]


def test_second_merge_upserts_new_and_corrected_snapshots(spark, tmp_path):
    messages_df = make_dataframe(
        spark, "topic_messages", [message(step_id="both", content_type="music")]
    )
    initial_rows = [snapshot(step_id="old")]
    new_rows = [
        snapshot(step_id="old", content_type="show"),
        snapshot(step_id="both", broadcast_start=None),
        snapshot(),
    ]
    for rows in (initial_rows, initial_rows + new_rows):
        merged_df = history.merge_messages(
            make_dataframe(spark, "snapshots", rows), messages_df, str(tmp_path)
        )
    expected = [
        ("both", "music", "updated"),
        ("old", "show", "kept"),
        ("step", "blank", "kept"),
    ]
    assert (
        to_sorted_rows(merged_df.select("step_id", "content_type", "action"))
        == expected
    )


def test_incremental_load_includes_new_rows_from_partially_loaded_day(spark, tmp_path):
    rows = [
        snapshot(step_id=step_id, received_at=at(hours=hours))
        for step_id, hours in zip("abcd", (-24, 0, 5, 24))
    ]
    for input_rows in (rows[:2], rows):
        load_log_df = BroadcastLoader(
            make_dataframe(spark, "snapshots", input_rows), str(tmp_path)
        ).run()
    assert [row[1:] for row in to_sorted_rows(load_log_df)] == [
        (1, 0, 0, 1),
        (2, 0, 0, 3),
        (1, 0, 0, 4),
    ]


def test_broadcasts_with_null_start_stay_in_first_arrival_partition(spark, tmp_path):
    arrivals = [(0, "a"), (1, "a"), (1, None), (2, "b"), (3, None), (3, "b")]
    rows = [
        snapshot(step_id=step_id, broadcast_start=None, snapshot_time=at(days=day))
        for day, step_id in arrivals
    ]
    snapshots_df = make_dataframe(spark, "snapshots", rows)
    make_loader = partial(BroadcastLoader, snapshots_df, str(tmp_path))
    make_loader().run(until=date(2026, 3, 14))
    first_partition_dir = tmp_path / "broadcasts" / "shelf=undated-2026-03-13"
    files_before = set(first_partition_dir.iterdir())

    loader = make_loader()
    assert [row[1:] for row in to_sorted_rows(loader.run())] == [
        (1, 0, 0, 1),
        (1, 1, 0, 2),
        (1, 0, 0, 3),
        (0, 2, 0, 3),
    ]
    assert set(first_partition_dir.iterdir()) == files_before
    loader.reload(date(2026, 3, 14))
    assert loader.table.partitions() == {
        f"undated-2026-03-{day}" for day in (13, 14, 15)
    }
    assert_tables_equal(
        loader.table.read().select(snapshots_df.columns), broadcasts(snapshots_df)
    )


def test_reindex_shuffles_only_overwritten_documents(spark, wide_log, tmp_path):
    reindex = partial(
        history.reindex,
        wide_log,
        make_dataframe(spark, "brand_rules", []),
        str(tmp_path),
    )
    assert 0 < measure_shuffle_bytes(spark, reindex) < 40 * TITLE_BYTES
    stored_df = spark.read.parquet(f"{tmp_path}/enriched")
    assert_tables_equal(
        stored_df.select("seq", "blank_title"),
        documents(wide_log).select("seq", "blank_title"),
    )


def test_merge_shuffles_only_documents_with_duplicate_keys(spark, wide_log, tmp_path):
    update = message(step_id="100", broadcast_start=at(-600).isoformat())
    messages_df = make_dataframe(
        spark, "topic_messages", [update, message(step_id="new")]
    )
    assert (
        0
        < measure_shuffle_bytes(
            spark, partial(history.merge_messages, wide_log, messages_df, str(tmp_path))
        )
        < 40 * TITLE_BYTES
    )
    action_counts_df = (
        spark.read.parquet(f"{tmp_path}/documents").groupBy("action").count()
    )
    assert to_sorted_rows(action_counts_df) == [
        ("inserted", 1),
        ("kept", 194),
        ("updated", 1),
    ]


def test_retention_shuffles_only_overwritten_documents(spark, wide_log, tmp_path):
    store = history.append_to_daily_store(wide_log, str(tmp_path))
    assert (
        0
        < measure_shuffle_bytes(
            spark, partial(history.apply_retention, store, NOON.date())
        )
        < 40 * TITLE_BYTES
    )
    assert_tables_equal(
        spark.read.parquet(str(tmp_path)).drop("snapshot_date"), documents(wide_log)
    )
