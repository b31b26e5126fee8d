"""Tests for the command-line interface."""

import inspect

import pytest

from aircheck import cli
from aircheck.plans import index, streams_sql
from aircheck.sources.inputs import table_path
from tests.builders import arrow_table, at, write_stream_file, message
from tests.compare import assert_tables_equal, to_sorted_rows, run_sql

COMMANDS = cli.BATCH_COMMANDS | cli.STREAM_COMMANDS


@pytest.mark.parametrize("name", COMMANDS)
def test_command_matches_job_signature(name):
    command = COMMANDS[name]
    bound_args = inspect.signature(command.job).bind(
        *command.tables, "output", **dict.fromkeys(command.options)
    )
    assert bound_args.arguments["output"] == "output"


def test_query_accepts_parameters_as_options(spark, small_data, tmp_path):
    cli.main(
        [
            "query",
            "stations_within_radius",
            f"--data={small_data}",
            "--radius-km=90",
            f"--output={tmp_path}/out",
        ]
    )
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/out"),
        index.stations_within_radius(spark, small_data, radius_km=90),
    )


def test_batch_job_accepts_paths_and_filters(spark, small_data, tmp_path):
    source_arg = f"--snapshots={table_path(small_data, 'snapshots')}"
    cli.main(
        [
            "dashboard",
            source_arg,
            f"--output={tmp_path}",
            "--now=2026-03-13T12:20",
            "--content-type=music",
        ]
    )
    assert to_sorted_rows(
        spark.read.parquet(f"{tmp_path}/content").select("label")
    ) == [("music",)]


def test_stream_with_once_flag_processes_available_data_and_stops(
    spark, small_data, tmp_path
):
    source_arg = f"--snapshots={table_path(small_data, 'snapshots')}"
    cli.main(["theme-trends", source_arg, f"--output={tmp_path}", "--once"])
    results_df = spark.read.parquet(f"{tmp_path}/results").drop("window_hour")
    assert_tables_equal(
        results_df, run_sql(streams_sql.STREAM_THEME_TRENDS, small_data)
    )


def test_query_index_reads_existing_live_index(spark, small_data, tmp_path, capsys):
    polls = [("show", -400), ("show", 0), ("music", 1)]
    messages = [
        message(content_type=content_type, snapshot_time=at(offset_s).isoformat())
        for content_type, offset_s in polls
    ]
    write_stream_file(tmp_path / "topic", arrow_table("topic_messages", messages))
    output_arg = f"--output={tmp_path}/out"
    rules_arg = f"--brand-rules={table_path(small_data, 'brand_rules')}"
    cli.main(
        ["index", f"--topic-messages={tmp_path}/topic", rules_arg, output_arg, "--once"]
    )
    capsys.readouterr()
    cli.main(
        [
            "query-index",
            output_arg,
            "--now=2026-03-13T12:01",
            "--content-type=show",
            "--facets=station_id",
        ]
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|station_id|1|ALPHA|2|" in stdout
        and "|recent|1|ALPHA_2026-03-13T12:00:00+00:00|1|" in stdout
    )


def test_existing_search_index_is_updated_with_revisions(
    spark, small_data, tmp_path, capsys
):
    output_arg = f"--output={tmp_path}/out"
    lexicon_arg = f"--lexicon={table_path(small_data, 'lexicon')}"
    for revisions, options in [
        ([(1, 1, "Jazz"), (2, 2, "jazz café")], []),
        ([(3, 1, "Opéra")], ["--compact"]),
    ]:
        notes = [
            dict(zip(("note_id", "episode_no", "title"), note), revised_at=at())
            for note in revisions
        ]
        write_stream_file(tmp_path / "notes", arrow_table("episode_notes", notes))
        cli.main(
            [
                "index-notes",
                f"--episode-notes={tmp_path}/notes",
                lexicon_arg,
                output_arg,
                *options,
            ]
        )
    terms = spark.read.parquet(f"{tmp_path}/out/terms").collect()
    assert sorted(row.term for row in terms) == ["cafe", "jazz", "opera"]
    capsys.readouterr()
    cli.main(["search", output_arg, "--text=JAZZ"])
    hits = [
        line.replace(" ", "").split("|")
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("|")
    ]
    assert [(hit[2], hit[4]) for hit in hits] == [
        ("episode_no", "total_hits"),
        ("2", "1"),
    ]
