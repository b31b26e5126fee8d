"""Tables stay consistent when a job is rerun or interrupted."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest

from aircheck.sources.files import Folder
from aircheck.sources.tables import KeyedTable, Table
from aircheck.sources.workspace import TemporaryDefault, new_run_dir, get_checkpoint_dir
from tests.compare import to_sorted_rows


def rows(spark, *values):
    return spark.createDataFrame(values, "id bigint, version int, day string")


def keyed_table(spark, path) -> KeyedTable:
    return KeyedTable(spark, str(path), rows(spark).schema, "day", ["id"], ["version"])


def test_upserts_merge_on_read_and_compact_to_plain_parquet(spark, tmp_path):
    table = keyed_table(spark, tmp_path)
    table.upsert(rows(spark, (1, 2, "mon"), (2, 1, "mon"), (3, 1, None)))
    for _ in range(2):
        table.upsert(rows(spark, (1, 1, "mon"), (2, 2, "mon"), (4, 1, "tue")))
    expected = [(1, 2, "mon"), (2, 2, "mon"), (3, 1, None), (4, 1, "tue")]
    assert to_sorted_rows(table.read()) == expected

    keyed_table(spark, tmp_path).compact()
    assert to_sorted_rows(spark.read.parquet(str(tmp_path))) == expected
    compacted_files = set(tmp_path.rglob("*.parquet"))
    keyed_table(spark, tmp_path).compact()
    assert set(tmp_path.rglob("*.parquet")) == compacted_files


@pytest.mark.parametrize("same_run", [True, False])
def test_rewrite_can_empty_partition_without_affecting_others(
    spark, tmp_path, same_run
):
    table = keyed_table(spark, tmp_path)
    table.append(rows(spark, (1, 1, "mon"), (2, 1, "tue"), (3, 1, "wed")))
    untouched_files = set((tmp_path / "day=wed").iterdir())
    (table if same_run else keyed_table(spark, tmp_path)).rewrite(
        ["mon", "tue"], lambda df: df.filter("id = 2")
    )
    assert to_sorted_rows(table.read()) == [(2, 1, "tue"), (3, 1, "wed")]
    assert set((tmp_path / "day=wed").iterdir()) == untouched_files


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, tmp_path, monkeypatch
):
    def fail_move(*_):
        raise OSError("stopped")

    table = keyed_table(spark, tmp_path)
    table.append(rows(spark, (1, 1, "mon"), (2, 1, "tue")))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move_to", fail_move)
        table.rewrite(["mon", "tue"], lambda df: df.union(rows(spark, (3, 1, "mon"))))
    assert not (tmp_path / "day=mon").exists()

    reopened_table = keyed_table(spark, tmp_path)
    reopened_table.upsert(rows(spark, (2, 2, "tue")))
    reopened_table.compact()
    assert to_sorted_rows(reopened_table.read()) == [
        (1, 1, "mon"),
        (2, 2, "tue"),
        (3, 1, "mon"),
    ]


def test_append_ignores_task_output_of_killed_job(spark, tmp_path):
    batch_df = rows(spark, (1, 1, "mon"))
    batch_df.write.partitionBy("day").parquet(
        f"{tmp_path}/_temporary/0/task_1_0001_m_000000"
    )
    table = Table(spark, str(tmp_path), batch_df.schema, "day")
    table.append(table.unseen(batch_df, ["id"]))
    assert to_sorted_rows(table.read()) == [(1, 1, "mon")]


def test_drop_deletes_only_directories_created_in_current_run(spark, tmp_path):
    keyed_table(spark, tmp_path).append(rows(spark, (1, 1, "mon")))
    table = keyed_table(spark, tmp_path)
    table.append(rows(spark, (2, 1, "tue"), (3, 1, "wed"), (4, 1, "mon")))
    assert table.drop(["mon", "tue"]) == [str(tmp_path / "day=mon")]
    assert (tmp_path / "day=mon").exists() and not (tmp_path / "day=tue").exists()
    assert to_sorted_rows(keyed_table(spark, tmp_path).read()) == [(3, 1, "wed")]


def test_table_rejects_mismatched_partition_column(spark, tmp_path):
    keyed_table(spark, tmp_path).append(rows(spark, (1, 1, "mon")))
    with pytest.raises(ValueError, match="not split by version"):
        Table(spark, str(tmp_path), rows(spark).schema, "version").read()


def test_run_dirs_are_unique_and_under_checkpoint_dir(spark):
    first_dir = new_run_dir(spark, "job")
    second_dir = new_run_dir(spark, "job")
    assert first_dir != second_dir and second_dir.startswith(get_checkpoint_dir(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_temporary_default_survives_overlapping_contexts_and_respects_explicit_config(
    spark,
):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    default = TemporaryDefault(config_key, "5")
    with ExitStack() as outer_stack:
        outer_stack.enter_context(default.applied(session))
        with default.applied(session):
            outer_stack.close()
            assert session.conf.get(config_key) == "5"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "0")
    with default.applied(session):
        assert session.conf.get(config_key) == "0"
    assert session.conf.get(config_key, None) == "0"
