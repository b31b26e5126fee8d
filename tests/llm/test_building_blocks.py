"""Tests for key collision detection, union-find and DataFrame materialization helpers."""

from collections import Counter
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aircheck.llm import collisions, frames
from aircheck.llm.arrays import iter_bounded_slices, splitmix64, hash_windows
from aircheck.llm.collisions import IndexEntries, find_colliding_entries
from aircheck.llm.linking import filter_multi_group_buckets, pairs_across_groups
from aircheck.llm.shingling import Shingling, characters
from aircheck.llm.union_find import union_find
from tests.llm.brute import connected_component_labels, get_executed_plan

TEXTS = st.text("ab\0é😀", min_size=1, max_size=80) | st.text(min_size=1)


def test_slices_are_bounded_without_splitting_elements():
    assert list(iter_bounded_slices(np.array([2, 2, 9, 0, 1, 4]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_hash_windows_do_not_cross_row_boundaries():
    hashes, counts = hash_windows(
        np.uint64([1, 2, 3, 4, 2, 3, 2, 3, 4, 2, 3]), np.array([4, 0, 2, 3, 2]), 3
    )
    assert counts.tolist() == [2, 0, 1, 1, 1]
    assert hashes[1] == hashes[3] != hashes[2] == hashes[4]


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1), st.sampled_from([1, 5, 30]))
def test_overlaps_are_exact_and_sketches_lower_bound_symmetric_difference(pairs, width):
    shingling = Shingling(characters, width)
    sides = [pa.array(side) for side in zip(*pairs)]
    shingle_sets = [
        [
            {text[i : i + width] for i in range(max(len(text) - width, 0) + 1)}
            for text in pair
        ]
        for pair in pairs
    ]
    assert list(zip(*shingling.overlaps(*sides))) == [
        (len(a & b), len(a | b)) for a, b in shingle_sets
    ]
    (sizes, left), (_, right) = map(shingling.sketches, sides)
    assert sizes.tolist() == [len(a) for a, _ in shingle_sets]
    assert all(
        np.bitwise_count((left ^ right).view(np.uint64)).sum(axis=1)
        <= [len(a ^ b) for a, b in shingle_sets]
    )


def test_finds_all_collisions_with_an_anchor(spark):
    rng = Random(1)
    rows = [
        (owner, "", rng.choice([0, rng.randrange(4000)]), rng.random() < 0.5)
        for owner in range(4000)
    ]
    texts_df = spark.createDataFrame(
        rows, "owner long, text string, key long, anchor boolean"
    )

    def build_entries(batch):
        owners, keys, anchors = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("owner", "key", "anchor")
        )
        return IndexEntries(splitmix64(keys), owners, keys, anchors)

    key_counts = Counter(row[2] for row in rows)
    anchor_keys = {row[2] for row in rows if row[3]}
    expected = [
        (owner, key, anchor)
        for owner, _, key, anchor in rows
        if key_counts[key] > 1 and key in anchor_keys
    ]
    assert (
        sorted(
            find_colliding_entries(texts_df, build_entries, len(rows))
            .drop("key")
            .collect()
        )
        == expected
    )


def test_hot_key_is_distributed_across_all_buckets():
    owners = np.arange(10_000)
    assert (
        len(
            collisions._pack_entries(
                IndexEntries(np.full(len(owners), 7, np.uint64), owners, owners), 8
            )
        )
        == 256
    )


@pytest.mark.parametrize("links_per_shard", [150, 10_000])
def test_union_find_handles_paths_stars_and_self_loops(spark, links_per_shard):
    path = Random(2).sample(range(-100, 300), 400)
    edges = [
        *zip(path, path[1:]),
        *((9999, leaf) for leaf in range(1000, 1300)),
        (5000, 5000),
        (7001, 7000),
    ] * 2
    with frames.scratch_tables(spark) as materialize:
        roots = union_find(
            spark.createDataFrame(edges, "a long, b long"), materialize, links_per_shard
        ).collect()
    expected = connected_component_labels(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(roots) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_large_group_is_only_paired_with_other_groups(spark):
    rows = (
        [(1, node, 0) for node in range(3000)]
        + [(1, -node, node) for node in range(1, 401)]
        + [(2, 5, 0)]
    )
    multi_group_df = frames.stored(
        filter_multi_group_buckets(
            spark.createDataFrame(rows, "key long, node long, group long")
        )
    )
    assert (
        pairs_across_groups(
            multi_group_df, lambda left, right: right["group"] < 2
        ).count()
        == 400 * 3000 + 399
    )


def test_scratch_tables_are_deleted_and_stored_tables_persist(spark):
    with frames.scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        scratch_file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        stored_df = frames.stored(scratch_df)
        assert scratch_file.exists()
    assert not scratch_file.exists() and stored_df.count() == 3


def test_only_small_dataframes_are_broadcast(spark):
    def has_broadcast_hint(row_count):
        return (
            "broadcast"
            in frames.broadcast_if_small(spark.range(row_count))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint(1000) and not has_broadcast_hint(5_000_000)


def test_row_index_is_contiguous_across_range_partitions(spark):
    with frames.scratch_tables(spark) as materialize:
        indexed_df = frames.with_row_index(
            spark.range(300_000), [F.desc("id")], "number", materialize
        )
        assert "hashpartitioning(_range" in get_executed_plan(indexed_df)
        assert (
            indexed_df.filter(F.col("id") + F.col("number") == 299_999).count()
            == 300_000
        )
