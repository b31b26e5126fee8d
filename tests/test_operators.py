"""Compare the generic operators with brute-force results, using low thresholds to exercise skew handling."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from aircheck.operators.chains import traverse_chains
from aircheck.operators.graph import connected_components, page_rank
from aircheck.operators.joins import (
    join_aggregate,
    overlap_join,
    tiled_join,
    null_safe_anti_join,
)
from aircheck.operators.minhash import compute_band_count, find_similar_sets
from aircheck.operators.products import top_k_dot_products
from aircheck.operators.ranking import earliest, latest
from aircheck.operators.rows import explode_range
from aircheck.operators.sequences import with_running_sum, with_successor
from aircheck.operators.sieve import prefilter_earliest, reduce_duplicates
from aircheck.operators.similarity import (
    MAX_CELL_SIZE,
    MAX_SIGNATURE_SIZE,
    find_nearest_neighbours,
)
from tests.builders import at
from tests.compare import assert_tables_equal, to_sorted_rows


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def skewed_sets(
    seed: int, num_items: int, num_features: int, max_set_size: int
) -> dict[str, set[int]]:
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(num_features)]
    return {
        f"item-{n}": set(
            rng.choices(range(num_features), weights, k=rng.randint(1, max_set_size))
        )
        for n in range(num_items)
    }


def make_membership_df(spark, sets: dict[str, set[int]]):
    rows = [
        (len(item) % 2, item, feature)
        for item, features in sets.items()
        for feature in features
    ]
    return spark.createDataFrame(
        rows + rows[:50], "scope int, item string, feature int"
    )


def test_explode_range_spans_multiple_chunks_and_skips_invalid_ranges(spark):
    ranges_df = spark.createDataFrame(
        [(-5, 10_000), (3, 2), (None, 4)], "low bigint, high bigint"
    )
    rows = explode_range(ranges_df, "n", F.col("low"), F.col("high")).collect()
    assert sorted(row.n for row in rows) == list(range(-5, 10_001))


@pytest.mark.parametrize("tile_rows", [10, 1000])
def test_tiled_join_matches_inner_join(spark, tile_rows):
    left_df = spark.range(300).select(
        "id", F.nullif(F.greatest(F.col("id") % 9, F.lit(4)), F.lit(7)).alias("key")
    )
    right_df = spark.range(100).select(
        F.col("id").alias("other"), (F.col("id") % 8).alias("key")
    )
    assert_tables_equal(
        tiled_join(left_df, right_df, ["key"], tile_rows, rows_per_task=500),
        left_df.join(right_df, "key"),
    )


def test_tiled_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(200, numPartitions=1).withColumn("key", F.lit(1))
    joined_df = tiled_join(
        skewed_df,
        skewed_df.toDF("other", "key"),
        ["key"],
        tile_rows=20,
        rows_per_task=5000,
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 200 and max(partition_sizes) < 10_000


def test_join_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "16k")
    skewed_df = session.range(40_000, numPartitions=8).withColumn(
        "key", F.least(F.col("id") % 400, F.lit(100))
    )
    counts_df = skewed_df.groupBy("key").count()

    def get_max_partition_size(joined_df) -> int:
        partition_ids = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toArrow()["task"]
            .to_pylist()
        )
        assert len(partition_ids) == 40_000
        return max(Counter(partition_ids).values())

    assert (
        get_max_partition_size(join_aggregate(skewed_df, counts_df, "key"))
        < 10_000
        < 30_000
        <= get_max_partition_size(skewed_df.join(counts_df, "key"))
    )


def test_overlap_join_matches_range_join(spark):
    rng = random.Random(1)
    intervals = [
        (n, rng.choice("ab"), at(30 * rng.randrange(20)), at(30 * rng.randrange(20)))
        for n in range(120)
    ]
    left_df = spark.createDataFrame(
        intervals[:60], "one int, key string, low timestamp, high timestamp"
    )
    right_df = spark.createDataFrame(
        [*intervals[60:], (0, "a", None, at())],
        "two int, key string, start timestamp, end timestamp",
    )
    joined_df = overlap_join(
        left_df, right_df, ["key"], ("low", "high"), ("start", "end"), bucket_seconds=60
    )
    expected_df = left_df.join(right_df, "key").filter(
        "low <= high AND start <= end AND start <= high AND end >= low"
    )
    assert_tables_equal(
        joined_df.select("one", "two"), expected_df.select("one", "two")
    )


def test_null_safe_anti_join_matches_null_keys(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (2, None)], "a int, b string")
    assert to_sorted_rows(
        null_safe_anti_join(df, df.filter("a = 1 AND b IS NULL"), ["a", "b"])
    ) == [(1, ""), (2, None)]


def test_time_bucketed_sequence_operators_match_single_window(spark):
    rng = random.Random(2)
    events = [(n, rng.choice("aab"), at(10 * rng.randrange(600))) for n in range(300)]
    df = spark.createDataFrame(events, "id int, key string, time timestamp")
    window = Window.partitionBy("key").orderBy("time", "id")

    running_sum_df = with_running_sum(
        df, "key", "time", "id", "id", "total", period_seconds=100
    )
    assert_tables_equal(
        running_sum_df.select("id", "total"),
        df.select("id", F.sum("id").over(window).alias("total")),
    )

    gap = F.unix_seconds(F.lead("time").over(window)) - F.unix_seconds("time")
    expected_df = (
        df.withColumns({"next": F.lead("id").over(window), "gap": gap})
        .filter("gap <= 30")
        .drop("gap")
    )
    assert_tables_equal(
        with_successor(
            df, "key", "time", ["id"], {"next": "id"}, 30, period_seconds=15
        ),
        expected_df,
    )


@pytest.mark.parametrize("max_in_row", [1000, 2])
def test_traverses_complete_broken_and_cyclic_chains(spark, max_in_row):
    long_chain = [
        ("long", str(n) if n else None, str(n + 1) if n < 32 else None)
        for n in range(33)
    ]
    links = [
        *long_chain,
        ("long", "stray", "5"),
        *[
            ("loop", None, "a"),
            ("loop", "a", "b"),
            ("loop", "b", "a"),
            ("loop", "end", None),
        ],
        *[("gap", None, ""), ("gap", "", "missing"), ("gap", "end", None)],
        *[("headless", "a", "b"), ("headless", "b", "c"), ("headless", "c", None)],
        ("single", None, None),
    ]
    links_df = spark.createDataFrame(
        links, "name string, node string, next string"
    ).withColumn("weight", F.lit(2))
    assert to_sorted_rows(traverse_chains(links_df, ["name"], max_in_row)) == [
        ("gap", "broken", 2, 4, 1),
        ("headless", "broken", 0, 0, 3),
        ("long", "complete", 33, 66, 1),
        ("loop", "loop", 3, 6, 1),
        ("single", "complete", 1, 2, 0),
    ]


def test_connected_components_handles_long_paths_star_and_isolated_node(spark):
    nodes = random.Random(3).sample(range(400), 400)
    components = [nodes[:250], nodes[250:300], nodes[300:399], nodes[399:]]
    edges = [
        *itertools.pairwise(components[0]),
        *itertools.pairwise(components[1]),
        *((components[2][0], n) for n in components[2]),
    ]
    labels_df = connected_components(
        spark.range(400).toDF("node"),
        spark.createDataFrame(edges * 2, "a long, b long"),
    )
    assert dict(to_sorted_rows(labels_df)) == {
        node: min(component) for component in components for node in component
    }


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (3, 4, 5), (0, 5, 1)]
    weights = np.zeros((8, 8))
    for a, b, weight in edges:
        weights[a, b] = weights[b, a] = weight
    weights[weights.sum(axis=1) == 0] = 1
    expected = np.full(8, 1 / 8)
    for _ in range(7):
        expected = 0.15 / 8 + 0.85 * expected @ (
            weights / weights.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        spark.range(8).toDF("node"),
        spark.createDataFrame(edges, "a long, b long, weight long"),
        7,
    )
    assert [score for _, score in to_sorted_rows(ranks_df)] == pytest.approx(
        expected, rel=1e-12
    )


@pytest.mark.parametrize(
    ("sets", "min_shared", "max_cell", "max_signature"),
    [
        pytest.param(
            skewed_sets(1, 300, 200, 6), 1, 1000, MAX_SIGNATURE_SIZE, id="no crowds"
        ),
        pytest.param(
            skewed_sets(2, 300, 200, 6), 1, 6, MAX_SIGNATURE_SIZE, id="some crowds"
        ),
        pytest.param(
            skewed_sets(3, 300, 8, 5),
            2,
            6,
            MAX_SIGNATURE_SIZE,
            id="only crowds and many copies",
        ),
        pytest.param(
            skewed_sets(4, 150, 25, 60), 2, 10, MAX_SIGNATURE_SIZE, id="dense"
        ),
        pytest.param(
            skewed_sets(6, 600, 40, 5),
            1,
            MAX_CELL_SIZE,
            MAX_SIGNATURE_SIZE,
            id="crowds at the default size",
        ),
        pytest.param(
            skewed_sets(7, 300, 60, 8), 1, 10, 3, id="items too wide for a signature"
        ),
        pytest.param(skewed_sets(8, 100, 5, 6), 2, 6, 0, id="only wide items"),
    ],
)
def test_nearest_neighbours_match_brute_force(
    spark, sets, min_shared, max_cell, max_signature
):
    expected = []
    for item, features in sets.items():
        candidates = [
            other for other in sets if other != item and len(other) % 2 == len(item) % 2
        ]
        ranked = sorted(
            (-jaccard(features, sets[other]), other)
            for other in candidates
            if len(features & sets[other]) >= min_shared
        )
        for rank, (neg_score, other) in enumerate(ranked[:3], start=1):
            expected.append(
                (
                    len(item) % 2,
                    item,
                    rank,
                    other,
                    len(features & sets[other]),
                    -neg_score,
                )
            )
    neighbours_df = find_nearest_neighbours(
        make_membership_df(spark, sets),
        3,
        ["scope"],
        min_shared,
        max_cell,
        max_signature,
    )
    assert sorted(to_sorted_rows(neighbours_df)) == sorted(expected)


@pytest.mark.parametrize("tier_growth", [16, 4])
def test_similar_sets_have_exact_scores_and_high_recall_with_many_duplicates(
    spark, tier_growth
):
    sets = skewed_sets(5, 400, 100, 10) | {f"copy-{n}": {0, 1, 2} for n in range(200)}
    matches = to_sorted_rows(
        find_similar_sets(
            make_membership_df(spark, sets), 5, 0.5, tier_growth=tier_growth
        )
    )
    assert all(
        item != other and score == jaccard(sets[item], sets[other]) >= 0.5
        for item, other, score in matches
    )
    assert len(set(matches)) == len(matches)
    assert max(Counter(item for item, _, _ in matches).values()) == 5

    true_match_counts = defaultdict(int)
    for item, other in itertools.permutations(sets, 2):
        true_match_counts[item] += jaccard(sets[item], sets[other]) >= 0.5
    assert len(matches) >= 0.98 * sum(
        min(5, count) for count in true_match_counts.values()
    )


@pytest.mark.parametrize("width", [2, 3, 4, 5])
def test_band_count_bounds_false_negative_rate(width):
    num_bands = compute_band_count(width, threshold=0.5, miss_rate=0.02)
    assert (1 - 0.5**width) ** num_bands <= 0.02


def test_top_k_dot_products_are_exact_when_hot_key_spans_multiple_blocks(spark):
    rng = np.random.default_rng(3)
    left, right = (
        rng.integers(1, 3, shape) * (rng.random(shape) < 0.15)
        for shape in ((20, 30), (30, 30))
    )
    left[:, 0] = right[0] = 1
    expected = []
    for row, scores in enumerate(((left @ right) * (left == 0)).tolist()):
        top_k = sorted(
            (-score, column) for column, score in enumerate(scores) if score
        )[:4]
        expected += [
            (row, column, float(-neg_score), rank)
            for rank, (neg_score, column) in enumerate(top_k, 1)
        ]

    def to_sparse_df(matrix, row_field: str, column_field: str):
        entries = [(i, j, float(matrix[i, j])) for i, j in np.argwhere(matrix).tolist()]
        return spark.createDataFrame(
            entries, f"{row_field} bigint, {column_field} bigint, value double"
        )

    products_df = top_k_dot_products(
        to_sparse_df(left, "row", "via"),
        to_sparse_df(right, "via", "column"),
        4,
        block_entries=40,
    )
    assert sorted(to_sorted_rows(products_df)) == sorted(expected)


def versioned_rows(spark):
    """Build rows with unique and repeated keys, exact duplicates, null versions and two partly null keys whose hashes collide."""
    rows = [(version % 150, 0, version) for version in range(200)]
    rows += [
        (1, None, 1),
        (None, 1, 2),
        (None, None, None),
        (None, None, 3),
        (7, 7, None),
        (7, 7, None),
    ]
    return spark.createDataFrame(rows, "a int, b int, version int")


@pytest.mark.parametrize("words", [1, 1024])
def test_reduce_duplicates_is_exact_regardless_of_filter_saturation(spark, words):
    def get_latest_records(input_df):
        return latest(input_df, ["a", "b"], ["version"])

    df = versioned_rows(spark)
    assert_tables_equal(
        reduce_duplicates(df, ["a", "b"], get_latest_records, words),
        get_latest_records(df),
    )


@pytest.mark.parametrize("words", [1, 1024])
def test_prefilter_retains_earliest_row_per_key(spark, words):
    df = versioned_rows(spark)
    key_columns = ["a", "b"]
    candidates_df = prefilter_earliest(df, key_columns, "version", words)
    assert_tables_equal(
        earliest(candidates_df, key_columns, ["version"]),
        earliest(df, key_columns, ["version"]),
    )
