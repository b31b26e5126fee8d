"""Exact top-k Jaccard neighbours, avoiding an all-pairs comparison of items that share a frequent feature.

A feature is **hot** if more than ``max_cell`` items have it, regardless of the input size:

* Overlap on non-hot features is counted by enumerating pairs within each feature's small group.
* The similarity of two items that share only hot features depends on their sizes and *signatures* (their sets
  of hot features). Among the items with a given set of features, the k + 1 smallest score at least as high as
  any other item whose overlap is limited to that set. Each oversized cell is therefore compared only with these
  candidates, then recursively split by the next shared feature until the cells are small.
* Items with more than ``max_signature`` hot features get no signature, to keep row size bounded.
  Their overlaps are counted per feature with a tiled join.

A candidate is pruned only when k better ones are guaranteed, so the result matches a brute-force comparison.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.operators.graph import symmetrize_edges
from aircheck.operators.joins import (
    ROWS_PER_TASK,
    join_aggregate,
    tiled_join,
    cap_task_count,
)
from aircheck.operators.ranking import top_k_per_group
from aircheck.operators.rows import explode_pairs, union_all, with_column_evaluated_once
from aircheck.sources.workspace import checkpointed

MAX_CELL_SIZE = 100
MAX_SIGNATURE_SIZE = 1000

# Splitting a cell no longer saves work once its item pairs share more than this many additional features on average.
_MAX_MEAN_OVERLAP = 2


def jaccard(intersection_size: Column, size: Column, other_size: Column) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return intersection_size / (size + other_size - intersection_size)


def find_nearest_neighbours(
    item_features: DataFrame,
    k: int,
    scope: Sequence[str] = (),
    min_shared: int = 1,
    max_cell: int = MAX_CELL_SIZE,
    max_signature: int = MAX_SIGNATURE_SIZE,
) -> DataFrame:
    """Return each item's ``k`` nearest neighbours among the items with the same ``scope`` values.

    ``item_features`` has a row per ``item`` and ``feature``; duplicates are ignored. The result includes
    ``place``, ``other``, ``shared`` and ``jaccard``, with ties broken by ascending ``other``.
    """
    scope = list(scope)
    item_key = [*scope, "item"]
    feature_key = [*scope, "feature"]
    item_features = item_features.select(*item_key, "feature").distinct()
    sizes = (
        item_features.groupBy(*item_key)
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    item_features = checkpointed(join_aggregate(item_features, sizes, *item_key))
    feature_counts = item_features.groupBy(*feature_key).count()
    is_hot = F.col("count") > max_cell
    num_hot_features, num_tasks = feature_counts.agg(
        F.count_if(is_hot), _estimate_task_count(max_cell)
    ).first()

    if not num_hot_features:
        overlaps = _count_overlaps_grouped(item_features, scope, num_tasks)
    else:
        hot_features = _numbered(feature_counts.filter(is_hot))
        candidate_dfs = []
        signature_sizes = (
            item_features.join(hot_features, feature_key, "left_semi")
            .groupBy(*item_key)
            .count()
        )
        wide_items = checkpointed(
            signature_sizes.filter(F.col("count") > max_signature).select(*item_key)
        )
        if not wide_items.isEmpty():
            candidate_dfs.append(
                _count_overlaps_tiled(
                    item_features.join(wide_items, item_key, "left_semi"),
                    item_features,
                    scope,
                )
            )
            item_features = item_features.join(wide_items, item_key, "left_anti")
        signature = F.sort_array(F.collect_list("number")).alias("signature")
        signatures = checkpointed(
            item_features.join(hot_features, feature_key)
            .groupBy(*item_key, "size")
            .agg(signature)
        )
        partial_overlaps = _count_overlaps_grouped(
            item_features.join(hot_features, feature_key, "left_anti"), scope, num_tasks
        )
        candidate_dfs.append(
            _top_k_by_jaccard(
                _add_hot_feature_overlap(partial_overlaps, signatures, scope),
                item_key,
                k,
                min_shared,
            )
        )
        matches = _top_k_by_signature(signatures, k + 1, min_shared, max_cell)
        candidate_dfs.append(
            signatures.join(matches, ["signature", "size"]).filter(
                F.col("item") != F.col("other")
            )
        )
        overlaps = (
            union_all(*candidate_dfs)
            .groupBy(*item_key, "size", "other", "other_size")
            .agg(F.max("shared").alias("shared"))
        )
    return _top_k_by_jaccard(overlaps, item_key, k, min_shared).select(
        *item_key, "place", "other", "shared", "jaccard"
    )


def _top_k_by_jaccard(
    overlaps: DataFrame, group_cols: list[str], k: int, min_shared: int
) -> DataFrame:
    scored = overlaps.filter(F.col("shared") >= min_shared).withColumn(
        "jaccard", jaccard(F.col("shared"), F.col("size"), F.col("other_size"))
    )
    return top_k_per_group(scored, group_cols, [F.desc("jaccard"), "other"], k)


def _estimate_task_count(max_items: int) -> Column:
    """Return an aggregate estimating the tasks needed to enumerate pairs in groups of up to ``max_items``.

    Spark would otherwise size the stage from its input alone, ignoring the quadratic output.
    """
    num_pairs = F.sum(F.when(F.col("count") <= max_items, F.pow("count", 2)))
    return F.coalesce(F.ceil(num_pairs / ROWS_PER_TASK), F.lit(1))


def _count_overlaps_grouped(
    item_features: DataFrame, scope: list[str], num_tasks: int
) -> DataFrame:
    """Count shared features for each ordered pair of overlapping items. Feature groups must be bounded in size."""
    items = F.sort_array(F.collect_list(F.struct("item", "size")))
    item_features = item_features.repartition(
        cap_task_count(item_features.sparkSession, num_tasks), *scope, "feature"
    )
    groups = item_features.groupBy(*scope, "feature").agg(items.alias("items"))
    return _count_symmetric_pairs(explode_pairs(groups, "items", "a", "b"), scope)


def _count_overlaps_tiled(
    probes: DataFrame, item_features: DataFrame, scope: list[str]
) -> DataFrame:
    """Count the features each item in ``probes`` shares with every other item, emitting pairs in both directions."""
    item_struct = F.struct("item", "size")
    left = probes.select(*scope, "feature", item_struct.alias("a"))
    right = item_features.select(*scope, "feature", item_struct.alias("b"))
    return _count_symmetric_pairs(
        tiled_join(left, right, [*scope, "feature"]).filter(F.col("a") != F.col("b")),
        scope,
    )


def _count_symmetric_pairs(cooccurrences: DataFrame, scope: list[str]) -> DataFrame:
    pairs = cooccurrences.groupBy(*scope, "a", "b").agg(F.count("*").alias("shared"))
    neighbour = F.col("neighbour")
    return symmetrize_edges(pairs).select(
        *scope,
        "node.*",
        neighbour["item"].alias("other"),
        neighbour["size"].alias("other_size"),
        "shared"
    )


def _numbered(feature_counts: DataFrame) -> DataFrame:
    """Assign each feature an increasing ID (``number``), unique across scopes, in descending frequency order."""
    return checkpointed(
        feature_counts.orderBy(F.desc("count")).withColumn(
            "number", F.monotonically_increasing_id()
        )
    )


def _add_hot_feature_overlap(
    partial_overlaps: DataFrame, signatures: DataFrame, scope: list[str]
) -> DataFrame:
    item_signatures = signatures.drop("size")
    other_signatures = item_signatures.withColumnsRenamed(
        {"item": "other", "signature": "theirs"}
    )
    hot_overlap = F.coalesce(
        F.array_size(F.array_intersect("signature", "theirs")), F.lit(0)
    )
    return (
        partial_overlaps.join(other_signatures, [*scope, "other"], "left")
        .join(item_signatures, [*scope, "item"], "left")
        .withColumn("shared", F.col("shared") + hot_overlap)
        .drop("signature", "theirs")
    )


def _top_k_by_signature(
    signatures: DataFrame, k: int, min_shared: int, max_cell: int
) -> DataFrame:
    """Return the top ``k`` matches for each signature and size, counting only hot-feature overlap.

    A cell holds the items that have every feature in its ``path``. A pair is kept only if that path is a prefix
    of its shared features. Cells too dense to benefit from splitting are compared with a tiled join instead.
    """
    representatives = top_k_per_group(
        signatures, ["signature", "size"], ["item"], k, "rank"
    )
    cells = _split(representatives.withColumn("path", F.array().cast("array<bigint>")))
    candidate_dfs = []
    while True:
        cells = checkpointed(
            join_aggregate(
                cells, _find_cells_to_split(cells, max_cell), "path", how="left"
            )
        )
        leaf_cells = cells.filter(F.isnull("split"))
        cells_to_split = cells.filter("split").drop("split")
        candidate_dfs.append(
            _compare_within_cells(leaf_cells, leaf_cells).filter(
                F.slice("common", 1, F.size("path")) == F.col("path")
            )
        )
        if cells_to_split.isEmpty():
            break
        smallest_items = top_k_per_group(cells_to_split, ["path"], ["size", "item"], k)
        candidate_dfs.append(
            _compare_within_cells(cells_to_split, smallest_items).filter(
                F.col("common") == F.col("path")
            )
        )
        cells = _split(cells_to_split)
    top_matches = _top_k_by_jaccard(
        union_all(*candidate_dfs).withColumn("shared", F.size("common")),
        ["item", "signature"],
        k,
        min_shared,
    )
    return top_matches.select("signature", "size", "other", "other_size", "shared")


def _split(cells: DataFrame) -> DataFrame:
    """Explode each item into one child cell per signature feature that sorts after its current ``path``."""
    last_feature_id = F.coalesce(F.array_max("path"), F.lit(-1))
    remaining_features = F.filter(
        "signature", lambda feature_id: feature_id > last_feature_id
    )
    return cells.withColumn("next", F.explode(remaining_features)).withColumn(
        "path", F.array_append("path", F.col("next"))
    )


def _find_cells_to_split(cells: DataFrame, max_cell: int) -> DataFrame:
    oversized_cells = cells.groupBy("path").count().filter(F.col("count") > max_cell)
    child_cells = _split(
        join_aggregate(cells, oversized_cells, "path", how="left_semi").withColumn(
            "parent", F.col("path")
        )
    )
    child_pair_counts = (
        child_cells.groupBy("parent", "next")
        .count()
        .groupBy(F.col("parent").alias("path"))
        .agg(F.sum(F.pow("count", 2)).alias("pairs"))
    )
    should_split = F.isnull("pairs") | (
        F.col("pairs") <= _MAX_MEAN_OVERLAP * F.pow("count", 2)
    )
    return (
        oversized_cells.join(child_pair_counts, "path", "left")
        .filter(should_split)
        .select("path", F.lit(True).alias("split"))
    )


def _compare_within_cells(cells: DataFrame, candidates: DataFrame) -> DataFrame:
    """Join one item per signature and size to the candidates in its cell, and add their ``common`` features."""
    probes = cells.filter(F.col("rank") == 1).select(
        "path", "item", "size", "signature"
    )
    other_items = candidates.select(
        "path",
        F.col("item").alias("other"),
        F.col("size").alias("other_size"),
        F.col("signature").alias("theirs"),
    )
    pairs = tiled_join(probes, other_items, ["path"])
    return with_column_evaluated_once(
        pairs, "common", F.array_intersect("signature", "theirs")
    )
