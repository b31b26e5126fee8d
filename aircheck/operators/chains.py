"""Traversal of arbitrarily long linked lists, one per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.operators.joins import join_aggregate
from aircheck.sources.workspace import checkpointed

COMPLETE = "complete"
BROKEN = "broken"
LOOP = "loop"

MAX_LINKS_PER_ROW = 128

# Node names are prefixed internally, so the empty string is a safe sentinel for the head.
_HEAD = ""


def traverse_chains(
    links: DataFrame, keys: Sequence[str], max_links_per_row: int = MAX_LINKS_PER_ROW
) -> DataFrame:
    """Traverse each group's linked list from its head and return one summary row per group.

    ``links`` is grouped by ``keys`` and has a ``node`` name (unique per group, null for the head), the ``next``
    node's name (null for the tail) and a ``weight``. The result has each group's ``status``, its ``visited`` and
    ``unvisited`` node counts and the total ``weight`` of the visited nodes.

    Groups with at most ``max_links_per_row`` links are collected into a single row for traversal. Larger groups
    stay distributed and require O(log n) joins.
    """
    keys = list(keys)
    links = checkpointed(
        links.select(
            *keys,
            F.coalesce(F.concat(F.lit(">"), "node"), F.lit(_HEAD)).alias("node"),
            F.concat(F.lit(">"), "next").alias("next"),
            "weight",
        )
    )
    large_groups = (
        links.groupBy(*keys).count().filter(F.col("count") > max_links_per_row)
    )
    (max_length,) = large_groups.agg(F.max("count")).first()
    if max_length is None:
        return _summarize_traversal(_traverse_in_row(links, keys), keys)
    short_chains = _traverse_in_row(
        join_aggregate(links, large_groups, *keys, how="left_anti"), keys
    )
    long_chains = _traverse_by_pointer_doubling(
        join_aggregate(links, large_groups, *keys, how="left_semi"), keys, max_length
    )
    return _summarize_traversal(short_chains, keys).unionByName(
        _summarize_traversal(long_chains, keys)
    )


def _summarize_traversal(traversal: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate each group's traversal. One that reaches neither a tail nor a missing node must contain a cycle."""
    visited = F.col("visited")
    status = (
        F.when(F.bool_or(visited & F.isnull("next")), COMPLETE)
        .when(~F.bool_or(visited) | F.bool_or(visited & ~F.col("next_exists")), BROKEN)
        .otherwise(LOOP)
    )
    return traversal.groupBy(*keys).agg(
        status.alias("status"),
        F.count_if(visited).alias("visited"),
        F.sum(F.when(visited, F.col("weight")).otherwise(0)).alias("weight"),
        F.count_if(~visited).alias("unvisited"),
    )


def _traverse_in_row(links: DataFrame, keys: list[str]) -> DataFrame:
    def append_successor(path: Column, _: Column) -> Column:
        return F.array_append(
            path, F.try_element_at("successors", F.element_at(path, -1))
        )

    initial_path = F.array(F.lit(_HEAD)).cast("array<string>")
    return (
        links.groupBy(*keys)
        .agg(F.collect_list(F.struct("node", "next", "weight")).alias("links"))
        .withColumn("successors", F.map_from_arrays("links.node", "links.next"))
        .withColumn(
            "path",
            F.array_compact(F.aggregate("links", initial_path, append_successor)),
        )
        .select(*keys, "successors", "path", F.inline("links"))
        .withColumn("visited", F.array_contains("path", F.col("node")))
        .withColumn(
            "next_exists", F.array_contains(F.map_keys("successors"), F.col("next"))
        )
    )


def _traverse_by_pointer_doubling(
    links: DataFrame, keys: list[str], max_length: int
) -> DataFrame:
    """Mark reachable nodes. After k iterations, ``jump`` points 2**k nodes ahead and the first 2**k are visited."""
    nodes = links.select(
        *keys, F.col("node").alias("next"), F.lit(True).alias("next_exists")
    )
    state = (
        links.join(nodes, [*keys, "next"], "left")
        .fillna(False, "next_exists")
        .withColumns({"jump": F.col("next"), "visited": F.col("node") == _HEAD})
    )
    for _ in range((max_length - 1).bit_length()):
        state = checkpointed(state)
        reached = state.filter("visited").select(
            *keys, F.col("jump").alias("node"), F.lit(True).alias("reached")
        )
        next_jumps = state.select(
            *keys, F.col("node").alias("jump"), F.col("jump").alias("double_jump")
        )
        state = (
            state.join(reached.distinct(), [*keys, "node"], "left")
            .join(next_jumps, [*keys, "jump"], "left")
            .withColumns(
                {
                    "jump": F.col("double_jump"),
                    "visited": F.col("visited") | F.isnotnull("reached"),
                }
            )
            .drop("reached", "double_jump")
        )
    return state
