"""Connected components using union-find on bounded-size shards that are merged iteratively."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.llm.frames import Materializer
from aircheck.operators.joins import join_aggregate

EDGES_PER_SHARD = 1_000_000


def union_find(
    edges: DataFrame, materialize: Materializer, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Map each ``node`` in the (``a``, ``b``) edge list to its ``root``, the smallest node in its component.

    Root nodes get no row. Each iteration replaces a shard's edges with pointers to its local roots, then applies one
    step of pointer jumping. The first iteration distributes edges evenly, leaving at most one pointer per node per
    shard, so a high-degree node never overloads a task. Iteration stops when each node points directly to one root.
    """
    pointers = materialize(
        edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    )
    shard_keys = ["node", "root"]
    while True:
        num_shards = pointers.count() // edges_per_shard + 1
        sharded = pointers.withColumn(
            "shard", F.pmod(F.xxhash64(*shard_keys), F.lit(num_shards))
        )
        pointers = materialize(
            sharded.groupBy("shard").applyInArrow(_merge_shard, "node long, root long")
        )
        if num_shards == 1 or _is_fully_compressed(pointers):
            return pointers
        parents = (
            pointers.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .withColumnRenamed("node", "root")
        )
        joined = join_aggregate(pointers, parents, "root", how="left")
        pointers = materialize(
            joined.select("node", F.coalesce("parent", "root").alias("root"))
        )
        shard_keys = ["node"]


def with_root(df: DataFrame, roots: DataFrame, output_col: str) -> DataFrame:
    """Add the root of each row's ``node`` as ``output_col``. A node missing from ``roots`` is its own root."""
    return (
        df.join(roots, "node", "left")
        .withColumn(output_col, F.coalesce("root", "node"))
        .drop("root")
    )


def _is_fully_compressed(pointers: DataFrame) -> bool:
    endpoints = pointers.select("node", F.lit(True).alias("points")).union(
        pointers.select("root", F.lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.bool_or("points").alias("points")
    )
    return degrees.filter(F.col("points") & (F.col("degree") > 1)).isEmpty()


def _merge_shard(shard: pa.Table) -> pa.Table:
    """Run vectorized union-find on a shard's edges, using union by smallest node and full path compression."""
    nodes, endpoints = np.unique(
        np.append(shard["node"].to_numpy(), shard["root"].to_numpy()),
        return_inverse=True,
    )
    left, right = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    has_parent = parent != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[parent[has_parent]]})
