"""Algorithms on undirected graphs, represented as a ``node`` DataFrame and an (``a``, ``b``) edge DataFrame.

Neighbours are always aggregated, never collected, so memory use does not grow with node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.operators.joins import join_aggregate
from aircheck.sources.workspace import checkpointed

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions as (``node``, ``neighbour``), preserving the other columns."""
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    return edges.select("*", F.inline(both_directions)).drop("a", "b")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each node's PageRank ``score`` over a fixed number of iterations. Edges must have a ``weight``.

    Isolated nodes distribute their score uniformly across all nodes. They all have the same score, so it is
    tracked as a scalar and each iteration needs only one join and one aggregation over the edges.
    """
    arcs = symmetrize_edges(edges)
    weighted_degrees = arcs.groupBy("node").agg(F.sum("weight").alias("strength"))
    nodes = checkpointed(nodes.select("node").join(weighted_degrees, "node", "left"))
    num_nodes, num_isolated = nodes.agg(
        F.count("*"), F.count_if(F.isnull("strength"))
    ).first()
    transition_probs = checkpointed(
        arcs.join(nodes, "node").select(
            "node", "neighbour", (F.col("weight") / F.col("strength")).alias("share")
        )
    )

    base_score = 1 / max(num_nodes, 1)
    scores = nodes.select("node", F.lit(base_score).alias("score"))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
        base_score = (1 - damping + damping * num_isolated * base_score) / max(
            num_nodes, 1
        )
        scores = (
            join_aggregate(transition_probs, scores, "node")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                (base_score + damping * F.sum(F.col("score") * F.col("share"))).alias(
                    "score"
                )
            )
        )
    return nodes.join(scores, "node", "left").select(
        "node", F.coalesce("score", F.lit(base_score)).alias("score")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with its ``component``, identified by the smallest node in that component.

    Alternates large-star and small-star operations until each component is a star (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014). Even a long path converges in a logarithmic number of iterations.
    """
    oriented_edges = checkpointed(
        edges.filter(F.col("a") != F.col("b")).select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = checkpointed(_small_star(_large_star(oriented_edges)))
    roots = oriented_edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.join(roots, "node", "left").select(
        "node", F.coalesce("root", "node").alias("component")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1. Assumes ``a > b`` for every edge."""
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("a").agg(F.min("b")).toDF("b", "least")
    return join_aggregate(edges, min_neighbours, "b", how="left").select(
        "a", F.coalesce("least", "b").alias("b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    new_src = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return (
        join_aggregate(edges, min_neighbours, "a")
        .select(new_src.alias("a"), F.col("least").alias("b"))
        .distinct()
    )
