"""Theme co-occurrence graph, with edges weighted by the number of broadcasts that list both themes."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aircheck.functions.themes import to_theme_set
from aircheck.operators.graph import symmetrize_edges, connected_components, page_rank
from aircheck.operators.joins import join_aggregate
from aircheck.operators.rows import explode_pairs
from aircheck.sources.workspace import checkpointed

MIN_EDGE_SIMILARITY = Fraction(1, 5)


def _count_theme_sets(broadcasts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count broadcasts per distinct theme set, so that a widely relayed show is exploded only once."""
    return (
        broadcasts.filter(F.size("themes") > 0)
        .groupBy(*by, to_theme_set().alias("themes"))
        .count()
    )


def _build_edges(theme_sets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return (
        explode_pairs(theme_sets, "themes", "a", "b")
        .groupBy(*by, "a", "b")
        .agg(F.sum("count").alias("weight"))
    )


def _build_graph(broadcasts: DataFrame) -> tuple[DataFrame, DataFrame]:
    theme_sets = checkpointed(_count_theme_sets(broadcasts))
    nodes = (
        theme_sets.withColumn("node", F.explode("themes"))
        .groupBy("node")
        .agg(F.sum("count").alias("broadcasts"))
    )
    return nodes, _build_edges(theme_sets)


def count_theme_pairs(
    df: DataFrame, count_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per co-occurring theme pair (``theme_a`` < ``theme_b``) into the column ``count_col``."""
    return _build_edges(_count_theme_sets(df, by), by).withColumnsRenamed(
        {"a": "theme_a", "b": "theme_b", "weight": count_col}
    )


def compute_cooccurrence(broadcasts: DataFrame) -> DataFrame:
    """Count broadcasts per theme pair. ``is_ancestor`` flags ancestor-descendant pairs in the theme hierarchy."""
    is_ancestor = F.col("theme_b").startswith(F.concat("theme_a", F.lit("/")))
    return count_theme_pairs(broadcasts, "broadcasts").withColumn(
        "is_ancestor", is_ancestor
    )


def compute_degrees(broadcasts: DataFrame) -> DataFrame:
    """Compute each theme's degree, weighted degree and neighbour with the highest edge weight."""
    nodes, edges = _build_graph(broadcasts)
    degrees = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.sum("weight").alias("weighted_degree"),
            F.min_by("neighbour", F.struct(-F.col("weight"), "neighbour")).alias(
                "top_neighbour"
            ),
        )
    )
    return (
        nodes.join(degrees, "node", "left").fillna(0).withColumnRenamed("node", "theme")
    )


def compute_theme_pagerank(broadcasts: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each theme's weighted PageRank."""
    return page_rank(*_build_graph(broadcasts), iterations).withColumnRenamed(
        "node", "theme"
    )


def find_theme_clusters(
    broadcasts: DataFrame, min_similarity: Fraction = MIN_EDGE_SIMILARITY
) -> DataFrame:
    """Find connected components of themes whose broadcasts have a Jaccard similarity of at least ``min_similarity``."""
    nodes, edges = _build_graph(broadcasts)
    union_size = F.col("with_a") + F.col("with_b") - F.col("weight")
    for endpoint in ("a", "b"):
        edges = join_aggregate(
            edges, nodes.toDF(endpoint, f"with_{endpoint}"), endpoint
        )
    strong_edges = edges.filter(
        F.col("weight") * min_similarity.denominator
        >= union_size * min_similarity.numerator
    )
    components = connected_components(nodes, strong_edges).toDF("theme", "cluster_id")
    cluster_sizes = components.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_size")
    )
    return join_aggregate(components, cluster_sizes, "cluster_id").select(
        "theme", "cluster_id", "cluster_size"
    )
