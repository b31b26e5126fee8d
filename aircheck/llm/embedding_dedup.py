"""Near-duplicate detection for embeddings using spherical-cap locality-sensitive filters.

Each filter is a direction, and a vector passes it if their cosine similarity exceeds a threshold. The directions are
codewords of random product codes, so list decoding finds a vector's filters without testing millions of others (Becker,
Ducas, Gama and Laarhoven, "New Directions in Nearest Neighbor Searching", 2016). Vectors with the same label that
share a filter form candidate pairs, which are verified by cosine similarity in double precision.

Dense clusters of duplicates skip pairwise comparison. By the triangle inequality, vectors within half the threshold
angle of a centroid form a clique, so only their edges to vectors outside the clique are searched.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aircheck.llm.arrays import to_list_array, concat_ranges, get_row_offsets
from aircheck.llm.frames import Materializer, scratch_tables, stored
from aircheck.llm.linking import (
    hamming_distance,
    filter_multi_group_buckets,
    pairs_across_groups,
)
from aircheck.llm.union_find import union_find, with_root
from aircheck.operators.graph import symmetrize_edges
from aircheck.operators.joins import join_aggregate
from aircheck.operators.ranking import latest

# Shorter vectors are padded with zeros, since the caps of a low-dimensional sphere would be too narrow.
_MIN_DIMENSION = 64
_VECTORS_PER_BATCH = 256
_HOT_BUCKET_THRESHOLD = 8
_SIGNATURE_WORDS = 4
_SIGN_DEVIATIONS = 6
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class SphericalCapFilters:
    """Configuration for ``codes`` independent product codes of ``block_words ** blocks`` directions each.

    ``passes`` is the expected number of filters a vector passes per code. The defaults give over 99% recall at a
    cosine similarity of 0.93, and higher recall for more similar pairs. Lower thresholds need more ``codes``. Above
    a few hundred million vectors per label, add a block and double the codes.
    """

    codes: int = 9
    blocks: int = 2
    block_words: int = 1024
    passes: float = 8.0
    seed: int = 0


class ProductCodes:
    """Filter codebooks for one embedding dimension. They are seeded, so every task builds identical codebooks."""

    def __init__(self, filters: SphericalCapFilters, dimension: int):
        rng = np.random.default_rng(filters.seed)
        block_width = -(-max(dimension, _MIN_DIMENSION) // filters.blocks)
        padded_dim = block_width * filters.blocks
        self.bound = _compute_cap_threshold(
            padded_dim, filters.passes / filters.block_words**filters.blocks
        )
        self.planes = np.float32(rng.normal(size=(dimension, 64 * _SIGNATURE_WORDS)))
        self.words = np.empty(
            (filters.codes, filters.blocks, dimension, filters.block_words), np.float32
        )
        for codebook in self.words:
            subspaces = np.linalg.qr(rng.normal(size=(padded_dim, padded_dim)))[
                0
            ].reshape(filters.blocks, block_width, -1)
            codewords = rng.normal(
                size=(filters.blocks, filters.block_words, block_width)
            )
            codewords /= np.linalg.norm(codewords, axis=2, keepdims=True) * math.sqrt(
                filters.blocks
            )
            codebook[:] = (codewords @ subspaces)[:, :, :dimension].transpose(0, 2, 1)

    def passed(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs of the filters each unit vector passes, as a flat array and per-vector counts."""
        rows, filter_ids = map(
            np.concatenate,
            zip(
                *(
                    self._decode(unit_vectors, code_idx)
                    for code_idx in range(len(self.words))
                )
            ),
        )
        return filter_ids[np.argsort(rows, kind="stable")], np.bincount(
            rows, minlength=len(unit_vectors)
        )

    def signs(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bit-packed SimHash signatures, with one sign bit per random hyperplane."""
        return np.packbits(unit_vectors @ self.planes > 0, axis=1).view(np.int64)

    def _decode(
        self, unit_vectors: np.ndarray, code_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """List-decode one product code, pruning prefixes whose best completion falls below the cap threshold."""
        scores = unit_vectors @ self.words[code_idx]
        max_scores = scores.max(axis=2)
        slack = max_scores.sum(axis=0) - self.bound
        rows, filter_ids, remaining_slack = (
            np.arange(len(unit_vectors)),
            np.full(len(unit_vectors), code_idx),
            slack,
        )
        for block_scores, block_max in zip(scores, max_scores):
            candidate_rows, candidate_words = np.divmod(
                np.flatnonzero(block_scores >= (block_max - slack)[:, None]),
                block_scores.shape[1],
            )
            counts = np.bincount(candidate_rows, minlength=len(unit_vectors))
            word_ids = candidate_words[
                concat_ranges(get_row_offsets(counts)[rows], counts[rows])
            ]
            filter_ids, remaining_slack, rows = (
                np.repeat(column, counts[rows])
                for column in (filter_ids, remaining_slack, rows)
            )
            remaining_slack = remaining_slack - (
                block_max[rows] - block_scores[rows, word_ids]
            )
            mask = remaining_slack >= 0
            rows, filter_ids, remaining_slack = (
                rows[mask],
                (filter_ids * block_scores.shape[1] + word_ids)[mask],
                remaining_slack[mask],
            )
        return rows, filter_ids


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.93,
    filters: SphericalCapFilters = SphericalCapFilters(),
) -> DataFrame:
    """Cluster near-duplicate vectors into connected components.

    Returns one row per ``vec_id`` with its degree (``n_links``), the minimum ID in its component (``component_id``)
    and a ``kept`` flag that is true for the vector with that ID.

    Two vectors are linked if they have the same ``label`` and dimension and their ``embedding`` cosine similarity is
    at least ``threshold``. A vector has no links if its label is null, or if its embedding is null, empty, all zeros
    or contains a null or non-finite value. Rows with a null ``vec_id`` are dropped, and the rest are deduplicated on
    ``vec_id``, keeping the greatest row by label and embedding. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    nodes = vectors.select(
        F.col("vec_id").cast("long").alias("node"), "label", "embedding"
    ).dropna(subset="node")
    with scratch_tables(vectors.sparkSession) as materialize:
        norm = F.sqrt(_dot_product(F.col("embedding"), F.col("embedding")))
        nodes = materialize(
            latest(nodes, ["node"], ["label", "embedding"]).withColumn("norm", norm)
        )
        valid_vectors = nodes.filter(
            F.isnotnull("label") & (F.col("norm") > 0) & (F.col("norm") < math.inf)
        )

        decoded = materialize(_decode_vectors(valid_vectors, filters))
        cliques = materialize(
            _find_cliques(
                valid_vectors, _build_posting_lists(decoded), threshold, materialize
            )
        )
        multi_group_buckets = materialize(
            filter_multi_group_buckets(
                _build_posting_lists(with_root(decoded, cliques, "group"))
            )
        )
        max_distance = _compute_max_hamming_distance(threshold)
        candidate_pairs = pairs_across_groups(
            multi_group_buckets,
            lambda x, y: hamming_distance(x["signs"], y["signs"], _SIGNATURE_WORDS)
            <= max_distance,
        )
        edges = materialize(_verified(candidate_pairs, valid_vectors, threshold))

        degree_by_clique = cliques.groupBy("root").agg(
            (F.count("*") - 1).alias("n_links")
        )
        intra_clique_degrees = join_aggregate(cliques, degree_by_clique, "root").select(
            "node", "n_links"
        )
        partial_degrees = intra_clique_degrees.union(
            symmetrize_edges(edges).select("node", F.lit(1))
        ).union(nodes.select("node", F.lit(0)))
        degrees = partial_degrees.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        result = with_root(
            degrees, union_find(edges.union(cliques), materialize), "component_id"
        )
        is_representative = F.col("node") == F.col("component_id")
        return stored(
            result.select(
                F.col("node").alias("vec_id"),
                "n_links",
                "component_id",
                is_representative.alias("kept"),
            )
        )


def _compute_cap_threshold(dimension: int, area_fraction: float) -> float:
    """Return the cosine threshold of a spherical cap covering ``area_fraction`` of the unit sphere."""
    cosines = np.linspace(1, -1, 400_001)
    cumulative_area = np.cumsum((1 - cosines**2) ** ((dimension - 3) / 2))
    return float(
        cosines[
            np.searchsorted(
                cumulative_area, min(area_fraction, 1) * cumulative_area[-1]
            )
        ]
    )


def _compute_max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance cutoff for candidate pairs. Its false-negative rate is one in ten million."""
    num_bits = 64 * _SIGNATURE_WORDS
    flip_prob = math.acos(threshold) / math.pi
    return math.ceil(
        num_bits * flip_prob
        + _SIGN_DEVIATIONS * (math.sqrt(num_bits * flip_prob * (1 - flip_prob)) + 1)
    )


def _dot_product(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def _decode_vectors(vectors: DataFrame, filters: SphericalCapFilters) -> DataFrame:
    """Return each ``node`` with its ``space`` (label and dimension hash), matching ``filters`` and SimHash ``signs``."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = None
        for batch in batches:
            dimensions = batch["embedding"].value_lengths().to_numpy()
            for dimension in np.unique(dimensions).tolist():
                if codes is None or len(codes.planes) != dimension:
                    codes = ProductCodes(filters, dimension)
                same_dim_rows = batch.filter(dimensions == dimension)
                for start in range(0, len(same_dim_rows), _VECTORS_PER_BATCH):
                    chunk = same_dim_rows.slice(start, _VECTORS_PER_BATCH)
                    embeddings = (
                        chunk["embedding"].flatten().to_numpy().reshape(-1, dimension)
                    )
                    unit_vectors = np.float32(
                        embeddings / chunk["norm"].to_numpy()[:, None]
                    )
                    signatures = to_list_array(
                        codes.signs(unit_vectors).ravel(),
                        np.full(len(chunk), _SIGNATURE_WORDS),
                    )
                    columns = [
                        chunk["node"],
                        chunk["space"],
                        to_list_array(*codes.passed(unit_vectors)),
                        signatures,
                    ]
                    yield pa.record_batch(
                        columns, ["node", "space", "filters", "signs"]
                    )

    keyed_vectors = vectors.select(
        "node",
        F.xxhash64("label", F.size("embedding")).alias("space"),
        "embedding",
        "norm",
    )
    return keyed_vectors.mapInArrow(
        decode_batches, "node long, space long, filters array<long>, signs array<long>"
    )


def _build_posting_lists(decoded: DataFrame) -> DataFrame:
    exploded = decoded.withColumn("filter", F.explode("filters"))
    return exploded.withColumn("key", F.xxhash64("space", "filter")).drop(
        "space", "filters", "filter"
    )


def _find_cliques(
    vectors: DataFrame, postings: DataFrame, threshold: float, materialize: Materializer
) -> DataFrame:
    """Find guaranteed cliques, returning each member ``node`` with its clique's minimum ID as ``root``.

    Each vector is assigned to its largest hot bucket. Those close enough to the bucket's centroid form a clique.
    """
    hot_buckets = (
        postings.groupBy("key").count().filter(F.col("count") > _HOT_BUCKET_THRESHOLD)
    )
    largest_bucket = F.max(F.struct("count", "key"))["key"]
    assignments = (
        join_aggregate(postings, hot_buckets, "key")
        .groupBy("node")
        .agg(largest_bucket.alias("key"))
    )
    assigned_vectors = materialize(
        vectors.join(assignments, "node").withColumn("length", F.size("embedding"))
    )
    group_keys = ["key", "label", "length"]
    axis_sums = (
        assigned_vectors.select(
            *group_keys, "norm", F.posexplode("embedding").alias("axis", "value")
        )
        .groupBy(*group_keys, "axis")
        .agg(F.sum(F.col("value") / F.col("norm")).alias("value"))
    )
    centroids = axis_sums.groupBy(*group_keys).agg(
        F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias("centre")
    )
    min_dot_product = (math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN) * F.sqrt(
        _dot_product(F.col("centre"), F.col("centre"))
    )
    # Floating-point sums are order-dependent, so materialize the centroids before comparing vectors with them.
    centroids = materialize(centroids.withColumn("reach", min_dot_product))
    is_close = _dot_product(F.col("embedding"), F.col("centre")) > F.col(
        "reach"
    ) * F.col("norm")
    members = (
        assigned_vectors.join(centroids, group_keys)
        .filter(is_close)
        .select(*group_keys, "node")
    )
    roots = members.groupBy(*group_keys).agg(F.min("node").alias("root"))
    return join_aggregate(members, roots, *group_keys).select("node", "root")


def _verified(
    candidate_pairs: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    vector_structs = vectors.select("node", F.struct("label", "embedding", "norm"))
    x, y = F.col("x"), F.col("y")
    cosine = _dot_product(x["embedding"], y["embedding"]) / (x["norm"] * y["norm"])
    joined = candidate_pairs.join(vector_structs.toDF("a", "x"), "a").join(
        vector_structs.toDF("b", "y"), "b"
    )
    return joined.filter(F.when(x["label"] == y["label"], cosine) >= threshold).select(
        "a", "b"
    )
