"""Tests for embedding deduplication with spherical cap filters against a brute-force all-pairs comparison."""

from collections import Counter
from itertools import product

import numpy as np
import pytest

from aircheck.llm.embedding_dedup import (
    SphericalCapFilters,
    ProductCodes,
    find_near_duplicate_vectors,
)
from tests.llm.brute import connected_component_labels

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def filter_sets(codes, vectors):
    filter_ids, counts = codes.passed(np.float32(vectors))
    return [set(row.tolist()) for row in np.split(filter_ids, np.cumsum(counts)[:-1])]


def test_list_decoding_returns_all_directions_meeting_bound():
    codes = ProductCodes(SphericalCapFilters(codes=1, blocks=3, block_words=12), 70)
    directions = np.array(
        [
            sum(codewords)
            for codewords in product(*(block.T for block in codes.words[0]))
        ]
    )
    vectors = l2_normalize(np.random.default_rng(0).normal(size=(200, 70)))
    assert filter_sets(codes, vectors) == [
        set(np.flatnonzero(directions @ vector >= codes.bound)) for vector in vectors
    ]


@pytest.mark.parametrize("dimension", [2, 64, 384])
def test_filter_recall_at_similarity_threshold(dimension):
    vectors, noise = l2_normalize(
        np.random.default_rng(1).normal(size=(2, 1500, dimension))
    )
    perturbed = 0.93 * vectors + np.sqrt(1 - 0.93**2) * l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    codes = ProductCodes(SphericalCapFilters(), dimension)
    assert (
        np.mean(
            [
                bool(a & b)
                for a, b in zip(
                    filter_sets(codes, vectors), filter_sets(codes, perturbed)
                )
            ]
        )
        > 0.99
    )


def test_degrees_and_components_match_brute_force(spark):
    rng = np.random.default_rng(2)
    cluster_specs = [
        (300, 0.1),
        (100, 0.0),
        (150, 0.19),
        (60, 0.3),
        *[(3, 0.25)] * 40,
        *[(1, 0.0)] * 200,
    ]
    vectors = np.vstack(
        [
            rng.normal(rng.normal(size=64), noise, (size, 64))
            for size, noise in cluster_specs
        ]
    )
    vectors, labels = np.float32(rng.permutation(vectors)), rng.integers(
        2, size=len(vectors)
    )
    similarities = (
        l2_normalize(np.float64(vectors)) @ l2_normalize(np.float64(vectors)).T
    )
    pairs = np.argwhere(
        np.triu((similarities >= 0.93) & (labels == labels[:, None]), 1)
    ).tolist()
    degrees = Counter(vec_id for pair in pairs for vec_id in pair)
    roots = connected_component_labels(range(len(vectors)), pairs)

    vectors_df = spark.createDataFrame(
        list(zip(range(len(vectors)), vectors.tolist(), labels.tolist())),
        VECTORS_SCHEMA,
    )
    expected = [
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in roots.items()
    ]
    assert sorted(find_near_duplicate_vectors(vectors_df).collect()) == expected


def test_invalid_and_incomparable_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (2, [1e30, 2e30], 1)]
    rows += [(3, [1.0, 2.0, 0.0], 1), (4, [-1.0, -2.0], 1)]
    rows += [
        (5, [1.0, 2.0], None),
        (6, [1.0, 2.0], None),
        (7, [1.0, 2.0], 2),
        (None, [1.0, 2.0], 1),
    ]
    vectors_df = spark.createDataFrame(
        [(*row, 0, 0) for row in rows], f"{VECTORS_SCHEMA}, node int, kept int"
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in (3, 4, 5, 6, 7, *range(10, 22))
    ]
    assert sorted(find_near_duplicate_vectors(vectors_df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *singletons,
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame([], VECTORS_SCHEMA)).collect()
        == []
    )
