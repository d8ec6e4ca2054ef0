"""Tests for near-duplicate vector detection, checked against a brute-force pairwise search."""

import math

import numpy as np
import pytest

from hoopmart.llm.embedding_dedup import (
    VectorSearchConfig,
    tune_beam_width,
    find_near_duplicate_vectors,
)
from hoopmart.llm.hnsw import Hnsw
from tests.llm.corpus import (
    find_connected_components,
    make_partitioned_df,
    add_conflicting_columns,
)
from tests.support.compare import sorted_values

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_clustered_vectors():
    """Generate singletons, near-threshold pairs, a chain, a dense cluster and exact duplicates."""
    rng = np.random.default_rng(4)
    base_vectors = normalize_vectors(rng.normal(size=(1_200, 32)))
    near_duplicates = base_vectors[:300] + normalize_vectors(
        rng.normal(size=(300, 32))
    ) * rng.uniform(0.2, 0.4, (300, 1))
    angles = np.arange(0, 3, 0.25)[:, None]
    chain = np.cos(angles) * base_vectors[400] + np.sin(angles) * base_vectors[401]
    cluster = base_vectors[500] + 0.02 * rng.normal(size=(600, 32))
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                near_duplicates,
                chain,
                3 * cluster,
                [base_vectors[600]] * 200,
            ]
        )
    )


@pytest.mark.parametrize(
    "search",
    [VectorSearchConfig(), VectorSearchConfig(shard_values=9_000, min_shards=1)],
)
def test_link_counts_and_components_match_brute_force(spark, search):
    vectors = make_clustered_vectors()
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.95
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency), strict=True)
    )
    expected = [
        (i, degree, roots[i], i == roots[i])
        for i, degree in enumerate(adjacency.sum(axis=1))
    ]
    df = make_partitioned_df(spark, SCHEMA, enumerate(vectors.tolist()))
    assert sorted_values(find_near_duplicate_vectors(df, search)) == expected


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (vec_id, vector) for vec_id, vector in enumerate(invalid_vectors * 2, start=10)
    ]
    rows += [
        (1, [1.0, 1.0]),
        (2, [1e300, 1e300]),
        (3, [1e-320, 1e-320]),
        (3, [1e-320, 1e-320]),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (4, [1.0, 1.0, 0.0]),
        (5, [-1.0, -1.0]),
        (6, [2.0]),
        (7, [3.0]),
    ]
    assert sorted_values(
        find_near_duplicate_vectors(
            add_conflicting_columns(make_partitioned_df(spark, SCHEMA, rows))
        )
    ) == [
        (None, 0, None, True),
        *[(vec_id, 3, 1, vec_id == 1) for vec_id in (1, 2, 3, 3)],
        *[(4, 0, 4, True), (5, 0, 5, True), (6, 1, 6, True), (7, 1, 6, False)],
        *[(vec_id, 0, vec_id, True) for vec_id in range(10, 22)],
    ]
    assert find_near_duplicate_vectors(make_partitioned_df(spark, SCHEMA, [])).isEmpty()


def test_tuned_beam_width_grows_with_target_recall_and_generalizes():
    rng = np.random.default_rng(6)
    vectors = normalize_vectors(rng.normal(size=(6_000, 96))).astype(np.float32)
    queries = normalize_vectors(
        vectors + normalize_vectors(rng.normal(size=vectors.shape))
    ).astype(np.float32)
    graph = Hnsw.build(vectors)
    cluster_ids = np.arange(len(vectors))
    assert [len(layer) for layer in graph.layers] == [6_000, 375, 23]

    low_recall_width, high_recall_width = (
        tune_beam_width(
            graph,
            cluster_ids,
            queries,
            VectorSearchConfig(min_cosine=0.6, min_recall=recall),
        )
        for recall in (0.1, 0.995)
    )
    query_indices, match_indices = graph.within(queries[:1_000], 0.6, high_recall_width)
    assert low_recall_width < high_recall_width < len(vectors) / 10
    assert (query_indices == match_indices).sum() >= 970
