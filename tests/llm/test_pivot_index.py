import math

import numpy as np

from tallywell.llm.pivot_index import PivotSettings, embedding_components
from tests.llm.corpora import (
    embeddings,
    find_connected_components,
    with_placeholder_columns,
)


def make_vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosine: float
) -> np.ndarray:
    """For each input vector, generate a random unit vector with the given cosine similarity to it."""
    parallel = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= parallel * (orthogonal * parallel).sum(axis=1, keepdims=True)
    return cosine * parallel + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )


def test_finds_pairs_just_above_threshold_and_none_below(spark):
    rng = np.random.default_rng(0)
    base = rng.normal(size=(3000, 64))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(rng, base[:500], 0.951),
            make_vectors_at_cosine(rng, base[500:1000], 0.949),
        ]
    )
    rows = embedding_components(embeddings(spark, enumerate(vectors))).collect()
    degrees = np.array([row.n_links for row in sorted(rows)])
    expected_degrees = brute_force_adjacency(vectors).sum(axis=1)
    assert (
        degrees <= expected_degrees
    ).all() and degrees.sum() >= 0.97 * expected_degrees.sum()


def test_large_clusters_and_chains_match_brute_force_across_tiles(
    spark, many_partitions
):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(600, 64))
    chain = [base[2:3]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.97))
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                base[[0] * 200],
                make_vectors_at_cosine(rng, base[[1] * 300], 0.995),
                *chain,
            ]
        )
    )
    adjacency = brute_force_adjacency(vectors)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    components_df = embedding_components(
        embeddings(spark, enumerate(vectors)), settings=PivotSettings(tile_rows=64)
    )
    assert sorted(components_df.collect()) == [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in components.items()
    ]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (-2, [1e300, 0.0]),
        (3, [5e-324]),
        (4, [-1.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_placeholder_columns(
        embeddings(spark, rows + list(enumerate(invalid_vectors, 10))),
        "id",
        "vector",
        "node",
        "kept",
    )
    assert sorted(embedding_components(df).collect()) == [
        (-2, 2, -2, True),
        (1, 2, -2, False),
        (3, 2, -2, False),
        *((vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 18))),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_components(embeddings(spark, [])).collect() == []
