import math
from collections import defaultdict

import numpy as np
import pytest

from tallywell.llm.centroids import CentroidGraph, fit_balanced_centroids
from tallywell.llm.posting_lists import IndexSettings, nearest_neighbours
from tests.llm.corpora import embeddings, with_placeholder_columns


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def generate_vectors(kind: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(4000, 32))
    if kind == "clustered":
        vectors += 4 * rng.normal(size=(40, 32))[rng.integers(40, size=4000)]
    if kind == "hot":
        vectors[:700] = vectors[0]
        vectors[700:1400] = vectors[700] + vectors[700:1400] / 20
    return vectors


def test_clusters_are_balanced_and_graph_search_finds_nearest_centroids():
    vectors = normalize_vectors(generate_vectors("uniform"))
    graph = CentroidGraph.over(fit_balanced_centroids(vectors, 200))
    similarities = vectors @ graph.centroids.T
    assert np.bincount(similarities.argmax(axis=1)).max() <= 2 * len(vectors) / 200
    centroid_ids, ratios = graph.search(vectors[:300], 16)
    assert (centroid_ids[:, :4] == np.argsort(-similarities[:300])[:, :4]).mean() > 0.98
    assert (ratios[:, 0] == 1).all() and (np.diff(ratios) >= 0).all()


def test_replicates_only_boundary_vectors_at_most_once_per_direction():
    graph = CentroidGraph.over(
        normalize_vectors(np.array([[1.0, 0], [0, 1], [-0.01, 1]]))
    )
    assignments = graph.assign(
        normalize_vectors(np.array([[1, 0.05], [1, 0.99]])),
        replicas=3,
        boundary_ratio=1.5,
    )
    assert assignments.tolist() == [[0, -1, -1], [0, 1, -1]]


@pytest.mark.parametrize("kind", ["uniform", "clustered", "hot"])
def test_recall_against_brute_force(spark, kind):
    vectors = generate_vectors(kind)
    df = embeddings(spark, enumerate(vectors))
    settings = IndexSettings(list_rows=32, task_rows=100, calibration_queries=100)
    neighbours_df, calibration = nearest_neighbours(
        df, df.filter("vec_id % 10 = 0"), settings=settings
    )
    rows_by_query = defaultdict(list)
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)

    hits, unit_vectors = 0, normalize_vectors(vectors)
    for query_id in range(0, 4000, 10):
        similarities = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        similarities[query_id] = -2
        rows = rows_by_query[query_id]
        assert [row.rank for row in rows] == [1, 2, 3, 4, 5]
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        np.testing.assert_allclose(
            [row.score for row in rows],
            similarities[[row.vec_id for row in rows]],
            atol=1e-14,
        )
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-similarities, kind="stable")[:5])
        )
    assert hits / 2000 >= 0.93 and calibration.recall >= settings.target_recall
    assert calibration.beam < (16 if kind == "clustered" else 100)


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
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
        (4, [0.0, 2.0]),
        (None, [1.0, 0.0]),
    ]
    df = with_placeholder_columns(
        embeddings(spark, rows + list(enumerate(invalid_vectors, 10))),
        "id",
        "vector",
        "score",
        "rank",
    )
    neighbours_df, _ = nearest_neighbours(df, df.filter("vec_id = 1 OR vec_id >= 10"))
    assert sorted(neighbours_df.collect()) == [
        (1, 1, -2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 4, 0.0),
    ]


def test_returns_k_neighbours_with_small_posting_lists(spark):
    df = embeddings(spark, enumerate(generate_vectors("uniform")[:12]))
    neighbours_df, _ = nearest_neighbours(
        df, df, settings=IndexSettings(list_rows=1, calibration_queries=1)
    )
    assert neighbours_df.count() == 12 * 5


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_rows_without_candidates(spark, rows):
    assert (
        nearest_neighbours(embeddings(spark, rows), embeddings(spark, rows))[
            0
        ].collect()
        == []
    )
