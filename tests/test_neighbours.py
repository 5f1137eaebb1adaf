import re

import numpy as np
import pandas as pd
import pytest
from tallywell.operators import clustering
from tallywell.queries import classifiers
from tallywell.questionnaire import SCALE_COLUMNS
from tallywell.sources.inputs import create_local_frame
from tests.comparing import assert_same_rows


def points(spark, x: np.ndarray):
    rows = [(i % 2, i, i % 3, list(vector)) for i, vector in enumerate(x.astype(float))]
    return create_local_frame(
        spark, rows, "group int, id bigint, label int, vector array<double>"
    )


def read_finite_rows(input_dir: str, columns: list[str] | None = None) -> pd.DataFrame:
    pdf = (
        pd.read_parquet(f"{input_dir}/feature_rows.parquet")
        .set_index("row_id")
        .sort_index()
    )
    pdf = pdf[["label", *columns]] if columns else pdf
    return pdf[np.isfinite(pdf.iloc[:, 1:]).all(axis=1)]


def test_nearest_neighbour_votes_match_brute_force(spark, awkward_tables):
    pdf = read_finite_rows(awkward_tables, list(SCALE_COLUMNS))
    labelled_pdf = pdf[pdf.label.between(0, 3)]
    predictions = classifiers.nearest_neighbour_classifier(
        spark, awkward_tables
    ).collect()
    assert sorted(row.row_id for row in predictions) == list(
        pdf.index.difference(labelled_pdf.index)
    )
    for row in predictions:
        distances = np.sqrt(
            ((labelled_pdf - pdf.loc[row.row_id]).iloc[:, 1:] ** 2).sum(axis=1)
        ).sort_values(kind="stable")[:5]
        labels = labelled_pdf.label[distances.index].astype(int)
        weights = 1.0 * (distances == 0) if distances.min() == 0 else 1 / distances
        assert (
            row.neighbour_ids == list(distances.index)
            and row.prediction == np.bincount(labels).argmax()
        )
        np.testing.assert_allclose(
            row[3:],
            [
                *np.bincount(labels, minlength=4) / 5,
                *np.bincount(labels, weights, 4) / weights.sum(),
            ],
        )


def test_recovers_clusters_and_assigns_same_centres_with_or_without_broadcast(spark):
    centres = np.array([[0, 0], [0, 50], [50, 0], [50, 50], [25, 100]])
    x = centres[np.arange(300) % 5] + np.random.default_rng(0).integers(-2, 3, (300, 2))
    df = create_local_frame(
        spark,
        [(i, *map(float, row)) for i, row in enumerate(x)],
        "id bigint, a double, b double",
    )
    exemplars_df = clustering.find_exemplars(df, ["a", "b"], "id")
    assert sorted(row.exemplar_id % 5 for row in exemplars_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]
    df = df.union(
        create_local_frame(spark, [(-1, None, 1.0)], "id bigint, a double, b double")
    )
    broadcast_df, non_broadcast_df = (
        clustering.with_nearest_centre(
            df, exemplars_df, ["a", "b"], "id", max_broadcast=limit
        )
        for limit in (5, 4)
    )
    assert_same_rows(broadcast_df, non_broadcast_df)


def make_blobs(spark, num_rows: int, cluster_std: float):
    centres = np.array([[0, 0], [0, 50], [50, 0], [50, 50], [25, 100]])
    x = centres[np.arange(num_rows) % 5] + np.random.default_rng(0).normal(
        0, cluster_std, (num_rows, 2)
    )
    rows = [(i, 0, *row) for i, row in enumerate(x)]
    return x, create_local_frame(
        spark, rows, "id bigint, label int, a double, b double"
    )


@pytest.mark.parametrize(
    ("rows", "spread"), [(500, 0.1), (500, 1), (5000, 0.1), (5000, 1)]
)
def test_finds_one_exemplar_per_blob_regardless_of_size(spark, rows, spread):
    exemplars_df = clustering.find_exemplars(
        make_blobs(spark, rows, spread)[1], ["a", "b"], "id", cell_rows=700
    )
    assert sorted(row.exemplar_id % 5 for row in exemplars_df.collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_high_variance_clustering_cost_is_below_one_exemplar_per_blob_baseline(spark):
    x, df = make_blobs(spark, 20_000, 3)
    exemplar_penalty = np.median(np.square(x[:200, None] - x[200:2000]).sum(axis=2))
    exemplars = np.array(
        [row[1:] for row in clustering.find_exemplars(df, ["a", "b"], "id").collect()]
    )
    cost = np.square(x[:, None] - exemplars).sum(axis=2).min(
        axis=1
    ).sum() + exemplar_penalty * len(exemplars)
    assert cost <= 0.6 * sum(
        x[blob::5].var(axis=0).sum() * 4000 + exemplar_penalty for blob in range(5)
    )
