import math
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tallywell.operators import anomalies, splits
from tallywell.sources.inputs import create_local_frame
from tests.comparing import assert_same_rows


def test_holdout_split_is_exact_and_independent_of_row_order(spark):
    df = spark.range(1012).selectExpr(
        "id", "CASE WHEN id = 0 THEN 2 WHEN id < 12 THEN 1 ELSE 0 END AS label"
    )
    split_df = splits.with_holdout(df, "label", "id", seed=120)
    assert dict(
        split_df.where("split = 'train'").groupBy("label").count().collect()
    ) == {0: 700, 1: 7}
    assert 320 < split_df.where("split = 'train' AND id < 512").count() < 390
    assert_same_rows(
        split_df, splits.with_holdout(df.repartition(5), "label", "id", seed=120)
    )


def brute_force_pairwise_distances(
    df: pd.DataFrame, features: list[str], label: str
) -> pd.DataFrame:
    """Compute the distance between every pair of rows by brute force."""
    class_probs = (
        pd.crosstab(df[name], df[label], normalize="index").loc[df[name]].to_numpy()
        for name in features
    )
    return pd.DataFrame(
        sum(np.abs(p[:, None] - p).sum(axis=2) ** 2 for p in class_probs),
        df.index,
        df.index,
    )


def validate_and_get_distance_ratio(
    original_df: pd.DataFrame,
    synthetic_df: pd.DataFrame,
    features: list[str],
    label: str,
) -> float:
    """Validate the synthetic rows and return the ratio of their total neighbour distance to the exact k-NN total."""
    distances = brute_force_pairwise_distances(original_df, features, label)
    actual_total = 0.0
    exact_total = 0.0
    for source_id, row in synthetic_df[~synthetic_df.index.duplicated()].iterrows():
        candidate_ids = original_df.index[original_df[label] == row[label]].drop(
            source_id
        )
        assert len(set(row.neighbour_ids)) == 5 and set(row.neighbour_ids) <= set(
            candidate_ids
        )
        for name, values in original_df.loc[row.neighbour_ids, features].items():
            assert (
                row[name]
                == min(
                    Counter(values).items(), key=lambda entry: (-entry[1], entry[0])
                )[0]
            )
        actual_total += distances.loc[source_id, row.neighbour_ids].sum()
        exact_total += distances.loc[source_id, candidate_ids].nsmallest(5).sum()
    return actual_total / exact_total


def test_injected_outliers_have_lowest_isolation_scores(spark):
    x = np.random.default_rng(0).normal(size=(600, 3)).round(1)
    x[:3], x[3:200] = 9 * np.eye(3) + 6, x[200]
    df = create_local_frame(
        spark,
        [(i, *row, 1.0) for i, row in enumerate(x)],
        "id bigint, a double, b double, c double, flat double",
    )
    scores = (
        anomalies.compute_isolation_scores(df, df.columns[1:], "id", seed=1)
        .toPandas()
        .set_index("id")
        .score.sort_index()
    )
    assert set(scores.nsmallest(3).index) == {0, 1, 2}
    assert scores.between(-1, 0).all() and scores.loc[3:200].nunique() == 1


@pytest.mark.parametrize("rows", [1, 2])
def test_small_input_is_fully_sampled(spark, rows):
    sampled_df = anomalies.with_representative_sample(
        spark.range(rows).selectExpr("id", "double(id) AS score"), "score", "id", seed=1
    )
    assert [row.sampled for row in sampled_df.collect()] == [True] * rows
