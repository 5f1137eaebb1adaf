"""Test that the feature selection queries identify the features that predict the label."""

from functools import partial
from math import comb

import numpy as np
import pytest

from tallywell.learning.moments import softmax
from tallywell.queries import feature_selection
from tallywell.queries.tables import training_rows

SIGNAL_FEATURES = {"life_scale", "school_scale", "friends_scale"}
NOISE_FEATURES = {"easywalk_topark", "contact_by_phone", "read_info_sheet"}


@pytest.mark.parametrize(
    ("query", "is_chosen"),
    [
        (feature_selection.extra_trees_selection, "selected"),
        (feature_selection.forest_impurity_importance, "place <= 10"),
        (feature_selection.recursive_boosted_selection, "selected"),
        (feature_selection.shadow_selection, "decision = 'Accepted'"),
        (feature_selection.impurity_shadow_selection, "decision = 'Accepted'"),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_selects_signal_features_and_excludes_noise(
    spark, medium_tables, written, query, is_chosen
):
    result_df = query(spark, medium_tables)
    selected = {row.feature for row in result_df.where(is_chosen).collect()}
    assert SIGNAL_FEATURES <= selected and not NOISE_FEATURES & selected
    if query is not feature_selection.forest_impurity_importance:
        assert set(written.table("selected_features").read().columns) == {
            "row_id",
            "label",
            *selected,
        }
    if "importance" in result_df.columns:
        importances = dict(result_df.select("feature", "importance").collect())
        assert (
            sum(importances.values()) == pytest.approx(1)
            and importances["read_info_sheet"] == 0
        )


def test_lasso_weights_minimise_objective(spark, awkward_tables):
    train_data, features = training_rows(spark, awkward_tables)
    train_data = train_data.toPandas()
    x = np.c_[
        (
            (train_data[features] - train_data[features].min())
            / np.ptp(train_data[features], axis=0)
        ).fillna(0),
        np.ones(len(train_data)),
    ]
    result_pdf = (
        feature_selection.lasso_selection(spark, awkward_tables)
        .toPandas()
        .set_index("feature")
        .loc[[*features, "intercept"]]
    )

    def objective(weights: np.ndarray) -> float:
        return (
            -np.log(softmax(x @ weights)[np.arange(len(x)), train_data.label]).sum()
            + np.abs(weights[:-1]).sum()
        )

    fitted_weights = result_pdf[["w_0", "w_1", "w_2", "w_3"]].to_numpy()
    refined_weights = fitted_weights.copy()
    step_size = 2 / np.linalg.norm(x, 2) ** 2
    for _ in range(3000):
        refined_weights -= (
            step_size
            * x.T
            @ (softmax(x @ refined_weights) - np.eye(4)[train_data.label])
        )
        refined_weights[:-1] -= refined_weights[:-1].clip(-step_size, step_size)
    assert objective(fitted_weights) <= 1.0001 * objective(refined_weights)
    assert set(result_pdf.index[result_pdf.selected]) == set(
        result_pdf.importance.nlargest(10).index
    )
    assert result_pdf.place["read_info_sheet"] == 32 and np.isnan(
        result_pdf.place["intercept"]
    )


def test_uncorrelated_selection_matches_greedy_reference(spark, awkward_tables):
    corr_matrix = training_rows(spark, awkward_tables)[0].toPandas().corr()
    ranking = (
        feature_selection.mutual_information_selection(spark, awkward_tables)
        .dropna()
        .orderBy("place")
        .collect()
    )
    actual = {
        row.feature: row
        for row in feature_selection.uncorrelated_selection(
            spark, awkward_tables
        ).collect()
    }
    selected = [ranking[0].feature]
    assert len(actual) == len(ranking) and actual[selected[0]][1:] == (True, None, None)
    for feature in (row.feature for row in ranking[1:]):
        most_correlated = corr_matrix[feature][selected].abs().idxmax()
        correlation = corr_matrix[feature][most_correlated]
        assert actual[feature][1:] == (
            abs(correlation) <= 0.7,
            most_correlated,
            pytest.approx(correlation),
        )
        selected += [feature] * actual[feature].selected


def test_regression_shadow_selection_accepts_signal_and_matches_binomial_test(
    spark, medium_tables, written
):
    result_pdf = (
        feature_selection.regression_shadow_selection(spark, medium_tables)
        .toPandas()
        .set_index("feature")
    )
    assert set(
        result_pdf.decision[["friends_scale", "looks_scale", "tired_contrast"]]
    ) == {"Accepted"}
    assert (
        "Accepted"
        not in set(result_pdf.decision[["easywalk_topark", "contact_by_phone"]])
        and len(result_pdf) == 30
    )
    assert set(written.table("selected_features").read().columns[2:]) == {
        "life_scale",
        *result_pdf.index[result_pdf.selected],
    }
    for row in result_pdf.itertuples():
        hits = np.cumsum(np.greater(row.importances, row.shadow_bars))
        decision = "Tentative"
        for n, h in enumerate(hits, 1):
            p_upper, p_lower = (
                sum(comb(n, k) for k in ks) / 2**n
                for ks in (range(h, n + 1), range(h + 1))
            )
            if (result_pdf.trials >= n).sum() * p_upper < 0.05:
                decision = "Accepted"
            elif (
                result_pdf.trials >= n
            ).sum() * p_lower < 0.05 and decision != "Accepted":
                decision = "Rejected"
        accepted_by_median = decision == "Tentative" and np.median(
            row.importances
        ) > np.median(row.shadow_bars)
        assert (row.trials, row.hits, row.decision) == (len(hits), hits[-1], decision)
        assert (
            row.selected
            == (row.final_decision == "Accepted")
            == (decision == "Accepted" or accepted_by_median)
        )


def test_relaxed_shadow_options_select_more_features(spark, small_tables):
    run_selection = partial(
        feature_selection.regression_shadow_selection,
        spark,
        small_tables,
        trials=3,
        hold_out=False,
    )
    strict_pdf = run_selection().toPandas()
    relaxed_pdf = run_selection(percentile=20, tentative="keep").toPandas()
    assert set(strict_pdf.decision) == {
        "Tentative"
    } and 0 < strict_pdf.selected.sum() < relaxed_pdf.selected.sum() == len(relaxed_pdf)
    assert (
        relaxed_pdf.hits >= strict_pdf.hits
    ).all() and relaxed_pdf.hits.sum() > strict_pdf.hits.sum()
