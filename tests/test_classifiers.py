"""Tests for the classifier and model validation queries on the numeric feature matrix."""

import numpy as np
import pandas as pd
import pytest
from tallywell.learning.families import predict
from tallywell.queries import classifiers
from tallywell.queries.tables import training_rows

PROBABILITY_COLUMNS = ["p_0", "p_1", "p_2", "p_3"]


@pytest.mark.parametrize(
    ("query", "least_recall"),
    [
        (classifiers.logistic_classifier, 0.65),
        (classifiers.linear_svm_classifier, 0.65),
        (classifiers.decision_tree_classifier, 0.55),
        (classifiers.random_forest_classifier, 0.6),
        (classifiers.extra_trees_classifier, 0.6),
        (classifiers.adaptive_boosting_classifier, 0.5),
        (classifiers.gradient_boosting_classifier, 0.6),
        (classifiers.regularised_boosting_classifier, 0.6),
        (classifiers.leafwise_boosting_classifier, 0.6),
        (classifiers.symmetric_boosting_classifier, 0.6),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_holdout_recall_with_default_hyperparameters(
    spark, medium_tables, query, least_recall
):
    pdf = query(spark, medium_tables).toArrow().to_pandas()
    np.testing.assert_allclose(pdf[PROBABILITY_COLUMNS].sum(axis=1), 1)
    np.testing.assert_array_equal(
        pdf.prediction, pdf[PROBABILITY_COLUMNS].to_numpy().argmax(axis=1)
    )
    assert ((pdf.split == "new") == pdf.label.isna()).all()
    assert (
        pdf[pdf.split == "train"].label.value_counts()
        == pdf.label.value_counts() * 7 // 10
    ).all()
    test_pdf = pdf[pdf.split == "test"]
    assert (test_pdf.prediction == test_pdf.label).groupby(
        test_pdf.label
    ).mean().mean() >= least_recall


def test_cross_validation_matches_per_fold_naive_bayes_reference(spark, awkward_tables):
    pdf = training_rows(spark, awkward_tables)[0].toPandas().sort_values("row_id")
    by_label = pdf.groupby("label")
    fold = 1 + 3 * by_label.cumcount() // by_label.label.transform("size")
    x = pdf.iloc[:, 2:]
    scores = classifiers.cross_validated_scores(spark, awkward_tables).collect()
    assert len(scores) == 6
    for score in scores:
        train_mask = fold != score.fold
        eval_mask = (fold != score.fold) == (score.split == "train")
        joint_log_likelihood = {}
        for label, class_rows in x[train_mask].groupby(pdf.label):
            variance = class_rows.var(ddof=0) + 1e-9 * x[train_mask].var(ddof=0).max()
            joint_log_likelihood[label] = (
                np.log(len(class_rows))
                - (
                    np.log(variance)
                    + (x[eval_mask] - class_rows.mean()) ** 2 / variance
                ).sum(axis=1)
                / 2
            )
        is_correct = (
            pd.DataFrame(joint_log_likelihood).idxmax(axis=1) == pdf.label[eval_mask]
        )
        assert score.row_count == eval_mask.sum()
        assert score.balanced_accuracy == pytest.approx(
            is_correct.groupby(pdf.label).mean().mean()
        )


def test_learning_curve_reaches_full_training_set(spark, medium_tables):
    curve = (
        classifiers.learning_curve(spark, medium_tables).toPandas().sort_values("step")
    )
    max_train_rows = 0.8 * training_rows(spark, medium_tables)[0].count()
    np.testing.assert_allclose(curve.fraction, np.linspace(0.3, 1, 10))
    assert (curve.fraction * max_train_rows - curve.train_rows).between(-1e-9, 1).all()
    assert (
        curve.train_rows.iloc[-1] == pytest.approx(max_train_rows)
        and curve.val_f1_mean.iloc[-1] >= 0.55
    )


def test_hyperparameter_search_meets_f1_threshold(spark, medium_tables):
    trials = (
        classifiers.hyperparameter_search(spark, medium_tables)
        .toPandas()
        .set_index("trial_no")
        .sort_index()
    )
    assert (
        list(trials.index) == list(range(40))
        and trials.c.between(1e-4, 1).all()
        and trials.c.is_unique
    )
    np.testing.assert_allclose(np.stack(trials.fold_f1).mean(axis=1), trials.objective)
    assert (
        list(trials.index[trials.is_best]) == [trials.objective.idxmax()]
        and trials.objective.max() >= 0.55
    )
