"""Test the learners against brute force, MLlib and their mathematical definitions on small synthetic matrices."""

import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkFiles
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, expr

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.learning import (
    bins,
    boosting,
    forests,
    growth,
    histograms,
    mllib,
    selectors,
)
from tallywell.learning.families import FAMILIES, fit_classifier, predict
from tallywell.learning.forests import ForestSettings, fit_forests
from tallywell.learning.matrices import Block, Matrices
from tallywell.learning.moments import compute_class_moments, softmax
from tallywell.learning.resampling import bootstrap_counts, subsample_counts
from tallywell.sources.inputs import create_local_frame

_RNG = np.random.default_rng(0)
X = _RNG.integers(0, 11, (600, 4)) / 10
Y = (X[:, :3] * [3, 2, 1] + _RNG.normal(0, 0.5, (600, 3))).argmax(axis=1)
Y_ONE_HOT = np.eye(3)[Y]
FEATURE_NAMES = ["x0", "x1", "x2", "x3"]


def table(spark, copies=1, keys=range(600)):
    rows = [
        (i, Y[key], n, *X[key])
        for i, (key, n) in enumerate(zip(keys, np.broadcast_to(copies, len(keys))))
    ]
    return create_local_frame(
        spark,
        rows,
        "key bigint, label int, copies int, "
        + " double, ".join(FEATURE_NAMES)
        + " double",
    )


def make_partitioned_matrices(
    df, num_partitions: int, block_rows: int | None = None
) -> Matrices:
    """Convert the DataFrame to a matrix with its blocks distributed across `num_partitions` partitions."""
    block_rows = block_rows or -(-df.count() // num_partitions)
    base_matrices = Matrices.from_frame(
        df, FEATURE_NAMES, "key", 3, copies="copies", block_rows=block_rows
    )
    return replace(
        base_matrices,
        stored=base_matrices.stored.context.parallelize(
            base_matrices.stored.collect(), num_partitions
        ),
        lanes=2,
    )


@pytest.fixture(scope="module")
def matrices(spark):
    with make_partitioned_matrices(table(spark), 3).cached() as cached_matrices:
        yield cached_matrices


def fit(matrices, family, **settings):
    return FAMILIES[family].fit(matrices, {0: settings})[0]


def enumerate_splits(rows: np.ndarray):
    """Yield the left and right row indices of every possible single-feature split."""
    for feature in range(X.shape[1]):
        for threshold in np.unique(X[rows, feature])[:-1]:
            yield rows[X[rows, feature] <= threshold], rows[
                X[rows, feature] > threshold
            ]


@pytest.mark.parametrize("partitions", [1, 3, 20])
def test_class_moments_are_independent_of_partition_count(spark, partitions):
    moments = compute_class_moments(
        make_partitioned_matrices(table(spark), partitions), [0]
    )[0]
    np.testing.assert_allclose(
        moments.means, [X[Y == k].mean(axis=0) for k in range(3)]
    )
    np.testing.assert_allclose(moments.variance, X.var(axis=0))


def test_logistic_regression_matches_mllib(spark, matrices):
    df = table(spark).withColumn("features", array_to_vector(array(FEATURE_NAMES)))
    mllib_model = LogisticRegression(
        regParam=1 / (0.5 * len(X)), standardization=False, tol=1e-9
    ).fit(df)
    model = fit(matrices, "logistic", c=0.5, class_weight="none")
    np.testing.assert_allclose(
        model.probabilities(X),
        [row.probability for row in mllib_model.transform(df).collect()],
        atol=1e-4,
    )


@pytest.mark.parametrize("family", ["logistic", "linear_svm"])
def test_l1_fits_satisfy_optimality_conditions(matrices, family):
    model = fit(matrices, family, c=0.05, penalty="l1", tolerance=1e-10)
    margins = model.intercepts + (X - model.mean) @ model.weights
    sign = 2 * Y_ONE_HOT - 1
    gradients = (
        softmax(margins) - Y_ONE_HOT
        if family == "logistic"
        else -2 * sign * np.maximum(1 - sign * margins, 0)
    )
    gradients *= 0.05 * (len(Y) / 3 / np.bincount(Y))[Y, None]
    is_nonzero = model.weights != 0
    assert 0 < is_nonzero.sum() < is_nonzero.size
    np.testing.assert_allclose(gradients.sum(axis=0), 0, atol=1e-3)
    np.testing.assert_allclose(
        (X.T @ gradients)[is_nonzero], -np.sign(model.weights[is_nonzero]), atol=1e-3
    )
    assert (np.abs(X.T @ gradients)[~is_nonzero] <= 1.001).all()


def test_pruned_tree_matches_exhaustive_search(matrices):
    def gini_impurity(rows):
        return len(rows) - np.square(Y_ONE_HOT[rows].sum(axis=0)).sum() / len(rows)

    def build_leaves(rows, depth):
        candidates = [
            split
            for split in enumerate_splits(rows)
            if depth and min(map(len, split)) >= 10
        ]
        best_split = min(
            candidates, key=lambda split: sum(map(gini_impurity, split)), default=[]
        )
        subtree_leaves = [
            leaf
            for child_rows in best_split
            for leaf in build_leaves(child_rows, depth - 1)
        ]
        return (
            subtree_leaves
            if subtree_leaves
            and sum(map(gini_impurity, subtree_leaves))
            + 0.005 * len(X) * (len(subtree_leaves) - 1)
            < gini_impurity(rows)
            else [rows]
        )

    probabilities = fit(
        matrices, "decision_tree", depth=4, pruning=0.005, class_weight="none"
    ).probabilities(X)
    expected_leaves = build_leaves(np.arange(len(X)), 4)
    assert 4 < len(expected_leaves) < 16
    for rows in expected_leaves:
        np.testing.assert_allclose(
            probabilities[rows] - Y_ONE_HOT[rows].mean(axis=0), 0, atol=1e-12
        )


def test_leafwise_growth_matches_best_first_splitting(matrices):
    settings = {
        "iterations": 1,
        "leaves": 6,
        "depth": 6,
        "row_share": 1.0,
        "min_leaf_rows": 1,
        "class_weight": "none",
    }
    margins = fit(
        matrices, "leafwise_boosting", learning_rate=1.5, l2=2.0, **settings
    ).trees.output(X)
    for k, prior in enumerate(Y_ONE_HOT.mean(axis=0)):

        def compute_leaf_value(rows, k=k, prior=prior):
            return (Y_ONE_HOT[rows, k] - prior).sum() / (
                len(rows) * prior * (1 - prior) + 2
            )

        def score_leaves(leaves, k=k, prior=prior):
            return sum(
                compute_leaf_value(rows) * (Y_ONE_HOT[rows, k] - prior).sum()
                for rows in leaves
            )

        leaves = [np.arange(len(X))]
        while len(leaves) < 6:
            candidates = (
                [*leaves[:i], *split, *leaves[i + 1 :]]
                for i, rows in enumerate(leaves)
                for split in enumerate_splits(rows)
            )
            leaves = max(candidates, key=score_leaves)
        for rows in leaves:
            np.testing.assert_allclose(
                margins[rows, k], compute_leaf_value(rows), atol=1e-4
            )


def test_symmetric_trees_use_one_split_per_level(matrices):
    trees = fit(matrices, "symmetric_boosting", iterations=1).trees
    assert [len(nodes) for nodes in trees.levels] == [3, 6, 12, 24]
    assert all(
        len(set(zip(trees.feature[nodes], trees.threshold[nodes]))) == 1
        for nodes in trees.levels
    )


def test_adaptive_boosting_matches_explicit_reweighting_across_checkpoints(
    matrices, monkeypatch
):
    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 3)
    monkeypatch.setattr(boosting, "REFRESHES_PER_CHECKPOINT", 2)
    weights = np.ones(len(X))
    votes = np.zeros(Y_ONE_HOT.shape)
    for _ in range(10):
        weighted_labels = Y_ONE_HOT * weights[:, None] / weights.sum()
        splits_by_purity = {
            sum(
                np.square(weighted_labels[rows].sum(axis=0)).sum()
                / weighted_labels[rows].sum()
                for rows in split
            ): split
            for split in enumerate_splits(np.arange(len(X)))
        }
        for rows in splits_by_purity[max(splits_by_purity)]:
            log_class_weights = np.log(
                np.maximum(weighted_labels[rows].sum(axis=0), 0.5 / len(X))
            )
            weights[rows] *= np.exp(
                -0.5 * 2 / 3 * np.where(Y_ONE_HOT[rows], 1, -1 / 2) @ log_class_weights
            )
            votes[rows] += 0.5 * log_class_weights
    np.testing.assert_allclose(
        fit(matrices, "adaptive_boosting", iterations=10).probabilities(X),
        softmax(votes),
        atol=1e-4,
    )


@pytest.mark.parametrize(
    ("family", "settings"),
    [
        ("linear_svm", {"penalty": "l2"}),
        ("naive_bayes", {}),
        ("decision_tree", {"depth": 3}),
        ("adaptive_boosting", {"iterations": 2}),
    ],
)
def test_frequency_weights_match_repeated_rows(spark, family, settings):
    copies = 1 + np.arange(600) % 5 * Y
    weighted_df = table(spark, copies)
    repeated_df = table(spark, keys=np.arange(600).repeat(copies))
    models = [
        fit(make_partitioned_matrices(df, 1), family, **settings)
        for df in (weighted_df, repeated_df)
    ]
    np.testing.assert_allclose(*(model.probabilities(X) for model in models), atol=1e-4)


@pytest.mark.parametrize(
    "family", [name for name in FAMILIES if name != "nearest_neighbour"]
)
def test_fit_handles_absent_classes_and_constant_features(matrices, family):
    degenerate_matrices = replace(matrices, classes=4).derive(
        {
            "absent class": (0, lambda block: block),
            "one class": (0, lambda block: block._replace(label=0 * block.label + 1)),
            "constant": (0, lambda block: block._replace(x=0 * block.x)),
        }
    )
    models = FAMILIES[family].fit(
        degenerate_matrices,
        dict.fromkeys(
            ["absent class", "one class", "constant", "empty"],
            {"iterations": 2} if "boost" in family else {},
        ),
    )
    assert {"absent class", "one class"} <= models.keys() and "empty" not in models
    for model in models.values():
        np.testing.assert_allclose(model.probabilities(X)[:, :3].sum(axis=1), 1)
        assert np.isfinite(model.attributions(X)).all()
    np.testing.assert_allclose(models["one class"].probabilities(X)[:, 1], 1)


@pytest.mark.parametrize("selector", selectors.SELECTORS)
def test_selectors_prefer_signal_to_noise_and_drop_constants(matrices, selector):
    with_constant = matrices.derive(
        {0: (0, lambda block: block._replace(x=np.c_[np.ones(len(block.x)), block.x]))}
    )
    selected = list(selectors.select_features(with_constant, [0], selector)[0])
    assert selected[:2] == [1, 2] and 0 not in selected
    assert selector in selectors.RANKERS or 4 not in selected


def test_fit_is_unchanged_by_cache_eviction(spark, monkeypatch):
    monkeypatch.setattr(boosting, "PASSES_PER_REFRESH", 2)
    monkeypatch.setattr(boosting, "REFRESHES_PER_CHECKPOINT", 2)
    original_aggregate = Matrices.aggregate

    def evict_and_aggregate(*args, **kwargs):
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.env().blockManager().master().removeRdd(
                cached_rdd.id(), True
            )
        return original_aggregate(*args, **kwargs)

    with make_partitioned_matrices(table(spark), 2).cached() as cached_matrices:
        baseline_model = fit(cached_matrices, "gradient_boosting", iterations=3)
        monkeypatch.setattr(Matrices, "aggregate", evict_and_aggregate)
        model_with_eviction = fit(cached_matrices, "gradient_boosting", iterations=3)
    np.testing.assert_array_equal(
        model_with_eviction.probabilities(X), baseline_model.probabilities(X)
    )


@pytest.mark.parametrize("family", ["logistic", "linear_svm", "naive_bayes"])
def test_fit_classifier_and_predict_match_block_learners(spark, matrices, family):
    model = fit_classifier(table(spark), FEATURE_NAMES, "key", 4, family)
    predictions = np.array(
        sorted(predict(table(spark), FEATURE_NAMES, "key", 4, model).collect())
    )
    np.testing.assert_allclose(predictions[:, 2:], model.probabilities(X), atol=1e-12)
    np.testing.assert_allclose(
        predictions[:, 2:5], fit(matrices, family).probabilities(X), atol=2e-3
    )


@pytest.mark.parametrize(
    "family", ["random_forest", "extra_trees", "leafwise_boosting"]
)
def test_trees_are_independent_of_partition_count(spark, family):
    settings = (
        {"iterations": 2, "min_leaf_rows": 20}
        if "boost" in family
        else {"trees": 5, "depth": 3}
    )
    models = [
        fit(
            make_partitioned_matrices(table(spark), num_partitions, block_rows=100),
            family,
            **settings,
        )
        for num_partitions in (1, 4)
    ]
    np.testing.assert_allclose(*(model.probabilities(X) for model in models), atol=1e-9)


def test_boosted_trees_are_independent_of_passes_per_level(spark, monkeypatch):
    settings = {"iterations": 1, "depth": 4, "min_child_weight": 1.0}
    single_pass_model = fit(
        make_partitioned_matrices(table(spark), 1), "regularised_boosting", **settings
    )
    monkeypatch.setattr(growth, "MAX_OPTIONS_PER_PASS", 210)
    multi_pass_model = fit(
        make_partitioned_matrices(table(spark), 2), "regularised_boosting", **settings
    )
    np.testing.assert_allclose(
        multi_pass_model.probabilities(X), single_pass_model.probabilities(X), atol=1e-9
    )


def test_trees_learn_rare_binary_feature(spark):
    flags = {f"flag_{i}": f"double(id % 10000 = {i})" for i in range(20)}
    df = spark.range(120_000).withColumns(
        {name: expr(expression) for name, expression in flags.items()}
    )
    df = df.withColumn("label", col("flag_7").cast("int"))
    with Matrices.from_frame(df, list(flags), "id", 2).cached() as cached_matrices:
        assert (
            list(bins.bin_matrices(cached_matrices, [0], 16)[1][0].cuts_per_feature)
            == [1] * 20
        )
        tree = fit(cached_matrices, "decision_tree")
    forest = mllib.fit_forest(df, list(flags), 2, FAMILIES["decision_tree"].defaults)
    for model in (tree, forest):
        assert (
            predict(df, list(flags), "id", 2, model, ["label"])
            .filter("prediction != label")
            .isEmpty()
        )


def test_high_cardinality_bins_are_balanced_and_independent_of_partitioning():
    values = np.random.default_rng(1).normal(size=30_000)
    full_dist = bins.Distribution.of(values, np.ones(30_000))
    first_dist, second_dist = (
        bins.Distribution.of(part, np.ones(len(part)))
        for part in np.split(values, [3000])
    )
    np.testing.assert_equal(first_dist.merge(second_dist), full_dist)
    assert len(full_dist.lows) <= bins.MAX_CELLS
    skewed_dist = bins.Distribution.of(np.minimum(values, -2.5), np.ones(30_000))
    balanced_edges, skewed_edges = bins.Bins.of(10, [full_dist, skewed_dist]).edges
    np.testing.assert_allclose(
        np.bincount(np.searchsorted(balanced_edges, values)), 3000, rtol=0.02
    )
    assert -2.6 < skewed_edges[0] < -2.5


def test_extra_trees_sample_thresholds_uniformly_within_node_range(matrices):
    trees = fit(matrices, "extra_trees", depth=2, min_leaf_rows=1).trees
    roots, children = trees.levels
    assert len(set(trees.threshold[~trees.is_leaf])) == (~trees.is_leaf).sum() > 250
    assert np.histogram(trees.threshold[roots], 4, (0, 1))[0].min() >= 10
    for root in roots:
        left_mask = X[:, trees.feature[root]] <= trees.threshold[root]
        for child, mask in (
            (trees.left[root], left_mask),
            (trees.right[root], ~left_mask),
        ):
            values = X[mask, trees.feature[child]]
            assert (
                child not in children
                or values.min() <= trees.threshold[child] < values.max()
            )


@pytest.mark.parametrize("copies", [1, 6, 5000])
def test_copies_are_resampled_as_separate_rows(copies):
    block = Block(
        np.arange(20_000),
        np.zeros(20_000),
        np.full(20_000, copies),
        np.empty((20_000, 0)),
    )
    bootstrapped = bootstrap_counts(block, 3, seed=1).astype(float)
    subsampled = subsample_counts(block, 0.8, 1)
    np.testing.assert_allclose(
        [bootstrapped.mean(), bootstrapped.var()], copies, rtol=0.04
    )
    np.testing.assert_allclose(
        [subsampled.mean(), subsampled.var()], [0.8 * copies, 0.16 * copies], rtol=0.04
    )


def test_regression_tree_matches_exhaustive_search(matrices):
    def compute_target(x):
        return np.sin(5 * x[:, 0]) + x[:, 1] * x[:, 2]

    def build_leaves(rows, depth):
        if not depth:
            return [rows]
        best_split = min(
            enumerate_splits(rows),
            key=lambda split: sum(
                compute_target(X[child_rows]).var() * len(child_rows)
                for child_rows in split
            ),
        )
        return [
            leaf
            for child_rows in best_split
            for leaf in build_leaves(child_rows, depth - 1)
        ]

    regression_matrices = replace(matrices, classes=0).derive(
        {0: (0, lambda block: block._replace(label=compute_target(block.x)))}
    )
    settings = ForestSettings(
        trees=1, depth=3, bootstrap=False, subset_features=False, min_leaf_rows=1
    )
    predictions = fit_forests(regression_matrices, {0: settings})[0].trees.output(X)
    for rows in build_leaves(np.arange(len(X)), 3):
        np.testing.assert_allclose(predictions[rows], compute_target(X[rows]).mean())


def test_shallow_trees_score_large_batches_without_traversal(spark, monkeypatch):
    trees = fit_classifier(
        table(spark), FEATURE_NAMES, "key", 3, "symmetric_boosting", iterations=3
    ).trees
    binned_trees = replace(trees, threshold=10 * trees.threshold)
    binned_x = np.rint(10 * X).astype(np.uint8)
    cases = [
        (
            ensemble,
            x,
            ensemble.output(x),
            np.hstack([path[-1] for _, path in ensemble.walk(x)]),
        )
        for ensemble, x in [(trees, X), (binned_trees, binned_x)]
    ]
    monkeypatch.delattr(TreeEnsemble, "walk")
    for ensemble, x, outputs, leaves in cases:
        large_batch = np.tile(x, (10, 1))
        np.testing.assert_array_equal(
            ensemble.output(large_batch), np.tile(outputs, (10, 1))
        )
        np.testing.assert_array_equal(
            ensemble.leaf_entries(large_batch, np.arange(len(ensemble.left))),
            np.tile(leaves, 10),
        )


def test_low_cardinality_target_sums_match_histogram_sums(monkeypatch):
    binned_x = np.asfortranarray(np.rint(10 * X), np.uint8)
    block = Block(
        np.arange(600), 1.5 * binned_x[:, 0] - 3 * Y, 1 + np.arange(600) % 3, binned_x
    )
    forest = forests._RegressionForest(
        ForestSettings(trees=5, depth=3), np.full(4, 10), 0
    )
    compute_histogram_sums = growth.TreeGrowthState.passing_sums
    monkeypatch.delattr(growth.TreeGrowthState, "passing_sums")
    while not forest.finished:
        statistics = (
            np.stack([copies, copies * block.label])
            for copies in bootstrap_counts(block, 5, 120)
        )
        np.testing.assert_array_equal(
            sums := forest.measure(block),
            compute_histogram_sums(forest.growth, binned_x, statistics),
        )
        forest.advance(sums)


def test_multi_matrix_aggregation_does_not_leak_temp_files(spark, matrices):
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [
        Path(SparkFiles.getRootDirectory()).parent,
        *map(Path, disk_manager.localDirsString()),
    ]

    def get_disk_usage() -> int:
        return sum(
            file.stat().st_size
            for local_dir in local_dirs
            for file in local_dir.rglob("*")
            if file.is_file()
        )

    payload = np.random.default_rng(0).random(2**18)
    aliased_matrices = matrices.renamed({1: 0, 2: 0})
    usage_before = get_disk_usage()
    totals = replace(aliased_matrices, lanes=1).aggregate(
        {1: payload, 2: -payload}, lambda state, block: state * len(block.key)
    )
    np.testing.assert_allclose([totals[1], totals[2]], [600 * payload, -600 * payload])
    time.sleep(1)
    assert get_disk_usage() - usage_before < payload.nbytes


def test_histogram_plans_are_cached_across_many_matrices():
    shapes = [(1,) * num_flags + (31, 4) for num_flags in range(20, 120)]
    plans = list(map(histograms._bundle_features, shapes))
    assert all(
        histograms._bundle_features(shape) is plan for shape, plan in zip(shapes, plans)
    )
    assert plans[0][0].passes is plans[-1][0].passes


def test_common_flags_produce_same_forest_as_numeric_or_categorical(spark, monkeypatch):
    flags = {
        "even": "id % 2 = 0",
        "mostly": "id % 101 > 0",
        "seldom": "id % 97 = 0",
        "always": "true",
    }
    df = spark.range(30_000).selectExpr(
        *(f"double({condition}) AS {name}" for name, condition in flags.items())
    )
    df = df.selectExpr("*", "int(even + mostly + seldom) AS label")
    settings = ForestSettings(trees=6, depth=3, class_weight="none")
    numeric_model = mllib.fit_forest(df, list(flags), 4, settings)
    monkeypatch.setattr(mllib, "COMMON_SHARE", 1)
    categorical_model = mllib.fit_forest(df, list(flags), 4, settings)
    assert (
        " in {" in categorical_model.toDebugString
        and " in {" not in numeric_model.toDebugString
    )
    normalised_debug_string = categorical_model.toDebugString.replace(
        "not in {0.0}", "> 0.5"
    ).replace("in {0.0}", "<= 0.5")
    assert (
        numeric_model.toDebugString.splitlines()[1:]
        == normalised_debug_string.splitlines()[1:]
    )
    assert numeric_model.featureImportances == categorical_model.featureImportances
    assert numeric_model.featureImportances.indices.tolist() == [0, 1, 2]
