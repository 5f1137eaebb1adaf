"""Test feature attributions against the Shapley value definition on small synthetic ensembles."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from tallywell.explain import shapley, trees
from tallywell.explain.node_tables import NODE_SCHEMA, load_ensemble, mllib_node_table
from tallywell.learning.moments import softmax
from tallywell.queries import explanations
from tallywell.queries.tables import complete_rows
from tallywell.sources.inputs import create_local_frame

FEATURES = ["a", "b", "c", "d", "unused"]
ROWS = np.random.default_rng(0).choice(
    [0, 1, 2, 3, np.nan, -np.inf], (12, len(FEATURES))
)


def make_random_tree_nodes() -> dict[tuple[int, int], tuple]:
    """Build random trees of depth 0, 2 and 5 whose paths can split on the same feature repeatedly."""
    rng, nodes = np.random.default_rng(1), {}

    def build_subtree(tree: int, node: int, depth: int, cover: float) -> None:
        if depth == 0:
            nodes[tree, node] = -1, -1, -1, -1, 0.0, cover, 0.5 + tree, [rng.normal()]
            return
        left = 2 * node + 1
        left_fraction = rng.uniform(0.1, 0.9)
        nodes[tree, node] = (
            left,
            left + 1,
            left + rng.integers(2),
            rng.integers(4),
            float(rng.integers(3)),
            cover,
            0.5 + tree,
            [],
        )
        build_subtree(tree, left, depth - 1, cover * left_fraction)
        build_subtree(tree, left + 1, rng.integers(depth), cover * (1 - left_fraction))

    for tree, depth in enumerate([0, 2, 5, 5]):
        build_subtree(tree, 0, depth, 100.0)
    return nodes


NODES = make_random_tree_nodes()


def expected_node_value(tree: int, node: int, x: np.ndarray, coalition: set) -> float:
    left, right, default, feature, threshold, cover, weight, leaf = NODES[tree, node]
    if leaf:
        return weight * leaf[0]
    if feature in coalition:
        return expected_node_value(
            tree,
            (
                default
                if np.isnan(x[feature])
                else left if x[feature] <= threshold else right
            ),
            x,
            coalition,
        )
    return sum(
        NODES[tree, child][5] / cover * expected_node_value(tree, child, x, coalition)
        for child in (left, right)
    )


def by_cover(x: np.ndarray, coalition: set) -> float:
    return sum(expected_node_value(tree, 0, x, coalition) for tree in range(4))


def by_background(x: np.ndarray, coalition: set) -> float:
    return np.mean(
        [
            by_cover(
                np.where([i in coalition for i in range(5)], x, baseline), set(range(5))
            )
            for baseline in ROWS[:7]
        ]
    )


def shapley_index(game, x: np.ndarray, players: tuple) -> float:
    """Compute the Shapley value of one player or the Shapley interaction index of two players."""
    other_players = [i for i in range(len(FEATURES)) if i not in players]
    subsets = [
        subset
        for size in range(len(players) + 1)
        for subset in combinations(players, size)
    ]
    return sum(
        (-1) ** (len(players) - len(subset))
        * game(x, {*coalition, *subset})
        / (len(other_players) + 1)
        / math.comb(len(other_players), size)
        for size in range(len(other_players) + 1)
        for coalition in combinations(other_players, size)
        for subset in subsets
    )


@pytest.fixture(scope="module")
def ensemble(spark):
    return load_ensemble(
        create_local_frame(
            spark, [(*key, *node) for key, node in NODES.items()], NODE_SCHEMA
        )
    )


@pytest.fixture(scope="module")
def table(spark):
    return create_local_frame(
        spark,
        [(i, *x) for i, x in enumerate(ROWS)],
        "id bigint, " + " double, ".join(FEATURES) + " double",
    )


def as_matrix(attributions_df) -> np.ndarray:
    return (
        attributions_df.toPandas()
        .pivot(index="id", columns="feature", values="phi")[FEATURES]
        .to_numpy()
    )


@pytest.mark.parametrize("game", [by_cover, by_background])
def test_shapley_values(ensemble, table, game):
    background_df = (
        table.where("id < 7").repartition(2) if game is by_background else None
    )
    expected = [[shapley_index(game, x, (i,)) for i in range(5)] for x in ROWS]
    np.testing.assert_allclose(
        as_matrix(
            trees.compute_shapley_values(table, FEATURES, ensemble, "id", background_df)
        ),
        expected,
        atol=1e-12,
    )


def test_chunked_explanation_matches_unchunked(ensemble, monkeypatch):
    unchunked = shapley.TreeExplainer(ensemble, 5).explain(ROWS)
    monkeypatch.setattr(shapley, "_TABLE_CELLS", 30)
    np.testing.assert_allclose(
        shapley.TreeExplainer(ensemble, 5).explain(ROWS), unchunked, atol=1e-12
    )


def test_interactions(ensemble, table):
    expected = np.array(
        [
            [
                [shapley_index(by_cover, x, (a, b)) / 2 * (a != b) for b in range(5)]
                for a in range(5)
            ]
            for x in ROWS
        ]
    )
    expected[:, range(5), range(5)] = [
        [shapley_index(by_cover, x, (i,)) for i in range(5)] for x in ROWS
    ] - expected.sum(axis=2)
    mean_interactions = trees.compute_mean_interactions(
        table, FEATURES, ensemble
    ).collect()
    assert len(mean_interactions) == 15
    for _, a, b, *means in mean_interactions:
        pair_values = expected[:, FEATURES.index(a), FEATURES.index(b)]
        np.testing.assert_allclose(
            means, [pair_values.mean(), np.abs(pair_values).mean()], atol=1e-12
        )

    top_interactions = trees.get_top_interactions(
        table, FEATURES, ensemble, "id", top=2
    ).collect()
    assert len(top_interactions) == 2 * len(ROWS)
    for row_id, rank, a, b, value in top_interactions:
        assert value == pytest.approx(
            expected[row_id, FEATURES.index(a), FEATURES.index(b)]
        )
        assert abs(value) == pytest.approx(
            np.sort(np.abs(np.triu(expected[row_id], 1)), axis=None)[-rank]
        )


def test_path_attributions(ensemble, table):
    expected = np.zeros(ROWS.shape)
    for contributions, x in zip(expected, ROWS):
        for tree in range(4):
            node = 0
            while NODES[tree, node][0] >= 0:
                left, right, default, feature, threshold = NODES[tree, node][:5]
                child = (
                    default
                    if np.isnan(x[feature])
                    else left if x[feature] <= threshold else right
                )
                contributions[feature] += expected_node_value(
                    tree, child, x, set()
                ) - expected_node_value(tree, node, x, set())
                node = child
    np.testing.assert_allclose(
        as_matrix(trees.compute_path_attributions(table, FEATURES, ensemble, "id")),
        expected,
        atol=1e-12,
    )


def test_check_additivity_raises_outside_tolerance():
    trees.check_additivity(np.array([1.0]), np.array([1.01]))
    with pytest.raises(ArithmeticError):
        trees.check_additivity(np.array([1.0]), np.array([1.02]))


def test_class_importance_equals_mean_absolute_attribution(spark, awkward_tables):
    phi = (
        explanations.tree_attributions(spark, awkward_tables)
        .toPandas()
        .set_index(["row_id", "feature"])
    )
    expected_pdf = phi.abs().groupby("feature").mean()
    result_pdf = (
        explanations.class_feature_importance(spark, awkward_tables)
        .toPandas()
        .sort_values("place")
    )
    for class_name, importances in [
        ("behaviour_significant", expected_pdf.phi_2),
        ("all", expected_pdf.sum(axis=1)),
    ]:
        ranked_pdf = result_pdf[result_pdf.wellbeing_class == class_name]
        np.testing.assert_allclose(
            ranked_pdf.importance, importances[ranked_pdf.feature], atol=1e-12
        )
        np.testing.assert_allclose(
            ranked_pdf.importance, np.sort(importances)[::-1], atol=1e-12
        )


def test_mllib_ensembles_convert_to_node_tables(spark):
    df = spark.range(300).selectExpr(
        "double(id % 7) AS a",
        "double(id % 11) AS b",
        "double(id % 7 + id % 11 + id % 3 > 9) AS label",
    )
    df = (
        VectorAssembler(inputCols=["a", "b"], outputCol="features")
        .transform(df)
        .coalesce(1)
    )
    x = np.array(df.select("a", "b").collect())
    forest = RandomForestClassifier(numTrees=3, maxDepth=3).fit(df)
    booster = GBTClassifier(maxIter=2, maxDepth=2).fit(df)
    probabilities = load_ensemble(
        mllib_node_table(spark, forest), average_class_shares=True
    ).output(x)
    np.testing.assert_allclose(
        probabilities, [row.probability for row in forest.transform(df).collect()]
    )
    margins = load_ensemble(mllib_node_table(spark, booster)).output(x)
    np.testing.assert_allclose(
        margins[:, 0], [row.rawPrediction[1] for row in booster.transform(df).collect()]
    )


def test_mllib_forest_ranks_informative_scales_highly(spark, small_tables):
    ranked_df = explanations.mllib_forest_importance(spark, small_tables).where(
        "wellbeing_class = 'all'"
    )
    ranks = dict(ranked_df.select("feature", "place").collect())
    assert (
        max(ranks["life_scale"], ranks["school_scale"]) <= 5
        and ranks["read_info_sheet"] == 32
    )


def test_loss_attributions_rescale_shapley_values_per_background_row(ensemble, table):
    def compute_margin(x):
        return by_cover(x, set(range(5)))

    def rescale_shapley_values(transform, x, baseline):
        def game(x, coalition):
            return compute_margin(
                np.where([i in coalition for i in range(5)], x, baseline)
            )

        a, b = (
            (compute_margin(x), compute_margin(baseline))
            if compute_margin(x) != compute_margin(baseline)
            else (compute_margin(x) + 1e-6, compute_margin(x) - 1e-6)
        )
        return (
            np.array([shapley_index(game, x, (i,)) for i in range(5)])
            * (transform(a) - transform(b))
            / (a - b)
        )

    labelled_df = table.selectExpr("*", "nullif(id % 3, 2) AS y")
    attributions_df, base_values_df = trees.loss_attributions(
        labelled_df, FEATURES, ensemble, "id", "y", table.where("id < 4")
    )
    transforms = {
        ("probability", None): lambda m: 1 / (1 + math.exp(-m)),
        ("log_loss", 0): lambda m: math.log(1 + math.exp(m)),
        ("log_loss", 1): lambda m: math.log(1 + math.exp(-m)),
    }
    for output, y, base_value in base_values_df.collect():
        transform, phi = transforms[output, y], as_matrix(
            attributions_df.withColumnRenamed(f"phi_{output}", "phi")
        )
        assert base_value == pytest.approx(
            np.mean([transform(compute_margin(baseline)) for baseline in ROWS[:4]])
        )
        for row_id in (i for i in range(len(ROWS)) if y in (None, i % 3)):
            expected = np.mean(
                [
                    rescale_shapley_values(transform, ROWS[row_id], baseline)
                    for baseline in ROWS[:4]
                ],
                axis=0,
            )
            np.testing.assert_allclose(phi[row_id], expected, atol=1e-8)
            assert base_value + phi[row_id].sum() == pytest.approx(
                transform(compute_margin(ROWS[row_id]))
            )
    assert (
        np.isnan(as_matrix(attributions_df.withColumnRenamed("phi_log_loss", "phi"))).T
        == (np.arange(12) % 3 == 2)
    ).all()


def test_class_interactions_sum_to_mean_attributions(spark, awkward_tables):
    interactions_pdf = explanations.forest_class_interactions(
        spark, awkward_tables
    ).toPandas()
    assert len(interactions_pdf) == 4 * 32 * 33 // 2
    np.testing.assert_allclose(
        interactions_pdf.groupby(["feature_a", "feature_b"]).mean_value.sum(),
        0,
        atol=1e-12,
    )
    class_pdf = interactions_pdf[
        interactions_pdf.wellbeing_class == "behaviour_significant"
    ]
    attributions_df = explanations.tree_attributions(spark, awkward_tables)
    for feature, mean in attributions_df.groupBy("feature").avg("phi_2").collect():
        feature_pdf = class_pdf[
            (class_pdf.feature_a == feature) | (class_pdf.feature_b == feature)
        ]
        assert feature_pdf.mean_value.sum() == pytest.approx(mean, abs=1e-12)


@pytest.mark.parametrize("family", ["regularised_boosting", "decision_tree"])
def test_trained_trees_are_exported_with_additive_attributions(
    spark, medium_tables, written, family
):
    df, features = complete_rows(spark, medium_tables)
    explanations_df = explanations.explain_trained_trees(spark, medium_tables, family)
    result_pdf = explanations_df.join(df.drop("label"), "row_id").toPandas()
    phi = np.stack([np.stack(result_pdf[f"phi_{k}"]) for k in range(4)], axis=2)
    outputs = np.stack(result_pdf.expected) + phi.sum(axis=1)
    probabilities = softmax(outputs) if "boost" in family else outputs
    np.testing.assert_allclose(
        probabilities, result_pdf[["p_0", "p_1", "p_2", "p_3"]], atol=1e-9
    )
    reloaded = load_ensemble(written.table("tree_nodes").read())
    np.testing.assert_allclose(
        reloaded.output(result_pdf[features].to_numpy()), outputs, atol=1e-9
    )

    top_features = {
        features[i] for i in np.argsort(-np.abs(phi).mean(axis=0).sum(axis=1))[:10]
    }
    assert {"life_scale", "school_scale", "friends_scale"} <= top_features
    assert not {"easywalk_topark", "contact_by_phone"} & top_features
    assert not phi[:, features.index("read_info_sheet")].any()
    top_row = (
        written.table("feature_importance")
        .read()
        .where("wellbeing_class = 'normal' AND place = 1")
        .first()
    )
    assert top_row.importance == pytest.approx(np.abs(phi[:, :, 0]).mean(axis=0).max())
