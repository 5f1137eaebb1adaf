"""Registry of the twelve classifier families: fit functions, default settings and hyperparameter search spaces."""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.sql import DataFrame

from tallywell.functions.answers import argmax
from tallywell.functions.sql import array_of, to_ddl, extend, project, quote
from tallywell.learning.adaptive_boosting import AdaptiveBooster, AdaBoostSettings
from tallywell.learning.bayes import BayesModel, BayesSettings, fit_bayes
from tallywell.learning.forests import ForestSettings, fit_extra_trees, fit_forests
from tallywell.learning.gradient_boosting import BoostSettings, GradientBooster
from tallywell.learning.growth import TreeModel
from tallywell.learning.linear import LinearModel, LinearSettings, fit_linear
from tallywell.learning.matrices import Matrices, Name
from tallywell.learning.mllib import fit_logistic, predict_forest_probabilities
from tallywell.learning.moments import compute_table_moments
from tallywell.learning.nearest import (
    NeighbourModel,
    NeighbourSettings,
    fit_neighbours,
    predict_knn_probabilities,
)
from tallywell.operators.vectors import map_features

type Model = LinearModel | BayesModel | TreeModel | NeighbourModel
type Draw = Callable[[np.random.Generator], Any]


def one_of(*options: Any) -> Draw:
    return lambda rng: options[rng.integers(len(options))]


def whole(low: int, high: int) -> Draw:
    return lambda rng: int(rng.integers(low, high + 1))


def uniform(low: float, high: float) -> Draw:
    return lambda rng: rng.uniform(low, high)


def log_uniform(low: float, high: float) -> Draw:
    return lambda rng: math.exp(rng.uniform(math.log(low), math.log(high)))


@dataclass(frozen=True)
class Family:
    """A classifier family. If ``scaled``, it trains on the one-hot matrix in [0, 1]; some also take the cluster feature."""

    learn: Callable[[Matrices, Mapping[Name, Any]], dict[Name, Model]]
    defaults: Any
    space: Mapping[str, Draw]
    scaled: bool = False
    takes_cluster_feature: bool = False

    def fit(
        self, matrices: Matrices, params: Mapping[Name, Mapping[str, Any]]
    ) -> dict[Name, Model]:
        """Fit a model for each named matrix with usable training data, overriding the defaults with its params."""
        settings = {
            name: replace(self.defaults, **overrides)
            for name, overrides in params.items()
        }
        return self.learn(matrices, settings) if settings else {}

    def draw(self, rng: np.random.Generator) -> dict[str, Any]:
        return {name: sampler(rng) for name, sampler in self.space.items()}


# Hyperparameter search spaces for each family.
_WEIGHTING = one_of("balanced", "none")
_LINEAR_SPACE = {
    "c": log_uniform(1e-4, 1),
    "penalty": one_of("l1", "l2"),
    "class_weight": _WEIGHTING,
}
_FOREST_SPACE = {
    "pruning": uniform(0, 0.1),
    "class_weight": one_of("balanced", "balanced_subsample", "none"),
}
FAMILIES = {
    "logistic": Family(
        fit_linear,
        LinearSettings(),
        _LINEAR_SPACE,
        scaled=True,
        takes_cluster_feature=True,
    ),
    "linear_svm": Family(
        fit_linear,
        LinearSettings("squared_hinge", c=0.135, penalty="l1"),
        _LINEAR_SPACE,
        scaled=True,
        takes_cluster_feature=True,
    ),
    "nearest_neighbour": Family(
        fit_neighbours,
        NeighbourSettings(),
        {
            "neighbours": one_of(3, 5, 7, 9, 11),
            "weights": one_of("uniform", "distance"),
            "power": whole(1, 4),
        },
        scaled=True,
    ),
    "naive_bayes": Family(
        fit_bayes, BayesSettings(), {"smoothing": log_uniform(1e-9, 1)}
    ),
    "decision_tree": Family(
        fit_forests,
        ForestSettings(
            trees=1, depth=10, bootstrap=False, subset_features=False, pruning=0.001
        ),
        {"pruning": uniform(0, 0.1), "class_weight": _WEIGHTING},
    ),
    "random_forest": Family(
        fit_forests, ForestSettings(depth=7, bins=16), _FOREST_SPACE
    ),
    "extra_trees": Family(
        fit_extra_trees, ForestSettings(depth=7, bootstrap=False), _FOREST_SPACE
    ),
    "adaptive_boosting": Family(
        AdaptiveBooster.fit, AdaBoostSettings(), {"learning_rate": log_uniform(0.01, 1)}
    ),
    "gradient_boosting": Family(
        GradientBooster.fit,
        BoostSettings(
            second_order=False,
            subset_features=True,
            l2=0.0,
            min_child_weight=1e-3,
            row_share=0.8,
        ),
        {
            "pruning": uniform(0, 0.1),
            "learning_rate": log_uniform(0.01, 0.3),
            "row_share": log_uniform(0.5, 1),
        },
    ),
    "regularised_boosting": Family(
        GradientBooster.fit,
        BoostSettings(
            learning_rate=0.15,
            depth=2,
            l1=0.1,
            l2=10.0,
            min_gain=0.1,
            min_child_weight=5.0,
            row_share=0.8,
        ),
        {
            "learning_rate": log_uniform(0.1, 0.5),
            "depth": whole(1, 10),
            "min_gain": log_uniform(0.1, 20),
            "min_child_weight": log_uniform(0.1, 1000),
            "l1": log_uniform(0.1, 100),
            "l2": log_uniform(0.1, 1000),
            "row_share": log_uniform(0.5, 1),
            "column_share": log_uniform(0.5, 1),
        },
    ),
    "leafwise_boosting": Family(
        GradientBooster.fit,
        BoostSettings(
            "leafwise",
            learning_rate=0.07,
            depth=4,
            leaves=8,
            l2=10.0,
            min_leaf_rows=50,
            row_share=0.8,
            bins=63,
        ),
        {
            "learning_rate": log_uniform(0.01, 0.3),
            "depth": whole(3, 12),
            "leaves": whole(8, 4096),
            "min_leaf_rows": whole(5, 100),
            "min_gain": log_uniform(0.1, 15),
            "l1": log_uniform(0.1, 100),
            "l2": log_uniform(0.1, 100),
            "row_share": log_uniform(0.5, 1),
            "class_weight": _WEIGHTING,
        },
    ),
    "symmetric_boosting": Family(
        GradientBooster.fit,
        BoostSettings("symmetric", depth=4, l2=5.0),
        {
            "learning_rate": log_uniform(0.01, 0.3),
            "depth": whole(4, 10),
            "l2": whole(2, 10),
            "split_noise": log_uniform(0.1, 10),
            "class_weight": one_of("none", "balanced", "sqrt_balanced"),
        },
    ),
}
TREE_FAMILIES = [
    name
    for name, family in FAMILIES.items()
    if isinstance(family.defaults, ForestSettings | AdaBoostSettings | BoostSettings)
]


def family_named(name: str) -> Family:
    if name not in FAMILIES:
        raise ValueError(
            f"Unknown classifier family '{name}'; choose from {', '.join(FAMILIES)}."
        )
    return FAMILIES[name]


def fit_classifier(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    classes: int,
    family: str,
    **params: Any,
) -> Model | None:
    """Fit one model on rows with a ``label`` and finite features. Return None without usable training data."""
    family_spec = family_named(family)
    if family == "logistic":
        return fit_logistic(
            df, features, classes, replace(family_spec.defaults, **params)
        )
    if family == "naive_bayes":
        return BayesModel.of(
            compute_table_moments(df, features, classes),
            replace(family_spec.defaults, **params),
        )
    with Matrices.from_frame(df, features, key, classes).cached() as matrices:
        return family_spec.fit(matrices, {0: params}).get(0)


def probability_columns(classes: int) -> list[str]:
    return [f"p_{k}" for k in range(classes)]


def predict(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    classes: int,
    model: Model | RandomForestClassificationModel | None,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the key, ``keep_cols``, ``prediction`` and ``p_0``, ``p_1``, ...; model outputs are null without a model."""
    passthrough_cols = [key, *keep_cols]
    prob_cols = probability_columns(classes)
    if model is None:
        scored_df = project(
            df, passthrough_cols, dict.fromkeys(prob_cols, "double(NULL)")
        )
    elif isinstance(model, LinearModel | BayesModel):
        odds_exprs = {
            name: f"exp({name} - greatest({', '.join(prob_cols)}))"
            for name in prob_cols
        }
        unnormalised_df = extend(
            model.log_odds(df, features, passthrough_cols, prob_cols), odds_exprs
        )
        scored_df = extend(
            unnormalised_df,
            {name: f"{name} / ({' + '.join(prob_cols)})" for name in prob_cols},
        )
    elif isinstance(model, RandomForestClassificationModel):
        scored_df = predict_forest_probabilities(df, features, model, passthrough_cols)
    elif isinstance(model, NeighbourModel):
        queries_df = project(
            df,
            derived={
                "group": str(model.group),
                "id": quote(key),
                "vector": array_of(features),
            },
        )
        scored_df = project(df, passthrough_cols).join(
            predict_knn_probabilities(queries_df, [model]).withColumnRenamed("id", key),
            key,
            "left",
        )
    else:
        scored_df = map_features(
            df,
            features,
            lambda x: model.probabilities(x).T,
            to_ddl(dict.fromkeys(prob_cols, "double")),
            passthrough_cols,
        )
    return project(
        scored_df,
        passthrough_cols,
        {"prediction": argmax(prob_cols), **dict(zip(prob_cols, prob_cols))},
    )
