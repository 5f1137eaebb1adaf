"""MLlib wrappers for fitting a single logistic regression or random forest model."""

import math
from collections.abc import Sequence
from itertools import compress

import numpy as np
from pyspark.ml.classification import (
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallywell.functions.sql import (
    array_literal,
    array_of,
    extend,
    literal,
    project,
    quote,
)
from tallywell.learning.forests import ForestSettings
from tallywell.learning.linear import LinearModel, LinearSettings
from tallywell.learning.moments import (
    class_weights,
    log_class_priors,
    compute_table_moments,
)

MAX_ITERATIONS = 500
# MLlib's 10,000-row sample misses a value with this frequency less than once in 10**17 fits.
COMMON_SHARE = 0.004
# Replaces zero, whose count MLlib only estimates in its sample. This value is counted and gives the same 0.5 threshold.
_EPSILON = 1e-30


def fit_logistic(
    df: DataFrame, features: Sequence[str], classes: int, settings: LinearSettings
) -> LinearModel | None:
    """Fit multinomial logistic regression on min-max scaled features. Return None if ``df`` is empty."""
    if not (moments := compute_table_moments(df, features, classes)):
        return None
    is_present = moments.counts > 0
    span = np.where(moments.span > 0, moments.span, 1.0)
    label_weights = class_weights(moments.counts, settings.class_weight)
    coefficients = np.zeros((len(features), classes))
    intercepts = np.where(
        is_present, log_class_priors(moments.counts * label_weights), 0
    )
    if is_present.sum() > 1 and moments.span.any():
        scaled_exprs = (
            f"({quote(name)} - {literal(offset)}) / {literal(scale)}"
            for name, offset, scale in zip(features, moments.low, span)
        )
        train_df = df.select(
            expr(_lookup_by_label(np.cumsum(is_present) - 1.0)).alias("label"),
            expr(_lookup_by_label(label_weights)).alias("weight"),
            array_to_vector(expr(f"array({', '.join(scaled_exprs)})")).alias(
                "features"
            ),
        )
        model = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1 / (settings.c * float(moments.counts @ label_weights)),
            elasticNetParam=float(settings.penalty == "l1"),
            standardization=False,
            tol=settings.tolerance,
            maxIter=MAX_ITERATIONS,
        ).fit(train_df)
        coefficients[:, is_present] = model.coefficientMatrix.toArray().T
        intercepts[is_present] = model.interceptVector.toArray()
        intercepts += (moments.mean - moments.low) / span @ coefficients
    return LinearModel(
        "logistic", moments.mean, span, coefficients, intercepts, is_present
    )


def fit_forest(
    df: DataFrame, features: Sequence[str], classes: int, settings: ForestSettings
) -> RandomForestClassificationModel | None:
    """Fit a random forest, using ``settings.pruning`` as ``minInfoGain``. Return None if ``df`` is empty.

    MLlib finds split thresholds for continuous features from a sample, so binary features are marked as
    categorical to allow splits on even the rarest. Any categorical feature slows down the whole aggregation,
    so an unweighted forest treats common binary features as continuous: its counts are integers, and the
    trees are identical either way.
    """
    class_counts = ", ".join(f"count_if(label = {k})" for k in range(classes))
    binary_checks = ", ".join(f"every({quote(name)} IN (0, 1))" for name in features)
    one_counts = ", ".join(f"count_if({quote(name)} = 1)" for name in features)
    class_counts, is_binary, one_counts = map(
        np.array,
        df.selectExpr(
            f"array({class_counts})", f"array({binary_checks})", f"array({one_counts})"
        ).first(),
    )
    if not class_counts.any():
        return None
    minority_counts = np.minimum(one_counts, class_counts.sum() - one_counts)
    as_continuous = (
        is_binary
        & (
            (minority_counts == 0)
            | (minority_counts >= COMMON_SHARE * class_counts.sum())
        )
        & (settings.class_weight == "none")
    )
    binary_attrs = [
        {"idx": idx} for idx in np.flatnonzero(is_binary & ~as_continuous).tolist()
    ]
    feature_metadata = {
        "num_attrs": len(features),
        "attrs": {"binary": binary_attrs} if binary_attrs else {},
    }
    nonzero_exprs = {
        name: f"greatest({quote(name)}, {literal(_EPSILON)})"
        for name in compress(features, as_continuous)
    }
    train_df = extend(df, nonzero_exprs).select(
        col("label").alias(
            "label", metadata={"ml_attr": {"type": "nominal", "num_vals": classes}}
        ),
        expr(
            _lookup_by_label(class_weights(class_counts, settings.class_weight))
        ).alias("weight"),
        array_to_vector(expr(array_of(features))).alias(
            "features", metadata={"ml_attr": feature_metadata}
        ),
    )
    return RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        minInstancesPerNode=settings.min_leaf_rows,
        minInfoGain=settings.pruning,
        featureSubsetStrategy=(
            str(math.isqrt(len(features))) if settings.subset_features else "all"
        ),
        bootstrap=settings.bootstrap,
        weightCol="weight",
        seed=settings.seed,
    ).fit(train_df)


def predict_forest_probabilities(
    df: DataFrame,
    features: Sequence[str],
    model: RandomForestClassificationModel,
    keep: Sequence[str],
) -> DataFrame:
    """Return the ``keep`` columns and the predicted class probabilities ``p_0``, ``p_1``, ..."""
    features_df = df.select(
        *map(quote, keep), array_to_vector(expr(array_of(features))).alias("features")
    )
    scored_df = model.transform(features_df).withColumn(
        "shares", vector_to_array("probability")
    )
    return project(
        scored_df, keep, {f"p_{k}": f"shares[{k}]" for k in range(model.numClasses)}
    )


def _lookup_by_label(values: np.ndarray) -> str:
    return f"{array_literal(values.tolist(), 'double')}[label]"
