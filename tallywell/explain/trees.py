"""Spark jobs that score and explain every row of a table with a tree ensemble.

The ensemble is shipped to the executors, so input rows are never shuffled. Summaries are pre-aggregated per
batch and then combined by Spark.
"""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.explain.shapley import TreeExplainer, compute_saabas_attributions
from tallywell.functions.answers import ordinal_decode
from tallywell.functions.sql import aggregate, array_of, to_ddl, extend, project
from tallywell.operators.partitioning import collect_at_most
from tallywell.operators.vectors import iter_chunk_slices, map_features
from tallywell.sources.inputs import create_local_frame

ADDITIVITY_TOLERANCE = 0.01
TOP_FEATURES = 40
MAX_BACKGROUND_ROWS = 1000
_INTERACTION_CELLS = 2**20
_WEIGHT_CELLS = 2**17
# For margins closer than this, the derivative at their midpoint is more accurate than a difference quotient.
_MARGIN_TOLERANCE = 1e-5


def predict_tree_outputs(
    df: DataFrame,
    features: Sequence[str],
    trees: TreeEnsemble,
    output_cols: Sequence[str],
    passthrough_cols: Sequence[str],
) -> DataFrame:
    """Score each row, returning the passthrough columns and the ensemble's outputs as ``output_cols``."""
    return map_features(
        df,
        features,
        lambda x: trees.output(x).T,
        to_ddl(dict.fromkeys(output_cols, "double")),
        passthrough_cols,
    )


def compute_shapley_values(
    df: DataFrame,
    features: Sequence[str],
    trees: TreeEnsemble,
    key_col: str,
    background: DataFrame | None = None,
) -> DataFrame:
    """Compute exact Shapley values per row and feature. The job fails if a row's values don't add up to its output.

    Unknown features are marginalised using the node covers or, if given, a ``background`` table of any size.
    """
    explainer = TreeExplainer(trees, len(features))
    expected = trees.expected_output
    if background is not None:
        counts = _count_patterns(background, features, explainer)
        explainer = TreeExplainer(trees, len(features), background=counts)
        expected = (counts[:, 0] * trees.is_leaf) @ trees.value / counts[0].sum()

    def explain_batch(x: np.ndarray) -> np.ndarray:
        phi = explainer.explain(x)
        check_additivity(expected + phi.sum(axis=1), trees.output(x))
        return phi

    return _compute_long_attributions(
        df, features, key_col, explain_batch, trees.value.shape[1]
    )


def loss_attributions(
    df: DataFrame,
    features: Sequence[str],
    trees: TreeEnsemble,
    key_col: str,
    label_col: str,
    background: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute Shapley values and expected values for a log-odds ensemble's probability and log loss.

    A feature's margin attribution against each background row is rescaled by the slope of the transform
    between the two rows' margins (Lundberg et al., 2020). Returns ``phi_probability`` and ``phi_log_loss``
    per row and feature; the latter is null where the 0/1 column ``label_col`` is null.
    """
    bg_rows = collect_at_most(
        background.selectExpr(array_of(features)),
        MAX_BACKGROUND_ROWS,
        "background rows",
    )
    if not bg_rows:
        raise ValueError("The background table is empty.")
    bg_x = np.array([row[0] for row in bg_rows], float)
    explainer = TreeExplainer(trees, len(features))
    bg_margins = trees.output(bg_x)[:, 0]

    def explain_chunk(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        margins = trees.output(x)
        is_close = np.abs(margins - bg_margins) < _MARGIN_TOLERANCE
        midpoint_prob = _sigmoid((margins + bg_margins) / 2)
        deltas = np.where(is_close, 1, margins - bg_margins)
        slopes = [
            np.where(
                is_close,
                midpoint_prob * (1 - midpoint_prob),
                (_sigmoid(margins) - _sigmoid(bg_margins)) / deltas,
            ),
            np.where(
                is_close,
                midpoint_prob,
                (np.logaddexp(0, margins) - np.logaddexp(0, bg_margins)) / deltas,
            )
            - y,
        ]
        phi = explainer.explain_weighted(x, bg_x, np.stack(slopes, axis=1) / len(bg_x))
        phi[np.isnan(y[:, 0]), :, 1] = np.nan
        return phi

    def explain_batch(x: np.ndarray) -> np.ndarray:
        chunks = iter_chunk_slices(len(x), _WEIGHT_CELLS // len(bg_x))
        return np.concatenate(
            [explain_chunk(x[rows, :-1], x[rows, -1:]) for rows in chunks]
        )

    phi_exprs = {"phi_probability": "phi_0", "phi_log_loss": "nanvl(phi_1, NULL)"}
    expected = [("probability", None, _sigmoid(bg_margins).mean())]
    expected += [
        ("log_loss", y, np.logaddexp(0, (1 - 2 * y) * bg_margins).mean())
        for y in (0, 1)
    ]
    return (
        project(
            _compute_long_attributions(
                df, features, key_col, explain_batch, 2, [label_col]
            ),
            [key_col, "feature"],
            phi_exprs,
        ),
        create_local_frame(
            df.sparkSession, expected, "output string, y int, expected_value double"
        ),
    )


def compute_path_attributions(
    df: DataFrame, features: Sequence[str], trees: TreeEnsemble, key_col: str
) -> DataFrame:
    """Attribute each split's change in expected value to its feature; cheaper than ``compute_shapley_values``."""
    return _compute_long_attributions(
        df,
        features,
        key_col,
        lambda x: compute_saabas_attributions(trees, x),
        trees.value.shape[1],
    )


def check_additivity(
    reconstructed: np.ndarray,
    outputs: np.ndarray,
    tolerance: float = ADDITIVITY_TOLERANCE,
) -> None:
    errors = np.abs(reconstructed - outputs)
    if not (errors <= tolerance * (np.abs(reconstructed) + 0.01)).all():
        raise ArithmeticError(
            f"Attributions miss the model's output by up to {errors.max():g}."
        )


def mean_absolute_attributions(
    df: DataFrame,
    features: Sequence[str],
    attribution_fn: Callable[[np.ndarray], np.ndarray],
    classes: Sequence[str],
    feature_names: Sequence[str] | None = None,
) -> DataFrame:
    """Return the top features per class by mean absolute attribution, plus an 'all' group summed over classes.

    Features are reported under their column names unless ``feature_names`` is given.
    """

    def sum_batch(x: np.ndarray) -> np.ndarray:
        class_sums = np.abs(attribution_fn(x)).sum(axis=0).T
        return np.vstack([class_sums, class_sums.sum(axis=0)]).reshape(1, -1)

    num_cells = len(features) * (len(classes) + 1)
    importance_df = _sum_over_batches(
        df, features, sum_batch, num_cells, ["total"]
    ).selectExpr(
        "cell",
        f"{ordinal_decode(f'int(cell div {len(features)})', [*classes, 'all'])} AS wellbeing_class",
        f"{ordinal_decode(f'cell % {len(features)}', feature_names or features)} AS feature",
        "try_divide(total, row_count) AS importance",
    )
    window = Window.partitionBy("wellbeing_class").orderBy(
        F.round("importance", 12).desc(), "cell"
    )
    return (
        importance_df.withColumn("place", row_number().over(window))
        .filter(f"place <= {TOP_FEATURES}")
        .drop("cell")
    )


def compute_interaction_values(
    shapley_explainer: TreeExplainer,
    interaction_explainer: TreeExplainer,
    x: np.ndarray,
) -> np.ndarray:
    """Compute SHAP interaction values with shape (outputs, features, features, rows).

    Each interaction index is split equally between its two features; the diagonal holds the main effect, which
    is the remainder of the feature's Shapley value.
    """
    num_features = interaction_explainer.features
    half_interactions = (
        interaction_explainer.explain(x).T.reshape(
            -1, num_features, num_features, len(x)
        )
        / 2
    )
    values = half_interactions + half_interactions.transpose(0, 2, 1, 3)
    values[:, range(num_features), range(num_features)] = shapley_explainer.explain(
        x
    ).T - values.sum(axis=2)
    return values


def compute_mean_interactions(
    df: DataFrame, features: Sequence[str], trees: TreeEnsemble
) -> DataFrame:
    """Return the mean and mean absolute value of ``compute_interaction_values`` per 0-based ``output`` and feature pair."""
    num_features = len(features)
    num_cells = trees.value.shape[1] * len(features) ** 2
    shapley_explainer = TreeExplainer(trees, num_features)
    interaction_explainer = TreeExplainer(trees, num_features, order=2)

    def sum_batch(x: np.ndarray) -> np.ndarray:
        chunks = (
            compute_interaction_values(
                shapley_explainer, interaction_explainer, x[rows]
            )
            for rows in iter_chunk_slices(len(x), _INTERACTION_CELLS // num_features**2)
        )
        return sum(
            np.array([chunk.sum(axis=3), np.abs(chunk).sum(axis=3)]) for chunk in chunks
        ).reshape(2, -1)

    index_exprs = {
        "output": f"int(cell div {num_features**2})",
        "a": f"int(cell div {num_features} % {num_features})",
        "b": f"cell % {num_features}",
    }
    sums_df = extend(
        _sum_over_batches(df, features, sum_batch, num_cells, ["signed", "absolute"]),
        index_exprs,
    )
    return sums_df.filter("a <= b").selectExpr(
        "output",
        f"{ordinal_decode('a', features)} AS feature_a",
        f"{ordinal_decode('b', features)} AS feature_b",
        "try_divide(signed, row_count) AS mean_value",
        "try_divide(absolute, row_count) AS mean_abs_value",
    )


def get_top_interactions(
    df: DataFrame,
    features: Sequence[str],
    trees: TreeEnsemble,
    key_col: str,
    top: int,
    output_index: int = 0,
) -> DataFrame:
    """Return each row's ``top`` pairs of distinct features, ranked by absolute interaction value for one output."""
    num_features = len(features)
    shapley_explainer = TreeExplainer(trees, num_features)
    interaction_explainer = TreeExplainer(trees, num_features, order=2)
    feature_a, feature_b = np.triu_indices(num_features, 1)

    def rank_chunk(x: np.ndarray) -> list[np.ndarray]:
        values = compute_interaction_values(
            shapley_explainer, interaction_explainer, x
        )[output_index, feature_a, feature_b].T
        top_pairs = np.argsort(-np.abs(values).round(12), axis=1, kind="stable")[
            :, :top
        ]
        return [
            np.indices(top_pairs.shape)[1] + 1,
            feature_a[top_pairs],
            feature_b[top_pairs],
            np.take_along_axis(values, top_pairs, axis=1),
        ]

    def rank_batch(x: np.ndarray) -> list[np.ndarray]:
        chunks = (
            rank_chunk(x[rows])
            for rows in iter_chunk_slices(len(x), _INTERACTION_CELLS // num_features**2)
        )
        return [np.concatenate(column).ravel() for column in zip(*chunks)]

    ranked_df = map_features(
        df, features, rank_batch, "place int, a int, b int, value double", [key_col]
    )
    name_exprs = {f"feature_{side}": ordinal_decode(side, features) for side in "ab"}
    return project(ranked_df, [key_col, "place"], {**name_exprs, "value": "value"})


def recompute_covers(
    df: DataFrame, features: Sequence[str], nodes_df: DataFrame, trees: TreeEnsemble
) -> DataFrame:
    """Count the rows reaching each node of a forest loaded from ``nodes_df``, and average their leaf class proportions."""
    totals = trees.value.sum(axis=1, keepdims=True)
    node_stats = np.c_[
        np.ones(len(totals)), trees.value / np.where(totals == 0, 1, totals)
    ]

    def sum_batch(x: np.ndarray) -> np.ndarray:
        leaf_counts = sum(
            np.bincount(path[-1].ravel(), minlength=len(node_stats))
            for _, path in trees.walk(x)
        )
        return trees.summed_upward(leaf_counts[:, None] * node_stats).T

    output_cols = [f"expected_{k}" for k in range(trees.value.shape[1])]
    sums_df = _sum_over_batches(
        df, features, sum_batch, len(node_stats), ["reached", *output_cols]
    )
    indexed_nodes = enumerate(sorted(nodes_df.select("tree_no", "node_no").collect()))
    node_ids_df = create_local_frame(
        df.sparkSession,
        ((i, *node) for i, node in indexed_nodes),
        "cell int, tree_no int, node_no int",
    )
    mean_exprs = {name: f"try_divide({name}, reached)" for name in output_cols}
    return project(
        node_ids_df.join(sums_df, "cell"),
        ["tree_no", "node_no"],
        {"new_cover": "bigint(reached)", **mean_exprs},
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _compute_long_attributions(
    df: DataFrame,
    features: Sequence[str],
    key_col: str,
    attribution_fn: Callable[[np.ndarray], np.ndarray],
    num_outputs: int,
    extra_input_cols: Sequence[str] = (),
) -> DataFrame:
    phi_cols = [f"phi_{k}" for k in range(num_outputs)] if num_outputs > 1 else ["phi"]

    def build_long_columns(x: np.ndarray) -> list[np.ndarray]:
        return [
            np.tile(np.arange(len(features), dtype=np.int32), len(x)),
            *attribution_fn(x).transpose(2, 0, 1).reshape(num_outputs, -1),
        ]

    schema = to_ddl({"feature_no": "int", **dict.fromkeys(phi_cols, "double")})
    long_df = map_features(
        df, [*features, *extra_input_cols], build_long_columns, schema, [key_col]
    )
    return project(
        long_df,
        [key_col],
        {
            "feature": ordinal_decode("feature_no", features),
            **dict(zip(phi_cols, phi_cols)),
        },
    )


def _sum_over_batches(
    df: DataFrame,
    features: Sequence[str],
    sum_batch: Callable[[np.ndarray], np.ndarray],
    num_cells: int,
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum a (value columns, cells) array over all batches. Always returns one row per ``cell``, with ``row_count``."""
    schema = to_ddl(
        {"cell": "int", "row_count": "bigint", **dict.fromkeys(value_cols, "double")}
    )
    partial_sums_df = map_features(
        df,
        features,
        lambda x: [
            np.arange(num_cells, dtype=np.int32),
            np.full(num_cells, len(x)),
            *sum_batch(x),
        ],
        schema,
    )
    zeros_df = df.sparkSession.range(0, num_cells, numPartitions=1).selectExpr(
        "int(id)", "0L", *["0D"] * len(value_cols)
    )
    return aggregate(
        partial_sums_df.union(zeros_df),
        ["cell"],
        {name: f"sum({name})" for name in ("row_count", *value_cols)},
    )


def _count_patterns(
    background: DataFrame, features: Sequence[str], explainer: TreeExplainer
) -> np.ndarray:
    counts = explainer.pattern_counts(np.empty((0, len(features))))

    def compute_sparse_counts(x: np.ndarray) -> list[np.ndarray]:
        batch_counts = explainer.pattern_counts(x).ravel()
        return [np.flatnonzero(batch_counts), batch_counts[batch_counts > 0]]

    partial_counts_df = map_features(
        background, features, compute_sparse_counts, "cell bigint, n bigint"
    )
    # Safe to collect: at most one row per cell of ``counts``, whose size depends only on the model.
    totals = aggregate(partial_counts_df, ["cell"], {"n": "sum(n)"}).toArrow()
    if not len(totals):
        raise ValueError("The background table is empty.")
    counts.put(totals["cell"].to_numpy(), totals["n"].to_numpy())
    return counts
