"""Isolation forest scoring (Liu, Ting and Zhou, 2008) and sampling that preserves a score's distribution."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.explain.trees import predict_tree_outputs
from tallywell.functions.sql import (
    aggregate,
    array_of,
    extend,
    literal,
    project,
    quote,
    uniform_hash,
)
from tallywell.operators.partitioning import (
    checkpoint_frame,
    with_cumulative_aggregates,
    top_n_per_key,
    lookup,
    with_row_number,
)
from tallywell.operators.vectors import as_matrix
from tallywell.sources.state import from_json, to_json

NUM_TREES = 100
SAMPLES_PER_TREE = 256
DRAWS_PER_SIZE = 20
SAMPLE_SIZE_STEPS = 20
# Below this Kolmogorov-Smirnov statistic, the two-sample p-value exceeds 0.95.
KS_THRESHOLD = 0.5196


def compute_isolation_scores(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    seed: int,
    num_trees: int = NUM_TREES,
) -> DataFrame:
    """Return each row's isolation forest ``score`` between -1 and 0. Lower scores are more anomalous."""
    row_count = df.count()
    if not row_count:
        return project(df, [key], {"score": "0D"})
    sample_size = min(SAMPLES_PER_TREE, row_count)
    # Trees sample from a shared pool as large as all their samples combined, so the full input is hashed only once.
    pool_fraction = _sampling_fraction_for_size(num_trees * sample_size, row_count)
    pool_df = df.filter(f"{uniform_hash(quote(key), seed)} < {literal(pool_fraction)}")
    exploded_df = project(
        pool_df,
        [key],
        {
            "vector": array_of(features),
            "tree": f"explode(sequence(0, {num_trees - 1}))",
        },
    )
    hashed_df = extend(exploded_df, {"draw": uniform_hash(quote(key), seed, "tree")})
    candidates_df = hashed_df.filter(
        f"draw < {literal(_sampling_fraction_for_size(sample_size, min(row_count, num_trees * sample_size)))}"
    )

    def fit_tree(group_key: tuple, sample: pa.Table) -> pa.Table:
        tree = _build_isolation_tree(
            as_matrix(sample["vector"]),
            np.random.default_rng([seed, group_key[0].as_py()]),
        )
        return pa.table({"tree": sample["tree"][:1], "nodes": [to_json(tree)]})

    samples_df = top_n_per_key(candidates_df, ["tree"], ["draw", key], sample_size)
    tree_rows = sorted(
        samples_df.groupBy("tree")
        .applyInArrow(fit_tree, "tree int, nodes string")
        .collect()
    )
    forest = TreeEnsemble.join([from_json(row.nodes) for row in tree_rows])
    expected_path_length = num_trees * _average_path_length(sample_size)
    score_expr = (
        f"-pow(2, -path_length / {literal(expected_path_length)})"
        if expected_path_length
        else "-0.5D"
    )
    return project(
        predict_tree_outputs(df, features, forest, ["path_length"], [key]),
        [key],
        {"score": score_expr},
    )


def with_representative_sample(
    df: DataFrame, score_col: str, key: str, seed: int
) -> DataFrame:
    """Add a ``sampled`` flag for the first uniform sample that passes a Kolmogorov-Smirnov test against all scores.

    The sample size starts at 10% of the rows and grows by another 5% after every ``DRAWS_PER_SIZE`` failures.
    Draws of the same size are tested in one batch. If none passes, all rows are flagged.
    """
    df = checkpoint_frame(df)
    row_count = df.count()
    cdf_df = _compute_empirical_cdf(df, score_col, key, row_count)
    size_step = max(1, (2 * row_count + SAMPLE_SIZE_STEPS) // (2 * SAMPLE_SIZE_STEPS))
    for attempt, sample_size in enumerate(range(2 * size_step, row_count, size_step)):
        draw_ids = range(attempt * DRAWS_PER_SIZE, (attempt + 1) * DRAWS_PER_SIZE)
        for result in _run_ks_tests(
            cdf_df, key, seed, draw_ids, sample_size, row_count
        ):
            if (
                result.size == sample_size
                and result.gap
                * math.sqrt(row_count * sample_size / (row_count + sample_size))
                < KS_THRESHOLD
            ):
                hash_expr = uniform_hash(quote(key), seed, result.draw)
                cutoff_hash, cutoff_key = map(literal, result.last)
                is_sampled = f"{hash_expr} < {cutoff_hash} OR {hash_expr} = {cutoff_hash} AND {quote(key)} <= {cutoff_key}"
                return extend(df, {"sampled": is_sampled})
    return extend(df, {"sampled": "true"})


def _compute_empirical_cdf(
    df: DataFrame, score_col: str, key: str, row_count: int
) -> DataFrame:
    """Return, per key, the fraction of rows with a lower score (``below``) and a lower or equal score (``up_to``)."""
    counts_df = aggregate(
        extend(df, {"everyone": "0"}), ["everyone", score_col], {"n": "count(*)"}
    )
    cumulative_df = with_cumulative_aggregates(
        counts_df, ["everyone"], [score_col], {"through": ("sum", "n")}
    )
    cdf_df = project(
        cumulative_df,
        [score_col],
        {"below": f"(through - n) / {row_count}", "up_to": f"through / {row_count}"},
    )
    return checkpoint_frame(
        project(
            lookup(df, cdf_df, [score_col], key, size=64 * row_count),
            [key, "below", "up_to"],
        )
    )


def _run_ks_tests(
    cdf_df: DataFrame,
    key: str,
    seed: int,
    draw_ids: range,
    sample_size: int,
    row_count: int,
) -> list[Row]:
    """Sample the lowest-hash rows per draw. Return each KS distance (``gap``) and cutoff hash and key (``last``)."""
    exploded_df = extend(
        cdf_df, {"draw": f"explode(sequence({draw_ids[0]}, {draw_ids[-1]}))"}
    )
    hashed_df = extend(exploded_df, {"ticket": uniform_hash(quote(key), seed, "draw")})
    candidates_df = hashed_df.filter(
        f"ticket < {literal(_sampling_fraction_for_size(sample_size, row_count))}"
    )
    samples_df = (
        with_row_number(candidates_df, ["draw"], ["ticket", key])
        .filter(f"place <= {sample_size}")
        .drop("place", "group_size")
    )
    agg_exprs = {
        # The maximum distance between the CDFs occurs at a sampled score or just below one.
        "gap": f"max(greatest(place / {sample_size} - up_to, below - (place - 1) / {sample_size}))",
        "size": "count(*)",
        "last": f"max(struct(ticket, {quote(key)}))",
    }
    return sorted(
        aggregate(
            with_row_number(samples_df, ["draw"], ["up_to", key]), ["draw"], agg_exprs
        ).collect()
    )


def _sampling_fraction_for_size(sample_size: int, row_count: int) -> float:
    """Return a fraction that samples at least ``sample_size`` rows, with a failure probability far below 1e-12."""
    return (sample_size + 8 * math.sqrt(sample_size) + 64) / row_count


def _average_path_length(sample_size: int) -> float:
    """Return the mean path length of an unsuccessful search in a random binary tree."""
    return 2 * sum(1 / i for i in range(2, sample_size + 1))


def _build_isolation_tree(sample: np.ndarray, rng: np.random.Generator) -> TreeEnsemble:
    """Build an isolation tree breadth-first, storing path lengths as the leaf values."""
    nodes, queue = [], [(sample, 0)]
    for node, (x, depth) in enumerate(queue):
        low, high = x.min(axis=0), x.max(axis=0)
        if depth >= math.log2(SAMPLES_PER_TREE) or (low == high).all():
            nodes.append(
                (node, node, 0, 0.0, len(x), [depth + _average_path_length(len(x))])
            )
            continue
        feature = rng.choice(np.flatnonzero(low < high))
        threshold = min(
            rng.uniform(low[feature], high[feature]),
            np.nextafter(high[feature], -np.inf),
        )
        nodes.append((len(queue), len(queue) + 1, feature, threshold, len(x), [0.0]))
        queue += [
            (x[x[:, feature] <= threshold], depth + 1),
            (x[x[:, feature] > threshold], depth + 1),
        ]
    left, right, feature, threshold, cover, value = map(np.array, zip(*nodes))
    return TreeEnsemble(
        np.zeros(1, int),
        left,
        right,
        right,
        feature,
        threshold,
        cover,
        value.astype(float),
    )
