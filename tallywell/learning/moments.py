"""Per-class counts, means, variances and ranges, computed in one pass and used to initialise several learners."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tallywell.functions.sql import aggregate, array_of
from tallywell.learning.matrices import Block, Matrices, Name


class ClassMoments(NamedTuple):
    """Summary statistics by class (row) and feature (column). ``scatter`` sums squared deviations from ``means``."""

    counts: np.ndarray
    means: np.ndarray
    scatter: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of_no_rows(cls, num_classes: int, num_features: int) -> "ClassMoments":
        return cls(
            np.zeros(num_classes),
            *(
                np.full((num_classes, num_features), value)
                for value in (0.0, 0.0, np.inf, -np.inf)
            ),
        )

    @classmethod
    def of_block(cls, num_classes: int, block: Block) -> "ClassMoments":
        _, means, scatter, lows, highs = cls.of_no_rows(num_classes, block.x.shape[1])
        counts = np.bincount(block.label, block.copies, num_classes)
        for k in np.flatnonzero(counts):
            class_block = block.rows(np.flatnonzero(block.label == k))
            lows[k], highs[k] = class_block.x.min(axis=0), class_block.x.max(axis=0)
            x = class_block.x.astype(float)
            weights = class_block.copies.astype(float)
            means[k] = (weights @ x / counts[k]).clip(lows[k], highs[k])
            x -= means[k]
            scatter[k] = weights @ np.square(x, out=x)
        return cls(counts, means, scatter, lows, highs)

    def merge(self, other: "ClassMoments") -> "ClassMoments":
        """Merge using the pairwise update of Chan, Golub and LeVeque, which is numerically stable for large means."""
        counts = self.counts + other.counts
        other_fraction = (other.counts / np.maximum(counts, 1))[:, None]
        delta = other.means - self.means
        scatter = (
            self.scatter
            + other.scatter
            + delta * (delta * other_fraction * self.counts[:, None])
        )
        lows = np.minimum(self.lows, other.lows)
        highs = np.maximum(self.highs, other.highs)
        return ClassMoments(
            counts, self.means + delta * other_fraction, scatter, lows, highs
        )

    def of_features(self, indices: np.ndarray) -> "ClassMoments":
        return ClassMoments(self.counts, *(stat[:, indices] for stat in self[1:]))

    @property
    def mean(self) -> np.ndarray:
        return self.counts @ self.means / self.counts.sum()

    @property
    def between_scatter(self) -> np.ndarray:
        return self.counts @ np.square(self.means - self.mean)

    @property
    def variance(self) -> np.ndarray:
        return (self.scatter.sum(axis=0) + self.between_scatter) / self.counts.sum()

    @property
    def low(self) -> np.ndarray:
        return self.lows.min(axis=0)

    @property
    def span(self) -> np.ndarray:
        return self.highs.max(axis=0) - self.low


def compute_class_moments(
    matrices: Matrices, names: Iterable[Name]
) -> dict[Name, ClassMoments]:
    return matrices.aggregate(
        dict.fromkeys(names, matrices.classes),
        ClassMoments.of_block,
        merge=ClassMoments.merge,
    )


def compute_table_moments(
    df: DataFrame, feature_cols: Sequence[str], num_classes: int
) -> ClassMoments | None:
    """Compute feature moments per ``label`` in a single grouped aggregation. Return None if ``df`` is empty."""
    exploded_df = df.selectExpr(
        "label", f"posexplode({array_of(feature_cols)}) AS (feature_no, x)"
    )
    agg_exprs = {
        "n": "count(*)",
        "mean": "avg(x)",
        "scatter": "var_pop(x) * count(*)",
        "min": "min(x)",
        "max": "max(x)",
    }
    moments = ClassMoments.of_no_rows(num_classes, len(feature_cols))
    for label, feature_idx, count, *values in aggregate(
        exploded_df, ["label", "feature_no"], agg_exprs
    ).collect():
        moments.counts[label] = count
        for stat, value in zip(moments[1:], values):
            stat[label, feature_idx] = value
    return moments if moments.counts.any() else None


def class_weights(counts: np.ndarray, scheme: str) -> np.ndarray:
    """Compute class weights along the last axis: ``none``, ``balanced`` (equal class totals) or ``sqrt_balanced``."""
    clipped_counts = np.maximum(counts, 1)
    match scheme:
        case "none":
            return np.ones(counts.shape)
        case "balanced":
            return (
                counts.sum(axis=-1, keepdims=True)
                / np.maximum((counts > 0).sum(axis=-1, keepdims=True), 1)
                / clipped_counts
            )
        case "sqrt_balanced":
            return np.sqrt(clipped_counts.max(axis=-1, keepdims=True) / clipped_counts)
    raise ValueError(f"Unknown class weighting '{scheme}'.")


def softmax(scores: np.ndarray, axis: int = -1) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=axis, keepdims=True))
    return exp_scores / exp_scores.sum(axis=axis, keepdims=True)


def log_class_priors(counts: np.ndarray) -> np.ndarray:
    """Return the log prior of each class, or ``-inf`` for a class with no rows."""
    return np.log(
        counts / counts.sum(), out=np.full(len(counts), -np.inf), where=counts > 0
    )
