"""Gaussian naive Bayes with configurable variance smoothing, which MLlib hard-codes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from tallywell.functions.sql import literal, project, quote
from tallywell.learning.matrices import Matrices, Name
from tallywell.learning.moments import (
    ClassMoments,
    compute_class_moments,
    log_class_priors,
    softmax,
)

# Clip standardised values to this bound so that their squares stay finite, even for extreme outliers.
_MAX_DISTANCE = 1e150


@dataclass(frozen=True)
class BayesSettings:
    """Naive Bayes hyperparameters. ``smoothing`` times the largest feature variance is added to every variance."""

    smoothing: float = 1e-9


@dataclass(frozen=True)
class BayesModel:
    priors: np.ndarray
    means: np.ndarray
    variances: np.ndarray
    overall_variance: np.ndarray

    @classmethod
    def of(
        cls, moments: ClassMoments | None, settings: BayesSettings
    ) -> "BayesModel | None":
        """Build a model from class moments, or return None if there are no rows or all features are constant."""
        if not moments or not moments.span.any():
            return None
        variances = (
            moments.scatter / np.maximum(moments.counts, 1)[:, None]
            + settings.smoothing * moments.variance.max()
        )
        return cls(
            moments.counts / moments.counts.sum(),
            moments.means,
            variances,
            moments.variance,
        )

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        distances = np.column_stack(
            [self._squared_distances(x, k).sum(axis=1) for k in range(len(self.priors))]
        )
        return softmax(
            log_class_priors(self.priors)
            - (np.log(self.variances).sum(axis=1) + distances) / 2
        )

    def log_odds(
        self,
        df: DataFrame,
        features: Sequence[str],
        keep_cols: Sequence[str],
        output_cols: Sequence[str],
    ) -> DataFrame:
        """Select ``keep_cols`` and each class's unnormalised log probability, computed with SQL expressions."""
        constants = (
            log_class_priors(self.priors) - np.log(self.variances).sum(axis=1) / 2
        )
        log_prob_exprs = {}
        for output_col, constant, means, stds in zip(
            output_cols, constants, self.means, np.sqrt(self.variances)
        ):
            squared_z_scores = (
                f"pow(least(abs({quote(name)} - {literal(mean)}) / {literal(std)}, {literal(_MAX_DISTANCE)}), 2)"
                for name, mean, std in zip(features, means, stds)
            )
            log_prob_exprs[output_col] = (
                f"{literal(constant)} - ({' + '.join(squared_z_scores)}) / 2"
            )
        return project(df, keep_cols, log_prob_exprs)

    def attributions(self, x: np.ndarray) -> np.ndarray:
        """Return the log density minus its training-set mean, with shape (rows, features, classes)."""
        baseline = (
            self.overall_variance + np.square(self.priors @ self.means - self.means)
        ) / self.variances
        return (
            np.stack(
                [
                    baseline[k] - self._squared_distances(x, k)
                    for k in range(len(self.priors))
                ],
                axis=2,
            )
            / 2
        )

    def _squared_distances(self, x: np.ndarray, k: int) -> np.ndarray:
        return np.square(
            ((x - self.means[k]) / np.sqrt(self.variances[k])).clip(
                -_MAX_DISTANCE, _MAX_DISTANCE
            )
        )


def fit_bayes(
    matrices: Matrices, settings: Mapping[Name, BayesSettings]
) -> dict[Name, BayesModel]:
    """Fit one model per matrix in a single pass, skipping matrices whose features are all constant."""
    models = {
        name: BayesModel.of(moments, settings[name])
        for name, moments in compute_class_moments(matrices, settings).items()
    }
    return {name: model for name, model in models.items() if model}
