"""Multinomial logistic regression and squared-hinge support vector classifiers, with L1 or L2 penalty.

Both minimise ``c * weighted loss + penalty`` by proximal Newton steps (Lee, Sun and Saunders, 2014).
Each step aggregates the loss, gradient and Hessian in one pass. Convergence takes about ten passes, where
first-order methods need hundreds. This suits tall matrices of up to a few hundred features.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame

from tallywell.functions.answers import softplus
from tallywell.functions.sql import extend, literal, project, quote
from tallywell.learning.matrices import Block, Matrices, Name, add_each
from tallywell.learning.moments import (
    ClassMoments,
    compute_class_moments,
    class_weights,
    softmax,
)

MAX_PASSES = 100
_DAMPING = 1e-5
_MAX_INNER_STEPS = 300
_INNER_TOLERANCE = 1e-5


@dataclass(frozen=True)
class LinearSettings:
    """Linear model hyperparameters.

    The penalty applies to the weights of features scaled to unit range; intercepts are not penalised.
    """

    loss: str = "logistic"
    c: float = 1.0
    penalty: str = "l2"
    class_weight: str = "balanced"
    tolerance: float = 1e-6

    def __post_init__(self):
        if (
            self.loss not in ("logistic", "squared_hinge")
            or self.penalty not in ("l1", "l2")
            or self.c <= 0
        ):
            raise ValueError(f"Unsupported settings: {self}")


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear classifier with margins ``intercepts + (x - mean) / span @ weights``.

    Classes absent from training are never predicted.
    """

    loss: str
    mean: np.ndarray
    span: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray
    is_present: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        margins = (x - self.mean) @ (
            self.weights / self.span[:, None]
        ) + self.intercepts
        scores = margins if self.loss == "logistic" else -np.logaddexp(0, -margins)
        return softmax(np.where(self.is_present, scores, -np.inf))

    def log_odds(
        self,
        df: DataFrame,
        feature_cols: Sequence[str],
        passthrough_cols: Sequence[str],
        output_cols: Sequence[str],
    ) -> DataFrame:
        """Select ``passthrough_cols`` and each class's unnormalised log probability, using column expressions."""
        centred = [
            f"({quote(name)} - {literal(mean)})"
            for name, mean in zip(feature_cols, self.mean)
        ]
        margin_exprs = (
            " + ".join(
                [
                    literal(intercept),
                    *(f"{literal(w)} * {x}" for w, x in zip(weights, centred) if w),
                ]
            )
            for intercept, weights in zip(self.intercepts, self.weights.T / self.span)
        )
        log_prob_exprs = {
            name: (
                (name if self.loss == "logistic" else f"-{softplus(f'(-{name})')}")
                if present
                else literal(-np.inf)
            )
            for name, present in zip(output_cols, self.is_present)
        }
        return extend(
            project(df, passthrough_cols, dict(zip(output_cols, margin_exprs))),
            log_prob_exprs,
        )

    def attributions(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.mean) / self.span)[:, :, None] * self.weights


def fit_linear(
    matrices: Matrices, settings: Mapping[Name, LinearSettings]
) -> dict[Name, LinearModel]:
    """Fit one model per matrix, sharing each pass over the data across all models."""
    solvers = {
        name: _Descent(settings[name], moments)
        for name, moments in compute_class_moments(matrices, settings).items()
    }
    solvers = matrices.iterate(
        solvers, _Descent.measure, _Descent.step, add_each, MAX_PASSES
    )
    if not all(solver.finished for solver in solvers.values()):
        warnings.warn(
            f"Some linear models are still improving after {MAX_PASSES} passes.",
            stacklevel=2,
        )
    return {name: solver.model() for name, solver in solvers.items()}


class _Descent:
    """Proximal Newton solver for one model. Coefficients have a row per present class, with the intercept last."""

    def __init__(self, settings: LinearSettings, moments: ClassMoments):
        self.settings = settings
        self.mean = moments.mean
        self.span = np.where(moments.span > 0, moments.span, 1.0)
        self.is_varying = moments.span > 0
        self.is_present = moments.counts > 0
        self.row_weights = settings.c * class_weights(
            moments.counts, settings.class_weight
        )
        self.best = np.zeros((self.is_present.sum(), len(self.mean) + 1))
        priors = (moments.counts * self.row_weights)[self.is_present] / (
            moments.counts @ self.row_weights
        )
        self.best[:, -1] = (
            np.log(priors) if settings.loss == "logistic" else 2 * priors - 1
        )
        self.proposal = self.best
        self.objective = np.inf
        self.finished = len(self.best) < 2

    def measure(self, block: Block) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the block's loss, gradient and Hessian terms at the proposed coefficients."""
        z = np.ones((len(self.mean) + 1, len(block.key)), block.x.dtype)
        np.subtract(block.x.T, self.mean[:, None].astype(z.dtype), out=z[:-1])
        z[:-1] *= (self.is_varying / self.span)[:, None].astype(z.dtype)
        margins = (self.proposal.astype(z.dtype) @ z).astype(float)
        one_hot = np.flatnonzero(self.is_present)[:, None] == block.label
        weight = self.row_weights[block.label] * block.copies
        if self.settings.loss == "logistic":
            p = softmax(margins, axis=0)
            loss = -np.log(np.maximum((p * one_hot).sum(axis=0), 1e-300))
            margin_gradient = p - one_hot
            curvatures = [p[a] * p[b] for a, b in combinations(range(len(p)), 2)]
        else:
            sign = 2.0 * one_hot - 1
            slack = np.maximum(1 - sign * margins, 0)
            loss = np.square(slack).sum(axis=0)
            margin_gradient = -2 * sign * slack
            curvatures = 2.0 * (slack > 0)
        gradient = ((margin_gradient * weight).astype(z.dtype) @ z.T).astype(float)
        # The Hessian affects the Newton step but not the optimum, so single precision is enough.
        z = z.astype(np.float32, copy=False)
        hessian_factors = (
            z * np.sqrt(curvature * weight).astype(np.float32)
            for curvature in curvatures
        )
        return (
            loss @ weight,
            gradient,
            np.array([factor @ factor.T for factor in hessian_factors], dtype=float),
        )

    def step(self, totals: tuple[float, np.ndarray, np.ndarray]) -> "_Descent":
        """Accept the proposed coefficients and compute the next step, or halve the step if the objective increased."""
        loss, gradient, hessian_terms = totals
        objective = loss + self._penalty(self.proposal)
        if objective > self.objective * (1 + self.settings.tolerance):
            self.proposal = (self.best + self.proposal) / 2
            return self
        self.best, self.objective = self.proposal, objective

        start = self.best.ravel()
        gradient = gradient.ravel()
        hessian = self._hessian(hessian_terms)
        is_penalised = np.tile(np.r_[np.ones(len(self.mean)), 0], len(self.best))
        if self.settings.penalty == "l2":
            delta = -np.linalg.solve(
                hessian + np.diag(is_penalised), gradient + is_penalised * start
            )
        else:
            delta = _minimise_with_l1(hessian, gradient, start, is_penalised) - start
        self.proposal = (start + delta).reshape(self.best.shape)

        predicted_objective = (
            loss
            + gradient @ delta
            + delta @ hessian @ delta / 2
            + self._penalty(self.proposal)
        )
        self.finished = (
            objective - predicted_objective <= self.settings.tolerance * objective
        )
        if self.finished:
            self.best = self.proposal
        return self

    def model(self) -> LinearModel:
        coefficients = np.zeros((len(self.mean) + 1, len(self.is_present)))
        coefficients[:, self.is_present] = self.best.T
        return LinearModel(
            self.settings.loss,
            self.mean,
            self.span,
            coefficients[:-1],
            coefficients[-1],
            self.is_present,
        )

    def _hessian(self, terms: np.ndarray) -> np.ndarray:
        """Assemble the damped Hessian from one term per class pair (logistic) or per class (squared hinge)."""
        identity = np.eye(len(self.best))
        directions = (
            [a - b for a, b in combinations(identity, 2)]
            if self.settings.loss == "logistic"
            else identity
        )
        hessian = np.einsum(
            "pa,pb,pij->aibj", directions, directions, terms, optimize=True
        ).reshape(self.best.size, -1)
        return hessian + np.diag(hessian.diagonal() * _DAMPING + 1e-9)

    def _penalty(self, coefficients: np.ndarray) -> float:
        weights = coefficients[:, :-1]
        return (
            np.abs(weights).sum()
            if self.settings.penalty == "l1"
            else np.square(weights).sum() / 2
        )


def _minimise_with_l1(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise a quadratic around ``start`` plus an L1 term, using accelerated proximal gradient with restarts."""
    # Precondition the Hessian to a unit diagonal so that one step size works for all coefficients.
    scale = np.sqrt(hessian.diagonal())
    scaled_hessian = (hessian / scale / scale[:, None]).astype(np.float32)
    step_size = 0.8 / _largest_eigenvalue(scaled_hessian)
    scaled_start = start * scale
    gradient_step = step_size * gradient / scale
    soft_threshold = step_size * l1 / scale

    current = lookahead = scaled_start
    momentum_steps, initial_change = 0, None
    for _ in range(_MAX_INNER_STEPS):
        target = (
            lookahead
            - gradient_step
            - step_size
            * (scaled_hessian @ (lookahead - scaled_start).astype(np.float32))
        )
        next_iterate = target - np.minimum(
            np.maximum(target, -soft_threshold), soft_threshold
        )
        proximal_step = next_iterate - lookahead
        delta = next_iterate - current
        # Adaptive restart: increase momentum while it is aligned with the proximal step, and reset it otherwise.
        momentum_steps = momentum_steps + 1 if proximal_step @ delta > 0 else 0
        current = next_iterate
        lookahead = next_iterate + momentum_steps / (momentum_steps + 3) * delta
        change = proximal_step @ proximal_step
        initial_change = initial_change or change
        if change <= _INNER_TOLERANCE * initial_change:
            break
    return current / scale


def _largest_eigenvalue(matrix: np.ndarray) -> float:
    """Estimate the largest eigenvalue by power iteration."""
    vector = np.cos(np.arange(len(matrix), dtype=matrix.dtype))
    for _ in range(20):
        vector = matrix @ (vector / np.linalg.norm(vector))
    return float(np.linalg.norm(vector))
