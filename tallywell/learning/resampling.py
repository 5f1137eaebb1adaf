"""Resampling of frequency-weighted rows, treating each copy as an independent observation."""

import math
from functools import lru_cache

import numpy as np

from tallywell.learning.matrices import Block

_BYTE_QUANTILES = (np.arange(256) + 0.5) / 256


def bootstrap_counts(block: Block, num_samples: int, seed: int) -> np.ndarray:
    """Draw Poisson(copies) bootstrap counts with shape (samples, rows). Each hash provides eight draws."""
    unique_copies, table_idx = np.unique(block.copies, return_inverse=True)
    lookup_tables = np.concatenate(
        [_poisson_lookup_table(copies) for copies in unique_copies.tolist()]
    )
    random_bytes = [
        block.hashes(seed, offset).view(np.uint8).reshape(-1, 8).T
        for offset in range(0, num_samples, 8)
    ]
    return lookup_tables.astype(np.min_scalar_type(lookup_tables.max())).take(
        256 * table_idx + np.concatenate(random_bytes)[:num_samples]
    )


def subsample_counts(block: Block, fraction: float, *seeds: int) -> np.ndarray:
    """Sample each copy with probability ``fraction`` and return the number retained per row."""
    if fraction >= 1:
        return block.copies
    draws = block.uniform(*seeds)
    counts = (draws < fraction).astype(np.int64)
    repeated_idx = np.flatnonzero(block.copies > 1)
    for copies in np.unique(block.copies[repeated_idx]).tolist():
        row_idx = repeated_idx[block.copies[repeated_idx] == copies]
        support, cdf = _binomial_cdf(copies, fraction)
        counts[row_idx] = support[np.searchsorted(cdf, draws[row_idx])]
    return counts


@lru_cache(maxsize=1024)
def _poisson_lookup_table(mean: int) -> np.ndarray:
    support = _truncated_support(mean, math.inf)
    return support[
        np.searchsorted(_cdf_from_ratios(mean / support[1:]), _BYTE_QUANTILES)
    ]


@lru_cache(maxsize=1024)
def _binomial_cdf(trials: int, probability: float) -> tuple[np.ndarray, np.ndarray]:
    support = _truncated_support(trials * probability, trials)
    return support, _cdf_from_ratios(
        (trials - support[:-1]) / support[1:] * probability / (1 - probability)
    )


def _truncated_support(mean: float, upper_bound: float) -> np.ndarray:
    half_width = 8 * math.sqrt(mean) + 8
    return np.arange(
        int(max(mean - half_width, 0)), int(min(mean + half_width, upper_bound)) + 1
    )


def _cdf_from_ratios(ratios: np.ndarray) -> np.ndarray:
    """Build a CDF from the ratios of consecutive probabilities, P(k) / P(k - 1)."""
    log_probs = np.r_[0, np.cumsum(np.log(ratios))]
    cumulative = np.cumsum(np.exp(log_probs - log_probs.max()))
    return cumulative / cumulative[-1]
