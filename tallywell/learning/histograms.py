"""Aggregate row statistics into per-node histograms and derive the left-child sums of every candidate split.

Both aggregation functions take the binned rows ``x`` and, per tree, each row's node ``positions`` (-1 for none)
and ``statistics``. They return an array of shape (statistics, splits), where each node's first entry is its total.
"""

from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np

BUNDLE_BINS = 256


class _FeatureBundle(NamedTuple):
    """Features whose bin indices are packed into one mixed-radix code.

    ``passes`` indicates which codes go to the left child for each candidate split in ``options``.
    """

    features: np.ndarray
    place_values: np.ndarray
    options: np.ndarray
    passes: np.ndarray


def sums_for_shared_candidates(
    x: np.ndarray,
    positions: np.ndarray,
    statistics: Iterable[np.ndarray],
    candidates: np.ndarray,
    cuts: np.ndarray,
) -> np.ndarray:
    """Compute left-child sums when all nodes have the same candidate features.

    Low-cardinality features share a histogram, which reduces the number of updates per row.
    """
    values = np.stack(list(statistics), axis=1)
    active_idx = np.flatnonzero((positions >= 0) & (values != 0).any(axis=0))
    row_idx = active_idx - active_idx // len(x) * len(x)
    node_idx = positions.take(active_idx)
    values = (
        values.reshape(len(values), -1)
        .take(active_idx, axis=1)
        .astype(float, copy=False)
    )
    n_nodes = len(candidates)
    features = candidates[0]
    bin_offsets = node_idx * BUNDLE_BINS
    sums = np.zeros((len(values), n_nodes, 1 + cuts[features].sum()))
    packed_stats = _pack_complex_pairs(values)
    sums[:, :, 0] = _sum_by_bin(node_idx, packed_stats, n_nodes)
    for bundle in _bundle_features(tuple(cuts[features].tolist())):
        codes = (x.T[features[bundle.features]] * bundle.place_values[:, None]).sum(
            axis=0, dtype=np.uint8
        )
        bins = bin_offsets + codes.take(row_idx)
        histogram = _sum_by_bin(bins, packed_stats, n_nodes * BUNDLE_BINS)
        sums[:, :, bundle.options] = (
            histogram.reshape(len(values), n_nodes, BUNDLE_BINS) @ bundle.passes
        )
    return sums.reshape(len(values), -1)


def sums_for_own_candidates(
    x: np.ndarray,
    positions: np.ndarray,
    statistics: Iterable[np.ndarray],
    candidates: np.ndarray,
    cuts: np.ndarray,
) -> np.ndarray:
    """Compute left-child sums when each node has its own small subset of candidate features.

    Each row updates one bin per candidate feature of its node.
    """
    n_bins = cuts[candidates] + 1
    features_per_node = candidates.shape[1]
    bin_offsets = np.cumsum(n_bins).reshape(n_bins.shape) - n_bins
    codes = x.ravel(order="F")
    column_offsets = candidates * np.intp(len(x))
    histogram = None
    for position, values in zip(positions, statistics):
        histogram = (
            np.zeros((len(values), n_bins.sum())) if histogram is None else histogram
        )
        rows = np.flatnonzero((position >= 0) & values.any(axis=0))
        bins = bin_offsets.take(position[rows], axis=0)
        bins += codes.take(column_offsets.take(position[rows], axis=0) + rows[:, None])
        for sums, value in zip(histogram, values):
            np.add.at(sums, bins.ravel(), value[rows].repeat(features_per_node))

    prefix_sums = np.cumulative_sum(histogram, axis=1, include_initial=True)
    sizes = np.insert(n_bins - 1, 0, 1, axis=1).ravel()
    starts = np.insert(bin_offsets, 0, bin_offsets[:, 0], axis=1).ravel().repeat(sizes)
    first_ends = (
        np.insert(bin_offsets + 1, 0, bin_offsets[:, 0] + n_bins[:, 0], axis=1)
        .ravel()
        .repeat(sizes)
    )
    return prefix_sums.take(
        first_ends + concat_aranges(sizes), axis=1
    ) - prefix_sums.take(starts, axis=1)


def concat_aranges(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``np.arange(n)`` for each ``n`` in ``lengths``."""
    return np.arange(lengths.sum()) - (np.cumsum(lengths) - lengths).repeat(lengths)


def _pack_complex_pairs(values: np.ndarray) -> list[np.ndarray]:
    """Pack pairs of statistics into complex numbers, so that one bin update accumulates both."""
    pairs = [
        np.stack(pair, axis=1).view(complex).ravel()
        for pair in zip(values[::2], values[1::2])
    ]
    return [*pairs, *values[2 * len(pairs) :]]


def _sum_by_bin(
    bins: np.ndarray, packed_stats: list[np.ndarray], n_bins: int
) -> np.ndarray:
    """Sum the packed statistics into a histogram of shape (statistics, bins)."""
    histogram = []
    for values in packed_stats:
        np.add.at(sums := np.zeros(n_bins, values.dtype), bins, values)
        histogram += [sums.real, sums.imag] if np.iscomplexobj(sums) else [sums]
    return np.array(histogram)


@lru_cache(maxsize=1024)
def _bundle_features(cuts_per_feature: tuple[int, ...]) -> list[_FeatureBundle]:
    """Pack the features into bundles using first-fit decreasing on their number of bins."""
    cuts = np.array(cuts_per_feature)
    groups = []
    sizes = []
    for feature in np.argsort(-cuts, kind="stable")[: np.count_nonzero(cuts)].tolist():
        n_bins = cuts_per_feature[feature] + 1
        group_idx = next(
            (i for i, size in enumerate(sizes) if size * n_bins <= BUNDLE_BINS),
            len(sizes),
        )
        if group_idx == len(sizes):
            groups.append([])
            sizes.append(1)
        groups[group_idx].append((feature, sizes[group_idx]))
        sizes[group_idx] *= n_bins

    split_offsets = 1 + np.cumsum(cuts) - cuts
    bundles = []
    for features, place_values in (np.array(group).T for group in groups):
        bundle_cuts = cuts[features]
        split_idx = split_offsets[features].repeat(bundle_cuts) + concat_aranges(
            bundle_cuts
        )
        bundles.append(
            _FeatureBundle(
                features,
                place_values.astype(np.uint8),
                split_idx,
                _build_code_pass_matrix(tuple(bundle_cuts.tolist())),
            )
        )
    return bundles


@lru_cache(maxsize=1024)
def _build_code_pass_matrix(cuts_per_digit: tuple[int, ...]) -> np.ndarray:
    """Build a (codes, splits) indicator matrix of the codes that go to the left child of each split.

    Bundles of the same shape share the cached result, even across feature matrices.
    """
    cuts = np.array(cuts_per_digit)
    digits = (
        np.arange(BUNDLE_BINS)[:, None]
        // (np.cumprod(cuts + 1) // (cuts + 1))
        % (cuts + 1)
    )
    return (digits.repeat(cuts, axis=1) <= concat_aranges(cuts)).astype(float)
