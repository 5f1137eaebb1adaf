"""Feature binning: candidate split thresholds for trees, computed from all rows."""

from collections.abc import Iterable
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.learning.matrices import Block, Matrices, Name

MAX_BINS = 255
MAX_CELLS = 4096


class Distribution(NamedTuple):
    """Mergeable histogram of a column, stored as sorted cells with a minimum, maximum and weight each.

    With up to ``MAX_CELLS`` distinct values, each gets its own cell. Beyond that, values share a cell if they
    differ only in their lowest ``blur`` bits. The result is independent of how the rows are partitioned.
    """

    lows: np.ndarray
    highs: np.ndarray
    weights: np.ndarray
    blur: int = 0

    @classmethod
    def of(cls, values: np.ndarray, weights: np.ndarray) -> "Distribution":
        distinct, cell_idx = np.unique(values, return_inverse=True)
        distinct = distinct.astype(float) + 0.0
        return cls(distinct, distinct, np.bincount(cell_idx, weights))._coarsened()

    def merge(self, other: "Distribution") -> "Distribution":
        order = np.argsort(np.r_[self.lows, other.lows])
        merged_fields = (
            np.concatenate(pair)[order] for pair in zip(self[:3], other[:3])
        )
        return Distribution(*merged_fields, max(self.blur, other.blur))._coarsened()

    def cells_at(self, quantiles: np.ndarray | float) -> np.ndarray:
        """Return the indices of the cells that contain the given weighted quantiles."""
        return np.searchsorted(np.cumsum(self.weights), quantiles * self.weights.sum())

    def _coarsened(self) -> "Distribution":
        bits = self.lows.view(np.uint64)
        bit_diffs = bits[1:] ^ bits[:-1]
        ignored_bits = self.blur
        if len(bit_diffs) >= MAX_CELLS:
            ignored_bits = max(
                ignored_bits,
                int(np.partition(bit_diffs, -MAX_CELLS)[-MAX_CELLS]).bit_length(),
            )
        starts = np.flatnonzero(np.r_[True, bit_diffs >> ignored_bits > 0])
        highs = np.maximum.reduceat(self.highs, starts)
        weights = np.add.reduceat(self.weights, starts)
        return Distribution(self.lows[starts], highs, weights, ignored_bits)


@dataclass(frozen=True)
class Bins:
    """Upper bin ``edges`` for each feature, padded with infinity."""

    edges: np.ndarray

    @classmethod
    def of(cls, num_bins: int, distributions: list[Distribution]) -> "Bins":
        """Build approximate quantile bins. Low-cardinality features get one bin per value, however rare."""
        edges = np.full((len(distributions), num_bins), np.inf)
        for feature, dist in enumerate(distributions):
            last_cell = len(dist.lows) - 1
            cut_idx = np.arange(last_cell)
            if last_cell >= num_bins:
                cells, quantile_counts = np.unique(
                    dist.cells_at(np.arange(1, num_bins) / num_bins), return_counts=True
                )
                # Also cut below any value that spans several quantiles, so that it gets its own bin.
                cut_idx = np.intersect1d(
                    np.r_[cells, cells[quantile_counts > 1] - 1], cut_idx
                )
            edges[feature, : len(cut_idx)] = (
                dist.highs[cut_idx] / 2 + dist.lows[cut_idx + 1] / 2
            )
        return cls(edges)

    def encode(self, block: Block) -> Block:
        bin_indices = np.zeros(block.x.shape[::-1], np.uint8)
        for binned_column, column, edges in zip(
            bin_indices, np.ascontiguousarray(block.x.T), self.edges
        ):
            (column > edges[edges < np.inf, None]).sum(
                axis=0, dtype=np.uint8, out=binned_column
            )
        return block._replace(x=bin_indices.T)

    @property
    def cuts_per_feature(self) -> np.ndarray:
        return (self.edges < np.inf).sum(axis=1)

    def take(self, features: np.ndarray) -> "Bins":
        return Bins(self.edges[features])

    def decode(self, trees: TreeEnsemble) -> TreeEnsemble:
        """Convert the trees' split thresholds from bin indices to feature values."""
        bin_indices = np.where(trees.is_leaf, 0, trees.threshold).astype(int)
        return replace(
            trees,
            threshold=np.where(
                trees.is_leaf, 0.0, self.edges[trees.feature, bin_indices]
            ),
        )


def bin_matrices(
    matrices: Matrices, names: Iterable[Name], num_bins: int
) -> tuple[Matrices, dict[Name, Bins]]:
    """Encode the named matrices as one-byte bin indices and return them with their bins."""
    if not 2 <= num_bins <= MAX_BINS:
        raise ValueError(f"The number of bins must lie between 2 and {MAX_BINS}.")
    bins = matrices.aggregate(
        dict.fromkeys(names, num_bins),
        measure=lambda _, block: [
            Distribution.of(column, block.copies) for column in block.x.T
        ],
        merge=lambda a, b: list(map(Distribution.merge, a, b)),
        finish=Bins.of,
    )
    return (
        matrices.derive(
            {name: (name, matrix_bins.encode) for name, matrix_bins in bins.items()}
        ),
        bins,
    )
