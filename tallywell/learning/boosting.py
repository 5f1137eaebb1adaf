"""Training loop shared by gradient boosting and AdaBoost.

Each row's margins are cached alongside its binned features and refreshed every few passes.
Between refreshes, tasks add the output of the latest trees on the fly.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from contextlib import closing
from functools import partial
from typing import Any, NamedTuple

import numpy as np

from tallywell.explain.ensemble import TreeEnsemble
from tallywell.learning.bins import bin_matrices
from tallywell.learning.growth import TreeGrowthState, TreeModel
from tallywell.learning.matrices import Block, Matrices, Name

PASSES_PER_REFRESH = 12
REFRESHES_PER_CHECKPOINT = 8


class _BlockState(NamedTuple):
    """A block with its margins as of ``iteration``, and its row statistics for the next iteration."""

    iteration: int
    block: Block
    statistics: np.ndarray


class Booster(ABC):
    """Training state of one boosted model. Its settings must define ``iterations`` and ``bins``.

    ``recent`` holds the trees that have not yet been applied to the cached margins.
    """

    def __init__(
        self, settings: Any, cuts_per_feature: np.ndarray, class_sizes: np.ndarray
    ):
        self.settings = settings
        self.cuts_per_feature = cuts_per_feature
        self.class_sizes = class_sizes
        self.iteration = 0
        self.recent: list[TreeEnsemble] = []
        self.gains = np.zeros(len(cuts_per_feature))
        self.growth = self.new_growth()
        self._parent_sums: np.ndarray | None = None
        self._rounds: dict[int, _BlockState] = {}

    def __getstate__(self) -> dict:
        """Exclude the task-local block state cache from serialisation."""
        return self.__dict__ | {"_rounds": {}}

    @classmethod
    def fit(
        cls, matrices: Matrices, settings: Mapping[Name, Any]
    ) -> dict[Name, TreeModel]:
        """Fit one model per matrix. Each pass grows all models in the same lane by one tree level."""
        return matrices.in_lanes(
            settings,
            partial(
                cls._fit_together, max(config.bins for config in settings.values())
            ),
        )

    @abstractmethod
    def new_growth(self) -> TreeGrowthState:
        """Create a growth state with the root nodes of this iteration's trees."""

    @abstractmethod
    def row_statistics(self, block: Block) -> np.ndarray:
        """Return an array of shape (trees, statistics, rows), summed over each row's copies in this iteration."""

    @abstractmethod
    def split(self, sums: np.ndarray) -> None:
        """Split the current batch of nodes, given left-child sums of shape (statistics, candidate splits)."""

    @abstractmethod
    def grown_trees(self) -> TreeEnsemble:
        """Return this iteration's completed trees with their leaf values."""

    @abstractmethod
    def model(self, trees: TreeEnsemble) -> TreeModel:
        """Build the final model from the trees of all iterations."""

    @property
    def finished(self) -> bool:
        return self.iteration >= self.settings.iterations

    @property
    def importances(self) -> np.ndarray:
        return self.gains / (self.gains.sum() or 1)

    def hand_over_recent(self) -> list[TreeEnsemble]:
        recent, self.recent = self.recent, []
        return recent

    def measure(self, block: Block, recurs: bool = False) -> np.ndarray:
        """Compute histogram sums per candidate split, skipping each larger sibling, which ``advance`` derives.

        Row statistics are cached only if ``recurs`` is set, meaning that the same task will reuse the block.
        """
        larger_siblings, _, _ = self.growth.sibling_pairs()
        state = self._round(block)
        if recurs:
            self._rounds[id(block)] = state
        return self.growth.passing_sums(
            block.x, state.statistics, skipped=larger_siblings
        )

    def advance(self, sums: np.ndarray) -> "Booster":
        """Grow the trees by one level and start the next iteration if they are complete."""
        if self.growth.tries_all:
            larger_siblings, smaller_siblings, parents = self.growth.sibling_pairs()
            node_sums = sums.reshape(len(sums), len(self.growth.batch), -1).copy()
            if len(larger_siblings):
                node_sums[:, larger_siblings] = (
                    self._parent_sums[:, parents] - node_sums[:, smaller_siblings]
                )
            self._parent_sums, sums = node_sums, node_sums.reshape(sums.shape)
        self.split(sums)
        if self.growth.finished:
            self.recent.append(self.grown_trees())
            self.gains = self.gains + self.growth.gains_by_feature().sum(axis=0)
            self.iteration += 1
            self.growth, self._parent_sums = self.new_growth(), None
        if self.finished:
            self._rounds.clear()
        return self

    def _round(self, block: Block) -> _BlockState:
        """Return the block's current state. A task that runs several passes computes it once per iteration."""
        state = self._rounds.get(id(block))
        if not state or state.iteration < self.iteration:
            base_block = state.block if state else block
            pending_trees = (
                self.recent[state.iteration - self.iteration :]
                if state
                else self.recent
            )
            updated_block = _with_margins(
                pending_trees, len(self.class_sizes), base_block
            )
            state = _BlockState(
                self.iteration, updated_block, self.row_statistics(updated_block)
            )
        return state

    @classmethod
    def _fit_together(
        cls, num_bins: int, matrices: Matrices, settings: Mapping[Name, Any]
    ) -> dict[Name, TreeModel]:
        binned, bins = bin_matrices(matrices, settings, num_bins)
        # When all passes run in a single job, margins stay in its task and need no refresh.
        is_single_job = matrices.stored.getNumPartitions() <= 1
        passes = math.inf if is_single_job else PASSES_PER_REFRESH
        measure = partial(cls.measure, recurs=is_single_job)
        with closing(_MarginCache(binned.materialised(bins))) as cache:
            class_sizes = cache.matrices.aggregate(
                dict.fromkeys(bins, binned.classes), _count_rows_per_class
            )
            unfinished = {
                name: cls(
                    settings[name], bins[name].cuts_per_feature, class_sizes[name]
                )
                for name in bins
            }
            boosters = {}
            while unfinished:
                boosters |= cache.matrices.iterate(
                    unfinished, measure, cls.advance, passes=passes
                )
                if unfinished := {
                    name: booster
                    for name, booster in boosters.items()
                    if not booster.finished
                }:
                    cache.absorb(
                        {
                            name: booster.hand_over_recent()
                            for name, booster in unfinished.items()
                        }
                    )
        trees = {
            name: TreeEnsemble.join(cache.absorbed(name) + booster.recent)
            for name, booster in boosters.items()
        }
        return {
            name: booster.model(bins[name].decode(trees[name]))
            for name, booster in boosters.items()
        }


class _MarginCache:
    """Cache of the training rows and their margins. Each refresh derives a new cache from the previous one."""

    def __init__(self, binned: Matrices):
        self.matrices = binned.persist()
        self._caches = [binned.stored]
        self._refreshes: list[Mapping[Name, list[TreeEnsemble]]] = []

    def absorb(self, trees: Mapping[Name, list[TreeEnsemble]]) -> None:
        """Add the trees' output to the margins of the named matrices and drop all other matrices."""
        self._refreshes.append(trees)
        transforms = {
            name: (name, partial(_with_margins, new_trees, self.matrices.classes))
            for name, new_trees in trees.items()
        }
        should_checkpoint = len(self._refreshes) % REFRESHES_PER_CHECKPOINT == 0
        self.matrices = (
            self.matrices.derive(transforms)
            .materialised(transforms)
            .persist(checkpoint=should_checkpoint)
        )
        # The next pass materialises the new cache from its parent, so only older caches can be unpersisted.
        self._caches.append(self.matrices.stored)
        if len(self._caches) > 2:
            self._caches.pop(0).unpersist()

    def absorbed(self, name: Name) -> list[TreeEnsemble]:
        return [trees for refresh in self._refreshes for trees in refresh.get(name, [])]

    def close(self) -> None:
        for rdd in self._caches:
            rdd.unpersist()


def _count_rows_per_class(classes: int, block: Block) -> np.ndarray:
    return np.bincount(block.label, block.copies, classes)


def _with_margins(trees: Sequence[TreeEnsemble], classes: int, block: Block) -> Block:
    margins = (
        np.zeros((classes, len(block.key))) if block.margins is None else block.margins
    )
    return block._replace(
        margins=(
            margins + TreeEnsemble.join(trees).output(block.x).T if trees else margins
        )
    )
