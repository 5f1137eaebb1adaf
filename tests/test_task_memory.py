"""Check on synthetic data that a task holds only a few blocks in memory, regardless of partition size."""

import tracemalloc

import numpy as np
import pytest

from tallywell.learning import selectors
from tallywell.learning.families import FAMILIES
from tallywell.learning.gradient_boosting import BoostSettings
from tallywell.learning.matrices import Block, Matrices

BLOCKS_PER_TASK, ROWS = 40, 2000


@pytest.fixture
def watched(spark, monkeypatch):
    """Yield a two-partition matrix and fail if a task accumulates arrays in any pass over it or a derived matrix."""
    pass_count = spark.sparkContext.accumulator(0)
    violation_count = spark.sparkContext.accumulator(0)
    original_reader = Matrices._reader

    def make_block(block_id: int) -> Block:
        key = np.arange(ROWS) + block_id * ROWS
        x = np.asfortranarray(
            np.random.default_rng(block_id).integers(1, 4, (ROWS, 8)), float
        )
        return Block(key, (x[:, -1] - 1).astype(np.int8), np.ones(ROWS, np.int64), x)

    def trace_memory(partition):
        tracemalloc.start()
        usage = []
        for element in partition:
            usage.append(tracemalloc.get_traced_memory()[0])
            yield element
        tracemalloc.stop()
        pass_count.add(1)
        # Retaining just the row keys from the middle of a partition to its end would exceed this threshold.
        violation_count.add(
            int(
                min(usage[-len(usage) // 4 :]) - max(usage[: len(usage) // 2])
                > 8 * ROWS * BLOCKS_PER_TASK // 5
            )
        )

    def make_traced_reader(*args, **kwargs):
        read = original_reader(*args, **kwargs)
        return lambda partition: read(trace_memory(partition))

    monkeypatch.setattr(Matrices, "_reader", make_traced_reader)
    blocks_rdd = spark.sparkContext.range(2 * BLOCKS_PER_TASK, numSlices=2).map(
        make_block
    )
    yield Matrices.over(
        spark, blocks_rdd, {0: lambda held_out, block: None if held_out else block}, 3
    )
    assert pass_count.value > 0 and violation_count.value == 0


def assert_learns(matrices: Matrices, family: str, **settings) -> None:
    model = FAMILIES[family].fit(matrices, {0: settings})[0]
    assert model.probabilities(np.array([[1.0] * 8, [3.0] * 8])).argmax(
        axis=1
    ).tolist() == [0, 2]


def test_decision_tree_uses_bounded_memory(watched):
    assert_learns(watched, "decision_tree", depth=2)


def test_extra_trees_use_bounded_memory(watched):
    assert_learns(watched, "extra_trees", trees=3, depth=2, subset_features=False)


def test_leafwise_boosting_uses_bounded_memory(watched):
    assert_learns(watched, "leafwise_boosting", iterations=2, depth=1)


def test_regularised_boosting_uses_bounded_memory(watched):
    assert_learns(watched, "regularised_boosting", iterations=2, depth=1)


def test_recursive_boosted_selection_uses_bounded_memory(watched):
    settings = selectors.SelectorSettings(
        booster=BoostSettings(iterations=1, depth=1, min_gain=100)
    )
    assert selectors.select_features(watched, [0], "recursive_boosted", settings)[
        0
    ].tolist() == [7]


def test_linear_svm_uses_bounded_memory(watched):
    assert_learns(watched, "linear_svm", c=1e-4)
