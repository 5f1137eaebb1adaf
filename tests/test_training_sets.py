import math
from dataclasses import replace

import numpy as np
from tallywell.learning.matrices import Block, Matrices
from tallywell.plans.prepare import prepare_rows


def test_fits_with_stored_columns_select_rows_once_per_training_set(spark):
    selector_calls = spark.sparkContext.accumulator(0)
    block = Block(np.arange(4), np.zeros(4, int), np.ones(4, int), np.ones((4, 1)))
    row_selectors = dict.fromkeys(
        range(2), lambda held_out, rows: selector_calls.add(1) or rows
    )
    training_sets = replace(
        Matrices.over(
            spark, spark.sparkContext.parallelize([block], 1), row_selectors, 1
        ),
        lanes=1,
    )
    fits = training_sets.derive(
        {fit: (fit % 2, lambda rows: rows) for fit in range(6)}
    ).with_stored_columns({})
    assert fits.aggregate(
        dict.fromkeys(range(6)), lambda _, rows: len(rows.key)
    ) == dict.fromkeys(range(6), 4)
    assert selector_calls.value == 2
