import random

import numpy as np
import pytest

from tallywell.operators import encoders
from tallywell.plans import prepare
from tallywell.sources.inputs import create_local_frame
from tallywell.sources.state import to_json


def test_contrast_matrices_for_three_levels():
    expected = {
        "helmert": [[-1, -1], [1, -1], [0, 2]],
        "deviation": [[1, 0], [0, 1], [-1, -1]],
        "backward": np.array([[-2, -1], [1, -1], [1, 2]]) / 3,
        "polynomial": np.array([[-1, 1], [0, -2], [1, 1]]) / np.sqrt([2, 6]),
    }
    for kind, matrix in expected.items():
        np.testing.assert_allclose(
            encoders.contrast_matrix(kind, 3), matrix, atol=1e-12
        )
        assert encoders.contrast_matrix(kind, 1).shape == (1, 0)


@pytest.mark.parametrize("levels", [2, 8, 200])
def test_polynomial_contrasts_match_gram_schmidt(levels):
    basis = [np.full(levels, levels**-0.5)]
    points = np.linspace(-1, 1, levels)
    for _ in range(levels - 1):
        column = points * basis[-1]
        for _ in range(2):
            column -= np.array(basis).T @ (np.array(basis) @ column)
        basis.append(column / np.linalg.norm(column))
    np.testing.assert_allclose(
        encoders.contrast_matrix("polynomial", levels), np.array(basis[1:]).T, atol=1e-9
    )


def test_category_at_exactly_five_percent_is_not_rare(spark):
    values = (
        ["common"] * 85
        + ["borderline"] * 5
        + [f"single {i}" for i in range(10)]
        + [None] * 50
    )
    df = create_local_frame(spark, [(value,) for value in values], "x string")
    grouped_df = encoders.RareGrouper.fit(df, ["x"]).transform(df)
    assert dict(grouped_df.groupBy("x").count().collect()) == {
        "common": 85,
        "borderline": 5,
        "Rare": 10,
        None: 50,
    }
