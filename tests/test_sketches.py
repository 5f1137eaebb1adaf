"""Check that the approximate profiles stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from tallywell.queries import profiles


@pytest.fixture(scope="module")
def answers(awkward_tables):
    responses = pd.read_parquet(f"{awkward_tables}/responses.parquet")
    return responses[responses.use_questionnaire == "Yes"].drop(
        columns="use_questionnaire"
    )


def test_distinct_counts(spark, awkward_tables, answers):
    rows = profiles.approx_distinct_counts(spark, awkward_tables).collect()
    assert [row.column_name for row in rows] == list(answers)
    for name, non_null_count, estimate in rows:
        assert non_null_count == answers[name].count()
        assert estimate == pytest.approx(answers[name].nunique(), rel=0.02)


def test_frequent_answers(spark, awkward_tables, answers):
    estimated_shares = {
        (name, answer): share
        for name, answer, share in profiles.approx_frequent_answers(
            spark, awkward_tables
        ).collect()
    }
    text_df = answers.select_dtypes(object)
    exact_shares = {
        (name, answer): share
        for name in text_df
        for answer, share in text_df[name].value_counts(normalize=True).items()
    }
    assert {
        key for key, share in exact_shares.items() if share >= 0.05
    } <= estimated_shares.keys()
    assert all(
        exact_shares[key] >= 0.04 and abs(exact_shares[key] - estimate) <= 0.01
        for key, estimate in estimated_shares.items()
    )


def test_quartiles(spark, awkward_tables):
    df = pd.read_parquet(f"{awkward_tables}/feature_rows.parquet")
    for feature, n, minimum, *quartiles, maximum in profiles.approx_feature_quartiles(
        spark, awkward_tables
    ).collect():
        values = np.sort(df[feature][np.isfinite(df[feature])])
        assert (n, minimum, maximum) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.25, 0.5, 0.75), quartiles):
            assert (
                estimate
                in values[np.abs(np.arange(1, n + 1) - quantile * n) <= 0.001 * n + 1]
            )
