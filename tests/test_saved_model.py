"""Check the model saved as a table of terms against a reference evaluation of that table."""

import numpy as np
import pandas as pd
import pytest
from tallywell.operators.vectors import map_features
from tallywell.queries import preparation_sql
from tallywell.queries.tables_sql import REQUESTS_CTE
from tallywell.questionnaire import CLASSES
from tests.comparing import get_query_plan

SHARES, WEIGHTS = ([f"{prefix}_{k}" for k in range(4)] for prefix in "pw")
DERIVED_COLUMNS_SQL = ", ".join(
    [
        preparation_sql.AREA_COLUMNS,
        preparation_sql.CALENDAR_COLUMNS,
        preparation_sql.SLEEP_COLUMNS,
        preparation_sql.CODE_COLUMNS,
        preparation_sql.CONTACT_AND_PLAY_COLUMNS,
        preparation_sql.BREAKFAST_COLUMNS,
    ]
)
MINUTE_OF_DAY_SQL = """CASE WHEN regexp_full_match({0}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
    THEN 60 * {0}[1:2]::INT + {0}[4:5]::INT END"""
FORM_ANSWERS_SQL = f"""{REQUESTS_CTE}, answers AS (
    SELECT requests.* REPLACE (fruitveg_ytd::VARCHAR AS fruitveg_ytd), request_id AS response_id,
        area_rank::VARCHAR AS area_rank, requested_at AS submitted_at, {MINUTE_OF_DAY_SQL.format("sleeptime_ytd")} AS bed,
        bed + if(bed < 780, 1440, 0) AS sleep_minute, {MINUTE_OF_DAY_SQL.format("awaketime_today")} + 1440 AS awake_minute
    FROM requests LEFT JOIN areas USING (area_code)
)"""


def evaluate_term(term, row: dict) -> float:
    value = row[term.source.replace("_code", "_minute")]
    if value is None:
        return term.null_value
    if term.source.endswith("_code"):
        value = sum(term.minutes < value)
    if term.encoding == "lookup":
        return dict(zip(term.levels, term.level_values)).get(
            str(value), term.other_value
        )
    return (
        value
        if term.encoding == "number"
        else getattr(np, term.encoding)(2 * np.pi * value / term.period)
    )


def assert_predictions(actual: pd.DataFrame, margins: pd.DataFrame) -> None:
    assert list(actual.index) == list(margins.index)
    assert list(actual.predicted) == [
        CLASSES[k] for k in margins.to_numpy().argmax(axis=1)
    ]
    log_probs = -np.logaddexp(0, -margins.to_numpy())
    np.testing.assert_allclose(
        actual[SHARES],
        np.exp(log_probs - np.logaddexp.reduce(log_probs, axis=1)[:, None]),
        atol=1e-9,
    )


def test_passthrough_features_are_sent_to_python_once(spark):
    df = spark.createDataFrame([(1.5, 2, 4.0)], "a double, b int, c double")
    mapped_df = map_features(
        df, ["c", "a", "b"], lambda x: [x @ [1, 10, 100]], "total double", ["b", "a"]
    )
    assert mapped_df.collect() == [(2, 1.5, 219.0)]
    assert (
        get_query_plan(mapped_df)
        .partition("MapInArrow run(")[2]
        .partition(")")[0]
        .count("#")
        == 4
    )
