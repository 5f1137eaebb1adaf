from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException

from tallywell import questionnaire as q
from tallywell.functions import answers, lists, times
from tallywell.functions.sql import array_literal, literal
from tallywell.sources.inputs import create_local_frame
from tests.awkward import EDGE_CASE_STRINGS


def assert_expression_results(
    spark, expression: str, expected: dict, data_type: str = "string"
) -> None:
    """Assert that the expression maps each key of `expected`, passed as column `x`, to its value."""
    input_df = create_local_frame(
        spark, [(value,) for value in expected], f"x {data_type}"
    )
    assert dict(input_df.selectExpr("x", expression).collect()) == expected


def test_literals_round_trip(spark):
    values = [*EDGE_CASE_STRINGS, 0.1, -1e-300, float("inf"), -7, True]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert (
        spark.range(1).selectExpr(array_literal(EDGE_CASE_STRINGS, "string")).first()[0]
        == EDGE_CASE_STRINGS
    )


def test_parse_timestamp_handles_am_pm_and_seconds_in_non_utc_session(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        expected = {
            "2020/06/09 12:05:31 am CEST": datetime(2020, 6, 9, 0, 5, 31),
            "2020/06/09 12:05:37 PM CEST": datetime(2020, 6, 9, 12, 5, 37),
            "2020/03/29 02:30:00 am CET": datetime(2020, 3, 29, 2, 30),
            "2021/02/29 1:00:00 pm CET": None,
            "2020/06/09 1:00:00 pm": None,
        }
        assert_expression_results(spark, times.parse_timestamp_12h("x"), expected)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_bed_times_before_1pm_roll_over_to_next_day(spark):
    expected = {
        "11:30pm": 1410,
        "12:00am": 1440,
        "12:59pm": 2219,
        "1:00pm": 780,
        "21:30": None,
        None: None,
    }
    assert_expression_results(
        spark, times.bed_minute(times.parse_minute_of_day_12h("x")), expected
    )


def test_age_uses_average_year_length(spark):
    expected = {
        date(2011, 1, 1): 0,
        date(2011, 1, 2): 1,
        date(2020, 1, 1): 9,
        date(2009, 12, 31): -1,
    }
    assert_expression_results(
        spark, times.age_in_years("DATE '2010-01-01'", "x"), expected, "date"
    )


def test_bucket_lower_bounds_are_inclusive(spark):
    expected = {0: None, 1: 1, 191: 1, 192: 2, 1909: 10, 1910: None}
    assert_expression_results(
        spark,
        answers.bucket("x", q.AREA_CUT_POINTS["area_decile"], q.AREA_RANK_RANGE),
        expected,
        "int",
    )


def test_truncate_to_bigint_returns_null_on_overflow(spark):
    expected = {
        9.9: 9,
        -0.9: 0,
        2.0**63: None,
        -(2.0**63): -(2**63),
        float("inf"): None,
    }
    assert_expression_results(
        spark, answers.truncate_to_bigint("x"), expected, "double"
    )


def test_recode_nulls_keeps_or_raises_on_unmapped_answers(spark):
    codes = {"0 days": "none"}
    assert_expression_results(
        spark, answers.recode("x", codes), {"0 days": "none", "O days": None}
    )
    assert_expression_results(
        spark,
        answers.recode("x", codes, "keep"),
        {"0 days": "none", "O days": "O days"},
    )
    assert_expression_results(
        spark, answers.recode("x", codes, "error"), {"0 days": "none", None: None}
    )
    with pytest.raises(SparkRuntimeException, match="Unmapped answer: O days"):
        assert_expression_results(
            spark, answers.recode("x", codes, "error"), {"O days": None}
        )


def test_whitespace_is_trimmed_from_list_but_not_tokens(spark):
    assert_expression_results(
        spark,
        lists.has_token("x", "a"),
        {" a;b": 1, "b;a\n": 1, "b; a": 0, "A": 0, None: None},
    )
    assert_expression_results(
        spark, lists.token_count("x"), {"": 1, ";": 2, "\xe9;b;": 3, None: None}
    )
