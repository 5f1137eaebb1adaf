import math

import pytest

from tallywell.operators import cleaning
from tallywell.sources.inputs import create_local_frame
from tests.comparing import assert_same_rows


def test_dropping_missing_column_raises(spark):
    result_df, audit_df = cleaning.drop_columns_with_audit(
        spark.range(1).selectExpr("id", "1 AS extra"), {"extra": "unused"}
    )
    assert result_df.columns == ["id"] and audit_df.collect() == [("extra", "unused")]
    with pytest.raises(ValueError, match="extra"):
        cleaning.drop_columns_with_audit(result_df, {"extra": "unused"})


def test_mode_imputer_breaks_ties_with_smallest_value_for_column_type(spark):
    rows = [(10, "10", None), (9, "9", None), (None, None, None)]
    df = create_local_frame(spark, rows, "number bigint, digits string, empty double")
    assert cleaning.ModeImputer.fit(df, df.columns).transform(df).collect()[2] == (
        9,
        "10",
        None,
    )


def test_missing_value_check_reports_features_with_null_or_infinite_values(spark):
    df = create_local_frame(
        spark,
        [(1.0, 1.0, math.inf), (2.0, None, 1.0)],
        "whole double, holed double, wild double",
    )
    profile_df = cleaning.profile_features(df, df.columns)
    cleaning.check_missing_values(profile_df.filter("feature = 'whole'"))
    with pytest.raises(ValueError, match="holed, wild"):
        cleaning.check_missing_values(profile_df)
    with pytest.warns(UserWarning, match="holed, wild"):
        cleaning.check_missing_values(profile_df, tolerate=True)


def test_empty_selection_keeps_all_features(spark):
    df = spark.range(1).selectExpr("id", "1 AS a", "2 AS b")
    assert cleaning.drop_unselected_columns(df, ["a", "b"], ["b"]).columns == [
        "id",
        "b",
    ]
    assert cleaning.drop_unselected_columns(df, ["a", "b"], []).columns == [
        "id",
        "a",
        "b",
    ]


def test_deduplicates_with_bounded_partition_size(spark, monkeypatch):
    column_exprs = [
        "if(id < 1000, NULL, id div 2) AS a",
        "if(id % 2 = 0, 0D, -0D) AS b",
    ]
    df = spark.range(9000, numPartitions=1).selectExpr("id", *column_exprs)
    expected_df = df.groupBy("a", "b").agg({"id": "min"}).toDF("a", "b", "id")
    monkeypatch.setattr(cleaning, "TASK_ROWS", 300)
    deduped_df = cleaning.deduplicate_rows(df, "id")
    assert_same_rows(
        deduped_df,
        expected_df.selectExpr("id", "a", "b", "if(id = 0, 1000L, 2L) AS group_size"),
    )
    assert max(deduped_df.rdd.glom().map(len).collect()) <= 300


@pytest.mark.parametrize("limit", [0, 100])
def test_removed_rows_match_anti_join_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(cleaning, "BROADCAST_KEYS", limit)
    df = spark.range(40).selectExpr("nullif(id div 2, 7) AS key", "id")
    filtered_df = df.filter("id >= 10")
    assert_same_rows(
        cleaning.removed_rows(df, filtered_df, "key"),
        df.join(filtered_df, "key", "left_anti"),
    )
