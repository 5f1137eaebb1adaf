import pytest
from pyspark.sql.functions import desc

from tallywell.operators.partitioning import (
    SLICE_COLUMN,
    collect_at_most,
    with_cumulative_aggregates,
    with_range_slices,
    lookup,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where half the rows have key 0 and a quarter have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id % 100 END"
    return spark.range(2000).selectExpr(
        "id", f"{key_expr} AS key", "nullif(id * 7 % 13, 0) AS value"
    )


def test_cumulative_aggregates_match_window_functions(skewed, many_partitions):
    running_aggs = {"so_far": ("sum", "value"), "peak": ("max", "value * id")}
    total_aggs = {"lowest": ("min", "value - id")}
    expected_df = skewed.selectExpr(
        "*",
        "sum(value) OVER (PARTITION BY key ORDER BY id DESC) AS so_far",
        "max(value * id) OVER (PARTITION BY key ORDER BY id DESC) AS peak",
        "min(value - id) OVER (PARTITION BY key) AS lowest",
    )
    assert_same_rows(
        with_cumulative_aggregates(
            skewed, ["key"], [desc("id")], running_aggs, total_aggs
        ),
        expected_df,
    )


def test_hot_key_is_distributed_across_slices(skewed):
    slice_sizes = (
        with_range_slices(skewed, ["key", "id"], 8)
        .groupBy(SLICE_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 2000 / 5


@pytest.mark.parametrize("size", [None, 2**40], ids=["broadcast", "salted"])
def test_lookup_matches_null_safe_left_join(spark, skewed, size):
    lookup_df = spark.range(-1, 50).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS name"
    )
    expected_df = skewed.selectExpr(
        "*",
        "CASE WHEN key IS NULL THEN '-1' WHEN key < 50 THEN string(key) END AS name",
    )
    assert_same_rows(lookup(skewed, lookup_df, ["key"], "id", size), expected_df)


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_at_most(spark.range(4), 3, "things")
