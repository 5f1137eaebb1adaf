"""Approximate column profiles. Each takes a single scan and shuffles only fixed-size sketches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallywell.functions.answers import ordinal_decode
from tallywell.functions.sql import finite_or_null, literal, literals, quote
from tallywell.operators.profiling import QUARTILES, normalise_nan_and_zero

# 2**15 registers give a standard error of about 0.6%.
HLL_PRECISION_BITS = 15
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Tracking this many values keeps every estimated share accurate to about 0.2 percentage points.
MAX_TRACKED_VALUES = 2000


def aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_agg_expr: Callable[[str], str],
    name_col: str,
) -> DataFrame:
    """Return one row per column, with the aggregate ``build_agg_expr(column)`` in ``result``."""
    wide_df = df.selectExpr(
        f"array({', '.join(map(build_agg_expr, columns))}) AS results"
    )
    long_df = wide_df.selectExpr("posexplode(results) AS (column_no, result)")
    return long_df.selectExpr(
        f"{ordinal_decode('column_no', columns)} AS {name_col}", "result"
    )


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's exact non-null count and a HyperLogLog estimate of its distinct count."""
    dtypes = dict(df.dtypes)

    def build_agg_expr(name: str) -> str:
        value = normalise_nan_and_zero(name, dtypes[name])
        # Hash first to support every data type and to count empty strings, which the sketch would skip.
        sketch = f"hll_sketch_agg(if({value} IS NULL, NULL, xxhash64({value})), {HLL_PRECISION_BITS})"
        return f"struct(count({value}) AS non_null_count, hll_sketch_estimate({sketch}) AS distinct_estimate)"

    return aggregate_per_column(df, columns, build_agg_expr, "column_name").select(
        "column_name", "result.*"
    )


def estimate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact count and range and the approximate quartiles of each column's finite values."""

    def build_agg_expr(name: str) -> str:
        value = finite_or_null(quote(name))
        quartiles = f"approx_percentile({value}, array({literals(QUARTILES.values())}), {QUANTILE_ACCURACY})"
        return f"struct(count({value}) AS n, min({value}) AS low, {quartiles} AS quartiles, max({value}) AS high)"

    return aggregate_per_column(df, columns, build_agg_expr, "feature").selectExpr(
        "feature",
        "result.n",
        "result.low AS min_value",
        *(f"result.quartiles[{i}] AS {name}" for i, name in enumerate(QUARTILES)),
        "result.high AS max_value",
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float, tolerance: float = 0.005
) -> DataFrame:
    """Find strings in at least ``min_support`` of a column's non-null rows; slightly rarer values may also appear."""
    threshold = min_support - tolerance

    def build_agg_expr(name: str) -> str:
        column = quote(name)
        top_k = f"approx_top_k({column}, {int(1 / threshold) + 1}, {MAX_TRACKED_VALUES}) FILTER (WHERE {column} IS NOT NULL)"
        return f"struct(count({column}) AS total, {top_k} AS top)"

    return (
        aggregate_per_column(df, columns, build_agg_expr, "column_name")
        .selectExpr(
            "column_name", "result.total", "inline(result.top) AS (answer, estimate)"
        )
        .selectExpr(
            "column_name", "answer", "try_divide(estimate, total) AS share_estimate"
        )
        .filter(f"share_estimate >= {literal(threshold)}")
    )
