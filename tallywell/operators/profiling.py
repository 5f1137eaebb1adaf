"""Exact column profiles.

``count_values`` reduces any number of columns to one long-format table of counts in a single scan
and shuffle. The other profiles are computed from that table without rescanning the input.
"""

from collections.abc import Mapping, Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from tallywell.functions.answers import ordinal_decode
from tallywell.functions.lists import tokens
from tallywell.functions.sql import (
    aggregate,
    is_finite,
    literal,
    literals,
    project,
    quote,
)
from tallywell.operators.partitioning import with_cumulative_aggregates, with_row_number
from tallywell.sources.inputs import create_local_frame

LOW_CARDINALITY_THRESHOLD = 50
PROBE_ROWS = 5000
QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
FLOAT_TYPES = ("float", "double")
NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", *FLOAT_TYPES)


def normalise_nan_and_zero(name: str, dtype: str) -> str:
    """Build a SQL expression that maps NaN to null and -0.0 to 0.0 in a floating-point column."""
    return f"(nanvl({quote(name)}, NULL) + 0)" if dtype in FLOAT_TYPES else quote(name)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per cell: ``id_columns``, a zero-based ``column_no`` and the string value ``answer``."""
    dtypes = dict(df.dtypes)
    values_sql = ", ".join(
        f"string({normalise_nan_and_zero(name, dtypes[name])})" for name in columns
    )
    return df.selectExpr(
        *map(quote, id_columns),
        f"posexplode(array({values_sql})) AS (column_no, answer)",
    )


def count_values(
    df: DataFrame,
    columns: Sequence[str],
    group_by: Sequence[str] = (),
    extra: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Count rows as ``n`` per ``column_name``, ``answer`` (including null) and ``group_by`` group.

    ``extra`` adds aggregates, each given as ``(function, column)``.
    """
    extra = extra or {}
    unpivoted_df = unpivot_columns(
        df,
        columns,
        list(dict.fromkeys([*group_by, *(source for _, source in extra.values())])),
    )
    agg_exprs = {
        "n": "count(*)",
        **{
            name: f"{function}({quote(source)})"
            for name, (function, source) in extra.items()
        },
    }
    counts_df = aggregate(unpivoted_df, ["column_no", "answer", *group_by], agg_exprs)
    return counts_df.selectExpr(
        f"{ordinal_decode('column_no', columns)} AS column_name",
        "answer",
        *map(quote, group_by),
        *agg_exprs,
    )


def mode_expr(dtypes: Mapping[str, str]) -> str:
    """Build a SQL aggregate for a column's mode from its value counts, breaking ties by smallest value."""
    numeric_columns = [name for name, dtype in dtypes.items() if dtype in NUMERIC_TYPES]
    numeric_answer = (
        f"if(column_name IN ({literals([*numeric_columns, None])}), answer, NULL)"
    )
    sort_key = f"struct(-n, try_cast({numeric_answer} AS double), try_cast({numeric_answer} AS bigint), answer)"
    return f"min(if(answer IS NULL, NULL, {sort_key})).answer"


def profile_columns(counts_df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Return each column's position, data type, null and distinct counts, and mode."""
    agg_exprs = {
        "non_null_count": "sum(if(answer IS NULL, 0, n))",
        "null_count": "sum(if(answer IS NULL, n, 0))",
        "distinct_count": "count(answer)",
        "top_value": mode_expr(dtypes),
        "top_count": "max(if(answer IS NULL, 0, n))",
    }
    placeholders_df = create_local_frame(
        counts_df.sparkSession,
        [(name, None, 0) for name in dtypes],
        "column_name string, answer string, n bigint",
    )
    position_expr = f"int(array_position(array({literals(dtypes)}), column_name))"
    return aggregate(
        counts_df.unionByName(placeholders_df), ["column_name"], agg_exprs
    ).selectExpr(
        "column_name",
        f"{position_expr} AS column_no",
        f"{ordinal_decode(f'{position_expr} - 1', dtypes.values())} AS data_type",
        *agg_exprs,
    )


def null_counts(profile_df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``null_count`` for profiled columns with nulls, by descending count."""
    with_nulls_df = profile_df.filter("null_count > 0").select(
        "column_name", "null_count"
    )
    return with_nulls_df.orderBy(desc("null_count"), "column_name")


def rank_values(
    counts_df: DataFrame, cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD
) -> DataFrame:
    """Rank non-null values by frequency, adding their percentage of all rows for low-cardinality columns."""
    non_null_flag = "int(answer IS NOT NULL)"
    ranked_df = with_cumulative_aggregates(
        counts_df,
        ["column_name"],
        [desc("n"), "answer"],
        running={"place": ("sum", non_null_flag)},
        totals={"distinct_count": ("sum", non_null_flag), "row_count": ("sum", "n")},
    )
    return ranked_df.filter("answer IS NOT NULL").selectExpr(
        "column_name",
        "answer",
        "n",
        f"if(distinct_count < {cardinality_threshold}, 100D * n / row_count, NULL) AS pct",
        "place",
    )


def rank_tokens(counts_df: DataFrame) -> DataFrame:
    """Rank the tokens of multi-select answers by frequency, tokenising each distinct answer only once."""
    exploded_df = counts_df.selectExpr(
        "column_name", f"explode({tokens('answer')}) AS token", "n"
    )
    token_counts_df = aggregate(exploded_df, ["column_name", "token"], {"n": "sum(n)"})
    return with_row_number(token_counts_df, ["column_name"], [desc("n"), "token"]).drop(
        "group_size"
    )


def numeric_summary(counts_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, sample standard deviation, range and exact interpolated quartiles of finite values."""
    values_df = counts_df.filter(col("column_name").isin(*columns)).selectExpr(
        "column_name", "try_cast(answer AS double) AS x", "n AS weight"
    )
    cumulative_df = with_cumulative_aggregates(
        values_df.filter(is_finite("x")),
        ["column_name"],
        ["x"],
        running={"through": ("sum", "weight")},
        totals={"total": ("sum", "weight"), "total_x": ("sum", "weight * x")},
    )

    def quantile_expr(q: float) -> str:
        position = f"{literal(q)} * (total - 1)"
        lower, upper = (
            f"min(if(through > {round_fn}({position}), x, NULL))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"

    agg_exprs = {
        "n": "max(total)",
        "mean": "max(total_x / total)",
        "std": "sqrt(try_divide(if(min(x) = max(x), 0, sum(weight * pow(x - total_x / total, 2))), max(total) - 1))",
        "min_value": "min(x)",
        **{name: quantile_expr(q) for name, q in QUARTILES.items()},
        "max_value": "max(x)",
    }
    column_names_df = create_local_frame(
        counts_df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return column_names_df.join(
        aggregate(cumulative_df, ["column_name"], agg_exprs), "column_name", "left"
    ).fillna({"n": 0})


def find_low_cardinality_candidates(
    df: DataFrame,
    columns: Sequence[str],
    cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD,
) -> list[str]:
    """Exclude columns that already have high cardinality in a sample of rows, such as IDs and timestamps.

    This is only an optimisation: ``crosstab`` still checks the remaining columns against their full counts.
    """
    dtypes = dict(df.dtypes)
    sample = (
        project(
            df,
            derived={
                name: normalise_nan_and_zero(name, dtypes[name]) for name in columns
            },
        )
        .limit(PROBE_ROWS)
        .toArrow()
    )
    return [
        name
        for name in columns
        if pc.count_distinct(sample[name]).as_py() < cardinality_threshold
    ]


def crosstab(
    counts_df: DataFrame,
    label_col: str,
    cardinality_threshold: int = LOW_CARDINALITY_THRESHOLD,
) -> DataFrame:
    """Express per-label counts of non-null answers in low-cardinality columns as a percentage of all rows."""
    answer_counts_df = aggregate(counts_df, ["column_name", "answer"], {"n": "sum(n)"})
    column_stats_df = aggregate(
        answer_counts_df,
        ["column_name"],
        {"distinct_count": "count(answer)", "row_count": "sum(n)"},
    )
    low_cardinality_df = broadcast(
        column_stats_df.filter(f"distinct_count < {cardinality_threshold}")
    )
    return (
        counts_df.join(low_cardinality_df, "column_name")
        .filter("answer IS NOT NULL")
        .selectExpr(
            "column_name",
            "answer",
            quote(label_col),
            "n",
            "100D * n / row_count AS pct",
        )
    )


def count_missing_by_label(
    df: DataFrame, columns: Sequence[str], label_col: str
) -> DataFrame:
    """Count missing and present values per label for each column that has missing values."""
    dtypes = dict(df.dtypes)
    present_counts_sql = ", ".join(
        f"count({normalise_nan_and_zero(name, dtypes[name])})" for name in columns
    )
    label_counts_df = aggregate(
        df, [label_col], {"size": "count(*)", "present": f"array({present_counts_sql})"}
    )
    unpivoted_df = label_counts_df.selectExpr(
        quote(label_col), "size", "posexplode(present) AS (column_no, present_count)"
    )
    missing_counts_df = project(
        unpivoted_df,
        derived={
            "column_name": ordinal_decode("column_no", columns),
            label_col: quote(label_col),
            "missing_count": "size - present_count",
            "present_count": "present_count",
            "misses_any": "max(size > present_count) OVER (PARTITION BY column_no)",
        },
    )
    return missing_counts_df.filter("misses_any").drop("misses_any")
