"""DataFrame helpers for operators that must support arbitrary input columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, row_number, transform

from tallywell.functions.sql import uniform_hash


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    while candidate.lower() in existing_names:
        candidate = f"_{candidate}"
    return candidate


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row. Spark may inline a named column into a loop."""
    return transform(array(value), func)[0]


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Keep the first row for each key, according to ``order_by``."""
    rank_column = unique_column_name(df, "place")
    ranked_df = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_column) == 1).drop(rank_column)


def bounded_sample(
    df: DataFrame, key: str, row_count: int, limit: int, seed: int
) -> DataFrame:
    """Sample at most ``limit`` of the DataFrame's ``row_count`` rows, selecting the smallest key hashes.

    A pre-filter reduces the input to slightly more than ``limit`` rows to keep the final sort small.
    """
    sample_hash = expr(uniform_hash(key, seed))
    return (
        df.filter(sample_hash < (1.1 * limit + 100) / max(row_count, 1))
        .orderBy(sample_hash, key)
        .limit(limit)
    )
