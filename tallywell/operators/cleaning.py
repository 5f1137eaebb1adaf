"""Column removal, deduplication, imputation and feature profiling."""

import math
import re
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod

from tallywell.functions.sql import (
    aggregate,
    extend,
    finite_or_null,
    literal,
    project,
    quote,
)
from tallywell.operators.partitioning import (
    checkpoint_frame,
    join_null_safe,
    lookup,
    disable_broadcast,
)
from tallywell.operators.profiling import (
    FLOAT_TYPES,
    normalise_nan_and_zero,
    count_values,
    mode_expr,
)
from tallywell.operators.sketches import aggregate_per_column
from tallywell.sources.inputs import create_local_frame

TASK_ROWS = 250_000
BROADCAST_KEYS = 500_000
_ROW_HASH_BUCKETS = 16_384


def find_matching_columns(df: DataFrame, pattern: str) -> list[str]:
    """Return the column names that match a regular expression, in schema order."""
    return [name for name in df.columns if re.search(pattern, name)]


def drop_columns_with_audit(
    df: DataFrame, reasons: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Drop the named columns and return the result with an audit table of reasons. Raise if a column is missing."""
    missing = [name for name in reasons if name not in df.columns]
    if missing:
        raise ValueError(f"Columns to remove are missing: {', '.join(missing)}")
    return df.drop(*reasons), create_local_frame(
        df.sparkSession, reasons.items(), "column_name string, reason string"
    )


def drop_unselected_columns(
    df: DataFrame, candidates: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Drop the candidate columns that weren't selected; an empty selection keeps them all."""
    return (
        df.drop(*(name for name in candidates if name not in selected))
        if selected
        else df
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    return extend(
        df,
        {
            name: f"nanvl({quote(name)}, NULL)"
            for name, dtype in df.dtypes
            if dtype in FLOAT_TYPES
        },
    )


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate on all columns except ``key``, keeping the smallest key and adding ``group_size``.

    Most rows are unique, so map-side aggregation would hold a whole input split in memory. Large inputs are
    therefore repartitioned by row hash first. Only skewed hash buckets are still aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name != key]

    def deduplicate(input_df: DataFrame) -> DataFrame:
        groups_df = aggregate(
            input_df,
            input_df.drop(key).columns,
            {key: f"min({quote(key)})", "group_size": "count(*)"},
        )
        return project(groups_df, [*df.columns, "group_size"])

    if not value_cols or (row_count := df.count()) <= TASK_ROWS:
        return deduplicate(df)
    hashed_df = extend(
        df, {"_content": f"xxhash64({', '.join(map(quote, value_cols))})"}
    )
    bucket = pmod("_content", lit(_ROW_HASH_BUCKETS))
    skewed_buckets_df = (
        hashed_df.groupBy(bucket)
        .count()
        .filter(f"count > {TASK_ROWS + row_count // _ROW_HASH_BUCKETS}")
    )
    is_skewed = bucket.isin([bucket_id for bucket_id, _ in skewed_buckets_df.collect()])
    return deduplicate(
        _repartition_by_row_count(hashed_df.filter(~is_skewed), "_content", row_count)
    ).union(deduplicate(hashed_df.filter(is_skewed)))


def removed_rows(df: DataFrame, kept: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` with ``kept``. Only keys are shuffled, unless too many were removed to broadcast."""
    row_count = df.count()
    keys_df, kept_keys_df = (
        _repartition_by_row_count(project(side_df, [key]), key, row_count)
        for side_df in (df, kept)
    )
    removed_keys_df = checkpoint_frame(
        keys_df.join(disable_broadcast(kept_keys_df), key, "left_anti")
    )
    if removed_keys_df.count() <= BROADCAST_KEYS:
        return join_null_safe(df, broadcast(removed_keys_df), [key], "left_semi")
    return project(
        _repartition_by_row_count(df, key, row_count).join(
            disable_broadcast(kept_keys_df), key, "left_anti"
        ),
        df.columns,
    )


def audit_duplicates(df: DataFrame, key: str) -> DataFrame:
    """Return the key of every row that ``deduplicate_rows`` removes, with ``kept_<key>`` and ``group_size``.

    Only keys and SHA-256 digests of the rows are shuffled.
    """
    values_sql = ", ".join(
        f"string({normalise_nan_and_zero(name, dtype)})"
        for name, dtype in df.dtypes
        if name != key
    )
    digests_df = checkpoint_frame(
        project(
            df, [key], {"content": f"unhex(sha2(to_json(array({values_sql})), 256))"}
        )
    )
    groups_df = aggregate(
        digests_df,
        ["content"],
        {f"kept_{key}": f"min({quote(key)})", "group_size": "count(*)"},
    )
    joined_df = lookup(
        digests_df,
        checkpoint_frame(groups_df.filter("group_size > 1")),
        ["content"],
        salt_by=key,
    )
    return joined_df.filter(f"{quote(key)} > {quote(f'kept_{key}')}").drop("content")


@dataclass(frozen=True)
class ModeImputer:
    """Fills nulls with each column's most frequent training value, stored as a string."""

    modes: dict[str, str]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "ModeImputer":
        modes_df = aggregate(
            count_values(df, columns),
            ["column_name"],
            {"answer": mode_expr(dict(df.dtypes))},
        )
        return cls(
            {name: mode for name, mode in modes_df.collect() if mode is not None}
        )

    def transform(self, df: DataFrame) -> DataFrame:
        return extend(
            df,
            {
                name: f"coalesce({quote(name)}, cast({literal(self.modes[name])} AS {dtype}))"
                for name, dtype in df.dtypes
                if name in self.modes
            },
        )


def profile_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each feature's missing (null or non-finite) count, its finite range, and whether it is constant."""

    def build_stats_expr(name: str) -> str:
        value = finite_or_null(f"double({quote(name)})")
        return f"struct(count(*) - count({value}) AS missing, min({value}) AS low, max({value}) AS high)"

    return aggregate_per_column(df, features, build_stats_expr, "feature").selectExpr(
        "feature",
        "result.missing AS missing_count",
        "result.missing > 0 AS has_missing",
        "result.low AS min_value",
        "result.high AS max_value",
        "result.low <=> result.high AS is_constant",
    )


def check_missing_values(profile_df: DataFrame, tolerate: bool = False) -> None:
    """Raise if a ``profile_features`` result reports missing values, or only warn if ``tolerate`` is set."""
    names = [row.feature for row in profile_df.filter("has_missing").collect()]
    if not names:
        return
    message = f"Features with missing values: {', '.join(names)}"
    if not tolerate:
        raise ValueError(message)
    warnings.warn(message, stacklevel=2)


def _repartition_by_row_count(df: DataFrame, column: str, size: int) -> DataFrame:
    """Hash-partition ``size`` rows into partitions of up to roughly ``TASK_ROWS``, with an equal number per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        num_cores * max(math.ceil(size / TASK_ROWS / num_cores), 1), quote(column)
    )
