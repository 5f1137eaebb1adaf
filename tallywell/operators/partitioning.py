"""Partitioning, join and window helpers that preserve parallelism under key skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, spark_partition_id

from tallywell.functions.sql import aggregate, project, quote
from tallywell.session import get_shared_folder

BROADCAST_BYTES = 32 * 2**20
JOIN_SALTS = 1024
SLICE_COLUMN = "_slice"

_MERGE_EXPRESSIONS = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small, compute-heavy input across all cores. Inputs with enough partitions are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key)
        if df.select(key).rdd.getNumPartitions() <= num_cores // 2
        else df
    )


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by key before compute-heavy work, with an explicit partition count to prevent AQE coalescing."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(
            num_cores,
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "1")),
        ),
        *keys,
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for an input that grows with the data, so neither side is broadcast via the driver.

    Spark badly underestimates narrow projections of wide tables because it prorates the compressed file size.
    """
    return df.hint("merge")


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect fitted state to the driver. Raise instead of truncating if there are more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"There are more than {limit:,} {description}.")
    return rows


def size_in_bytes(columns: Sequence[str]) -> str:
    """Return a SQL aggregate that conservatively estimates the columns' size in a join hash table."""
    return f"coalesce(sum(64L + octet_length(to_json(struct({', '.join(map(quote, columns))})))), 0)"


def lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    size: int | None = None,
) -> DataFrame:
    """Left-join a lookup table that has one row per join key, using null-safe equality.

    The table is broadcast if its ``size`` in bytes (estimated if omitted) fits ``BROADCAST_BYTES``. Otherwise
    fact rows are salted by the evenly distributed column ``salt_by``, and each lookup row is replicated to the
    salts in use for its key.
    """
    if size is None:
        size = lookup_df.selectExpr(size_in_bytes(lookup_df.columns)).first()[0]
    if size <= BROADCAST_BYTES:
        return join_null_safe(fact_df, broadcast(lookup_df), keys, "left")
    salted_df = fact_df.selectExpr(
        "*", f"pmod(xxhash64({quote(salt_by)}), {JOIN_SALTS}) AS _salt"
    )
    replicated_df = join_null_safe(
        project(salted_df, [*keys, "_salt"]).distinct(), lookup_df, keys, "inner"
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], "left").drop(
        "_salt"
    )


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quote(key)} <=> {quote(alias)}" for key, alias in aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(aliases), expr(condition), how
    ).drop(*aliases.values())


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], n: int = 1
) -> DataFrame:
    """Return the first ``n`` rows per key. Spark limits each partition before the shuffle, so hot keys are safe."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(f"_place <= {n}").drop("_place")


def with_range_slices(
    df: DataFrame, order_by: Sequence[str | Column], num_slices: int | None = None
) -> DataFrame:
    """Range-partition the rows into slices of similar size and store the partition ID in ``SLICE_COLUMN``.

    Range boundaries are sampled, so the result is checkpointed to keep the IDs consistent for all consumers.
    """
    partitioned_df = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return checkpoint_frame(
        partitioned_df.withColumn(SLICE_COLUMN, spark_partition_id())
    )


def with_cumulative_aggregates(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    running: Mapping[str, tuple[str, str]],
    totals: Mapping[str, tuple[str, str]] | None = None,
) -> DataFrame:
    """Add running aggregates and group totals without shuffling an entire group to one task.

    Each aggregate is ``(function, expression)``, where the function is ``sum``, ``max`` or ``min``. Running
    aggregates include the current row. ``order_by`` must be unique within each group. Windows are evaluated
    per range slice, then combined with the other slices' subtotals for groups that span multiple slices.
    """
    totals = totals or {}
    agg_specs = {**running, **totals}
    agg_exprs = {
        name: f"{function}({value})" for name, (function, value) in agg_specs.items()
    }
    sliced_df = with_range_slices(df, [*group_by, *order_by])

    group_window = Window.partitionBy(*group_by)
    preceding_window = group_window.orderBy(SLICE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals_df = aggregate(sliced_df, [SLICE_COLUMN, *group_by], agg_exprs).select(
        SLICE_COLUMN,
        *group_by,
        count("*").over(group_window).alias("_slices"),
        *(
            expr(f"{function}({quote(name)})")
            .over(group_window if name in totals else preceding_window)
            .alias(f"_all_{name}")
            for name, (function, _) in agg_specs.items()
        ),
    )
    # Safe to broadcast: only a slice's first and last groups can span slices, giving at most two rows per slice.
    spanning_df = broadcast(subtotals_df.filter("_slices > 1"))

    slice_window = Window.partitionBy(SLICE_COLUMN, *group_by).orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_df = sliced_df.select(
        "*",
        *(
            expr(agg_exprs[name])
            .over(total_window if name in totals else running_window)
            .alias(f"_own_{name}")
            for name in agg_exprs
        ),
    )
    return project(
        join_null_safe(partial_df, spanning_df, [SLICE_COLUMN, *group_by], "left"),
        df.columns,
        {
            **{
                name: _MERGE_EXPRESSIONS[function].format(
                    f"_all_{name}", f"_own_{name}"
                )
                for name, (function, _) in running.items()
            },
            **{name: f"coalesce(_all_{name}, _own_{name})" for name in totals},
        },
    )


def with_median_weight(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``median_weight``. The weighted sum of the first ``order_by`` column gives a group's exact median."""
    middle_count_expr = (
        "int(place = (group_size + 1) div 2) + int(place = group_size div 2 + 1)"
    )
    return project(
        with_row_number(df, group_by, order_by),
        df.columns,
        {"median_weight": f"({middle_count_expr}) / 2"},
    )


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Add the 1-based row number within each group (``place``) and the ``group_size``."""
    return with_cumulative_aggregates(
        df, group_by, order_by, {"place": ("sum", "1")}, {"group_size": ("sum", "1")}
    )
