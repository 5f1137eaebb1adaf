"""Generalized suffix array with longest common prefixes (LCP) over integer sequences, using only DataFrame operations."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    lag,
    last,
    lead,
    monotonically_increasing_id,
    struct,
    when,
)

from tallywell.operators.partitioning import (
    checkpoint_frame,
    with_cumulative_aggregates,
    with_row_number,
)

# Each round combines four ranks, which equals two prefix-doubling steps and halves the number of shuffles.
PREFIX_GROWTH_FACTOR = 4

_SUFFIX_COLUMNS = ("place", "sequence", "offset", "symbol")


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Sort all suffixes of the rows ``(sequence, symbols)``; ``sequence`` is a unique key of any orderable type.

    Returns ``place`` (1-based sort position), ``sequence``, ``offset`` (0-based), the suffix's first ``symbol``
    and ``lcp``, the length of its common prefix with the previous suffix. A suffix sorts before its extensions,
    and ties are broken by sequence. The input is read several times, so it should be checkpointed.
    """
    ranked = _rank_suffixes(sequences).withColumn("rank", element_at("ranks", -1))
    numbered = with_row_number(ranked, [], ["rank", "sequence", "offset"])
    return _with_common_prefixes(
        checkpoint_frame(numbered.select("place", "sequence", "offset", "ranks")),
        sequences,
    )


def with_lcp_intervals(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Add ``interval``: the first ``place`` of the maximal range of suffixes sharing this one's ``min_length`` prefix."""
    return with_cumulative_aggregates(
        suffixes,
        [],
        ["place"],
        {"interval": ("max", f"if(lcp < {min_length}, place, NULL)")},
    )


def _rank_suffixes(sequences: DataFrame) -> DataFrame:
    """Rank suffixes by prefix doubling. ``ranks[k]`` orders them by their first ``PREFIX_GROWTH_FACTOR ** k`` symbols.

    Only distinct rank tuples are sorted, so duplicate prefixes cost a single row. The new ranks increase
    monotonically but have gaps that depend on the partitioning, so they must be checkpointed.
    """
    max_length = sequences.selectExpr("coalesce(max(size(symbols)), 0)").first()[0]
    symbols = sequences.selectExpr(
        "sequence", "posexplode(symbols) AS (offset, symbol)"
    )
    suffixes = symbols.selectExpr("sequence", "offset", "array(symbol) AS ranks")
    keys = [f"part_{step}" for step in range(PREFIX_GROWTH_FACTOR)]
    prefix_length = 1
    while prefix_length < max_length:
        rank = element_at("ranks", -1)
        lead_ranks = {
            key: lead(rank, step * prefix_length).over(_sequence_window())
            for step, key in enumerate(keys)
        }
        keyed = checkpoint_frame(suffixes.withColumns(lead_ranks))
        rank_lookup = (
            keyed.select(keys)
            .distinct()
            .orderBy(keys)
            .withColumn("rank", monotonically_increasing_id())
        )
        join_condition = " AND ".join(f"own.{key} <=> named.{key}" for key in keys)
        reranked = keyed.alias("own").join(
            checkpoint_frame(rank_lookup).alias("named"), expr(join_condition)
        )
        suffixes = reranked.selectExpr(
            "sequence", "offset", "array_append(ranks, rank) AS ranks"
        )
        prefix_length *= PREFIX_GROWTH_FACTOR
    return suffixes


def _with_common_prefixes(suffixes: DataFrame, sequences: DataFrame) -> DataFrame:
    """Compute each suffix's LCP with its predecessor, reading O(n log n) symbols in total.

    If both suffixes continue the pair that starts one symbol earlier, their LCP is that pair's LCP minus one.
    Only the other (irreducible) pairs are compared, up to the prefix length at which their ranks first differ.
    """
    previous = suffixes.selectExpr(
        "place + 1 AS place",
        "sequence AS other",
        "offset AS other_offset",
        "ranks AS others",
    )
    equal_rounds = "coalesce(array_size(filter(zip_with(ranks, others, (a, b) -> a = b), same -> same)), 0)"
    derived_columns = {"rounds": expr(equal_rounds), "symbol": col("ranks")[0]}
    pairs = (
        suffixes.join(previous, "place", "left")
        .withColumns(derived_columns)
        .drop("ranks", "others")
    )
    expected_predecessor = lag(
        when(col("rounds") > 0, struct("other", col("other_offset") + 1))
    ).over(_sequence_window())
    is_reducible = expected_predecessor.eqNullSafe(
        struct("other", col("other_offset") + 0)
    )
    pairs = checkpoint_frame(pairs.withColumn("continues", is_reducible))

    def slice_prefix(offset_column: str) -> str:
        return f"slice(symbols, {offset_column} + 1, int(least(pow({PREFIX_GROWTH_FACTOR}, rounds), size(symbols))))"

    mismatch = f"array_position(array_append(zip_with(own, {slice_prefix('other_offset')}, (a, b) -> a <=> b), false), false)"
    compared = (
        pairs.filter("rounds > 0 AND NOT continues")
        .join(sequences, "sequence")
        .selectExpr(
            *_SUFFIX_COLUMNS,
            "other",
            "other_offset",
            "rounds",
            f"{slice_prefix('offset')} AS own",
        )
        .join(sequences.withColumnRenamed("sequence", "other"), "other")
        .selectExpr(*_SUFFIX_COLUMNS, f"offset + {mismatch} - 1 AS shared_until")
    )
    inferred = pairs.filter("rounds = 0 OR continues").selectExpr(
        *_SUFFIX_COLUMNS, "if(rounds = 0, offset, NULL) AS shared_until"
    )
    cumulative_window = _sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    lcp_end = last("shared_until", ignorenulls=True).over(cumulative_window)
    return compared.union(inferred).select(
        *_SUFFIX_COLUMNS, (lcp_end - col("offset")).alias("lcp")
    )


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("offset")
