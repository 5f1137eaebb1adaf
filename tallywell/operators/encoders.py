"""Feature encoders that are fitted on training data and applied to batch or streaming DataFrames.

``fit`` runs one aggregation and stores a small, serializable state; applying it is a projection.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tallywell.functions.answers import ordinal_decode
from tallywell.functions.sql import (
    aggregate,
    array_literal,
    extend,
    finite_or_null,
    literal,
    literals,
    quote,
)
from tallywell.operators.cleaning import profile_features
from tallywell.operators.partitioning import collect_at_most, lookup
from tallywell.operators.profiling import unpivot_columns, count_values
from tallywell.sources.inputs import create_local_frame

MAX_CATEGORIES = 100_000
MAX_CONTRAST_LEVELS = 2000
CONTRASTS = ("helmert", "deviation", "backward", "polynomial")

RARE_LABEL = "Rare"
RARE_FREQUENCY_THRESHOLD = 0.05
MAX_UNGROUPED_CATEGORIES = 10


def rank_encode(value: str, sorted_values: str) -> str:
    """Return SQL that counts the sorted values less than ``value``, preserving nulls."""
    known_rank = f"nullif(array_position({sorted_values}, {value}), 0) - 1"
    unseen_rank = f"size(filter({sorted_values}, known -> known < {value}))"
    return f"if({value} IS NULL, NULL, int(coalesce({known_rank}, {unseen_rank})))"


def cyclical_encode(function: str, value: str, period: float | None) -> str:
    """Return SQL for the ``sin`` or ``cos`` encoding of a value. A missing or zero period yields null."""
    return (
        f"{function}({literal(2 * math.pi)} * {value} / {literal(float(period))})"
        if period
        else "double(NULL)"
    )


def min_max_scale(value: str, low: float | None, high: float | None) -> str:
    """Return SQL that scales ``[low, high]`` to ``[0, 1]`` without clipping. A zero-width range divides by 1."""
    if low is None:
        return "double(NULL)"
    return f"(({value} - {literal(low)}) / {literal(high - low or 1.0)})"


def contrast_matrix(kind: str, num_levels: int) -> np.ndarray:
    """Build a contrast matrix with one row per level and one column per contrast."""
    if num_levels > MAX_CONTRAST_LEVELS:
        raise ValueError(
            f"A column has {num_levels:,} levels; contrasts allow at most {MAX_CONTRAST_LEVELS:,}."
        )
    if num_levels < 2:
        return np.zeros((num_levels, 0))
    level = np.arange(num_levels)[:, None]
    contrast = np.arange(num_levels - 1)
    match kind:
        case "helmert":
            return np.where(level <= contrast, -1.0, (level == contrast + 1) * level)
        case "deviation":
            return np.where(level == num_levels - 1, -1.0, level == contrast)
        case "backward":
            return (contrast + 1 - num_levels * (level <= contrast)) / num_levels
        case "polynomial":
            # The eigenvectors of the Jacobi matrix hold the orthonormal polynomials' values at each point
            # (Golub and Welsch, 1969). Unlike a Vandermonde matrix, this stays accurate for many levels.
            degree = contrast + 1.0
            off_diagonal = (
                degree / 2 * np.sqrt((num_levels**2 - degree**2) / (4 * degree**2 - 1))
            )
            eigenvectors = np.linalg.eigh(np.diag(off_diagonal, -1)).eigenvectors
            return (eigenvectors[1:] * np.sign(eigenvectors[0])).T
    raise ValueError(f"Unknown contrast '{kind}'; choose from {', '.join(CONTRASTS)}.")


def flag_rare_categories(
    counts_df: DataFrame,
    group_by: Sequence[str] = (),
    share: float = RARE_FREQUENCY_THRESHOLD,
    ungrouped: int = MAX_UNGROUPED_CATEGORIES,
) -> DataFrame:
    """Flag high-cardinality columns (``has_many``) and their rare values (``is_rare``) in ``count_values`` output."""
    keys = [*group_by, "column_name"]
    agg_exprs = {
        "has_many": f"count(answer) > {ungrouped}",
        "answered": "sum(if(answer IS NULL, 0, n))",
    }
    column_stats_df = broadcast(aggregate(counts_df, keys, agg_exprs))
    is_rare = f"has_many AND answer IS NOT NULL AND try_divide(n, answered) < {literal(share)}"
    return extend(counts_df.join(column_stats_df, keys), {"is_rare": is_rare}).drop(
        "answered"
    )


@dataclass(frozen=True)
class RankCoder:
    """Encodes an integer as the number of distinct training values below it."""

    known: dict[str, list[int]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "RankCoder":
        categories = _collect_categories(count_values(df, columns))
        return cls({name: sorted(map(int, categories[name])) for name in columns})

    def code(self, column: str) -> str:
        return rank_encode(quote(column), array_literal(self.known[column], "bigint"))


@dataclass(frozen=True)
class RareGrouper:
    """Replaces infrequent and unseen categories in high-cardinality columns with ``RARE_LABEL``."""

    kept: dict[str, list[str]]
    grouped: list[str]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        share: float = RARE_FREQUENCY_THRESHOLD,
        ungrouped: int = MAX_UNGROUPED_CATEGORIES,
    ) -> "RareGrouper":
        flagged_df = flag_rare_categories(
            count_values(df, columns), share=share, ungrouped=ungrouped
        )
        # Safe to collect: each column retains at most max(ungrouped, 1 / share) categories.
        agg_exprs = {"kept": "sort_array(collect_list(if(is_rare, NULL, answer)))"}
        rows = sorted(
            aggregate(flagged_df, ["column_name", "has_many"], agg_exprs).collect()
        )
        return cls(
            {row.column_name: row.kept for row in rows},
            [row.column_name for row in rows if row.has_many],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        def replace_rare(name: str) -> str:
            is_frequent = f"array_contains({array_literal(self.kept[name], 'string')}, {quote(name)})"
            return f"if(NOT {is_frequent}, {literal(RARE_LABEL)}, {quote(name)})"

        return extend(df, {name: replace_rare(name) for name in self.grouped})


@dataclass(frozen=True)
class OneHotEncoder:
    """Creates one indicator per training category, ordered by column name and then by value."""

    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "OneHotEncoder":
        categories = _collect_categories(count_values(df, columns))
        return cls({name: sorted(categories[name]) for name in sorted(categories)})

    def transform(self, df: DataFrame, output_col: str = "indicators") -> DataFrame:
        """Add the indicator array. Null and unseen values are encoded as all zeros for their column."""
        array_exprs = ["cast(array() AS array<int>)"]
        for name, values in self.categories.items():
            position = (
                f"int(array_position({array_literal(values, 'string')}, {quote(name)}))"
            )
            one_hot = f"array_insert(array_repeat(0, {len(values) - 1}), {position}, 1)"
            array_exprs.append(
                f"if({position} > 0, {one_hot}, array_repeat(0, {len(values)}))"
            )
        return extend(df, {output_col: f"concat({', '.join(array_exprs)})"})


@dataclass(frozen=True)
class ContrastEncoder:
    """Applies contrast coding, with levels indexed in order of first appearance."""

    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], order_by: str
    ) -> "ContrastEncoder":
        counts_df = count_values(
            df, columns, extra={"first_seen": ("min", order_by)}
        ).filter("answer IS NOT NULL")
        rows = sorted(
            collect_at_most(counts_df, MAX_CONTRAST_LEVELS * len(columns), "levels"),
            key=lambda r: r.first_seen,
        )
        return cls(
            {
                name: [row.answer for row in rows if row.column_name == name]
                for name in columns
            }
        )

    def transform(self, df: DataFrame, key: str) -> DataFrame:
        """Return one row per key and column with its level and all four contrasts (zeros if null or unseen)."""
        contrast_rows = [
            (column_no, value, level_no, *contrasts)
            for column_no, values in enumerate(self.levels.values())
            for level_no, (value, *contrasts) in enumerate(
                zip(
                    values,
                    *(
                        contrast_matrix(kind, len(values)).tolist()
                        for kind in CONTRASTS
                    ),
                )
            )
        ]
        schema = "column_no int, answer string, level_no int, " + ", ".join(
            f"{kind} array<double>" for kind in CONTRASTS
        )
        size_bytes = sum(
            len(value) + 32 * len(values)
            for values in self.levels.values()
            for value in values
        )
        unpivoted_df = unpivot_columns(df, list(self.levels), [key])
        encoded_df = lookup(
            unpivoted_df,
            create_local_frame(df.sparkSession, contrast_rows, schema),
            ["column_no", "answer"],
            key,
            size_bytes,
        )
        num_contrasts = f"get(array({literals(max(len(values) - 1, 0) for values in self.levels.values())}), column_no)"
        return encoded_df.selectExpr(
            quote(key),
            f"{ordinal_decode('column_no', list(self.levels))} AS column_name",
            "level_no",
            *(
                f"coalesce({kind}, array_repeat(0D, {num_contrasts})) AS {kind}"
                for kind in CONTRASTS
            ),
        )


@dataclass(frozen=True)
class CyclicalEncoder:
    """Replaces a column with its sine and cosine, using the maximum training value as the period."""

    periods: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "CyclicalEncoder":
        return cls(
            dict(
                zip(
                    columns,
                    df.selectExpr(*(f"max({quote(name)})" for name in columns)).first(),
                )
            )
        )

    def transform(self, df: DataFrame) -> DataFrame:
        encoded_cols = {
            f"{name}_{function}": cyclical_encode(function, quote(name), period)
            for name, period in self.periods.items()
            for function in ("sin", "cos")
        }
        return extend(df, encoded_cols).drop(*self.periods)


@dataclass(frozen=True)
class MinMaxScaler:
    """Scales columns by the range of their finite training values. Non-finite values become null."""

    ranges: dict[str, list[float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "MinMaxScaler":
        return cls(
            {
                row.feature: [row.min_value, row.max_value]
                for row in profile_features(df, columns).collect()
            }
        )

    def varying(self) -> list[str]:
        """Return the names of the non-constant columns."""
        return [name for name, (low, high) in self.ranges.items() if low != high]

    def transform(self, df: DataFrame) -> DataFrame:
        return extend(
            df,
            {
                name: min_max_scale(finite_or_null(quote(name)), *bounds)
                for name, bounds in self.ranges.items()
            },
        )


def _collect_categories(counts_df: DataFrame) -> dict[str, list[str]]:
    categories = defaultdict(list)
    for row in collect_at_most(
        counts_df.filter("answer IS NOT NULL"), MAX_CATEGORIES, "categories"
    ):
        categories[row.column_name].append(row.answer)
    return categories
