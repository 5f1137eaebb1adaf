"""Stratified folds, hold-out splits and class weights.

Random assignment uses a seeded hash of the row key, so it doesn't depend on row order,
partitioning or task retries. Only keys are sorted, to find the split boundaries within each class;
full rows are never shuffled, and no class is collected into a single task.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tallywell.functions.answers import ordinal_decode, recode
from tallywell.functions.sql import aggregate, extend, literal, project, quote
from tallywell.operators.partitioning import collect_at_most, with_row_number

MAX_CLASSES = 1000
MAX_PARTS = 10_000
TRAIN_FRACTION = Fraction(7, 10)


def with_random_row_number(
    df: DataFrame, group_by: Sequence[str], key_col: str, seed: int
) -> DataFrame:
    """Add ``place``, a one-based row number in random order within each group, and ``group_size``."""
    return with_row_number(
        extend(df, {"_draw": _draw(key_col, seed)}), group_by, ["_draw", key_col]
    ).drop("_draw")


def with_shuffled_folds(
    df: DataFrame,
    label_col: str,
    key_col: str,
    num_folds: int,
    seed: int,
    output_col: str = "fold",
) -> DataFrame:
    """Randomly assign each class's rows to folds 1 to ``num_folds``, whose sizes differ by at most one per class."""
    return extend(
        df,
        {
            output_col: _stratified_split_expr(
                df, label_col, key_col, _draw(key_col, seed), _fold_expr(num_folds)
            )
        },
    )


def with_ordered_folds(
    df: DataFrame,
    label_col: str,
    key_col: str,
    num_folds: int,
    output_col: str = "fold",
) -> DataFrame:
    """Split each class, in key order, into contiguous folds 1 to ``num_folds``."""
    return extend(
        df,
        {
            output_col: _stratified_split_expr(
                df, label_col, key_col, quote(key_col), _fold_expr(num_folds)
            )
        },
    )


def with_holdout(
    df: DataFrame,
    label_col: str,
    key_col: str,
    seed: int,
    train_fraction: Fraction = TRAIN_FRACTION,
) -> DataFrame:
    """Add ``split``: 'train' for a random ``train_fraction`` of each class, rounded down, and 'test' for the rest."""
    is_test = f"int(place > {train_fraction.numerator} * group_size div {train_fraction.denominator})"
    split_expr = _stratified_split_expr(
        df, label_col, key_col, _draw(key_col, seed), is_test
    )
    return extend(df, {"split": ordinal_decode(split_expr, ["train", "test"])})


def with_class_weights(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``balanced_weight``, which equalises total weight per class, and the dampened ``sqrt_balanced_weight``."""
    class_counts = dict(
        collect_at_most(df.groupBy(label_col).count(), MAX_CLASSES, "classes")
    )
    total_count = sum(class_counts.values())
    max_count = max(class_counts.values(), default=0)
    weights = {
        "balanced_weight": {
            label: total_count / (len(class_counts) * count)
            for label, count in class_counts.items()
        },
        "sqrt_balanced_weight": {
            label: math.sqrt(max_count / count) for label, count in class_counts.items()
        },
    }
    return extend(
        df,
        {
            name: f"double({recode(quote(label_col), mapping)})"
            for name, mapping in weights.items()
        },
    )


def _draw(key_col: str, seed: int) -> str:
    return f"xxhash64({quote(key_col)}, {seed})"


def _fold_expr(num_folds: int) -> str:
    return f"int({num_folds} * (place - 1) div group_size + 1)"


def _stratified_split_expr(
    df: DataFrame, label_col: str, key_col: str, rank_expr: str, split_expr: str
) -> str:
    """Build SQL for a row's split, ordering each class by ``rank_expr`` and key and dividing it with ``split_expr``.

    Labels and keys must be integers or strings.
    """
    keys_df = project(
        df,
        derived={"class": quote(label_col), "rank": rank_expr, "key": quote(key_col)},
    )
    assignments_df = extend(
        with_row_number(keys_df, ["class"], ["rank", "key"]), {"part": split_expr}
    )
    boundaries_df = aggregate(
        assignments_df, ["part", "class"], {"start": "min(struct(rank, key))"}
    )
    when_clauses = []
    for split_id, label, lower_bound in sorted(
        collect_at_most(boundaries_df, MAX_PARTS, "parts of classes"),
        key=lambda row: -row.part,
    ):
        first_rank, first_key = map(literal, lower_bound)
        meets_lower_bound = f"{rank_expr} > {first_rank} OR {rank_expr} = {first_rank} AND {quote(key_col)} >= {first_key}"
        when_clauses.append(
            f"WHEN {quote(label_col)} <=> {literal(label)} AND ({meets_lower_bound}) THEN {split_id}"
        )
    return f"CASE {' '.join(when_clauses)} END" if when_clauses else "int(NULL)"
