"""Mix data sources according to target weights, using only DataFrame operations.

Documents get pseudorandom hash keys and are range-sorted by source and key. Distributed prefix sums of
their sizes then locate where each source's budget is exhausted, after as many full epochs as fit. This
gives one cutoff per source, which is applied to the documents in their existing partitions: no text is
shuffled for the sort, and a source of any size is distributed across all tasks.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from tallywell.functions.sql import aggregate, literal, quote
from tallywell.llm.words import WORD_PATTERN
from tallywell.operators.partitioning import (
    checkpoint_frame,
    with_cumulative_aggregates,
    join_null_safe,
    lookup,
    with_row_number,
)

# Adds a non-negative ``weight`` column to a DataFrame with one row per ``source``.
type Weighting = Callable[[DataFrame], DataFrame]


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name; the ``None`` key matches the null source."""
    _require_non_negative([*weights.values(), default])
    cases = "".join(
        f" WHEN source <=> {literal(name)} THEN {literal(float(value))}"
        for name, value in weights.items()
    )
    weight_expr = (
        f"CASE{cases} ELSE {literal(float(default))} END"
        if weights
        else literal(float(default))
    )
    return lambda sources: sources.withColumn("weight", expr(weight_expr))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to sources sorted in code point order, nulls last."""
    _require_non_negative(weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_row_number(sources, [], [asc_nulls_last("source")])
        weight = lit([float(value) for value in weights])[
            ((col("place") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Mix:
    """A mixing plan. ``cuts`` has one row per source with its size, target, full epochs and final-epoch cutoff."""

    docs: DataFrame
    text_column: str
    identity: Sequence[Column]
    sizes: DataFrame
    cuts: DataFrame

    def shares(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (with repeats), ``source``."""
        last_epoch_words = "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(size, cut_words) ELSE 0 END"
        return lookup(self.sizes, self.cuts, ["source"], "key").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            f"epochs * size + {last_epoch_words} AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus with all columns, one row per document and ``epoch`` (0-based) that samples it.

        The document at a source's cutoff is truncated after its last sampled word. Documents with no
        words are dropped. An existing ``epoch`` column is overwritten.
        """
        text = col("row")[self.text_column]
        rows = self.docs.select(struct("*").alias("row"), *self.identity).filter(
            text.rlike(WORD_PATTERN)
        )
        num_copies = (
            "epochs + if(key < cut_key OR key = cut_key AND cut_words > 0, 1, 0)"
        )
        exploded = (
            lookup(rows, self.cuts, ["source"], "key")
            .filter(f"{num_copies} > 0")
            .selectExpr("*", f"explode(sequence(0, {num_copies} - 1)) AS epoch")
        )
        suffix = get(
            split(text, lit(WORD_PATTERN), expr("int(cut_words + 1)")),
            expr("int(cut_words)"),
        )
        truncated = left(text, length(text) - coalesce(length(suffix), lit(0)))
        columns = {
            name: col("row")[name]
            for name in self.docs.columns
            if name.lower() != "epoch"
        }
        columns[self.text_column] = when(
            expr("epoch = epochs AND key = cut_key"), truncated
        ).otherwise(text)
        return exploded.select(
            *(column.alias(name) for name, column in columns.items()), "epoch"
        )


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_share`` times the total word count across sources by weight, and select the words to sample.

    Each source's target is capped at ``max_epochs`` times its size; the excess is redistributed by weight.
    Each source contributes exactly its target, rounded to a whole word. Sampling is deterministic given
    the seed, ids and texts, and is independent of partitioning.

    Null and blank texts have size 0, null is a valid source, and ids may be null. Duplicate rows are all
    counted. Rows with the same id and text tie; at a cutoff they split the remaining words evenly, rounded
    down. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs <= 0:
        raise ValueError(
            "The budget can't be negative, and the epoch limit must be positive."
        )
    text = col(quote(text_column))
    key_columns = [
        col(quote(source_column)).cast("string").alias("source"),
        xxhash64(lit(seed), quote(id_column), text).alias("key"),
    ]
    word_count = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")
    sizes = checkpoint_frame(
        docs.select(
            col(quote(id_column)).alias("doc_id"),
            *key_columns,
            word_count.alias("size"),
        )
    )
    sources = checkpoint_frame(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    budgets = checkpoint_frame(
        _allocate_budgets(weighting(sources), float(budget_share), float(max_epochs))
    )

    key_sizes = aggregate(
        sizes.filter("size > 0"),
        ["source", "key"],
        {"step": "sum(size)", "tied": "count(*)"},
    )
    running_totals = with_cumulative_aggregates(
        key_sizes, ["source"], ["key"], {"through": ("sum", "step")}
    )
    cutoff_rows = (
        lookup(running_totals, budgets.select("source", "remainder"), ["source"], "key")
        .filter("through - step <= remainder AND remainder < through")
        .selectExpr(
            "source",
            "key AS cut_key",
            "(remainder - through + step) div tied AS cut_words",
        )
    )
    cutoffs = checkpoint_frame(
        join_null_safe(budgets.drop("remainder"), cutoff_rows, ["source"], "left")
    )
    return Mix(docs, text_column, key_columns, sizes, cutoffs)


def _allocate_budgets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` and a ``remainder`` of words.

    Uses water-filling: sources saturate in order of ceiling-to-weight ratio. Assuming all sources before a
    given one are saturated yields a lower bound on words per unit weight, and the largest bound is exact.
    """
    sources = checkpoint_frame(
        sources.withColumn("ceiling", col("source_size") * max_epochs)
    )
    total_words, total_weight = sources.selectExpr(
        "coalesce(sum(source_size), 0)", "coalesce(sum(weight), 0)"
    ).first()
    running_totals = with_cumulative_aggregates(
        sources.filter("weight > 0").withColumn(
            "full_at", col("ceiling") / col("weight")
        ),
        [],
        ["full_at", "source"],
        {"ceilings": ("sum", "ceiling"), "weights": ("sum", "weight")},
    )
    remaining_words = budget_share * total_words - (col("ceilings") - col("ceiling"))
    remaining_weight = greatest(
        total_weight - (col("weights") - col("weight")), "weight"
    )
    words_per_weight = (
        running_totals.select(F.max(remaining_words / remaining_weight)).first()[0]
        or 0.0
    )
    budget_expr = "least(bigint(round(target)), floor(ceiling))"
    return sources.withColumn(
        "target", least("ceiling", col("weight") * words_per_weight)
    ).selectExpr(
        "source",
        "source_size",
        "target",
        f"{budget_expr} div greatest(source_size, 1) AS epochs",
        f"{budget_expr} % greatest(source_size, 1) AS remainder",
    )


def _require_non_negative(weights: Sequence[float]) -> None:
    if not weights or min(weights) < 0:
        raise ValueError("There must be a weight, and none may be negative.")
