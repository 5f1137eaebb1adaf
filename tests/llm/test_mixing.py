import random
from collections import Counter

import pytest

from tallywell.llm.mixing import fixed_weights, plan_mix, cyclic_weights
from tests.llm.corpora import (
    documents,
    random_words,
    uses_python_udf,
    with_placeholder_columns,
    split_words,
)


def reference_budget_allocation(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, redistributing any excess until no source exceeds its epoch cap."""
    targets, uncapped = {}, set(sizes)
    while uncapped:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped
        )
        capped = {
            source
            for source in uncapped
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped:
            return targets | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        targets |= {source: max_epochs * sizes[source] for source in capped}
        uncapped -= capped
    return targets


def totals(pairs) -> Counter:
    sums = Counter()
    for key, amount in pairs:
        sums[key] += amount
    return sums


def test_each_source_meets_its_target_regardless_of_partitioning(
    spark, many_partitions
):
    rng = random.Random(0)
    sources = ["B", "a", "hot", "tiny", "é", "￿", "😀", None]
    doc_sources = rng.choices(sources, [5, 5, 30, 1, 3, 4, 6, 4], k=500)
    rows = [
        (doc_id, " \n".join(random_words(rng, rng.randrange(40))), source)
        for doc_id, source in enumerate(doc_sources)
    ]
    docs = documents(spark, rows, ", source string")
    sizes = totals((source, len(split_words(text))) for _, text, source in rows)
    targets = reference_budget_allocation(
        sizes, dict(zip(sources, [3, 1, 2] * 3)), 1.5 * sizes.total(), 2
    )
    assert (
        0
        < sum(targets[source] == 2 * sizes[source] for source in sources)
        < len(sources)
    )

    mix = plan_mix(docs, cyclic_weights([3, 1, 2]), 1.5, 2)
    shares = sorted(mix.shares().collect())
    for row, (_, text, source) in zip(shares, rows, strict=True):
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
    words_per_source = totals((row.source, row.taken) for row in shares)
    assert all(
        abs(words_per_source[source] - targets[source]) <= 0.5 for source in sources
    )
    assert (
        max(
            Counter(
                row.source for row in shares if row.size and row.taken % row.size
            ).values()
        )
        == 1
    )

    mixed_rows = mix.documents().collect()
    assert not uses_python_udf(mix.documents())
    words_per_doc = totals(
        (row.doc_id, len(split_words(row.text))) for row in mixed_rows
    )
    assert words_per_doc == totals((row.doc_id, row.taken) for row in shares)
    assert all(rows[row.doc_id][1].startswith(row.text) for row in mixed_rows)
    assert (
        sorted(
            plan_mix(docs.repartition(7), cyclic_weights([3, 1, 2]), 1.5, 2)
            .shares()
            .collect()
        )
        == shares
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, " ", "blank"),
        (None, "a b", "no id"),
        (3, "x " * 200_000, "long"),
    ]
    rows += [(4, "a b c d", "tied")] * 3 + [(5, "never taken", "unwanted")]
    conflicting_columns = ("key", "size", "row", "epochs", "cut_key", "a.b", "epoch")
    docs = with_placeholder_columns(
        documents(spark, rows, ", source string"), *conflicting_columns
    )
    weights = fixed_weights({"blank": 5, "no id": 1, "long": 1, "tied": 1})
    mix = plan_mix(docs, weights, budget_share=42 / 200_016, max_epochs=3)
    words_per_source = totals((row.source, row.taken) for row in mix.shares().collect())
    assert words_per_source == {
        "blank": 0,
        "no id": 6,
        "long": 18,
        "tied": 18,
        "unwanted": 0,
    }

    mixed_df = mix.documents()
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.select("doc_id", "text", "epoch", "key").collect()) == {
        **{(None, "a b", epoch, "key"): 1 for epoch in range(3)},
        (3, " ".join("x" * 18), 0, "key"): 1,
        (4, "a b c d", 0, "key"): 3,
        (4, "a b", 1, "key"): 3,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = plan_mix(documents(spark, [], ", source string"), cyclic_weights([1]))
    assert mix.shares().collect() == mix.documents().collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        fixed_weights({"a": -1})
