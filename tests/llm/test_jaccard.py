import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallywell.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm.corpora import (
    documents,
    apply_random_edits,
    random_words,
    find_connected_components,
    with_placeholder_columns,
    split_words,
)


def brute_force_jaccard_clusters(
    texts: dict, shingle_size: int = 5, threshold: str = "0.8"
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and overlap >= Fraction(threshold) * len(shingles[a] | shingles[b])
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            sum(doc_id in edge for edge in edges),
            components[doc_id],
        )
        for doc_id in shingles
    )


def make_near_duplicate_corpus() -> dict[int, str]:
    """Build a corpus of near-threshold clusters, a chain of overlapping texts, exact duplicates and boilerplate."""
    rng = random.Random(1)
    boilerplate = random_words(rng, 60)
    texts = [boilerplate + random_words(rng, rng.randrange(25)) for _ in range(60)]
    for cluster_size in (2, 3, 5, 8, 70):
        base = random_words(rng, rng.randrange(40, 160))
        texts += [
            apply_random_edits(rng, base, rng.randrange(4)) for _ in range(cluster_size)
        ]
    chain_words = random_words(rng, 400)
    texts += [chain_words[start : start + 100] for start in range(0, 300, 10)]
    texts += [texts[70]] * 100 + [
        random_words(rng, rng.randrange(12), vocabulary=2) for _ in range(60)
    ]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("size", "threshold", "tile_rows"), [(5, "0.8", 512), (5, "0.8", 7), (2, "0.5", 20)]
)
def test_edge_counts_and_components_match_brute_force(
    spark, many_partitions, size, threshold, tile_rows
):
    texts = make_near_duplicate_corpus()
    components_df = jaccard_components(
        documents(spark, texts.items()),
        shingle_words=size,
        threshold=float(threshold),
        tile_rows=tile_rows,
    )
    assert sorted(components_df.collect()) == brute_force_jaccard_clusters(
        texts, size, threshold
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(2)
    long_doc_words = random_words(rng, 120_000)
    texts = {
        1: None,
        2: None,
        3: "",
        4: " \t\n",
        5: "Two Words",
        6: "two\r\nwords ",
        7: "École",
        8: "école",
        9: "a b c d e f g h",
        10: "a b c d e f g h i",
        11: "a b c d e f g",
        2**62: " ".join(long_doc_words),
        -(2**62): " ".join(apply_random_edits(rng, long_doc_words, 50)),
    }
    rows = [
        *texts.items(),
        (5, "Two Words"),
        (9, "a smaller text"[:1]),
        (None, "two words"),
    ]
    docs = with_placeholder_columns(
        documents(spark, rows),
        "block",
        "n_shingles",
        "component_id",
        "kept_id",
        "place",
        "a.b",
    )
    expected = brute_force_jaccard_clusters(texts)
    assert (10, 5, 1, 9) in expected and (11, 3, 0, 11) in expected
    assert sorted(jaccard_components(docs).collect()) == expected

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    representatives = [
        (doc_id, texts[doc_id])
        for doc_id, *_, component_id in expected
        if doc_id == component_id
    ]
    assert sorted(row[:2] for row in deduped_df.collect()) == representatives


def test_empty_input_returns_no_rows(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
