import random

import numpy as np
import pytest

from tallywell.llm.compact_windows import compact_windows, signature_intervals
from tallywell.llm.passages import PassageRule, remove_repeated_passages
from tests.llm.corpora import (
    documents,
    random_words,
    with_placeholder_columns,
    split_words,
)


def get_removed_positions(row) -> set[int]:
    return {i for start, end, _ in row.passages for i in range(start, end)}


def find_exact_duplicate_positions(
    corpus: list[list[str]], length: int = 50
) -> list[set[int]]:
    """Return, for each document, the word positions in windows that also occur in an earlier document."""
    seen, duplicate_positions = set(), []
    for words in corpus:
        windows = [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        duplicate_positions.append(
            {
                i + offset
                for i, window in enumerate(windows)
                if window in seen
                for offset in range(length)
            }
        )
        seen.update(windows)
    return duplicate_positions


def find_near_duplicate_positions(
    words: list[str], sources: list[list[str]]
) -> set[int]:
    """Return the word positions in passages that match a source under the default rule, checking every window."""
    duplicate_positions = set()
    for source in sources:
        source_shingles = {tuple(source[i : i + 5]) for i in range(len(source) - 4)}
        matches = [
            i
            for i in range(len(words) - 4)
            if tuple(words[i : i + 5]) in source_shingles
        ]
        window_hits = (
            [i for i in matches if start <= i < start + 46]
            for start in range(len(words) - 49)
        )
        covered = {
            i
            for hits in window_hits
            if len(hits) >= 41
            for i in range(hits[0], hits[-1] + 1)
        }
        duplicate_positions.update(
            *(range(i, i + 50) for i in covered if covered.issuperset(range(i, i + 46)))
        )
    return duplicate_positions


def make_corpus_with_distractors(rng: random.Random) -> list[list[str]]:
    """Generate variants and fragments of a random passage, then the passage and a copy with its middle word changed."""
    passage = random_words(rng, rng.randrange(50, 96))
    middle = len(passage) // 2

    def replace_words(*positions: int) -> list[str]:
        return [
            random_words(rng, 1)[0] if i in positions else word
            for i, word in enumerate(passage)
        ]

    variants = [
        replace_words(middle - rng.randrange(6, 20), middle + rng.randrange(6, 20))
        for _ in range(8)
    ]
    windows = [passage[i : i + 44] for i in range(0, len(passage) - 43, 6)]
    fragments = [
        random_words(rng, 10) + window + random_words(rng, 10) for window in windows
    ]
    return [*variants, *fragments, passage, replace_words(middle)]


def run(spark, corpus: list[list[str]], **options) -> list:
    return sorted(
        remove_repeated_passages(
            documents(spark, enumerate(map(" ".join, corpus))), **options
        ).collect()
    )


def test_compact_windows_match_cartesian_tree_nodes_meeting_min_width():
    hashes = np.random.default_rng(0).permutation(900).astype(np.uint64) << 32

    def get_tree_nodes(left, right):
        if right - left < 10:
            return []
        root = left + int(hashes[left:right].argmin())
        return [
            *get_tree_nodes(left, root),
            [left, root, right],
            *get_tree_nodes(root + 1, right),
        ]

    windows = compact_windows(hashes, np.array([500, 0, 9, 10, 381]), 10)
    assert windows.T.tolist() == get_tree_nodes(0, 500) + get_tree_nodes(
        509, 519
    ) + get_tree_nodes(519, 900)


def test_windows_with_same_token_set_have_same_signature_at_any_position():
    vocabulary = np.random.default_rng(1).integers(0, 2**63, 9).astype(np.uint64)
    tokens = np.random.default_rng(2).choice(vocabulary, 600)
    first, last, signatures = signature_intervals(
        tokens, np.array([250, 350]), 6, range(3)
    )
    signature_by_start = {
        i: signature
        for a, b, signature in zip(first, last, signatures)
        for i in range(a, b + 1)
    }
    assert list(signature_by_start) == [*range(245), *range(250, 595)]
    token_signature_pairs = {
        (frozenset(tokens[i : i + 6]), signature)
        for i, signature in signature_by_start.items()
    }
    assert (
        len(token_signature_pairs) == len(dict(token_signature_pairs))
        and len(set(signatures)) > 10
    )


@pytest.mark.parametrize(
    "rule",
    [PassageRule(), PassageRule(bands=1, band_hashes=1)],
    ids=["default", "one hash"],
)
def test_removes_all_exact_duplicates_and_reports_valid_sources(
    spark, many_partitions, rule
):
    rng = random.Random(3)
    passages = [
        random_words(rng, length) for length in (50, 50, 50, 50, 51, 53, 80, 300)
    ]
    # Put fragments first so that many of the passages' signatures first occur in a partial match.
    corpus = [
        random_words(rng, 20) + part + random_words(rng, 20)
        for p in passages
        for part in (p[:47], p[-47:])
    ]
    for _ in range(150):
        parts = [
            random_words(rng, rng.randrange(90)),
            rng.choice([*passages, []]),
            random_words(rng, rng.randrange(90)),
        ]
        corpus.append(sum(parts, []) + rng.choice([[], passages[0]]))
    corpus += [corpus[40]] * 60 + [["la", "li"] * 40, ["la", "li"] * 500]

    rows = run(spark, corpus, rule=rule)
    for row, words, exact_duplicates in zip(
        rows, corpus, find_exact_duplicate_positions(corpus), strict=True
    ):
        removed = get_removed_positions(row)
        assert exact_duplicates <= removed and (row.n_words, row.removed_words) == (
            len(words),
            len(removed),
        )
        assert split_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed
        ]
        for start, end, source_id in row.passages:
            assert (
                source_id < row.doc_id
                and end - start >= 50
                and set(words[start:end]) <= set(corpus[source_id])
            )
    assert run(spark, corpus, rule=rule, block_bytes=4000) == rows


def test_removes_near_duplicates_and_keeps_short_or_low_similarity_matches(spark):
    rng = random.Random(4)
    originals = [random_words(rng, 200) for _ in range(90)]

    def replace_every_nth(words, n):
        return [
            f"changed{rng.random()}" if i % n == n // 2 else word
            for i, word in enumerate(words)
        ]

    near_duplicates = [replace_every_nth(words[20:180], 55) for words in originals[:30]]
    low_similarity = [replace_every_nth(words, 12) for words in originals[30:60]]
    too_short = [words[:49] for words in originals[60:]]
    padded_docs = [
        random_words(rng, 30) + part + random_words(rng, 30)
        for part in near_duplicates + low_similarity + too_short
    ]
    rows = run(spark, originals + padded_docs)
    assert all(
        get_removed_positions(row) <= set(range(30, 190)) for row in rows[90:120]
    )
    assert sum(row.removed_words for row in rows[90:120]) >= 0.98 * 30 * 160
    assert not any(row.removed_words for row in rows[:90] + rows[120:])


@pytest.mark.parametrize(
    "options", [{}, {"tile_rows": 4}], ids=["one tile", "many tiles"]
)
def test_detects_near_duplicates_despite_earlier_variants_and_fragments(spark, options):
    rng = random.Random(6)
    groups = [make_corpus_with_distractors(rng) for _ in range(60)]
    rows = run(spark, sum(groups, []), **options)
    baseline_rows = run(spark, [words for group in groups for words in group[-2:]])[
        1::2
    ]
    removed_count = expected_count = 0
    for group, end, baseline_row in zip(
        groups, np.cumsum(list(map(len, groups))), baseline_rows, strict=True
    ):
        removed = get_removed_positions(rows[end - 1])
        expected = find_near_duplicate_positions(group[-1], group[:-1])
        assert get_removed_positions(baseline_row) <= removed <= expected
        removed_count = removed_count + len(removed)
        expected_count = expected_count + len(expected)
    assert removed_count >= 0.94 * expected_count > 0
    assert run(spark, sum(groups, []), block_bytes=4000, **options) == rows


def test_handles_edge_case_rows(spark):
    rng = random.Random(5)
    passage, intra_doc_repeat, long_text = (
        " ".join(random_words(rng, count)) for count in (60, 60, 150_000)
    )
    uppercased = passage.upper().replace(" ", "\n")
    rows = [
        (-5, passage),
        (-5, passage),
        (1, None),
        (2, ""),
        (3, f"née {uppercased}  fin\n"),
        (4, f"{intra_doc_repeat} {intra_doc_repeat}"),
    ]
    rows += [(5, long_text), (2**62, f"{long_text} end"), (None, passage)]
    docs = with_placeholder_columns(
        documents(spark, rows), "block", "passages", "start"
    )
    assert sorted(remove_repeated_passages(docs).collect()) == [
        (-5, passage, 60, 0, []),
        (1, "", 0, 0, []),
        (2, "", 0, 0, []),
        (3, "née fin\n", 62, 60, [(1, 61, -5)]),
        (4, f"{intra_doc_repeat} {intra_doc_repeat}", 120, 0, []),
        (5, long_text, 150_000, 0, []),
        (2**62, "end", 150_001, 150_000, [(0, 150_000, 5)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert run(spark, []) == []
