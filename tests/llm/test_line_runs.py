import random
from os.path import commonprefix

import pytest

from tallywell.llm.line_runs import remove_repeated_lines, find_repeated_runs
from tallywell.llm.suffix_array import suffix_array
from tallywell.sources.inputs import create_local_frame
from tests.llm.corpora import (
    documents,
    uses_python_udf,
    with_placeholder_columns,
    split_words,
)


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_words: int
) -> list[tuple[str, int]]:
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank, duplicates = [
            i for i, line in enumerate(lines) if split_words(line)
        ], set()
        for start in range(len(nonblank) - min_lines + 1):
            run = tuple(lines[i] for i in nonblank[start : start + min_lines])
            duplicates |= set(range(start, start + min_lines)) if run in seen else set()
            seen.add(run)
        for position, line in enumerate(lines[i] for i in nonblank):
            duplicates |= (
                {position}
                if line in seen and len(split_words(line)) >= min_words
                else set()
            )
            seen.add(line)
        removed = {
            i
            for n in duplicates
            for i in range(
                nonblank[n], nonblank[n + 1] if n + 1 in duplicates else nonblank[n] + 1
            )
        }
        results.append(
            (
                "\n".join(line for i, line in enumerate(lines) if i not in removed),
                len(duplicates),
            )
        )
    return results


def test_suffix_array_and_lcp_match_naive_sort(spark, many_partitions):
    rng = random.Random(0)
    sequences = [rng.choices([-7, 0, 2**62], k=rng.randrange(1, 40)) for _ in range(25)]
    sequences += [sequences[0], sequences[1][3:], [0] * 70, [0] * 64, [0, -7] * 20]
    sorted_suffixes = sorted(
        (symbols[i:], seq_id, i)
        for seq_id, symbols in enumerate(sequences)
        for i in range(len(symbols))
    )
    expected = [
        (rank, seq_id, offset, suffix[0], len(commonprefix([suffix, previous[0]])))
        for rank, ((suffix, seq_id, offset), previous) in enumerate(
            zip(sorted_suffixes, [([],), *sorted_suffixes]), 1
        )
    ]
    df = create_local_frame(
        spark, enumerate(sequences), "sequence int, symbols array<bigint>"
    )
    assert sorted(suffix_array(df).collect()) == expected


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_dedup_matches_brute_force(spark, many_partitions, min_lines):
    rng = random.Random(min_lines)

    def generate_line():
        long_lines = [
            f" a\tlonger {rng.randrange(6)} ",
            "a longer line\nits follower",
            "two\xa0words only ",
        ]
        return rng.choice(
            [
                "",
                " \t",
                f"once {rng.random()}",
                "hot",
                "hot",
                *long_lines,
                *(f"line {n}" for n in range(9)),
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(1, 16)))
        for _ in range(80)
    ]
    texts += [texts[7]] * 40
    deduped_df = remove_repeated_lines(
        documents(spark, enumerate(texts)), min_lines=min_lines
    )
    assert not uses_python_udf(deduped_df)
    assert [row[1:3] for row in sorted(deduped_df.collect())] == brute_force_line_dedup(
        texts, min_lines, min_words=3
    )


def test_repeated_runs_are_maximal_and_include_source_id(spark):
    docs = documents(
        spark, [(1, "a\nb\nc\nd"), (2, "x\ny"), (3, "new\na\nb\n\nc\nother\nx\ny\nd")]
    )
    runs_df = find_repeated_runs(docs).select("doc.id", "start", "end", "source_id")
    assert sorted(runs_df.collect()) == [(3, 1, 4, 1), (3, 5, 7, 2)]


def test_removes_standalone_footers_but_short_lines_only_in_repeated_runs(spark):
    texts = [
        "one\n}\nall rights reserved",
        "two\nall rights reserved\n}",
        "}\nall rights reserved\nthree",
    ]
    deduped_df = remove_repeated_lines(documents(spark, enumerate(texts)))
    assert [row.text for row in sorted(deduped_df.collect())] == [
        texts[0],
        "two\n}",
        "three",
    ]


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(15_000))
    rows = [
        (1, "a\nb"),
        (1, "a\nb"),
        (2, "a\nb\nc"),
        (2, "a\nb\nc"),
        (3, None),
        (4, ""),
        (5, "\n\n\n"),
        (None, "a\nb"),
    ]
    rows += [(6, long_text), (7, f"first\n{long_text}\n"), (8, "z\n" * 9000)]
    docs = with_placeholder_columns(
        documents(spark, rows),
        "doc",
        "runs",
        "lines",
        "Filled",
        "start",
        "a.b",
        "removed_lines",
    )
    deduped_df = remove_repeated_lines(docs)
    assert deduped_df.columns == [*docs.columns, "removed_runs"]
    assert sorted(
        deduped_df.select("doc_id", "text", "removed_lines", "runs").collect(), key=str
    ) == [
        (1, "a\nb", 0, "runs"),
        (1, "a\nb", 0, "runs"),
        (2, "c", 2, "runs"),
        (2, "c", 2, "runs"),
        (3, None, 0, "runs"),
        (4, "", 0, "runs"),
        (5, "\n\n\n", 0, "runs"),
        (6, long_text, 0, "runs"),
        (7, "first\n", 15_000, "runs"),
        (8, "z\n", 8999, "runs"),
        (None, "a\nb", 0, "runs"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
