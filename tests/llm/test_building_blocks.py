"""Tests for utilities shared across operators: array helpers, word hashes and connected components."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallywell.llm import arrays
from tallywell.llm.frames import bounded_sample
from tallywell.llm.links import connected_components
from tallywell.llm.words import Words, shingle_hashes
from tallywell.sources.inputs import create_local_frame
from tests.llm.corpora import find_connected_components, split_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


@hypothesis_settings
@given(
    st.lists(
        st.none()
        | st.text("abA\x00é \t\n\x0b\x0c\r\x1c\xa0", max_size=60)
        | st.text("ab", max_size=40)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_shingles_respect_word_order_and_document_boundaries():
    words = Words.of(
        pa.array(["a b c d", "B C D", "c b a", "a b", "", "É b c"]), lower_case=True
    )
    hashes, counts = shingle_hashes(words.hashes(), words.counts, 3)
    assert counts.tolist() == [2, 1, 1, 1, 0, 1]
    assert hashes[1] == hashes[2] and len(set(hashes)) == 5


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merge_ranges_preserves_coverage_and_merges_adjacent_ranges(rows):
    groups, starts, lengths = np.array(rows, np.int64).reshape(-1, 3).T
    merged = list(zip(*arrays.merge_ranges(groups, starts, starts + lengths)))
    covered = {
        (group, pos)
        for group, start, length in rows
        for pos in range(start, start + length)
    }
    assert [
        (group, pos) for group, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((group, end) in covered for group, _, end in merged)


def test_pack_unpack_round_trip():
    first = np.array([[-(2**63), 0, 2**63 - 1], [1, 2, 3]])
    second = np.array([[7], [8]])
    payloads = [arrays.pack(*first), arrays.pack(*first[:, :0]), arrays.pack(*second)]
    np.testing.assert_array_equal(
        arrays.unpack(payloads, 2), np.hstack([first, second])
    )


@pytest.mark.parametrize("fill", [0, 0.01, 0.5])
def test_overlap_counts_match_matrix_product_for_sparse_and_dense_blocks(fill):
    rng = np.random.default_rng(0)
    matrix = rng.random((90, 4000)) < np.where(np.arange(4000) < 1100, fill, fill / 20)
    left_mask, right_mask = rng.random((2, 90)) < 0.6
    counts = arrays.overlap_counts(*np.nonzero(matrix), left_mask, right_mask)
    np.testing.assert_array_equal(
        counts, matrix[left_mask].astype(int) @ matrix[right_mask].T
    )


@pytest.mark.parametrize("edges_per_task", [40, 10**6])
def test_connected_components_of_chains_stars_and_pairs(spark, edges_per_task):
    nodes = random.Random(0).sample(range(-500, 500), 400)
    chain = nodes[:200]
    star = nodes[200:300]
    pairs = nodes[300:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(pairs[::2], pairs[1::2]),
    ]
    edges_df = create_local_frame(
        spark, [*edges, *edges[:5], (999, 999)], "a bigint, b bigint"
    ).repartition(3)
    actual = connected_components(edges_df, edges_per_task).collect()
    assert sorted(actual) == sorted(find_connected_components(nodes, edges).items())


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(0, 5000, 1, num_partitions), "id", 5000, 300, seed=1
        ).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 300
