"""Match sliding windows of shingles ("stretches") against candidate source documents that share a signature.

The search only prunes comparisons that can't mark more of a window for removal:

* No single source covers more of a window than the union of all earlier candidates. Once that upper bound
  is reached, the window needs no further comparisons.
* Prefix filtering: a source missing at most ``k`` of a window's shingles must contain one of its ``k + 1`` rarest.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallywell.llm.arrays import (
    group_starts,
    merge_ranges,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    mix64,
    slices_by_weight,
)

BATCH_SHINGLES = 2**19
BATCH_STRETCHES = 2**13
SOURCES_PER_STEP = 32


class Excerpts(NamedTuple):
    """Document excerpts of ``length`` shingles from ``start``, each around an interval with the signature ``key``.

    A query excerpt has ``stretches`` windows to match, starting at offset ``first``; a source excerpt has none.
    ``shingles`` and ``cut``, the mask of shingles already marked for removal, are flattened across all excerpts.
    """

    key: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    length: np.ndarray
    first: np.ndarray
    stretches: np.ndarray
    shingles: np.ndarray
    cut: np.ndarray

    def take(self, chosen: np.ndarray) -> "Excerpts":
        positions = ranges(lengths_to_offsets(self.length)[chosen], self.length[chosen])
        return Excerpts(
            *(column[chosen] for column in self[:-2]),
            self.shingles[positions],
            self.cut[positions]
        )

    def contents(self) -> np.ndarray:
        """Return a hash of each excerpt's shingles."""
        return np.diff(
            lengths_to_offsets(mix64(self.shingles.view(np.uint64)).view(np.int64))[
                lengths_to_offsets(self.length)
            ]
        )

    def distinct(self) -> "Excerpts":
        """Deduplicate by key and content hash, keeping the lowest document id, and sort by document id."""
        content_hashes = self.contents()
        order = np.lexsort((self.doc_id, content_hashes, self.key))
        first_rows = order[group_starts(self.key[order], content_hashes[order])]
        return self.take(first_rows[np.argsort(self.doc_id[first_rows], kind="stable")])


def find_copied_passages(
    matched: np.ndarray, lengths: np.ndarray, width: int, min_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of copied passages in consecutive segments of ``lengths`` shingles."""
    window_counts = np.maximum(lengths - width + 1, 0)
    is_match, begin, end = _find_matched_spans(
        matched,
        ranges(lengths_to_offsets(lengths)[:-1], window_counts),
        width,
        min_matches,
    )
    _, begin, end = merge_ranges(
        lengths_to_segment_ids(window_counts)[is_match], begin, end
    )
    is_long_enough = end - begin >= width
    return begin[is_long_enough], end[is_long_enough]


def find_additional_copies(
    excerpts: Excerpts, width: int, min_matches: int
) -> np.ndarray:
    """Find further passages to remove by matching query excerpts against sources with the same key.

    Returns the document id, start shingle, end shingle and source document id of each passage.
    """
    order = np.argsort(excerpts.key)
    bounds = np.append(group_starts(excerpts.key[order]), len(order))
    results = [np.empty((4, 0), np.int64)]
    for key_batch in slices_by_weight(
        np.diff(lengths_to_offsets(excerpts.length[order])[bounds]), BATCH_SHINGLES
    ):
        rows = order[bounds[key_batch.start] : bounds[key_batch.stop]]
        is_query = excerpts.stretches[rows] > 0
        if is_query.any() and not is_query.all():
            index = _SourceIndex(
                excerpts.take(rows[is_query]),
                excerpts.take(rows[~is_query]).distinct(),
                width,
                min_matches,
            )
            results.extend(index.passages())
    return np.concatenate(results, axis=1)


class _SourceIndex:
    """Inverted index from (key, shingle) to a posting list of sources sorted by document id."""

    def __init__(
        self, queries: Excerpts, sources: Excerpts, width: int, min_matches: int
    ):
        self.seekers = queries
        self.source_ids = sources.doc_id
        self.width = width
        self.least = min_matches
        self.bounds = lengths_to_offsets(queries.length)
        self.cut = queries.cut.astype(bool)
        keys = np.union1d(queries.key, sources.key)
        terms = [
            np.repeat(np.searchsorted(keys, x.key), x.length) << 32 | x.shingles
            for x in (queries, sources)
        ]
        term_ids = np.unique(np.concatenate(terms), return_inverse=True)[1] << 32
        self.terms, source_terms = np.split(term_ids, [len(queries.shingles)])
        postings = np.sort(source_terms | lengths_to_segment_ids(sources.length))
        self.postings = postings[group_starts(postings)]

    def passages(self) -> Iterator[np.ndarray]:
        """Yield copied passages by probing the earlier sources that contain each window's rarest shingles.

        The search for a window stops once no more of it can be removed or its candidates are exhausted.
        """
        queries = self.seekers
        query_idx = lengths_to_segment_ids(self.seekers.length)
        posting_starts = np.searchsorted(self.postings, self.terms)
        source_cutoffs = np.searchsorted(self.source_ids, queries.doc_id)
        source_counts = (
            np.searchsorted(self.postings, self.terms | source_cutoffs[query_idx])
            - posting_starts
        )

        begin, end = find_copied_passages(
            source_counts > 0, queries.length, self.width, self.least
        )
        is_removable = np.zeros(len(source_counts), bool)
        is_removable[ranges(begin, end - begin)] = True
        window_starts = ranges(self.bounds[:-1] + queries.first, queries.stretches)
        is_match, begin, end = _find_matched_spans(
            source_counts > 0, window_starts, self.width, self.least
        )
        rarest, num_probed = self._rarest(source_counts, window_starts[is_match]), 0
        while True:
            pending_cumsum = lengths_to_offsets(is_removable & ~self.cut)
            begin, end, rarest = (
                column[pending_cumsum[end] > pending_cumsum[begin]]
                for column in (begin, end, rarest)
            )
            positions = np.unique(rarest[source_counts[rarest] > num_probed])
            if not len(positions):
                return
            step = min(num_probed + 1, SOURCES_PER_STEP)
            probe_counts = np.minimum(source_counts[positions] - num_probed, step)
            source_idx = (
                self.postings[
                    ranges(posting_starts[positions] + num_probed, probe_counts)
                ]
                & 0xFFFFFFFF
            )
            pairs = np.sort(
                np.repeat(query_idx[positions], probe_counts) << 32 | source_idx
            )
            pairs = pairs[group_starts(pairs)]
            num_probed = num_probed + step
            for batch in slices_by_weight(queries.length[pairs >> 32], BATCH_SHINGLES):
                yield self._compare(pairs[batch] >> 32, pairs[batch] & 0xFFFFFFFF)

    def _rarest(
        self, source_counts: np.ndarray, window_starts: np.ndarray
    ) -> np.ndarray:
        """Return the positions of each window's ``k + 1`` rarest shingles, where ``k`` mismatches are allowed."""
        rarest = np.empty((len(window_starts), self.width - self.least + 1), np.int64)
        for offset in range(0, len(window_starts), BATCH_STRETCHES):
            batch_starts = window_starts[offset : offset + BATCH_STRETCHES, None]
            order = np.argsort(
                source_counts[batch_starts + np.arange(self.width)], kind="stable"
            )
            rarest[offset : offset + BATCH_STRETCHES] = (
                batch_starts + order[:, : rarest.shape[1]]
            )
        return rarest

    def _compare(self, query_idx: np.ndarray, source_idx: np.ndarray) -> np.ndarray:
        """Mark each query/source pair's copied passages for removal and return those that cover a new shingle."""
        lengths = self.seekers.length[query_idx]
        positions = ranges(self.bounds[query_idx], lengths)
        pair_idx = lengths_to_segment_ids(lengths)
        lookup_keys = self.terms[positions] | source_idx[pair_idx]
        matched = (
            self.postings.take(np.searchsorted(self.postings, lookup_keys), mode="clip")
            == lookup_keys
        )
        begin, end = find_copied_passages(matched, lengths, self.width, self.least)

        covered = ranges(positions[begin], end - begin)
        is_new = ~self.cut[covered]
        self.cut[covered] = True
        new_passages = np.unique(
            lengths_to_segment_ids(end - begin)[is_new][
                np.unique(covered[is_new], return_index=True)[1]
            ]
        )
        begin = begin[new_passages]
        end = end[new_passages]
        query_idx = query_idx[pair_idx[begin]]
        source_idx = source_idx[pair_idx[begin]]
        start = (
            self.seekers.start[query_idx] + positions[begin] - self.bounds[query_idx]
        )
        return np.stack(
            [
                self.seekers.doc_id[query_idx],
                start,
                start + end - begin,
                self.source_ids[source_idx],
            ]
        )


def _find_matched_spans(
    matched: np.ndarray, starts: np.ndarray, width: int, min_matches: int
) -> tuple[np.ndarray, ...]:
    """Return a mask of windows with at least ``min_matches`` matches, and each one's span from first to last match."""
    prefix_sums = lengths_to_offsets(matched)
    hits = np.flatnonzero(matched)
    is_match = prefix_sums[starts + width] - prefix_sums[starts] >= min_matches
    return (
        is_match,
        hits[prefix_sums[starts[is_match]]],
        hits[prefix_sums[starts[is_match] + width] - 1] + 1,
    )
