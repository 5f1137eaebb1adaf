"""Vectorized byte-pair encoding (BPE) using speculative tokenization and verification.

A token sequence is the BPE encoding of its text if and only if every token and every adjacent pair
encodes to itself. The cheap longest-match segmentation can therefore be validated pair by pair, and
only words that fail validation fall back to step-by-step merging.
"""

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from tallywell.llm.arrays import lengths_to_offsets, lengths_to_segment_ids

# Longer words are merged one at a time, because vectorized merging takes time quadratic in word length.
LONG_WORD_SYMBOLS = 48


class MergeTable:
    """BPE merge rules as ``(left, right, result)`` token ids, in priority order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], size: int):
        self.size = size
        self.left, self.right, self.result = np.array(merges, np.int64).reshape(-1, 3).T
        self.pairs = pd.Index(self.left * size + self.right)
        ranks = np.arange(len(self.result))
        self.made_by = np.full(size, -1)
        self.made_by[self.result] = ranks
        inputs_defined = (
            np.maximum(self.made_by[self.left], self.made_by[self.right]) < ranks
        )
        if not (inputs_defined & (self.made_by[self.result] == ranks)).all():
            raise ValueError(
                "Every token must come from one merge, which follows the merges of its parts."
            )
        self._build_trie(self.compatible(self.left, self.right, ranks))

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-empty words of ``lengths`` base symbols each, returning the tokens and per-word token counts."""
        tokens, word_ids = self.propose(symbols, lengths)
        pair_idx = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        is_valid = self.compatible(
            tokens[pair_idx],
            tokens[pair_idx + 1],
            np.full(len(pair_idx), len(self.result)),
        )
        failed = np.bincount(word_ids[pair_idx[~is_valid]], minlength=len(lengths)) > 0

        counts = np.bincount(word_ids, minlength=len(lengths))
        merged, counts[failed] = self.merge_exactly(
            symbols[np.repeat(failed, lengths)], lengths[failed]
        )
        result = np.empty(counts.sum(), np.int64)
        is_merged = np.repeat(failed, counts)
        result[is_merged], result[~is_merged] = merged, tokens[~failed[word_ids]]
        return result, counts

    def propose(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize by greedy longest match, returning the candidate tokens in order and their word indices."""
        offsets = lengths_to_offsets(lengths)
        word_ids = lengths_to_segment_ids(lengths)
        word_end = offsets[1:][word_ids]
        longest = symbols.copy()
        match_end = np.arange(1, len(symbols) + 1)
        start = np.arange(len(symbols))
        node = symbols
        depth = 1
        while len(
            active := np.flatnonzero((node >= 0) & (start + depth < word_end[start]))
        ):
            start = start[active]
            edge = self.edges.get_indexer(
                node[active] * self.size + symbols[start + depth]
            )
            node = np.where(edge >= 0, self.size + edge, -1)
            token = self.edge_tokens[edge]
            depth = depth + 1
            longest[start[token >= 0]], match_end[start[token >= 0]] = (
                token[token >= 0],
                start[token >= 0] + depth,
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = match_end[positions[match_end[positions] < word_end[positions]]]
        return longest[is_token_start], word_ids[is_token_start]

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that each token pair forms with no merge across its boundary, for ranks below ``rank_limit``.

        Undoes the tokens' merges in reverse order. A pair is invalid if merging the two boundary tokens
        takes priority over the merge that consumed one of them. Ties go to the leftmost merge.
        """
        is_valid = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        while len(pair_idx):
            boundary_rank = self.pairs.get_indexer(left * self.size + right)
            is_valid[pair_idx] = (boundary_rank < 0) | (boundary_rank >= rank_limit)
            left_rank = self.made_by[left]
            right_rank = self.made_by[right]
            undo_left = left_rank > right_rank
            active = is_valid[pair_idx] & (np.maximum(left_rank, right_rank) >= 0)
            left = np.where(undo_left, self.right[left_rank], left)[active]
            right = np.where(undo_left, right, self.left[right_rank])[active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[active]
            pair_idx = pair_idx[active]
        return is_valid

    def merge_exactly(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but apply each word's highest-priority merge, leftmost first, until none remain.

        Each iteration shortens the active words by one token, and words of that new length join the batch.
        """
        result = np.full(len(symbols), -1)
        starts = lengths_to_offsets(lengths)[:-1]
        for start, length in np.c_[starts, lengths][lengths > LONG_WORD_SYMBOLS]:
            merged = self._merge_long_word(symbols[start : start + length].tolist())
            result[start : start + len(merged)] = merged

        start, (tokens, ranks) = starts[:0], np.empty(
            (2, 0, LONG_WORD_SYMBOLS), np.int64
        )
        for length in range(LONG_WORD_SYMBOLS, 0, -1):
            positions, new_starts = np.arange(length), starts[lengths == length]
            unmerged = symbols[new_starts[:, None] + positions]
            start, tokens = np.r_[start, new_starts], np.vstack([tokens, unmerged])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(unmerged, np.broadcast_to(positions, unmerged.shape)),
                ]
            )
            active = ranks.min(axis=1) < len(self.result)
            result[start[~active, None] + positions] = tokens[~active]

            start, tokens, ranks = start[active], tokens[active], ranks[active]
            best_pos = ranks.argmin(axis=1, keepdims=True)
            np.put_along_axis(
                tokens, best_pos, self.result[np.take_along_axis(ranks, best_pos, 1)], 1
            )
            tokens, ranks = (
                arr[positions != best_pos + 1].reshape(len(start), length - 1)
                for arr in (tokens, ranks)
            )
            changed_pos = np.maximum(best_pos - [1, 0], 0)
            np.put_along_axis(ranks, changed_pos, self._ranks(tokens, changed_pos), 1)
        return result[result >= 0], np.bincount(
            lengths_to_segment_ids(lengths)[result >= 0], minlength=len(lengths)
        )

    def _ranks(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each word's merge ranks for the pairs starting at ``positions``, or ``len(self.result)`` if none."""
        next_pos = np.minimum(positions + 1, tokens.shape[1] - 1)
        pairs = np.take_along_axis(
            tokens, positions, 1
        ) * self.size + np.take_along_axis(tokens, next_pos, 1)
        ranks = self.pairs.get_indexer(pairs.ravel()).reshape(positions.shape)
        return np.where((ranks >= 0) & (next_pos > positions), ranks, len(self.result))

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Encode a single word in O(n log n) using a heap of candidate merges."""
        merges = self._merge_of_pair
        size = self.size
        end = len(symbols)
        tokens = [*symbols, -1]
        next_pos = list(range(1, end + 2))
        prev_pos = list(range(-1, end + 1))
        heap = [
            (merge, pos)
            for pos in range(end - 1)
            if (merge := merges.get(tokens[pos] * size + tokens[pos + 1])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            (_, left, right, result), pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if tokens[pos] == left and tokens[right_pos] == right:
                before, after = prev_pos[pos], next_pos[right_pos]
                tokens[pos], tokens[right_pos], next_pos[pos], prev_pos[after] = (
                    result,
                    -1,
                    after,
                    pos,
                )
                if before >= 0 and (
                    merge := merges.get(tokens[before] * size + result)
                ):
                    heapq.heappush(heap, (merge, before))
                if after < end and (merge := merges.get(result * size + tokens[after])):
                    heapq.heappush(heap, (merge, pos))
        return [token for token in tokens if token >= 0]

    @cached_property
    def _merge_of_pair(self) -> dict[int, tuple[int, int, int, int]]:
        merges = zip(
            range(len(self.result)),
            self.left.tolist(),
            self.right.tolist(),
            self.result.tolist(),
        )
        return dict(zip(self.pairs.tolist(), merges))

    def _build_trie(self, is_reachable: np.ndarray) -> None:
        """Index the tokens that encode to themselves. A symbol is its own node, and edge ``e`` ends in ``size + e``."""
        token_symbols = {
            token: (token,) for token in np.flatnonzero(self.made_by < 0).tolist()
        }
        edges, token_by_edge = {}, {}
        for left, right, result in np.column_stack(
            [self.left, self.right, self.result]
        )[is_reachable].tolist():
            if left in token_symbols and right in token_symbols:
                node, *rest = token_symbols[result] = (
                    token_symbols[left] + token_symbols[right]
                )
                for symbol in rest:
                    node = self.size + edges.setdefault(
                        node * self.size + symbol, len(edges)
                    )
                token_by_edge[node - self.size] = result
        self.edges = pd.Index(np.array(list(edges), np.int64))
        # The extra trailing element is a sentinel for index -1, which marks a missing edge.
        self.edge_tokens = np.array(
            [token_by_edge.get(edge, -1) for edge in range(len(edges) + 1)]
        )
