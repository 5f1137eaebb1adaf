"""MinHash signatures for all fixed-length subsequences of a text, without storing one per subsequence.

In the Cartesian tree of a text's token hashes, each node is the minimum hash in the range its subtree
covers. That range is the node's compact window: all subsequences inside it that contain the node have
the node's hash as their MinHash. Of ``n`` tokens, only about ``2n / width`` have a window at least as
wide as the target subsequences.
"""

import numpy as np

from tallywell.llm.arrays import group_starts, lengths_to_offsets, mix64
from tallywell.llm.words import HASH_MULTIPLIER

_LOW_32_MASK = np.uint64(0xFFFFFFFF)
# Break ties between equal hashes by hashed position to keep the tree shallow for repetitive text.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)


def compact_windows(
    hashes: np.ndarray, token_counts: np.ndarray, width: int
) -> np.ndarray:
    """Return ``left``, ``centre`` and ``right`` (exclusive) of windows at least ``width`` wide, sorted by centre.

    ``hashes`` holds the concatenated token hashes of texts with lengths ``token_counts``; only the upper
    32 bits are compared. The trees for all texts are built together, one level per iteration.
    """
    sort_keys = np.append(
        hashes & ~_LOW_32_MASK
        | np.arange(len(hashes), dtype=np.uint32) * _HASH_MULTIPLIER,
        _LOW_32_MASK,
    )
    offsets = lengths_to_offsets(token_counts)
    subtrees = np.column_stack([offsets[:-1], offsets[1:]])
    levels = [np.empty((3, 0), np.int64)]
    while len(subtrees := subtrees[subtrees[:, 1] - subtrees[:, 0] >= width]):
        left, right = subtrees.T
        min_keys = np.minimum.reduceat(sort_keys[: right[-1] + 1], subtrees.ravel())[
            ::2
        ]
        centre = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).view(np.int64)
        levels.append(np.stack([left, centre, right]))
        subtrees = np.column_stack([left, centre, centre + 1, right]).reshape(-1, 2)
    windows = np.concatenate(levels, axis=1)
    return windows[:, np.argsort(windows[1])]


def signature_intervals(
    tokens: np.ndarray, token_counts: np.ndarray, width: int, hash_seeds: range
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group subsequences of ``width`` tokens by MinHash signature, using one hash function per seed.

    Returns ``first``, ``last`` and ``signature``: subsequences starting in ``[first, last]`` share that
    signature. The groups are the interval join of the hash functions' compact windows.
    """
    firsts, lasts, min_hashes = [], [], []
    for multiplier in (
        mix64((np.array(hash_seeds, np.uint64) + 1) * HASH_MULTIPLIER) | 1
    ):
        hashes = tokens * multiplier
        left, centre, right = compact_windows(hashes, token_counts, width)
        firsts.append(np.maximum(left, centre - width + 1))
        lasts.append(np.minimum(centre, right - width))
        min_hashes.append(hashes[centre])

    first, last = (
        bounds[group_starts(bounds)]
        for bounds in map(np.sort, map(np.concatenate, (firsts, lasts)))
    )
    signature = sum(
        values[np.searchsorted(starts, first, "right") - 1]
        for starts, values in zip(firsts, min_hashes)
    )
    # Merge adjacent intervals with equal signatures: a repeated token splits a window without changing its MinHash.
    is_boundary = np.ones(len(first) + 1, bool)
    is_boundary[1:-1] = (signature[1:] != signature[:-1]) | (first[1:] != last[:-1] + 1)
    return (
        first[is_boundary[:-1]],
        last[is_boundary[1:]],
        mix64(signature[is_boundary[:-1]]),
    )
