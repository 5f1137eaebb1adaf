"""Array idioms that the corpus operators use inside their tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

PANEL_COLUMNS = 1024
# Counting one pair of entries by index costs about as much as this many cells of a dense product.
CELLS_PER_PAIR = 200


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """The number of the piece that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def merge_ranges(
    group: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the half-open ranges that touch or overlap within a group. All numbers lie in [0, 2^31)."""
    group = group.astype(np.int64) << 32
    starts = np.sort(group + starts)
    ends = np.sort(group + ends)
    gap = np.ones(len(starts) + 1, bool)
    gap[1:-1] = starts[1:] > ends[:-1]
    starts, ends = starts[gap[:-1]], ends[gap[1:]]
    return starts >> 32, starts & 0xFFFFFFFF, ends & 0xFFFFFFFF


def mix64(values: np.ndarray) -> np.ndarray:
    """A bijection on unsigned 64-bit numbers that spreads every bit; the constants are SplitMix64's."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def pack(*columns: np.ndarray) -> bytes:
    """Equally long integer columns as one value. Storing them byte plane by byte plane lets unused bits vanish."""
    planes = (
        np.array(columns, "<i8")
        .view(np.uint8)
        .reshape(len(columns), -1, 8)
        .transpose(0, 2, 1)
    )
    return zstandard.compress(np.ascontiguousarray(planes).tobytes(), 1)


def unpack(payloads: Iterable[bytes], columns: int) -> np.ndarray:
    """The rows of all packed values together, with one matrix row per column."""
    planes = [
        np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(columns, 8, -1)
        for payload in payloads
    ]
    joined = np.concatenate([np.empty((columns, 8, 0), np.uint8), *planes], axis=2)
    return np.ascontiguousarray(joined.transpose(0, 2, 1)).view("<i8")[:, :, 0]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that exceed the limit by less than their last element's weight."""
    starts = group_starts(lengths_to_offsets(weights)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def overlap_counts(
    rows: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """``A[left] @ A[right].T`` for the 0/1 matrix ``A`` whose distinct entries are ``(rows, columns)``.

    ``left`` and ``right`` are masks over the rows. Columns of similar fill are taken in panels; a
    well-filled panel is multiplied densely, and a sparse one by listing its pairs of entries.
    """
    counts = np.zeros((left.sum(), right.sum()), np.int64)
    width = columns.max(initial=-1) + 1
    pairs = np.bincount(columns[left[rows]], minlength=width) * np.bincount(
        columns[right[rows]], minlength=width
    )
    by_fill = np.argsort(-pairs)
    place = np.argsort(by_fill)[columns]
    order = np.argsort(place)
    rows, place = rows[order], place[order]
    sides = [
        ((np.cumsum(side) - 1)[rows[side[rows]]], place[side[rows]])
        for side in (left, right)
    ]

    for first in range(0, np.count_nonzero(pairs), PANEL_COLUMNS):
        panel_pairs = pairs[by_fill[first : first + PANEL_COLUMNS]]
        (a, a_column), (b, b_column) = (
            _select_panel_entries(*side, first) for side in sides
        )
        if panel_pairs.sum() * CELLS_PER_PAIR > counts.size * len(panel_pairs):
            dense_a, dense_b = (
                np.zeros((height, len(panel_pairs)), np.float32)
                for height in counts.shape
            )
            dense_a[a, a_column] = dense_b[b, b_column] = 1
            counts += (dense_a @ dense_b.T).astype(np.int64)
        else:
            filled = np.bincount(b_column, minlength=PANEL_COLUMNS)
            partners = b[ranges(lengths_to_offsets(filled)[a_column], filled[a_column])]
            np.add.at(
                counts.reshape(-1),
                np.repeat(a, filled[a_column]) * counts.shape[1] + partners,
                1,
            )
    return counts


def _select_panel_entries(
    rows: np.ndarray, places: np.ndarray, first: int
) -> tuple[np.ndarray, np.ndarray]:
    inside = slice(*np.searchsorted(places, [first, first + PANEL_COLUMNS]))
    return rows[inside], places[inside] - first
