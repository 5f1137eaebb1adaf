"""Vectorized whitespace tokenization and 64-bit hashing of words and shingles."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallywell.llm.arrays import lengths_to_offsets, ranges, mix64

# Words are separated by ASCII whitespace only.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# An odd multiplier that makes hashes position-dependent: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, where word ``i`` is ``data[starts[i]:ends[i]]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, lower_case: bool = False) -> "Words":
        """Tokenize string or binary texts. Nulls yield no words, and lowercasing is ASCII-only."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        # Pad each text with eight spaces to terminate its last word and keep 8-byte reads in bounds.
        padded = pc.binary_join_element_wise(
            texts, *(pa.scalar(text, texts.type) for text in (b"", b" " * 8))
        )
        offsets = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        buffer = padded.buffers()[2] or pa.py_buffer(b"")
        data = np.frombuffer(
            buffer.to_pybytes().lower() if lower_case else buffer, np.uint8, offsets[-1]
        )
        in_word = (data != 32) & (data - 9 > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, starts, ends, offsets[:-1], np.diff(np.searchsorted(starts, offsets))
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        blocks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_word_idx = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, block_counts)
        offsets = 8 * ranges(np.ones_like(block_counts), block_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tail_blocks + offsets.view(np.uint64) * HASH_MULTIPLIER),
        )
        return hashes + lengths.view(np.uint64) * HASH_MULTIPLIER


def shingle_hashes(
    word_hashes: np.ndarray, word_counts: np.ndarray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle (word n-gram) and the number of shingles per text.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    offsets = lengths_to_offsets(word_counts + shingle_size - 1)
    padded = np.zeros(offsets[-1] + shingle_size, np.uint64)
    padded[ranges(offsets[:-1], word_counts)] = word_hashes
    combined = padded[: offsets[-1]].copy()
    for shift in range(1, shingle_size):
        combined *= HASH_MULTIPLIER
        combined += padded[shift : offsets[-1] + shift]
    shingle_counts = np.maximum(
        word_counts - shingle_size + 1, np.minimum(word_counts, 1)
    )
    return mix64(combined[ranges(offsets[:-1], shingle_counts)]), shingle_counts
