"""Byte-level BPE pre-tokenization: split text chunks into words encoded as one character per byte.

A vocabulary's normalizer and pre-tokenizer depend on specific Unicode versions, so they are the source of
truth. Most characters are context-independent, though. Each of those is classified once and cached, and
chunks that contain only such characters are split on a vectorized fast path.
"""

import re
import unicodedata
from collections.abc import Mapping
from itertools import chain
from typing import Any, NamedTuple

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallywell.llm.arrays import (
    group_starts,
    lengths_to_offsets,
    lengths_to_segment_ids,
)

# The config for which the fast path is exact: NFC-normalized, lowercased text split into contractions, runs of
# letters, single digits and runs of other symbols. Any other config falls back to the tokenizer for every chunk.
BULK_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
BULK_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
BULK_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": BULK_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_UNSEEN, _CONTEXTUAL, _LETTER, _DIGIT, _SIGN = range(5)
_HANGUL_JAMO = range(0x1100, 0x1200)
# The last BMP code point is a noncharacter; the lookup tables use it as a sentinel for all higher code points.
_MAX_BMP_CODE_POINT = 0xFFFF


class PreTokenizedWords(NamedTuple):
    """Flattened code points of all words, with the word ``lengths`` and the word ``counts`` per chunk."""

    characters: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


class PreTokenizer:
    """Normalizes and splits text. ``specials`` maps each special token to a character outside the ``alphabet``."""

    def __init__(self, tokenizer: Tokenizer, config: Mapping[str, Any]):
        self.normalizer = tokenizer.normalizer
        self.splitter = tokenizer.pre_tokenizer
        self.alphabet = np.sort(_code_points("".join(ByteLevel.alphabet())))
        added_tokens = enumerate(config["added_tokens"], int(self.alphabet[-1]) + 1)
        self.specials = {token["content"]: chr(code) for code, token in added_tokens}
        longest_first = "|".join(
            map(re.escape, sorted(self.specials, key=len, reverse=True))
        )
        self._special_pattern = re.compile(f"({longest_first or '(?!)'})")

        # Printable bytes map to themselves; the others map to the remaining alphabet characters in order.
        self._character_of_byte = np.arange(256)
        self._character_of_byte[np.setdiff1d(np.arange(256), self.alphabet)] = (
            self.alphabet[self.alphabet > 255]
        )
        normalizers = (config["normalizer"] or {}).get("normalizers")
        splitters = (config["pre_tokenizer"] or {}).get("pretokenizers")
        supports_bulk = normalizers == BULK_NORMALIZERS and splitters == BULK_SPLITTERS
        self._kinds = np.full(
            _MAX_BMP_CODE_POINT + 1, _UNSEEN if supports_bulk else _CONTEXTUAL, np.uint8
        )
        self._normal_forms = np.zeros(_MAX_BMP_CODE_POINT + 1, "<u4")

    def spell(self, chunks: list[str]) -> tuple[PreTokenizedWords, np.ndarray]:
        """Pre-tokenize the chunks and return their words, along with the chunk indices in output order."""
        codes = np.minimum(_code_points("".join(chunks)), _MAX_BMP_CODE_POINT)
        for code in np.unique(codes[self._kinds[codes] == _UNSEEN]).tolist():
            self._kinds[code], self._normal_forms[code] = self._classify(chr(code))
        chunk_ids = lengths_to_segment_ids(_lengths(chunks))
        use_bulk = (
            np.bincount(
                chunk_ids[self._kinds[codes] == _CONTEXTUAL], minlength=len(chunks)
            )
            == 0
        )
        bulk_ids = np.flatnonzero(use_bulk)
        fallback_ids = np.flatnonzero(~use_bulk)
        bulk = self._in_bulk(
            codes[use_bulk[chunk_ids]],
            np.bincount(chunk_ids, minlength=len(chunks))[bulk_ids],
        )
        fallback = self._one_by_one([chunks[i] for i in fallback_ids.tolist()])
        return PreTokenizedWords(
            *map(np.concatenate, zip(bulk, fallback))
        ), np.concatenate([bulk_ids, fallback_ids])

    def words(self, text: str) -> list[str]:
        """Split text with the vocabulary's normalizer and pre-tokenizer, without handling special tokens."""
        normalized = self.normalizer.normalize_str(text) if self.normalizer else text
        return [word for word, _ in self.splitter.pre_tokenize_str(normalized)]

    def _classify(self, char: str) -> tuple[int, int]:
        """Return a character's kind and normalized code point.

        Some characters are context-dependent. Combining marks and Hangul jamo can compose with the preceding
        character, as may characters newer than Unicode 3.2. An apostrophe can start a contraction, and some
        characters can start a special token.
        """
        category = unicodedata.ucd_3_2_0.category(char)
        normalized = self.normalizer.normalize_str(char)
        may_compose = (
            category[0] == "M" or category == "Cn" or ord(char) in _HANGUL_JAMO
        )
        is_prefix = char == "'" or any(
            special.startswith(char) for special in self.specials
        )
        if (
            may_compose
            or is_prefix
            or len(normalized) != 1
            or ord(normalized) > _MAX_BMP_CODE_POINT
            or not self.words(char)
        ):
            return _CONTEXTUAL, 0
        if len(self.words(char * 2)) == 2:
            return _DIGIT, ord(normalized)
        return _LETTER if len(self.words(f"a{char}")) == 1 else _SIGN, ord(normalized)

    def _in_bulk(
        self, codes: np.ndarray, chunk_lengths: np.ndarray
    ) -> PreTokenizedWords:
        kinds = self._kinds[codes]
        normalized = self._normal_forms[codes]
        chunk_ids = lengths_to_segment_ids(chunk_lengths)
        word_starts = group_starts(chunk_ids, kinds, np.cumsum(kinds == _DIGIT))
        utf8_bytes = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = lengths_to_offsets(
            1 + (normalized >= 0x80) + (normalized >= 0x800)
        )
        return PreTokenizedWords(
            self._character_of_byte[utf8_bytes],
            np.diff(byte_offsets[word_starts], append=len(utf8_bytes)),
            np.bincount(chunk_ids[word_starts], minlength=len(chunk_lengths)),
        )

    def _one_by_one(self, chunks: list[str]) -> PreTokenizedWords:
        words_per_chunk = [self._words_and_specials(chunk) for chunk in chunks]
        words = list(chain.from_iterable(words_per_chunk))
        return PreTokenizedWords(
            _code_points("".join(words)), _lengths(words), _lengths(words_per_chunk)
        )

    def _words_and_specials(self, chunk: str) -> list[str]:
        parts = self._special_pattern.split(chunk)
        words = self.words(parts[0])
        for i in range(1, len(parts), 2):
            words += [self.specials[parts[i]], *self.words(parts[i + 1])]
        return words


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _lengths(items: list) -> np.ndarray:
    return np.fromiter(map(len, items), np.int64, len(items))
