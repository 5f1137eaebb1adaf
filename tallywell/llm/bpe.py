"""Encode and decode a corpus using a byte-level BPE vocabulary with an end-of-word suffix.

Both operations are narrow transformations and need no shuffle. Each task splits its texts on whitespace
and encodes each distinct piece once: :mod:`tallywell.llm.spelling` pre-tokenizes it into words, and
:mod:`tallywell.llm.merges` converts those into tokens.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StringType, StructField, StructType
from tokenizers import Tokenizer

from tallywell.functions.sql import quote
from tallywell.llm.arrays import byte_lengths, lengths_to_offsets, slices_by_weight
from tallywell.llm.merges import MergeTable
from tallywell.llm.spelling import PreTokenizer
from tallywell.llm.words import WHITESPACE
from tallywell.session import configure_session
from tallywell.sources import files

SLICE_BYTES = 2 * 2**20
MAX_CACHE_BYTES = 12 * 2**20
ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Vocabulary:
    """Contents of a byte-level BPE ``tokenizer.json`` that uses an end-of-word suffix and drops whitespace."""

    definition: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Load the vocabulary from any file system Spark supports. Executors don't need access to the file."""
        return cls(files.read_bytes(spark, path).decode())

    @cached_property
    def tables(self) -> "_Tables":
        """Lookup tables, built lazily on the workers. An unsupported vocabulary is only rejected at that point."""
        return _Tables(self.definition)


class _Tables:
    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        self.speller = pre_tokenizer = PreTokenizer(tokenizer, config)
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        unsupported = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        unsupported += [
            token[name]
            for token in added_tokens
            for name in ("single_word", "normalized")
        ]
        if (
            any(unsupported)
            or config["decoder"]
            or not (suffix and pre_tokenizer.splitter)
            or pre_tokenizer.words(WHITESPACE)
        ):
            raise ValueError(
                "Only plain BPE vocabularies with word ends, which drop white space, are supported."
            )

        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        vocab_size = 1 + max(tokenizer.get_vocab().values())
        self.merges = MergeTable(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
            vocab_size,
        )
        self.tokens = pa.array(
            [tokenizer.id_to_token(token_id) for token_id in range(vocab_size)]
        )

        # Token id by code point: row 0 for a character inside a word, row 1 for one at the end.
        alphabet = pre_tokenizer.alphabet.tolist()
        special_codes = list(map(ord, pre_tokenizer.specials.values()))
        self.symbols = np.zeros((2, 1 + max(alphabet + special_codes)), np.int64)
        self.symbols[:, alphabet] = [
            [vocab[chr(code) + end] for code in alphabet] for end in ("", suffix)
        ]
        self.symbols[:, special_codes] = [token["id"] for token in added_tokens]

    def encode_pieces(self, pieces: list[str]) -> pa.Array:
        """Return the binary-encoded token ids for each piece of text."""
        words, order = self.speller.spell(pieces)
        is_word_end = np.zeros(len(words.characters), np.int64)
        is_word_end[lengths_to_offsets(words.lengths)[1:] - 1] = 1
        tokens, counts = self.merges.encode(
            self.symbols[is_word_end, words.characters], words.lengths
        )
        offsets = lengths_to_offsets(counts)[lengths_to_offsets(words.counts)]
        buffers = (offsets * ID_TYPE.itemsize).astype(np.int32), tokens.astype(ID_TYPE)
        encoded = pa.Array.from_buffers(
            pa.binary(), len(pieces), [None, *map(pa.py_buffer, buffers)]
        )
        return encoded.take(np.argsort(order, kind="stable"))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    output_column: str = "token_ids",
) -> DataFrame:
    """Replace the text column with ``output_column``, holding all its token ids as little-endian uint32 values.

    This is the format used for training. Special tokens in the text map to their ids, and none are added.
    Null or blank text produces no ids, and invalid UTF-8 is read as U+FFFD. All rows, including duplicates,
    keep their other columns. An existing column with the output name is replaced.
    """
    return _apply_column_steps(
        docs,
        text_column,
        {StructField(output_column, BinaryType()): _Encoder(vocabulary)},
        keep=False,
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    ids_column: str = "token_ids",
    output_column: str = "decoded",
) -> DataFrame:
    """Add ``output_column`` with the decoded tokens, including end-of-word suffixes, joined by spaces.

    Unknown ids are skipped, and null or empty input produces an empty string. All rows and columns are
    preserved, except that an existing column with the output name is replaced.
    """
    return _apply_column_steps(
        df,
        ids_column,
        {StructField(output_column, StringType()): partial(_decode, vocabulary)},
        keep=True,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    steps = {
        StructField("token_ids", BinaryType()): _Encoder(vocabulary),
        StructField("decoded", StringType()): partial(_decode, vocabulary),
    }
    return _apply_column_steps(docs, text_column, steps, keep=False)


class _Encoder:
    """Text encoder that caches token ids for the first pieces it sees, which include the frequent ones."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = pa.array([], pa.binary())
        self.ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        split_texts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_array = split_texts.flatten().cast(pa.binary()).dictionary_encode()
        positions = (
            pc.index_in(self.pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        misses = np.flatnonzero(
            np.bincount(positions[hits], minlength=len(dict_array.dictionary)) == 0
        )
        pieces = dict_array.dictionary.take(misses)
        ids = self.vocabulary.tables.encode_pieces(
            [piece.decode(errors="replace") for piece in pieces.to_pylist()]
        )

        encodings = pa.concat_arrays([self.ids.take(hits), ids])
        piece_ids = encodings.take(
            np.argsort(np.concatenate([positions[hits], misses]))[
                dict_array.indices.to_numpy()
            ]
        )
        if self.pieces.nbytes + self.ids.nbytes < MAX_CACHE_BYTES:
            self.pieces, self.ids = pa.concat_arrays(
                [self.pieces, pieces]
            ), pa.concat_arrays([self.ids, ids])
        return pc.binary_join(
            pa.ListArray.from_arrays(split_texts.offsets, piece_ids), b""
        )


def _decode(vocabulary: Vocabulary, encoded: pa.Array) -> pa.Array:
    id_to_token = vocabulary.tables.tokens
    counts, trailing_bytes = np.divmod(byte_lengths(encoded), ID_TYPE.itemsize)
    if trailing_bytes.any():
        raise ValueError("Encoded ids take four bytes each.")
    ids = np.frombuffer(b"".join(encoded.drop_null().to_pylist()), ID_TYPE)
    tokens = id_to_token.take(pa.array(ids, mask=ids >= len(id_to_token)))
    valid_offsets = lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))
    return pc.binary_join(
        pa.ListArray.from_arrays(
            valid_offsets[lengths_to_offsets(counts)], tokens.drop_null()
        ),
        " ",
    )


def _apply_column_steps(
    df: DataFrame, column: str, steps: Mapping[StructField, Callable], keep: bool
) -> DataFrame:
    """Derive each column from the previous one, in slices of bounded size. Workers cache the steps across tasks."""
    broadcast_steps = configure_session(df.sparkSession).sparkContext.broadcast(
        list(steps.values())
    )
    dropped_names = {field.name.lower() for field in steps} | (
        set() if keep else {column.lower()}
    )
    passthrough = [
        field for field in df.schema if field.name.lower() not in dropped_names
    ]
    output_names = [field.name for field in (*passthrough, *steps)]

    def transform_batches(batches):
        for batch in batches:
            for row_slice in slices_by_weight(
                byte_lengths(batch.columns[-1]), SLICE_BYTES
            ):
                *columns, current = batch[row_slice].columns
                for step in broadcast_steps.value:
                    columns.append(current := step(current))
                yield pa.record_batch(columns, output_names)

    # Use positional column names because Arrow functions can't handle names containing a dot.
    input_df = df.select(*map(quote, [*output_names[: len(passthrough)], column]))
    return input_df.toDF(
        *(f"column_{i}" for i in range(len(passthrough) + 1))
    ).mapInArrow(transform_batches, StructType([*passthrough, *steps]))
