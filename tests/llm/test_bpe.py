import hashlib
import json
import os
import random
import unicodedata
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallywell.llm import bpe, queries
from tallywell.llm.merges import MergeTable
from tallywell.sources.inputs import create_local_frame
from tests.llm.corpora import documents, with_placeholder_columns


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )


@pytest.fixture(scope="module")
def vocabulary(spark) -> bpe.Vocabulary:
    return queries.load_word_vocabulary(spark)


def reference_round_trip(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes(), tokenizer.decode(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("seed", range(12))
def test_speculative_encoding_matches_naive_bpe_and_falls_back_only_on_mismatch(
    seed, monkeypatch
):
    rng, merges = random.Random(seed), {}
    while len(merges) < 25:
        vocab_size = 2 + len(merges)
        merges.setdefault(
            tuple(
                min(rng.randrange(vocab_size), rng.randrange(vocab_size)) for _ in "lr"
            ),
            vocab_size,
        )

    def reference_encode(word):
        word = list(word)
        while candidates := [
            (merges[pair], i)
            for i, pair in enumerate(zip(word, word[1:]))
            if pair in merges
        ]:
            token, i = min(candidates)
            word[i : i + 2] = [token]
        return word

    words = [
        word for length in range(1, 10) for word in product(range(2), repeat=length)
    ]
    words += [tuple(rng.choices(range(2), k=length)) for length in range(10, 120)]
    symbols = np.array(list(chain(*words)))
    lengths = np.array(list(map(len, words)))
    table = MergeTable([(*pair, token) for pair, token in merges.items()], 27)
    original_merge = table.merge_exactly
    fallback_symbols = []
    monkeypatch.setattr(
        table,
        "merge_exactly",
        lambda *args: fallback_symbols.extend(args[0]) or original_merge(*args),
    )
    tokens, counts = table.encode(symbols, lengths)
    assert [
        word_tokens.tolist() for word_tokens in np.split(tokens, np.cumsum(counts)[:-1])
    ] == list(map(reference_encode, words))
    proposed_tokens, word_indices = table.propose(symbols, lengths)
    mismatched_words = (
        word
        for i, word in enumerate(words)
        if proposed_tokens[word_indices == i].tolist() != reference_encode(word)
    )
    assert fallback_symbols == list(chain(*mismatched_words))


def test_edge_case_texts_match_reference_tokenizer(spark, tokenizer, vocabulary):
    rng = random.Random(0)
    pieces = [
        *"aAeéΣİßǅ́'sl19.<|>😀漢 \t\n\x00\x1c\x85\xa0 ​　",
        "'re",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "".join(
            chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x32000)]))
            for _ in range(20_000)
        )
    ]
    texts += [
        None,
        "",
        " ",
        "x<|startoftext|>y",
        "ab" * 50_000,
        "many words here " * 150_000,
        "same",
        "same",
    ]
    docs_df = with_placeholder_columns(
        documents(spark, enumerate(texts)), "a.b", "Token_ids", "decoded"
    )
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert result_df.columns == ["doc_id", "a.b", "token_ids", "decoded"]
    for row, text in zip(sorted(result_df.collect()), texts, strict=True):
        assert (row.token_ids, row.decoded) == reference_round_trip(
            tokenizer, text
        ), ascii(text[:50])


def encode_pieces(tokenizer_json: str, pieces: list[str]) -> list[list[int]]:
    encoded = bpe.Vocabulary(tokenizer_json).tables.encode_pieces(pieces)
    return [np.frombuffer(ids, "<u4").tolist() for ids in encoded.to_pylist()]


def test_all_bmp_characters_match_reference_tokenizer(tokenizer):
    characters = [
        chr(code_point) for code_point in chain(range(0xD800), range(0xE000, 0x10010))
    ]
    pieces = [f"{char}A{char}{char}7{char}!{char}s" for char in characters] + [""]
    pieces += [
        decomposed
        for char in characters
        if (decomposed := unicodedata.normalize("NFD", char)) != char
    ]
    expected = tokenizer.encode_batch(pieces, add_special_tokens=False)
    actual = encode_pieces(tokenizer.to_str(), pieces)
    assert [
        ascii(piece)
        for piece, ids, encoding in zip(pieces, actual, expected, strict=True)
        if ids != encoding.ids
    ] == []


def test_pre_tokenization_vectorizes_simple_pieces_and_falls_back_for_others(tokenizer):
    pre_tokenizer = bpe.Vocabulary(tokenizer.to_str()).tables.speller
    words, order = pre_tokenizer.spell(
        ["it's", "Größe,", "e\u0301", "Мир42", "<|endoftext|>"]
    )
    assert order.tolist() == [1, 3, 0, 2, 4] and words.counts.tolist() == [
        2,
        3,
        2,
        1,
        1,
    ]


def test_respects_custom_pre_tokenizer_regex(tokenizer):
    config = json.loads(tokenizer.to_str())
    config["pre_tokenizer"]["pretokenizers"][0]["pattern"][
        "Regex"
    ] = r"\p{L}+|\p{N}{1,3}|[^\s\p{L}\p{N}]"
    tokenizer_json = json.dumps(config)
    pieces = ["12345", "what?!", "it's"]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        pieces, add_special_tokens=False
    )
    assert encode_pieces(tokenizer_json, pieces) == [
        encoding.ids for encoding in expected
    ]


def test_round_trip_query_hashes_match_reference_tokenizer(
    spark, medium_tables, tokenizer
):
    expected = []
    for row in pq.read_table(f"{medium_tables}/documents.parquet").to_pylist():
        ids, decoded = reference_round_trip(tokenizer, row["text"])
        digests = (
            hashlib.sha256(content).hexdigest() for content in (ids, decoded.encode())
        )
        expected.append((row["doc_id"], len(ids) // 4, *digests))
    assert sorted(queries.bpe_round_trip(spark, medium_tables).collect()) == sorted(
        expected
    )


def test_handles_invalid_utf8_and_unknown_token_ids(spark, tokenizer, vocabulary):
    # Deliberately corrupt inputs: an invalid UTF-8 byte and an out-of-vocabulary token ID.
    invalid_df = spark.sql("SELECT bigint(NULL) AS doc_id, string(X'61FF62') AS text")
    assert bpe.encode(invalid_df, vocabulary).collect() == [
        (None, reference_round_trip(tokenizer, "a�b")[0])
    ]
    encoded_df = create_local_frame(
        spark, [(np.array([320, 10**9], "<u4").tobytes(),), (None,)], "token_ids binary"
    )
    assert [row.decoded for row in bpe.decode(encoded_df, vocabulary).collect()] == [
        "a</w>",
        "",
    ]


def test_rejects_whitespace_preserving_vocabulary():
    byte_level_vocabulary = bpe.Vocabulary(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()
    )
    with pytest.raises(ValueError, match="word ends"):
        byte_level_vocabulary.tables.encode_pieces(["word"])


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )
