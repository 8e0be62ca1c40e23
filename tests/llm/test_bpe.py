"""Test the streaming BPE encoder and decoder against the `tokenizers` library."""

import json
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from staylift.errors import InputError
from staylift.llm import bpe
from staylift.llm.vocabulary import Vocabulary, compute_lookahead_bytes
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_rows_equal, get_physical_plan

TEXT_FRAGMENTS = [
    *"a's \n\t 　\x85\x1cé1٣!=😀中\0",
    "ll",
    "re",
    "the",
    "<|",
    "<|endoftext|>",
]
REPEATED_FRAGMENTS = st.builds(
    str.__mul__, st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1] * 9 + [2, 3, 300])
)
TEXTS = st.lists(REPEATED_FRAGMENTS | st.text(max_size=5), max_size=12).map("".join)


def encode_in_chunks(
    vocabulary: Vocabulary, content: bytes, chunk_size: int
) -> tuple[list[int], int]:
    """Encode `chunk_size` bytes at a time and return the token ids and peak bytes buffered."""
    encoder = bpe.StreamEncoder(vocabulary)
    ids = []
    max_buffered = 0
    for start in range(0, len(content), chunk_size):
        ids += encoder.feed(content[start : start + chunk_size])[0].tolist()
        max_buffered = max(max_buffered, len(encoder.held))
    return ids + encoder.feed(b"", [0])[0].tolist(), max_buffered


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 12))
def test_token_ids_are_independent_of_chunk_boundaries(
    vocabulary, tokenizer, text, num_chunks
):
    content = text.encode()
    ids, _ = encode_in_chunks(vocabulary, content, len(content) // num_chunks + 1)
    assert ids == tokenizer.encode(text).ids


@settings(max_examples=120, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        TEXTS | st.sampled_from(["<|endof", "text|>", "'", "s"]), min_size=1, max_size=6
    )
)
def test_texts_in_one_chunk_are_encoded_independently(vocabulary, tokenizer, texts):
    contents = [text.encode() for text in texts]
    encoder = bpe.StreamEncoder(vocabulary)
    ids, end_offsets = encoder.feed(
        b"".join(contents), np.cumsum(list(map(len, contents)))
    )
    actual = [part.tolist() for part in np.split(ids, end_offsets[:-1])]
    assert (
        actual == [tokenizer.encode(text).ids for text in texts] and encoder.held == b""
    )


def test_pre_tokenization_matches_reference_across_unicode(vocabulary, tokenizer):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 37),
        *range(0xE000, 0x110000, 101),
    ]
    text = "".join(f"a{char}1{char}!{char} {char}" for char in map(chr, code_points))
    word_lengths = [
        len(word) for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    ]
    starts = vocabulary.word_starts(text.encode(), np.array([sum(word_lengths)]))
    assert np.diff(starts).tolist() == word_lengths


@pytest.mark.parametrize(
    "letters", ["a", "etaoinshr", "0123456789", "=-*", "中文字", " "]
)
def test_very_long_word_is_encoded_in_constant_memory(vocabulary, tokenizer, letters):
    word = "".join(random.Random(0).choices(letters, k=20_000))
    ids, max_buffered = encode_in_chunks(vocabulary, word.encode(), 500)
    assert ids == tokenizer.encode(word).ids
    assert max_buffered <= vocabulary.lookahead + 128 + 2 * vocabulary.word_context


def test_lookahead_covers_merge_chain_where_last_byte_determines_first_token(tokenizer):
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    merges = list(zip(letters, letters[1:]))[::-1]
    config = json.loads(tokenizer.to_str()) | {"added_tokens": []}
    tokens = [
        *(t for t in config["model"]["vocab"] if len(t) == 1),
        *map("".join, merges),
    ]
    config["model"] |= {"merges": merges, "vocab": {t: n for n, t in enumerate(tokens)}}
    chain_vocab = Vocabulary(config)
    reference = Tokenizer.from_str(json.dumps(config))
    assert chain_vocab.lookahead == len(merges)
    assert reference.encode(letters).ids[0] != reference.encode(letters[:-1]).ids[0]
    for word in (letters * 4, letters[:-1] * 4):
        assert (
            encode_in_chunks(chain_vocab, word.encode(), 7)[0]
            == reference.encode(word).ids
        )


def test_rejects_non_streamable_tokenizers(tokenizer):
    with pytest.raises(InputError, match="exist before"):
        compute_lookahead_bytes([("ab", "a"), ("a", "b")])
    with pytest.raises(InputError, match="byte-level"):
        Vocabulary(json.loads(tokenizer.to_str()) | {"normalizer": {"type": "NFC"}})


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(90, 255) | st.integers(0, 50_300), max_size=20))
def test_incremental_decoding_matches_reference(vocabulary, tokenizer, ids):
    decoder, text = bpe.StreamDecoder(vocabulary), ""
    for token_id in ids:
        text += decoder.feed(np.array([token_id]))
        assert len(decoder.held) <= 3
    assert text + decoder.finish() == tokenizer.decode(ids, skip_special_tokens=False)


def test_column_encode_decode_round_trip(spark, vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(bpe, "_CHUNK_BYTES", 10_000)
    monkeypatch.setattr(bpe, "_CHUNK_IDS", 7)

    def run_round_trip(rows):
        ids = bpe.encode(col("text"), vocabulary).alias("ids")
        encoded_df = documents(spark, rows).select("doc_id", ids)
        return encoded_df.select("*", bpe.decode(col("ids"), vocabulary))

    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_rows()]
    expected = [
        (n, np.array(tokenizer.encode(t).ids, "<u4").tobytes(), t) for n, t in texts
    ]
    assert_rows_equal(actual_df := run_round_trip(make_edge_case_rows()), expected)
    assert get_physical_plan(actual_df).count("token_ids(") == 1
    assert run_round_trip([]).isEmpty()
