"""Tests for text slicing, word hashing and tokenization."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tailrace.llm import texts, tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_random_text,
    encode_text,
    get_tokenizer_path,
)

CHARACTERS = " \n\n\t\r.,#|_'aZé9\x1c\x85\xa0\u2003\u2029\u3000世𝒜ЖΩ"
FRAGMENTS = [*CHARACTERS, "'s", "'ll", "word", "<|endoftext|>"]
EDGE_CASE_TEXT_LISTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5
)


@pytest.fixture(scope="module")
def encoder():
    return tokens.Encoder(get_tokenizer_path().read_text())


def encode_to_id_lists(encoder, input_texts):
    id_buffers = encoder.encode([text.encode() for text in input_texts])
    return [np.frombuffer(buffer, tokens.ID_TYPE).tolist() for buffer in id_buffers]


def test_slices_preserve_text_boundaries_and_order():
    column = [None, "a" * 3 * texts.SLICE_BYTES, *["b" * 1000] * 2000, ""]
    slices = list(texts.iter_text_slices(pa.array(column)))
    assert [text.decode() for text_slice in slices for text in text_slice] == [
        text or "" for text in column
    ]
    assert 4 < len(slices) < 9


@given(
    st.lists(st.lists(st.sampled_from([b" ", b"\n", b"\0", b"a", b"b" * 7, b"c" * 31])))
)
def test_word_hashes_are_equal_iff_words_are_equal(fragments):
    input_texts = [b"".join(parts) for parts in fragments]
    words = texts.split_words(input_texts)
    expected_words = [word for text in input_texts for word in text.split()]
    assert [end - start for start, end in pairwise(words.bounds)] == [
        len(text.split()) for text in input_texts
    ]
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )


@settings(max_examples=400, deadline=None)
@given(EDGE_CASE_TEXT_LISTS | st.lists(st.text(), max_size=3))
def test_cached_encoding_matches_full_text_encoding(encoder, input_texts):
    assert encode_to_id_lists(encoder, input_texts) == [
        encode_text(text) for text in input_texts
    ]


def test_cache_overflow_mid_text_preserves_token_ids():
    small_cache_encoder = tokens.Encoder(
        get_tokenizer_path().read_text(), memo_pieces=100
    )
    long_text = make_random_text(1, 1500) * 100
    assert encode_to_id_lists(small_cache_encoder, [long_text, "a b"]) == [
        encode_text(long_text),
        encode_text("a b"),
    ]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer_name = "word_bpe_49k.json"
    input_texts = [*EDGE_CASE_TEXTS[1:], "Two  Words, too."]
    word_bpe_encoder = tokens.Encoder(get_tokenizer_path(tokenizer_name).read_text())
    assert encode_to_id_lists(word_bpe_encoder, input_texts) == [
        encode_text(text, tokenizer_name) for text in input_texts
    ]
