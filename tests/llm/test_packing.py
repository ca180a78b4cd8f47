"""Tests for best-fit bin packing and for packing each token into a sequence exactly once."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tailrace.llm import queries
from tailrace.llm.packing import (
    PackingConfig,
    Piece,
    pack_best_fit,
    pack_sequences,
    explode_sequence_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    encode_text,
    with_conflicting_columns,
)


def pack_windows(lengths, config):
    pieces = [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]
    return list(pack_best_fit(pieces, config))


def test_best_fit_selects_tightest_window_and_emits_fullest():
    windows = pack_windows(
        [6, 7, 2, 5, 4], PackingConfig(length=10, open_windows=2, max_padding=10)
    )
    actual = [
        ([piece.length for piece in window.pieces], window.leftover)
        for window in windows
    ]
    assert actual == [([7, 2], False), ([6, 4], False), ([5], True)]


@given(st.lists(st.integers(1, 20)), st.integers(1, 4), st.integers(0, 20))
def test_windows_respect_capacity_and_padding_limits(
    lengths, open_windows, max_padding
):
    windows = pack_windows(lengths, PackingConfig(20, open_windows, max_padding))
    assert sum(window.leftover for window in windows) <= open_windows
    assert all(0 < window.used <= 20 for window in windows)
    assert all(window.leftover or window.used >= 20 - max_padding for window in windows)
    pieces = [piece for window in windows for piece in window.pieces]
    token_positions = [
        (piece.doc_id, piece.start + n) for piece in pieces for n in range(piece.length)
    ]
    assert sorted(token_positions) == [
        (doc, n) for doc, length in enumerate(lengths) for n in range(length)
    ]


def test_sequences_contain_every_token_exactly_once(spark):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(1, 5000),
                *(make_random_text(n, n) for n in range(60)),
            ]
        )
    )
    rows += [(500, "twice over"), (500, "twice over"), (None, "no id")]
    expected = {doc_id: [*encode_text(text), 1] for doc_id, text in rows}
    docs_df = with_conflicting_columns(documents(spark, rows))
    sequences_df = pack_sequences(
        docs_df, PackingConfig(length=128, open_windows=4, max_padding=8, pad_id=9)
    )

    sequences = sequences_df.collect()
    position_counts = Counter()
    for sequence in sequences:
        token_ids = []
        for doc_id, start, length, doc_tokens, offset in sequence.pieces:
            assert (offset, doc_tokens) == (len(token_ids), len(expected[doc_id]))
            token_ids += expected[doc_id][start : start + length]
            position_counts.update((doc_id, start + n) for n in range(length))
        assert np.frombuffer(sequence.ids, "<u4").tolist() == token_ids + [9] * (
            128 - sequence.n_tokens
        )
    assert position_counts == Counter(
        (doc, n) for doc, _ in rows for n in range(len(expected[doc]))
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for piece in explode_sequence_pieces(sequences_df).collect():
        token_ids = expected[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(token_ids, "<u4"))


def test_leftovers_are_repacked_across_partitions(spark):
    (sequence,) = pack_sequences(
        documents(spark, [(n, "word") for n in range(12)])
    ).collect()
    assert sequence.n_tokens == 24


def test_empty_input_returns_no_sequences(spark):
    assert pack_sequences(documents(spark, [])).isEmpty()


def test_config_rejects_zero_open_windows():
    with pytest.raises(ValueError, match="open_windows"):
        PackingConfig(open_windows=0)


def test_sample_packing_efficiency_exceeds_98_percent(spark, data_root):
    pieces = queries.packed_pieces(spark, str(data_root / "sf0.001")).toPandas()
    assert pieces.length.sum() > 0.98 * 2048 * pieces.sequence_id.nunique()
