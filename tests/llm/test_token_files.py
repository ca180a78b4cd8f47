"""Tests for the range coder and lossless token file round trips."""

import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st
from pyspark.sql.functions import substring

from tailrace.llm import queries
from tailrace.llm.range_coder import (
    MAX_VOCABULARY,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from tailrace.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    encode_text,
    with_conflicting_columns,
)


@search(deadline=None, max_examples=60)
@given(st.lists(st.integers(0, 3) | st.integers(0, MAX_VOCABULARY - 1), max_size=80))
def test_short_blocks_round_trip(token_ids):
    assert decode_block(encode_block(np.array(token_ids))).tolist() == token_ids


@pytest.mark.parametrize("count", [1023, 1025, 300_001])
@pytest.mark.parametrize("vocabulary", [1, 513, MAX_VOCABULARY])
def test_long_blocks_round_trip(count, vocabulary):
    token_ids = np.random.default_rng(count).zipf(1.05, count) % vocabulary
    assert np.array_equal(decode_block(encode_block(token_ids)), token_ids)


def test_second_order_markov_sequence_compresses_well():
    rng = np.random.default_rng(1)
    transitions = rng.integers(0, 16, (16, 16))
    token_ids = [0, 0]
    for noise_id in np.where(
        rng.random(200_000) < 0.05, rng.integers(0, 16, 200_000), -1
    ):
        token_ids.append(
            transitions[token_ids[-2], token_ids[-1]] if noise_id < 0 else noise_id
        )
    assert 8 * len(encode_block(np.array(token_ids))) / len(token_ids) < 0.7


def test_decoding_corrupt_block_raises():
    block = encode_block(np.arange(300) % 17)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
    with pytest.raises(CorruptBlockError):
        decode_block(block[:-1])


def test_encoding_out_of_range_token_id_raises():
    with pytest.raises(ValueError, match="must be below"):
        encode_block(np.array([MAX_VOCABULARY]))


def test_token_files_round_trip_in_document_order(spark, tmp_path, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (n - 3, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_random_text(1, 30_000)])
    ]
    rows += [(50 + n, make_random_text(n, 60)) for n in range(40)]
    rows += [(99, "again"), (99, "again"), (99, "other"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows[::-1]))
    write_token_files(docs_df, str(tmp_path / "[ids]"), end_id=7, block_tokens=500)

    expected = [[*encode_text(text), 7] for _, text in rows]
    stored_rows = read_token_files(spark, str(tmp_path / "[ids]")).collect()
    stored_rows.sort(key=lambda row: row.start)
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored_rows] == expected
    assert [row.start + row.n_tokens for row in stored_rows] == list(
        accumulate(map(len, expected))
    )


def test_reading_corrupt_file_raises_checksum_error(spark, tmp_path):
    valid_path = str(tmp_path / "whole")
    corrupt_path = str(tmp_path / "damaged")
    write_token_files(
        documents(spark, [(1, make_random_text(1, 50))]), valid_path, end_id=0
    )
    spark.read.parquet(valid_path).withColumn(
        "code", substring("code", 1, 99)
    ).write.parquet(corrupt_path)
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, corrupt_path).collect()


def test_empty_table_round_trips(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "ids"), end_id=0)
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()


def test_round_trip_query_reports_checksum_per_sample_document(spark, data_root):
    sample_dir = str(data_root / "sf0.001")
    expected, start = [], 0
    for doc in sorted(queries.read_table(spark, sample_dir, "documents").collect()):
        token_ids = np.array([*encode_text(doc.text), 0], "<u4")
        expected.append((doc.doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(queries.token_file_round_trip(spark, sample_dir).collect()) == expected
    )
