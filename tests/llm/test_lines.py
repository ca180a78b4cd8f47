"""Tests for edit distance, SimHash, and line deduplication against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tailrace.llm import lines
from tailrace.llm.edit_distance import levenshtein, within_distance
from tailrace.llm.linking import TILE_BYTES
from tests.builders import values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    brute_force_connected_components,
    make_random_text,
    with_conflicting_columns,
)


def reference_edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def compute_simhashes(texts):
    return lines.fingerprint_lines([text.encode() for text in texts])[2]


def is_candidate_pair(left, right):
    block_distances = np.bitwise_count(left ^ right)
    return (block_distances.min(axis=-1) == 0) & (
        block_distances.sum(axis=-1) <= lines.MAX_HAMMING
    )


@given(st.text("abé ", max_size=80), st.text("abé ", max_size=80))
def test_levenshtein_matches_reference_implementation(left, right):
    assert levenshtein(left, right) == reference_edit_distance(left, right)


@pytest.mark.parametrize("edits", [0, 1, 3, 8, 20])
def test_within_distance_is_exact_at_threshold(edits):
    for seed in range(5):
        original = make_random_text(seed, 30)
        edited = replace_random_words(make_random_text(seed, 30), seed, edits)
        distance = reference_edit_distance(original, edited)
        assert within_distance(original, edited, distance)
        assert not within_distance(original, edited, distance - 1)


def test_fingerprint_depends_only_on_normalised_line():
    long_line = make_random_text(1, 3000)
    batch = [
        b"",
        "Ärger, ÄRGER! 12".encode(),
        b"--",
        long_line.encode(),
        "ärger ärger 12".encode(),
    ]
    indices, exact_hashes, simhashes = lines.fingerprint_lines(batch)
    assert indices.tolist() == [1, 3, 4]
    assert exact_hashes[0] == exact_hashes[2] and np.array_equal(
        simhashes[0], simhashes[2]
    )
    assert np.array_equal(simhashes[1], compute_simhashes([long_line])[0])


@pytest.mark.parametrize("count", [2**15, 70_000])
def test_fingerprinting_handles_large_batches(count):
    texts = [f"line {index} of many" for index in range(count)]
    indices, _, simhashes = lines.fingerprint_lines([text.encode() for text in texts])
    assert indices.tolist() == [*range(count)]
    assert np.array_equal(simhashes[::999], compute_simhashes(texts[::999]))


@pytest.mark.parametrize(
    ("words", "edits", "recall"),
    [
        (8, 1, 0.7),
        (15, 1, 0.97),
        (60, 1, 0.99),
        (60, 6, 0.85),
        (200, 3, 0.99),
        (2000, 100, 0.98),
    ],
)
def test_candidate_pairs_meet_recall_target_and_exclude_unrelated_lines(
    words, edits, recall
):
    originals = [make_random_text(seed, words) for seed in range(300)]
    original_hashes = compute_simhashes(originals)
    edited_hashes = compute_simhashes(
        [replace_random_words(line, seed, edits) for seed, line in enumerate(originals)]
    )
    assert is_candidate_pair(original_hashes, edited_hashes).mean() >= recall
    assert not any(
        is_candidate_pair(left, right)
        for left, right in combinations(original_hashes[:100], 2)
    )


def test_short_lines_with_one_typo_remain_candidates():
    originals = [make_random_text(seed, 8) for seed in range(300)]
    mistyped = [f"{line[:-1]}7" for line in originals]
    assert (
        is_candidate_pair(
            compute_simhashes(originals), compute_simhashes(mistyped)
        ).mean()
        > 0.95
    )


@pytest.mark.parametrize(("first", "letters"), [("一", 3000), ("あ", 80), ("ก", 46)])
def test_lines_without_spaces_match_only_near_duplicates(first, letters):
    rng = random.Random(1)
    alphabet = [chr(ord(first) + n) for n in range(letters)]
    originals = ["".join(rng.choices(alphabet, k=60)) for _ in range(100)]
    original_hashes = compute_simhashes(originals)
    edited_hashes = compute_simhashes(
        [f"{line[:20]}{first}{line[21:40]}{line[41:]}" for line in originals]
    )
    assert is_candidate_pair(original_hashes, edited_hashes).mean() > 0.9
    assert not any(
        is_candidate_pair(left, right)
        for left, right in combinations(original_hashes, 2)
    )


def test_lines_sharing_only_one_long_word_are_not_candidates():
    simhashes = compute_simhashes(
        [f"{'x' * 200} {make_random_text(seed, 12)}" for seed in range(100)]
    )
    assert not any(
        is_candidate_pair(left, right) for left, right in combinations(simhashes, 2)
    )


def test_similarity_is_measured_in_characters(spark):
    line = "".join(chr(ord("一") + 37 * n) for n in range(100))
    rows = [(1, line), (2, line[:80]), (3, line[21:])]
    result_df = lines.deduplicate_lines(documents(spark, rows))
    assert values(result_df, "doc_id", "n_removed_lines") == [(1, 0), (2, 1), (3, 0)]


@pytest.mark.parametrize("tile_bytes", [TILE_BYTES, 12_000])
def test_keeps_first_line_of_each_connected_component(spark, tile_bytes):
    rng = random.Random(4)
    texts = [make_random_text(seed, 25) for seed in range(12)]
    for seed in range(150):
        original = rng.choice([texts[0], *texts[-12:]])
        texts.append(replace_random_words(original, seed, rng.choice([0, 1, 1, 5])))
    rng.shuffle(texts)

    def is_similar(left, right):
        max_length = max(len(left[0]), len(right[0]))
        return (
            is_candidate_pair(left[1], right[1])
            and 5 * levenshtein(left[0], right[0]) <= max_length
        )

    component_ids = brute_force_connected_components(
        list(zip(texts, compute_simhashes(texts))), is_similar
    )
    starts = range(0, len(texts), 6)
    docs_df = documents(
        spark, [(start, "\n".join(texts[start : start + 6])) for start in starts]
    )
    retained_by_doc = [
        [texts[n] for n in range(start, start + 6) if component_ids[n] == n]
        for start in starts
    ]
    expected = [
        (start, "\n".join(retained_lines), 6 - len(retained_lines))
        for start, retained_lines in zip(starts, retained_by_doc)
    ]
    assert values(lines.deduplicate_lines(docs_df, tile_bytes=tile_bytes)) == expected
    assert 12 < len(set(component_ids)) < len(set(texts)) - 30


def test_lines_with_reordered_words_are_not_duplicates(spark):
    line = make_random_text(1, 30)
    rows = [(1, line), (2, " ".join(reversed(line.split())))]
    assert (
        values(lines.deduplicate_lines(documents(spark, rows)), "doc_id", "text")
        == rows
    )


def test_preserves_all_rows_and_columns_for_edge_cases(spark):
    long_line = make_random_text(1, 50_000)
    cases = [
        (None, "hello world\nlast", "last"),
        (1, None, None),
        (2, "", ""),
        (
            3,
            "Hello, World!\r\n\n--\n--\nhello   world\n",
            "Hello, World!\r\n\n--\n--\n",
        ),
        (4, "HELLO WORLD", ""),
        (5, "twin\ntwin", "twin"),
        (5, "twin\ntwin", "twin"),
        (6, f"{long_line}\n{long_line} more", long_line),
        (7, "echo\n" * 20_000, "echo\n"),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    result_df = lines.deduplicate_lines(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert values(result_df, "doc_id", "text") == [
        (doc_id, text) for doc_id, _, text in cases
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "--")]])
def test_input_without_words_is_unchanged(spark, rows):
    assert (
        values(lines.deduplicate_lines(documents(spark, rows)), "doc_id", "text")
        == rows
    )
