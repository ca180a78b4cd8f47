"""Tests for the parity-sketch Jaccard similarity join against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tailrace.llm import queries, sql
from tailrace.llm.jaccard import (
    ShingleConfig,
    drop_near_duplicates,
    folded_sketch,
    group_near_duplicates,
)
from tailrace.llm.linking import TILE_BYTES
from tests.builders import values
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    replace_random_words,
    brute_force_connected_components,
    make_random_text,
    with_conflicting_columns,
)

HASH_SETS = st.sets(st.integers(0, 2**64 - 1))


def brute_force_duplicate_groups(texts, shingling):
    def get_shingles(text):
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingling.words + 1, 1) if words else 0)
        return {tuple(words[start : start + shingling.words]) for start in starts}

    def is_similar(left, right):
        return left and 100 * len(left & right) >= shingling.percent * len(left | right)

    shingle_sets = [get_shingles(text) for text in texts]
    return list(
        zip(
            range(len(texts)),
            map(len, shingle_sets),
            brute_force_connected_components(shingle_sets, is_similar),
        )
    )


@given(HASH_SETS, HASH_SETS, HASH_SETS)
def test_sketch_hamming_distance_is_bounded_by_symmetric_difference(
    shared, left, right
):
    hash_sets = shared | left, shared | right
    left_sketch, right_sketch = (
        folded_sketch(np.array(list(hashes), np.uint64), 64) for hashes in hash_sets
    )
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(
        hash_sets[0] ^ hash_sets[1]
    )


@given(st.integers(1, 5000), st.integers(1, 100))
def test_size_bands_include_smallest_possible_match(size, percent):
    shingling = ShingleConfig(percent=percent)
    min_match_size = -(-size * percent // 100)
    assert max(shingling.bands(min_match_size)) == min(shingling.bands(size))


@pytest.mark.parametrize(
    ("shingling", "tile_bytes"),
    [
        (ShingleConfig(4, 85), TILE_BYTES),
        (ShingleConfig(5, 80), 10_000),
        (ShingleConfig(1, 50), 40_000),
    ],
)
def test_near_duplicate_groups_match_brute_force(spark, shingling, tile_bytes):
    rng = random.Random(5)
    texts = [
        make_random_text(seed, num_words)
        for seed, num_words in enumerate([1, 3, 4, 9, 20, 45, 70, 110, 400])
    ]
    texts += [replace_random_words(texts[6], seed, 1) for seed in range(40)]
    for seed in range(250):
        words = replace_random_words(
            rng.choice(texts), seed, rng.choice([0, 1])
        ).split()
        texts.append(
            " ".join(words[: max(round(len(words) * rng.uniform(0.75, 1.1)), 1)])
        )
    rng.shuffle(texts)
    result_df = group_near_duplicates(
        documents(spark, enumerate(texts)), shingling, tile_bytes
    )
    assert values(result_df) == brute_force_duplicate_groups(texts, shingling)


def test_jaccard_threshold_is_inclusive_at_every_size(spark):
    texts = []
    for scale in range(1, 30):
        for shortfall in (0, 1):
            words = make_random_text(2 * scale + shortfall, 20 * scale + 3).split()
            texts += [" ".join(words), " ".join(words[: 17 * scale + 3 - shortfall])]
    actual = values(
        group_near_duplicates(documents(spark, enumerate(texts)), ShingleConfig(4, 85))
    )
    assert [doc_id - component for doc_id, _, component in actual] == [0, 1, 0, 0] * 29


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = make_random_text(1, 100_000)
    cases = [
        (None, "a\tB", 1, 4, False),
        (None, "alone", 1, None, True),
        (1, None, 0, 1, True),
        (2, "", 0, 2, True),
        (3, "", 0, 3, True),
        (4, "A  b\n", 1, 4, True),
        (5, "É", 1, 5, True),
        (6, "é", 1, 6, True),
        (6, "é", 1, 6, False),
        (7, long_text, 99_996, 7, True),
        (8, replace_random_words(long_text, 1, 500), 99_996, 7, False),
    ]
    docs_df = with_conflicting_columns(documents(spark, [case[:2] for case in cases]))
    assert values(group_near_duplicates(docs_df)) == sorted(
        [(doc_id, size, component) for doc_id, _, size, component, _ in cases],
        key=lambda row: (row[0] or 0, row[2] or 0),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        case[:2] for case in cases if case[-1]
    ]


def test_empty_input_returns_empty_result(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    sample_dir = data_root / "sf0.001"
    result_df = queries.shingle_duplicates(spark, str(sample_dir))
    assert_matches_sql(
        result_df, sql.SHINGLE_DUPLICATES, sample_dir / "documents.parquet"
    )
