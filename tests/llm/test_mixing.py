"""Tests for source targets, recursive shard splitting and whole-document source mixing."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tailrace.llm import mixing, queries
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id LONG, source STRING, size LONG"
SMALL_MIXING_CONFIG = mixing.MixingConfig(block_size=200, shard_size=3000)


def test_capped_source_shortfall_is_redistributed_by_weight():
    sizes = {"a": 900, "b": 90, "c": 10, "d": 0}
    weights = {"a": 1, "b": 2, "c": 3, "d": 1}
    targets = mixing.compute_capped_targets(sizes, weights, share=1, max_epochs=3)
    assert targets == {"a": 700, "b": 270, "c": 30, "d": 0}
    assert mixing.compute_capped_targets(sizes, {"b": 1}, 0.1, 3) == {
        "a": 0,
        "b": 100,
        "c": 0,
        "d": 0,
    }


@given(
    st.lists(st.integers(0, 60), min_size=1, max_size=4),
    st.integers(1, 9),
    st.integers(0, 99),
)
def test_shard_ranges_are_balanced_and_sum_to_quotas(quotas, num_shards, seed):
    ranges = [
        mixing.shard_ranges(np.array(quotas), num_shards, shard, seed)
        for shard in range(num_shards)
    ]
    starts, counts = np.array(ranges).transpose(1, 0, 2)
    assert np.array_equal(starts + counts, counts.cumsum(axis=0))
    assert counts.sum(axis=0).tolist() == quotas
    assert np.ptp(counts.sum(axis=1)) <= 1


def test_shard_counts_match_hypergeometric_mean_and_variance():
    counts = [
        mixing.shard_ranges(np.array([30, 70]), 4, 2, seed)[1][0]
        for seed in range(3000)
    ]
    assert np.mean(counts) == pytest.approx(7.5, abs=0.15)
    assert np.var(counts) == pytest.approx(25 * 0.3 * 0.7 * 75 / 99, rel=0.1)


@given(st.integers(1, 300), st.integers(0, 2**40))
def test_permutation_contains_each_index_once(count, key):
    assert sorted(mixing.permute_indices(np.arange(count), count, key)) == list(
        range(count)
    )


def test_source_sizes_are_within_half_a_document_of_target(spark):
    rng = random.Random(2)
    sources = ["hot"] * 700 + ["mid"] * 200 + ["rare"] * 10 + [None] * 90
    rows = [(n, source, rng.randint(1, 40)) for n, source in enumerate(sources)]
    docs_df = documents(spark, rows, DOCUMENT_SCHEMA)
    mix = mixing.mix_sources(
        docs_df, mixing.cycling_weights, col("size"), SMALL_MIXING_CONFIG
    )
    mixed_rows = mix.rows.collect()

    for source, size, target in mix.sources.collect():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert abs(sum(row.size for row in source_rows) - target) <= 20
        epochs = target // size
        assert set(Counter(row.doc_id for row in source_rows).values()) <= {
            epochs,
            epochs + 1,
        }
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    assert max(Counter(row.doc_id for row in mixed_rows).values()) == 3
    first_shard = [row.source for row in mixed_rows if row.shard == 0]
    assert (
        sum(a != b for a, b in zip(first_shard, first_shard[1:])) > len(first_shard) / 3
    )

    repartitioned_mix = mixing.mix_sources(
        docs_df.repartition(5), mixing.cycling_weights, col("size"), SMALL_MIXING_CONFIG
    )
    sorted_runs = [
        sorted(run, key=lambda row: row.shard)
        for run in (mixed_rows, repartitioned_mix.rows.collect())
    ]
    assert sorted_runs[0] == sorted_runs[1]


def test_mix_preserves_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, "a", 5),
        (2, "a", None),
        (3, "b", 0),
        (4, "c", 15),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows, DOCUMENT_SCHEMA)
    ).withColumn("shard", lit("old"))
    mix = mixing.mix_sources(docs_df, {"a": 1, "b": 1}, col("size"))
    assert mix.rows.columns == [*docs_df.columns[:-1], "epoch", "shard"]
    assert Counter(values(mix.rows, "doc_id", "shard")) == {
        (1, 0): 4,
        (None, 0): 2,
        (2, 0): 2,
    }


def test_empty_input_returns_empty_mix(spark):
    mix = mixing.mix_sources(
        documents(spark, [], DOCUMENT_SCHEMA), mixing.cycling_weights, col("size")
    )
    assert mix.rows.isEmpty() and mix.sources.isEmpty()


def test_exceeding_max_sources_raises(spark):
    docs_df = documents(spark, [(1, "a", 1), (2, "b", 1)], DOCUMENT_SCHEMA)
    with pytest.raises(ValueError, match="more than 1 sources"):
        mixing.mix_sources(docs_df, {}, col("size"), mixing.MixingConfig(max_sources=1))


def test_word_count_splits_only_on_ascii_whitespace(spark):
    texts = [*EDGE_CASE_TEXTS, "a " * 100_000]
    counts_df = documents(spark, enumerate(texts)).withColumn(
        "text", mixing.word_count("text")
    )
    assert values(counts_df) == [
        (n, len(split_words(text))) for n, text in enumerate(texts)
    ]


def test_source_mix_query_reports_every_sample_document(spark, data_root):
    report = queries.source_mix(spark, str(data_root / "sf0.01")).toPandas()
    by_source = report.groupby("source")
    assert (
        report.doc_id.nunique() == len(report)
        and (report.taken <= 3 * report["size"]).all()
    )
    assert by_source.target.first().sum() == pytest.approx(report["size"].sum())
    assert (
        abs(by_source.taken.sum() - by_source.target.first())
        <= by_source["size"].max() / 2
    ).all()
