"""Tests for document statistics against a Python reference, and boosted trees on held-out data."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tailrace.llm import quality, queries
from tailrace.llm.boosting import fit_forest
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id LONG, quality INT"
FRAGMENTS = ["a ", "b ", "a b a b a ", "\n", "\r", " ", "é#", "\xa0", "<|>"]


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model that treats uppercase text as low quality.

    Some labels are null or unmatched, and document 0 has conflicting labels.
    """
    rows = [
        (n, make_random_text(n, 40) if n % 2 else make_random_text(n, 40).upper())
        for n in range(80)
    ]
    labels = [*((n, n % 2) for n in range(80)), (0, 1), (None, 0), (1, None), (999, 0)]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (2, None), (None, "x")])
    )
    return quality.fit_quality_model(
        docs_df, documents(spark, labels, LABEL_SCHEMA), max_rows=60
    )


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), min_size=1)
)
def test_text_counts_match_python_reference(texts):
    counts = quality.compute_text_counts([text.encode() for text in texts])
    assert list(zip(*(counts[name] for name in quality.COUNT_COLUMNS))) == [
        *map(plain_counts, texts)
    ]


def test_trees_learn_interaction_of_unconstrained_features():
    features = np.random.default_rng(1).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    forest = fit_forest(features[:2000], labels[:2000], [0, 0, 0])
    assert (
        np.mean((forest.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.97
    )


def test_monotonic_constraints_hold_with_non_monotonic_labels():
    rng = np.random.default_rng(2)
    features = rng.random((3000, 3))
    increasing, decreasing, unconstrained = features.T
    signal = (
        np.sin(9 * increasing)
        + 2 * increasing
        - np.cos(7 * decreasing) * unconstrained
        - decreasing
    )
    forest = fit_forest(features, signal + rng.normal(0, 0.3, 3000) > 0.5, [1, -1, 0])
    for feature_index, direction in ((0, 1), (1, -1)):
        perturbed = features.copy()
        perturbed[:, feature_index] += rng.random(3000) / 3
        margin_deltas = direction * (
            forest.margins(perturbed) - forest.margins(features)
        )
        assert margin_deltas.min() >= -1e-12 and margin_deltas.max() > 0.1


def test_documents_must_pass_both_rules_and_model(spark, model):
    phrase = make_random_text(1, 5)
    cases = {
        make_random_text(100, 10): (False, True),
        make_random_text(101, 9): (True, False),
        make_random_text(102, 50).upper(): (False, False),
        f"{phrase} {make_random_text(103, 40)} {phrase}": (False, True),
        f"{phrase} {make_random_text(104, 39)} {phrase}": (True, False),
    }
    scored_df = quality.score_documents(documents(spark, enumerate(cases)), model)
    assert [row[1:] for row in values(scored_df, "doc_id", "base_failed", "kept")] == [
        *cases.values()
    ]


def test_edge_case_rows_are_scored_and_passing_rows_are_unchanged(spark, model):
    passing_rows = [
        (None, make_random_text(1, 120_000)),
        (50, make_random_text(2, 30)),
        (50, make_random_text(2, 30)),
    ]
    rows = [passing_rows[0], *enumerate(EDGE_CASE_TEXTS), *passing_rows[1:]]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual_counts = values(
        quality.score_documents(docs_df, model), "doc_id", *quality.COUNT_COLUMNS
    )
    assert actual_counts == [(doc_id, *plain_counts(text)) for doc_id, text in rows]
    filtered_df = quality.filter_by_quality(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and values(filtered_df, "doc_id", "text") == passing_rows
    )


def test_filter_uses_only_rules_without_labels(spark):
    docs_df = documents(spark, [(1, make_random_text(1, 20).upper()), (2, "short")])
    untrained_model = quality.fit_quality_model(
        docs_df, documents(spark, [], LABEL_SCHEMA)
    )
    assert values(quality.filter_by_quality(docs_df, untrained_model), "doc_id") == [1]
    assert quality.score_documents(documents(spark, []), untrained_model).isEmpty()


def test_model_predicts_held_out_sample_labels(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    fitted_model = quality.fit_quality_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    scored_df = quality.score_documents(docs_df, fitted_model).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    is_correct = [
        (score > 0.5) == label
        for score, label in values(scored_df, "quality_score", "quality")
    ]
    assert np.mean(is_correct) > 0.98
