"""Tests for tiled embedding comparison against a full cosine similarity matrix."""

import math

import numpy as np
import pytest

from tailrace.llm import queries, sql
from tailrace.llm.embeddings import (
    TILE_VALUES,
    group_similar_embeddings,
    find_similar_pairs,
)
from tests.builders import values
from tests.llm.corpus import (
    assert_matches_sql,
    documents,
    brute_force_connected_components,
    with_conflicting_columns,
)

EMBEDDING_SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>, label INT"


def make_clustered_vectors(count, dim):
    """Generate clusters by adding small noise to earlier vectors, with some exact duplicates."""
    rng = np.random.default_rng(6)
    vectors = list(rng.normal(size=(15, dim)) * np.linspace(2, 0.2, dim))
    while len(vectors) < count:
        noise = rng.choice([0, 0.05, 0.2, 0.3]) * rng.normal(size=dim)
        vectors.append(vectors[rng.integers(len(vectors))] + noise)
    return np.array(vectors)


@pytest.mark.parametrize("width", [1, 5, 32])
@pytest.mark.parametrize("floor", [0.5, 0.98, 2])
def test_early_termination_finds_all_similar_pairs(width, floor):
    vectors = make_clustered_vectors(200, width)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors[:80] @ unit_vectors[80:].T
    rows, columns, actual_cosines = find_similar_pairs(
        unit_vectors[:80], unit_vectors[80:], floor
    )
    assert np.array_equal([rows, columns], np.nonzero(cosines >= floor))
    assert actual_cosines == pytest.approx(cosines[rows, columns])


@pytest.mark.parametrize("tile_values", [TILE_VALUES, 12 * 70])
def test_links_and_components_match_brute_force(spark, tile_values):
    vectors = make_clustered_vectors(1100, 12)
    labels = (np.arange(len(vectors)) % 10 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = brute_force_connected_components(
        range(len(vectors)), lambda i, j: adjacency[i, j]
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_ids[n], component_ids[n] == n)
        for n in range(len(vectors))
    ]
    embeddings_df = documents(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        EMBEDDING_SCHEMA,
    )
    assert (
        values(group_similar_embeddings(embeddings_df, tile_values=tile_values))
        == expected
    )


def test_cosine_threshold_is_inclusive(spark):
    rows = [(1, [1.0, 0.0], 0), (2, [3.0, 4.0], 0), (3, [3.0, -4.0000000001], 0)]
    result_df = group_similar_embeddings(
        documents(spark, rows, EMBEDDING_SCHEMA), min_cosine=0.6
    )
    assert values(result_df, "vec_id", "n_links") == [(1, 1), (2, 1), (3, 0)]


def test_invalid_rows_are_unlinked_and_similarity_is_scale_invariant(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    unlinked_rows = [
        *((vector, 0) for vector in invalid_vectors),
        *[([1.0, 2.0], None)] * 2,
        ([1.0, 2.0, 0.0], 0),
    ]
    linked_rows = [(50, [1.0, 2.0], 0)] * 2 + [
        (51, [1e-300, 2e-300], 0),
        (52, [1e300, 2e300], 0),
    ]
    rows = [
        (None, [1.0, 2.0], 0),
        *((n, *row) for n, row in enumerate(unlinked_rows)),
        *linked_rows,
    ]
    assert values(
        group_similar_embeddings(
            with_conflicting_columns(documents(spark, rows, EMBEDDING_SCHEMA))
        )
    ) == [
        (None, 0, None, False),
        *((n, 0, n, True) for n in range(len(unlinked_rows))),
        *((n, 3, 50, n == 50) for n, _, _ in linked_rows),
    ]


def test_empty_input_returns_empty_result(spark):
    assert group_similar_embeddings(documents(spark, [], EMBEDDING_SCHEMA)).isEmpty()


def test_query_matches_reference_sql(spark, data_root):
    sample_dir = data_root / "sf0.001"
    result_df = queries.embedding_duplicates(spark, str(sample_dir))
    assert_matches_sql(
        result_df, sql.EMBEDDING_DUPLICATES, sample_dir / "embeddings.parquet"
    )
