"""Tests for every corpus query on empty tables and tables with only the ID column populated."""

import pytest

from tailrace.llm import queries
from tailrace.session import run_concurrently
from tests.llm.corpus import documents, with_conflicting_columns

TABLE_SCHEMAS = {
    "documents": "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG",
    "labels": "doc_id LONG, quality INT",
    "pages": "page_id LONG, url STRING, html STRING",
    "embeddings": "vec_id LONG, embedding ARRAY<FLOAT>, label INT",
}
QUERIES = [
    queries.embedding_duplicates,
    queries.token_file_round_trip,
    queries.packed_pieces,
    queries.document_languages,
    queries.source_mix,
    queries.document_quality,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.page_texts,
    queries.shingle_duplicates,
]


@pytest.mark.parametrize("ids", [[], [-1, 2**63 - 1]])
def test_each_query_returns_one_row_per_input_id(spark, tmp_path, ids):
    for name, schema in TABLE_SCHEMAS.items():
        rows = with_conflicting_columns(
            documents(spark, [(row_id,) for row_id in ids], schema)
        )
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    tasks = [
        lambda query=query: query(spark, str(tmp_path)).collect() for query in QUERIES
    ]
    for query, rows in zip(QUERIES, run_concurrently(spark, *tasks)):
        assert sorted(row[0] for row in rows) == ids, query.__name__
