"""Tests for each corpus pipeline stage, run on the previous stage's output."""

from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from tailrace.operators import joins
from tailrace.session import checkpointed
from tests.builders import values
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_random_text,
    encode_text,
    with_conflicting_columns,
    split_words,
)

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"
FOOTER = "Subscribe to our made-up newsletter"
SHOUTING, SHORT, COPY, REFLOWED, FOOTED, LONG = range(100, 106)


def write_tables(spark, data_dir, rows, labels):
    doc_rows = [
        (doc_id, text, None, source, len(text or "")) for doc_id, text, source in rows
    ]
    docs_df = with_conflicting_columns(documents(spark, doc_rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = documents(spark, labels, "doc_id LONG, quality INT")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return docs_df


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    clean_rows = [
        (
            n,
            f"{make_random_text(n, 90)}\n{make_random_text(-n - 900, 90)}",
            "ab"[n % 4 == 0],
        )
        for n in range(40)
    ]
    low_quality_rows = [
        (n, make_random_text(n, 180).upper(), "a") for n in range(40, 60)
    ]
    edge_case_rows = [
        (SHOUTING, make_random_text(100, 180).upper(), "a"),
        (SHORT, None, None),
        (COPY, clean_rows[1][1], "a"),
        (
            REFLOWED,
            replace_random_words(clean_rows[2][1].replace("\n", " "), 1, 2),
            "a",
        ),
        *[(FOOTED, f"{FOOTER}\n{make_random_text(101, 180)}\n{FOOTER}!", "a")] * 2,
        (LONG, make_random_text(102, 5000), None),
        (None, make_random_text(103, 180), "b"),
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    labels = [(n, int(n < 40)) for n in range(60)]
    results = {
        "input": write_tables(
            spark, data_dir, clean_rows + low_quality_rows + edge_case_rows, labels
        )
    }
    docs_df = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs_df = checkpointed(stage(spark, docs_df, str(data_dir)))
    return results


def get_dropped_doc_ids(before_df, after_df):
    return Counter(values(before_df, "doc_id")) - Counter(values(after_df, "doc_id"))


def test_all_stages_except_last_preserve_input_schema(stages):
    assert all(
        result_df.dtypes == stages["input"].dtypes
        for result_df in [*stages.values()][:-1]
    )


def test_each_filter_drops_only_expected_documents(stages):
    assert {*get_dropped_doc_ids(stages["input"], stages["quality_rules"])} == {
        *range(40, 60),
        SHOUTING,
        SHORT,
    }
    assert get_dropped_doc_ids(stages["quality_rules"], stages["line_dedup"]) == {
        COPY: 1
    }
    assert get_dropped_doc_ids(stages["line_dedup"], stages["near_dedup"]) == {
        REFLOWED: 1,
        FOOTED: 1,
    }


def test_line_dedup_updates_n_chars(stages):
    changed_df = stages["line_dedup"].subtract(stages["quality_rules"])
    text = f"{FOOTER}\n{make_random_text(101, 180)}"
    assert values(changed_df, "doc_id", "text", "n_chars") == [
        (FOOTED, text, len(text))
    ]


def test_source_mix_matches_weights(stages):
    word_counts = Counter()
    for source, text in values(stages["source_mix"], "source", "text"):
        word_counts[source] += len(split_words(text))
    assert word_counts["b"] / word_counts["a"] == pytest.approx(2, rel=0.1)


def test_packing_preserves_token_count(stages):
    expected_tokens = sum(
        len(encode_text(text)) + 1 for text in values(stages["source_mix"], "text")
    )
    assert sum(values(stages["packing"], "n_tokens")) == expected_tokens


def test_sort_merge_joins_match_broadcast_joins(spark, stages, settings, monkeypatch):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(joins, "broadcast_by_size", lambda df, *_: df.hint("merge"))
    for (previous_name, _), (name, stage) in pairwise(corpus_pipeline.STAGES[:-1]):
        sort_merge_df = stage(spark, stages[previous_name], "")
        assert values(sort_merge_df, "doc_id", "text") == values(
            stages[name], "doc_id", "text"
        )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
