"""Tests for the n-gram string kernel and language identification on held-out texts."""

import random

import numpy as np
import pytest

from tailrace.llm import language, queries
from tailrace.llm.texts import SLICE_BYTES
from tests.builders import values
from tests.llm.corpus import documents, with_conflicting_columns

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"aa": "ka lo mi ne", "bb": "ak ol im en", "cc": "ка ло ми не"}
DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING"


def make_sentence(lang, seed, words=12):
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(words))


@pytest.fixture(scope="module")
def model(spark):
    langs = ["aa"] * 600 + ["bb"] * 30 + ["cc"] * 3
    rows = [(n, make_sentence(lang, n), lang) for n, lang in enumerate(langs)]
    rows += [(None, make_sentence("bb", 1), "bb")] * 3
    rows += [(900, None, "dd"), (901, "123", "dd"), (902, "no label", None)]
    docs_df = with_conflicting_columns(documents(spark, rows, DOCUMENT_SCHEMA))
    return language.fit_language_model(docs_df, max_rows=200, landmarks=60)


def test_kernel_counts_shared_ngrams_ignoring_frequency():
    texts = [b"banana", b"bandana", b"a", b"banana" * 50]
    ngram_sets = [
        {text[n : n + k] for k in (1, 2, 3, 4) for n in range(len(text))}
        for text in texts
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    bitsets = np.packbits(
        [language.gram_presence(text) for text in texts], axis=1
    ).view(np.uint64)
    assert language.presence_kernel(bitsets, bitsets) == pytest.approx(
        np.array(expected)
    )


def test_detects_ngrams_across_slice_boundaries():
    long_text = b"a" * (SLICE_BYTES - 2) + b"wxyz"
    assert np.array_equal(
        language.gram_presence(long_text), language.gram_presence(b"aaaawxyz")
    )


def test_classifies_unseen_texts_including_rare_languages(spark, model):
    langs = [*SYLLABLES] * 20
    rows = [
        (n, make_sentence(lang, 1000 + n, words=n + 3).upper())
        for n, lang in enumerate(langs)
    ]
    predictions = values(language.identify_languages(documents(spark, rows), model))
    assert model.languages == tuple(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == langs
    assert all(0.5 < score <= 1 for _, _, score in predictions)


def test_returns_prediction_for_every_edge_case_row(spark, model):
    rows = [(1, None), (2, ""), (3, "12 … !"), (None, make_sentence("cc", 1, 100_000))]
    rows += [(4, make_sentence("bb", 2))] * 2
    result_df = language.identify_languages(
        with_conflicting_columns(documents(spark, rows)), model
    )
    predictions = [
        (doc_id, lang, score > 0) for doc_id, lang, score in values(result_df)
    ]
    undetermined = [(doc_id, "und", False) for doc_id in (1, 2, 3)]
    assert predictions == [
        (None, "cc", True),
        *undetermined,
        (4, "bb", True),
        (4, "bb", True),
    ]


def test_empty_model_predicts_undetermined_and_empty_input_returns_no_rows(
    spark, model
):
    empty_model = language.fit_language_model(documents(spark, [], DOCUMENT_SCHEMA))
    docs_df = documents(spark, [(1, "a")])
    assert values(language.identify_languages(docs_df, empty_model)) == [(1, "und", 0)]
    assert language.identify_languages(documents(spark, []), model).isEmpty()


def test_accuracy_on_held_out_sample_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.01")
    labelled_df = queries.read_table(spark, sample_dir, "documents")
    scored_df = (
        queries.document_languages(spark, sample_dir)
        .where("held_out")
        .join(labelled_df, "doc_id")
    )
    is_correct = [
        lang == predicted for lang, predicted in values(scored_df, "lang", "lang_pred")
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.98
