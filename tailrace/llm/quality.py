"""Document quality filtering with two heuristic rules and boosted trees over full-text statistics.

Words are delimited by ASCII whitespace, and null text has no words. Scoring is a single pass with
no shuffle. Each row is scored independently, regardless of its id, length, duplicates or other
columns. Empty input produces no rows.
"""

import string
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast

from tailrace.llm.boosting import BoostingConfig, Forest, fit_forest
from tailrace.llm.sampling import bounded_sample, uniform_draw
from tailrace.llm.texts import (
    Words,
    segment_sums,
    salt_hashes,
    split_words,
    iter_text_slices,
    rolling_hashes,
)
from tailrace.operators.matrices import from_matrix
from tailrace.session import checkpointed

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
MAX_TRAINING_ROWS = 20_000
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Each feature is a (numerator, denominator) ratio. -1 means a higher value never raises the score.
MONOTONE_CONSTRAINTS = {
    ("n_words", "n_texts"): 1,
    ("word_chars", "n_words"): 0,
    ("n_words", "n_lines"): 0,
    ("n_short_words", "n_words"): 0,
    ("n_stops", "n_words"): 0,
    ("n_distinct_words", "n_words"): 1,
    ("n_letters", "word_chars"): 1,
    ("n_symbols", "n_words"): -1,
    ("n_exclamations", "n_words"): -1,
    ("n_capitals", "word_chars"): -1,
    ("n_digits", "word_chars"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_repeat_words", "n_words"): -1,
}

# Characters are counted by their UTF-8 lead byte. All non-ASCII characters count as letters.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_CHARACTER_CLASSES = {
    "word_chars": b"".join(bytes(range(0x80)).split()) + _UTF8_LEAD_BYTES,
    "n_letters": string.ascii_letters.encode() + _UTF8_LEAD_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_exclamations": b"!?",
    "n_stops": b".,;:",
}
_SHORT_WORD_BYTES = 3
_QUALITY_SCHEMA = (
    ", ".join(f"{name} LONG" for name in COUNT_COLUMNS)
    + ", base_failed BOOLEAN, kept BOOLEAN, quality_score DOUBLE"
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> Forest:
    """Fit boosted trees on at most `max_rows` labelled documents, sampled by a hash of their ids.

    Labels are 1 for good and 0 for bad. Null ids and labels are ignored, and an id with conflicting
    labels counts as bad. With no labels, the model keeps every document.
    """
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    doc_labels = checkpointed(
        labels.select(
            labels[id_column].alias("id"),
            labels[label_column].cast("int").alias("good"),
        )
        .dropna()
        .groupBy("id")
        .agg(F.min("good").alias("good"))
        .join(texts.select("id").distinct(), "id", "semi")
    )
    sample = texts.join(broadcast(bounded_sample(doc_labels, max_rows, "id")), "id")
    features = arrow_udf(_extract_features, "ARRAY<DOUBLE>")("text").alias("features")
    training_df = sample.select("good", features, uniform_draw("id").alias("draw"))
    rows = training_df.orderBy("draw", "features").limit(max_rows).collect()
    feature_matrix = np.reshape(
        [row.features for row in rows], (-1, len(MONOTONE_CONSTRAINTS))
    )
    targets = np.array([row.good for row in rows])
    return fit_forest(
        feature_matrix, targets, list(MONOTONE_CONSTRAINTS.values()), config
    )


def score_text_quality(
    text: Column | str, model: Forest, min_score: float = 0.5
) -> Column:
    """Return a struct of `COUNT_COLUMNS`, `base_failed`, `kept` and the model's `quality_score`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words covered by a repeated 5-gram. A text fails the base rules if it has fewer than 10 words or
    over 20% repeated words. Otherwise it is kept if it scores at least `min_score`.
    """

    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_score_batch(batch, model, min_score) for batch in iter_text_slices(texts)]
        )

    return arrow_udf(score_texts, _QUALITY_SCHEMA)(text)


def score_documents(
    docs: DataFrame, model: Forest, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id with the fields from `score_text_quality`."""
    quality = score_text_quality(docs[text_column], model)
    return docs.select(id_column, quality.alias("verdict")).select(
        id_column, "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, model: Forest, text_column: str = "text"
) -> DataFrame:
    """Return the rows that pass both the base rules and the model, unchanged."""
    return docs.where(score_text_quality(docs[text_column], model)["kept"])


def compute_text_counts(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the base rules and the model features."""
    words = split_words(texts)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, "u1"), minlength=256) for text in texts]
    )
    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    ]
    return {
        **{
            name: histograms[:, [*chars]].sum(axis=1)
            for name, chars in _CHARACTER_CLASSES.items()
        },
        "n_texts": np.ones(len(texts), np.int64),
        "n_words": np.diff(words.bounds),
        "n_short_words": segment_sums(words.lengths <= _SHORT_WORD_BYTES, words.bounds),
        "n_distinct_words": np.diff(words.distinct().bounds),
        "n_repeat_words": segment_sums(_in_repeated_window(words), words.bounds),
        "n_lines": np.array([len(lines) for lines in lines_per_text]),
        "n_dup_lines": np.array(
            [len(lines) - len(set(lines)) for lines in lines_per_text]
        ),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    ngrams = rolling_hashes(words.hashes, REPEAT_WINDOW)
    text_ids = words.owners
    starts = np.flatnonzero(text_ids[: len(ngrams)] == text_ids[REPEAT_WINDOW - 1 :])
    dup_starts = starts[
        pd.Index(salt_hashes(ngrams[starts], text_ids[starts])).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(text_ids), np.bool_)
    for offset in range(REPEAT_WINDOW):
        is_repeated[dup_starts + offset] = True
    return is_repeated


def _build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    ratios = [
        counts[num] / np.maximum(counts[denom], 1)
        for num, denom in MONOTONE_CONSTRAINTS
    ]
    return np.column_stack(ratios)


def _extract_features(texts: pa.Array) -> pa.Array:
    return from_matrix(
        np.vstack(
            [
                _build_feature_matrix(compute_text_counts(batch))
                for batch in iter_text_slices(texts)
            ]
        )
    )


def _score_batch(
    texts: Sequence[bytes], model: Forest, min_score: float
) -> pa.StructArray:
    counts = compute_text_counts(texts)
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
    )
    scores = model.probabilities(_build_feature_matrix(counts))
    fields = {name: counts[name] for name in COUNT_COLUMNS} | {
        "base_failed": base_failed,
        "kept": ~base_failed & (scores >= min_score),
        "quality_score": scores,
    }
    return pa.record_batch(fields).to_struct_array()
