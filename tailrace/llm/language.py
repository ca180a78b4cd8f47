"""Language identification with a string kernel.

The blended-spectrum presence kernel of two texts is the number of distinct n-grams, of one to four
bytes, that both contain, normalised so that a text scores 1 against itself. N-grams are hashed
into a fixed number of bits. One-vs-rest kernel ridge regression is fitted in the span of a few
landmark texts (the Nystroem approximation).

The kernel is an inner product of presence vectors, so `(texts @ landmarks.T) @ coefficients` is
computed as `texts @ (landmarks.T @ coefficients)`: one matrix product per batch, at a cost that does
not depend on the number of landmarks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tailrace.llm.sampling import uniform_draw
from tailrace.llm.texts import SLICE_BYTES, iter_text_slices
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.matrices import from_matrix, to_matrix
from tailrace.session import checkpointed

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
MAX_TRAINING_ROWS = 8000
NUM_LANDMARKS = 512

_HASH_BITS = 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MATMUL_BATCH_SIZE = 16


class LanguageModel(NamedTuple):
    """The trained `languages` and a matrix of `weights`, indexed by hashed n-gram and language."""

    languages: tuple[str, ...]
    weights: np.ndarray


def fit_language_model(
    docs_df: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    landmarks: int = NUM_LANDMARKS,
    ridge: float = 0.01,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on a hash-based sample of at most `max_rows` texts, balanced across languages.

    Rows with a null label or no letters are ignored. The id is used only for sampling. If no rows
    remain, the model has no languages.
    """
    sample_df = checkpointed(
        _sample_training_rows(docs_df, max_rows, id_column, text_column, label_column)
    )
    top_rows = sample_df.select("priority").orderBy("priority").take(landmarks)
    if not top_rows:
        return LanguageModel((), np.zeros((2**_HASH_BITS, 0), np.float32))
    landmarks_df = sample_df.where(col("priority") <= top_rows[-1].priority)
    landmark_vectors = _to_bit_matrix(
        landmarks_df.orderBy("priority").limit(landmarks).toArrow()["grams"]
    )

    def compute_similarities(ngrams: pa.Array) -> pa.Array:
        return from_matrix(
            presence_kernel(_to_bit_matrix(ngrams), landmark_vectors).astype(np.float32)
        )

    similarities = arrow_udf(compute_similarities, "ARRAY<FLOAT>")("grams").alias(
        "similarities"
    )
    similarities_df = sample_df.select("priority", "label", similarities)
    training_rows = similarities_df.orderBy("priority").limit(max_rows).toArrow()
    languages, class_indices = np.unique(
        training_rows["label"].to_numpy(), return_inverse=True
    )
    coefficients = _nystrom_ridge(
        to_matrix(training_rows["similarities"]),
        presence_kernel(landmark_vectors, landmark_vectors),
        np.eye(len(languages))[class_indices],
        ridge,
    )
    weights = np.zeros((2**_HASH_BITS, len(languages)))
    for landmark, landmark_coefficients in zip(landmark_vectors, coefficients):
        ngram_indices = np.flatnonzero(np.unpackbits(landmark.view(np.uint8)))
        weights[ngram_indices] += landmark_coefficients / np.sqrt(len(ngram_indices))
    return LanguageModel(tuple(languages), weights.astype(np.float32))


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Predict the language of the full text as a struct of `lang_pred` and `score` (0 to 1).

    Ties resolve to the language that sorts first. Returns `und` with a score of 0 if the text is
    null or has no letters, or if the model has no languages.
    """

    def predict(texts: pa.Array) -> pa.Array:
        class_indices = np.full(len(texts), len(model.languages))
        scores = np.zeros(len(texts))
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        valid_mask = has_letter.to_numpy(zero_copy_only=False)
        if model.languages and valid_mask.any():
            class_scores = _predict_scores(texts.filter(has_letter), model.weights)
            class_indices[valid_mask] = class_scores.argmax(axis=1)
            scores[valid_mask] = class_scores.max(axis=1).clip(0, 1)
        labels = pa.array([*model.languages, UNDETERMINED]).take(class_indices)
        return pa.record_batch({"lang_pred": labels, "score": scores}).to_struct_array()

    return arrow_udf(predict, "lang_pred STRING, score DOUBLE")(make_valid_utf8(text))


def identify_languages(
    docs_df: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id with the fields from `predict_language`.

    Null and duplicate ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    prediction = predict_language(docs_df[text_column], model)
    return docs_df.select(id_column, prediction.alias("language")).select(
        id_column, "language.*"
    )


def gram_presence(text: bytes) -> np.ndarray:
    """Return a boolean vector marking the hashed n-grams that occur in `text`."""
    presence = np.zeros(2**_HASH_BITS, np.bool_)
    for start in range(0, len(text), SLICE_BYTES):
        data = np.frombuffer(
            text[start : start + SLICE_BYTES + MAX_NGRAM_LENGTH - 1], np.uint8
        )
        hashes = np.ones(len(data) + 1, np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            hashes = (hashes[:-1] + data[offset:]) * _HASH_MULTIPLIER
            presence[(hashes >> (32 - _HASH_BITS)).astype(np.intp)] = True
    return presence


def presence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the normalised kernel between two sets of presence vectors packed as 64-bit words."""
    overlap = np.array(
        [np.bitwise_count(right & row).sum(axis=1, dtype=np.uint32) for row in left]
    )
    sizes = [np.bitwise_count(matrix).sum(axis=1) for matrix in (left, right)]
    return overlap / np.sqrt(np.outer(*sizes))


def _sample_training_rows(
    docs_df: DataFrame,
    max_rows: int,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Sample texts and pack their n-grams. `priority` approximates rank within each language."""
    labelled_df = docs_df.select(
        uniform_draw(id_column, text_column).alias("draw"),
        docs_df[label_column].cast("string").alias("label"),
        docs_df[text_column].alias("text"),
    ).where("label IS NOT NULL")
    label_counts_df = broadcast_if_small(labelled_df.groupBy("label").count())
    ngrams = arrow_udf(_pack_ngrams, "BINARY")(make_valid_utf8("text"))
    return (
        labelled_df.join(label_counts_df, "label")
        .withColumn("priority", col("draw") * col("count"))
        .where(col("priority") <= max_rows / max(label_counts_df.count(), 1))
        .where(col("text").rlike(r"\p{L}"))
        .select("priority", "label", ngrams.alias("grams"))
    )


def _presence_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in iter_text_slices(texts):
        normalised = [f" {text.decode().lower()} ".encode() for text in chunk]
        for start in range(0, len(normalised), _MATMUL_BATCH_SIZE):
            yield np.array(
                [*map(gram_presence, normalised[start : start + _MATMUL_BATCH_SIZE])]
            )


def _pack_ngrams(texts: pa.Array) -> pa.Array:
    rows = (
        row for batch in _presence_batches(texts) for row in np.packbits(batch, axis=1)
    )
    return pa.array([row.tobytes() for row in rows], pa.binary())


def _to_bit_matrix(packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), np.uint64).reshape(
        len(packed), -1
    )


def _predict_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Score each text for each language. An appended column of ones counts the text's n-grams."""
    weights = np.column_stack([weights, np.ones(len(weights), np.float32)])
    sums = np.vstack(
        [batch.astype(np.float32) @ weights for batch in _presence_batches(texts)]
    )
    return sums[:, :-1] / np.sqrt(sums[:, -1:])


def _nystrom_ridge(
    sample_kernel: np.ndarray,
    landmark_kernel: np.ndarray,
    targets: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Solve for ridge coefficients per landmark and target. Redundant landmarks have no effect."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = sample_kernel @ whitening
    normal_matrix = features.T @ features + ridge * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(normal_matrix, features.T @ targets)
