"""Executor-side text utilities: size-limited batching of UTF-8 text and vectorized word hashing."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE_MASK = bytes(not bytes([byte]).isspace() for byte in range(256))

SLICE_BYTES = 2**19
_ROW_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """Flat arrays of the words in a batch of texts. Text `i` spans `bounds[i]:bounds[i + 1]`.

    `heads` holds the two bytes at the start of each word as a little-endian uint16.
    """

    hashes: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    bounds: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def where(self, mask: np.ndarray) -> "Words":
        """Filter the words by a boolean mask."""
        indices = np.flatnonzero(mask)
        return Words(
            *(field[indices] for field in self[:-1]), indices.searchsorted(self.bounds)
        )

    def distinct(self) -> "Words":
        """Deduplicate words within each text, keeping the first occurrence."""
        return self.where(
            ~pd.Series(salt_hashes(self.hashes, self.owners)).duplicated().to_numpy()
        )


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield whole texts in slices of about `SLICE_BYTES` to limit memory. Nulls become empty."""
    encoded = pc.fill_null(texts.cast(pa.large_binary()), b"")
    ends = np.cumsum(pc.binary_length(encoded).to_numpy() + _ROW_BYTES)
    starts = np.flatnonzero(np.diff(ends // SLICE_BYTES, prepend=-1))
    for start, stop in pairwise([*starts, len(encoded)]):
        yield encoded[start:stop].to_pylist()


def iter_row_slices(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield record batch slices, each paired with its `text` column as bytes."""
    for batch in batches:
        start = 0
        for texts in iter_text_slices(batch["text"]):
            yield batch.slice(start, len(texts)), texts
            start += len(texts)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to distribute uint64 values uniformly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def salt_hashes(hashes: np.ndarray, salts: np.ndarray) -> np.ndarray:
    """Salt hashes with small integers so that they match only if both hash and salt match."""
    return hashes + salts.astype(np.uint64) * _HASH_MULTIPLIER


def split_words(
    texts: Sequence[bytes], word_byte_mask: bytes = NON_SPACE_MASK
) -> Words:
    """Split texts into hashed words. A word is a run of bytes that `word_byte_mask` maps to 1."""
    joined = b"\n".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(joined.translate(word_byte_mask), np.bool_)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    prefixes = np.ndarray(len(joined) - 1, "<u2", joined, strides=1)[starts]
    return Words(hash_spans(joined, starts, lengths), lengths, prefixes, bounds)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte spans in vectorized 8-byte chunks. `data` must end with 8 bytes of padding."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
        chunks = uint64_view[starts[pending] + offset] & masks
        hashes[pending] = mix64(hashes[pending] ^ chunks)
        pending = np.flatnonzero(lengths > offset + 8)
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Compute an order-sensitive hash for each sliding window of `window_size` hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIER + hashes[offset : offset + n_windows]
        )
    return mix64(window_hashes)
