"""Encode texts as token ids using a tokenizer file from the `tokenizers` library.

A byte-level BPE tokenizer never merges across word boundaries, so texts are split into pieces there
and each worker tokenizes only the pieces whose 64-bit hash is not yet cached. This gives the same
ids as encoding the whole text, at a fraction of the cost. Other tokenizer types encode whole texts.
"""

import codecs
import json
import os
import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tailrace.llm.texts import lengths_to_offsets, hash_spans, iter_row_slices

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_PER_LOOKUP = 2**17
# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_UNICODE_SPACE_BYTES = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])
# A single word of Latin, Greek or Cyrillic letters, which the pre-tokenizer would not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ωЀ-ҁ]+")


class SharedTokenizer:
    """Broadcasts a tokenizer file so that executors do not need a local copy.

    `path` defaults to the byte-level BPE vocabulary in the TOKENIZER_DIR directory.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        )
        self._shared = spark.sparkContext.broadcast(
            {"definition": file.read_text("utf-8")}
        )

    def documents(
        self, batches: Iterable[pa.RecordBatch], eos_id: int
    ) -> Iterator[tuple[int | None, bytes]]:
        """Yield each row's `doc_id` and its `text` token ids plus `eos_id`, as `ID_TYPE` bytes."""
        eos_bytes = np.array(eos_id, ID_TYPE).tobytes()
        for rows, texts in iter_row_slices(batches):
            for doc_id, ids in zip(
                rows["doc_id"].to_pylist(), self._encoder().encode(texts)
            ):
                yield doc_id, ids + eos_bytes

    def _encoder(self) -> "Encoder":
        """Return the worker's encoder, stored in the broadcast value to reuse its cache across tasks."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"])
        return worker_state["encoder"]


class Encoder:
    """A tokenizer with a piece cache that is reset when its size reaches about `memo_pieces`."""

    def __init__(self, definition: str, memo_pieces: int = 2**21):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merge = self._tokenizer.model.tokenize
        config = json.loads(definition)
        self._cuts_at_words = _cuts_at_words(config)
        self._openers = _piece_start_bytes(config)
        self._byte_letters = _byte_level_alphabet()
        self._memo_pieces = memo_pieces
        self._memo = _PieceTokenCache(memo_pieces + _PIECES_PER_LOOKUP)

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return each text's token ids as `ID_TYPE` bytes, without adding special tokens."""
        if not self._cuts_at_words:
            return [np.array(self._text_ids(text), ID_TYPE).tobytes() for text in texts]
        buffer = b"".join([*texts, bytes(8)])
        text_bounds = lengths_to_offsets([len(text) for text in texts])
        piece_bounds = _piece_bounds(buffer, text_bounds, self._openers)
        chunks = [
            self._look_up(buffer, piece_bounds[start : start + _PIECES_PER_LOOKUP + 1])
            for start in range(0, len(piece_bounds), _PIECES_PER_LOOKUP)
        ]
        _, offsets, data = pa.concat_arrays(chunks).buffers()
        id_bounds = np.frombuffer(offsets, np.int64)[
            np.searchsorted(piece_bounds, text_bounds)
        ]
        return [
            data[start:stop].to_pybytes()
            for start, stop in pairwise(id_bounds.tolist())
        ]

    def _look_up(self, buffer: bytes, bounds: np.ndarray) -> pa.Array:
        if self._memo.holds_more_than(self._memo_pieces):
            self._memo = _PieceTokenCache(self._memo_pieces + _PIECES_PER_LOOKUP)
        indices, misses = self._memo.number(
            hash_spans(buffer, bounds[:-1], np.diff(bounds))
        )
        spans = zip(bounds[misses].tolist(), bounds[misses + 1].tolist())
        self._memo.append(
            [self._piece_ids(buffer[start:stop]) for start, stop in spans]
        )
        return self._memo.ids().take(indices)

    def _piece_ids(self, piece: bytes) -> list[int]:
        if not _PLAIN_WORD.fullmatch(piece.decode(errors="replace")):
            return self._text_ids(piece)
        byte_chars, _ = codecs.charmap_decode(piece, "strict", self._byte_letters)
        return [token.id for token in self._merge(byte_chars)]

    def _text_ids(self, text: bytes) -> list[int]:
        return self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids


class _PieceTokenCache:
    """Caches the token ids of pieces, indexed by a hash table with linear probing."""

    def __init__(self, capacity: int):
        self._bits = (capacity * 3 // 2).bit_length()
        self._hashes = np.zeros(2**self._bits, np.uint64)
        self._numbers = np.full(2**self._bits, -1, np.int32)
        self._offsets = np.zeros(capacity + 1, np.int64)
        self._ids = bytearray()
        self._count = 0

    def holds_more_than(self, max_pieces: int) -> bool:
        """Return whether the cache exceeds `max_pieces` pieces or eight times as many token ids."""
        return (
            self._count > max_pieces
            or len(self._ids) > 8 * max_pieces * ID_TYPE.itemsize
        )

    def number(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each hash's cache index and one input position per newly inserted hash.

        The caller must then `append` the token ids of the new pieces, in the returned order.
        """
        slots = (hashes >> (64 - self._bits)).view(np.int64)
        probing = np.flatnonzero(self._hashes.take(slots) != hashes)
        while probing.size:
            vacant = probing[self._hashes[slots[probing]] == 0]
            self._hashes[slots[vacant]] = hashes[vacant]
            probing = probing[self._hashes[slots[probing]] != hashes[probing]]
            slots[probing] = (slots[probing] + 1) % len(self._hashes)
        indices = self._numbers.take(slots)
        misses = np.flatnonzero(indices < 0)
        new_slots, first_positions = np.unique(slots[misses], return_index=True)
        self._numbers[new_slots] = self._count + np.arange(len(new_slots))
        indices[misses] = self._numbers[slots[misses]]
        return indices, misses[first_positions]

    def append(self, pieces: list[list[int]]) -> None:
        """Store the token ids of the newly indexed pieces."""
        offsets = (
            len(self._ids)
            + lengths_to_offsets([len(ids) for ids in pieces]) * ID_TYPE.itemsize
        )
        self._offsets[self._count : self._count + len(offsets)] = offsets
        self._ids += np.fromiter(chain.from_iterable(pieces), ID_TYPE).tobytes()
        self._count += len(pieces)

    def ids(self) -> pa.Array:
        """Return a view of the token ids by cache index. Release it before the next `append`."""
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._ids)]
        return pa.Array.from_buffers(pa.large_binary(), self._count, buffers)


def _byte_level_alphabet() -> str:
    """Map each byte to a character: itself if visible, otherwise the next unused from U+0100."""
    substitutes = map(chr, count(256))
    chars = map(chr, range(256))
    return "".join(
        char if char.isprintable() and char != " " else next(substitutes)
        for char in chars
    )


def _cuts_at_words(definition: dict) -> bool:
    """Return whether the tokenizer splits wherever `_piece_bounds` does, never inside a plain word."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition.get("added_tokens", [])
        )
    )


def _piece_start_bytes(definition: dict) -> bytes:
    """Build a lookup table of bytes that can start a piece, excluding those in added tokens."""
    added_chars = "".join(
        token["content"] for token in definition.get("added_tokens", [])
    )
    start_chars = set(" \n" + string.punctuation) - set(added_chars)
    return bytes(chr(byte) in start_chars for byte in range(256))


def _piece_bounds(
    buffer: bytes, text_bounds: np.ndarray, start_table: bytes
) -> np.ndarray:
    """Return split offsets: between texts, before whitespace, after words and after a lone newline."""
    data = np.frombuffer(buffer, np.uint8)
    positions = np.flatnonzero(
        np.frombuffer(buffer.translate(start_table), np.bool_)[2:]
    )
    before_prev, prev, current, following = (
        data[shift:].take(positions) for shift in range(4)
    )
    after_visible = (prev > 0x20) & (
        (prev < 0x80) | ~_UNICODE_SPACE_BYTES.take(before_prev)
    )
    is_boundary = np.zeros(len(data), np.bool_)
    is_boundary[2:][positions] = _is_letter(prev) | (after_visible & (current <= 0x20))
    is_boundary[3:][
        positions[after_visible & (current == ord("\n")) & _is_letter(following)]
    ] = True
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


def _is_letter(data: np.ndarray) -> np.ndarray:
    lower = data | 0x20
    return (lower >= ord("a")) & (lower <= ord("z"))
