"""An adaptive context-mixing range coder for one block of token ids.

A block is split into lanes of consecutive ids. Each lane has its own 64-bit range coder, and the
lanes advance in lockstep, so each numpy call is vectorized over thousands of ids. They share one
model, which starts empty and is refit at fixed steps on everything coded so far. It interpolates
order-0, order-1 and order-2 predictions, weighted by their counts as in Witten-Bell smoothing.

The model's symbols are the block's ids ranked by descending frequency. Frequent ids get their own
symbol; rare ids share a symbol and split its range evenly.

Layout, little-endian: magic, number of ids, number of distinct ids and CRC-32 of the ids (4 bytes
each); the distinct ids (4 each); each lane's number of code words (2 each); the code words (4
each); CRC-32 of all preceding bytes.
"""

import struct
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

MAX_VOCABULARY = 2**20

_MAGIC = b"TRC1"
_HEADER_FORMAT = "<4sIII"
_IDS_PER_LANE = 1024
_MODEL_UPDATE_STEPS = (0, 4, 16, 64, 192, 512)
_SYMBOLS = 512
_SHARED_SYMBOLS = 128
_PAIR_CONTEXTS = 2048
_MIN_PAIR_COUNT = 4
_PRECISION = 16
_WORD = 2**32


class CorruptBlockError(ValueError):
    """Raised when a block's bytes or decoded ids fail checksum validation."""


def encode_block(ids: np.ndarray) -> bytes:
    """Compress token ids below `MAX_VOCABULARY` into a self-contained block."""
    ids = np.ascontiguousarray(ids, "<u4")
    if ids.max(initial=0) >= MAX_VOCABULARY:
        raise ValueError(f"Token ids must be below {MAX_VOCABULARY}")
    counts = np.bincount(ids, minlength=1)
    alphabet = np.argsort(-counts, kind="stable")[: max(np.count_nonzero(counts), 1)]
    id_to_rank = np.zeros(len(counts), np.uint32)
    id_to_rank[alphabet] = np.arange(len(alphabet))
    lanes, steps = _lane_shape(len(ids))
    ranks = np.pad(id_to_rank[ids], (0, lanes * steps - len(ids))).reshape(lanes, steps)
    lengths, words = _encode_lanes(
        np.ascontiguousarray(ranks.T), _symbol_edges(len(alphabet))
    )
    body = b"".join(
        [
            struct.pack(
                _HEADER_FORMAT, _MAGIC, len(ids), len(alphabet), zlib.crc32(ids)
            ),
            alphabet.astype("<u4").tobytes(),
            lengths.astype("<u2").tobytes(),
            words.astype("<u4").tobytes(),
        ]
    )
    return body + zlib.crc32(body).to_bytes(4, "little")


def decode_block(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises `CorruptBlockError` if it is corrupt."""
    body = block[:-4]
    if not body.startswith(_MAGIC) or zlib.crc32(body) != int.from_bytes(
        block[-4:], "little"
    ):
        raise CorruptBlockError("The block's bytes don't match their checksum")
    _, n_tokens, n_distinct, checksum = struct.unpack_from(_HEADER_FORMAT, body)
    lanes, steps = _lane_shape(n_tokens)
    header_size = struct.calcsize(_HEADER_FORMAT)
    alphabet = np.frombuffer(body, "<u4", n_distinct, header_size)
    lengths = np.frombuffer(body, "<u2", lanes, header_size + alphabet.nbytes)
    words = np.frombuffer(
        body, "<u4", offset=header_size + alphabet.nbytes + lengths.nbytes
    )
    ranks = _decode_lanes(
        lengths, words.astype(np.uint64), steps, _symbol_edges(n_distinct)
    )
    ids = alphabet[ranks.T.ravel()[:n_tokens]]
    if zlib.crc32(ids) != checksum:
        raise CorruptBlockError("The decoded ids don't match their checksum")
    return ids


def _lane_shape(n_tokens: int) -> tuple[int, int]:
    lanes = max(-(-n_tokens // _IDS_PER_LANE), 1)
    return lanes, -(-n_tokens // lanes)


def _symbol_edges(n_distinct: int) -> np.ndarray:
    """Return the bin edges that map frequency ranks to symbols, including the final upper edge."""
    if n_distinct <= _SYMBOLS:
        return np.arange(n_distinct + 1)
    symbols = np.arange(_SYMBOLS + 1)
    shared_indices = np.maximum(symbols - (_SYMBOLS - _SHARED_SYMBOLS), 0)
    return symbols + (n_distinct - _SYMBOLS) * shared_indices**3 // _SHARED_SYMBOLS**3


def _interpolate_counts(counts: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
    """Smooth each context's counts with the lower order, weighted by its distinct symbol count."""
    backoff_weight = (2 * np.count_nonzero(counts, axis=1, keepdims=True) + 1).astype(
        np.float32
    )
    totals = counts.sum(axis=1, keepdims=True).astype(np.float32)
    return (counts.astype(np.float32) + backoff_weight * lower_order) / (
        totals + backoff_weight
    )


class _ContextModel:
    """Per-context cumulative frequency tables, built from the symbols coded so far.

    Uses only integer sums and elementwise IEEE arithmetic, so tables are identical across machines.
    """

    def __init__(self, lanes: int, steps: int, n_symbols: int):
        self.size = 1 << (n_symbols - 1).bit_length()
        self._history = np.zeros((steps + 2, lanes), np.int32)
        self.symbols = self._history[2:]

    def phases(self) -> Iterator[range]:
        """Yield ranges of steps, refitting before each. Callers must fill `symbols` as they go."""
        steps = len(self.symbols)
        for start, stop in pairwise(
            [*(step for step in _MODEL_UPDATE_STEPS if step < steps), steps]
        ):
            self._learn(self._history[: start + 2])
            yield range(start, stop)

    def rows(self, step: int) -> np.ndarray:
        """Return each lane's row offset into `cumulative` for this step."""
        return self._row_starts.take(
            self._history[step] * self.size + self._history[step + 1]
        )

    def _learn(self, history: np.ndarray) -> None:
        size = self.size
        bigrams = history[:-1] * size + history[1:]
        bigram_counts = np.bincount(bigrams[1:].ravel(), minlength=size * size)
        frequent = np.flatnonzero(bigram_counts >= _MIN_PAIR_COUNT)
        frequent = frequent[
            np.argsort(-bigram_counts[frequent], kind="stable")[:_PAIR_CONTEXTS]
        ]
        n_rows = size + len(frequent)
        context_to_row = np.tile(np.arange(size), size)
        context_to_row[frequent] = np.arange(size, n_rows)
        trigrams = (context_to_row * size).take(bigrams[:-1]) + history[2:]
        trigram_counts = np.bincount(trigrams.ravel(), minlength=n_rows * size).reshape(
            n_rows, size
        )

        bigram_counts = bigram_counts.reshape(size, size)
        order_0 = _interpolate_counts(
            bigram_counts.sum(axis=0, keepdims=True), np.float32(1 / size)
        )
        order_1 = _interpolate_counts(bigram_counts, order_0)
        order_2 = _interpolate_counts(trigram_counts[size:], order_1[frequent % size])
        frequencies = np.vstack([order_1, order_2]) * np.float32(
            2**_PRECISION - 2 - size
        )
        cumulative = np.zeros((n_rows, size + 1), np.uint16)
        np.cumsum(
            frequencies.astype(np.uint16) + 1,
            axis=1,
            dtype=np.uint16,
            out=cumulative[:, 1:],
        )
        self.cumulative, self._row_starts = cumulative.ravel(), context_to_row * (
            size + 1
        )


def _encode_lanes(
    ranks: np.ndarray, edges: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode a (steps, lanes) rank matrix. Returns per-lane word counts and the code words."""
    steps, lanes = ranks.shape
    rank_to_symbol = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    base_ranks = edges.astype(np.uint64)
    widths = np.diff(edges).astype(np.uint64)
    model = _ContextModel(lanes, steps, len(widths))
    low = np.zeros(lanes, np.uint64)
    span = np.full(lanes, 2**64 - 1, np.uint64)
    lane_capacity = steps + 2
    words = np.zeros(lanes * lane_capacity, np.uint32)
    cursors = np.arange(lanes) * lane_capacity
    for phase in model.phases():
        for step in phase:
            model.symbols[step] = symbols = rank_to_symbol.take(ranks[step])
            indices = model.rows(step) + symbols
            cum_freq = model.cumulative.take(indices)
            scale = span >> _PRECISION
            span = (
                scale
                * (model.cumulative[1:].take(indices) - cum_freq)
                // widths.take(symbols)
            )
            increment = scale * cum_freq + span * (
                ranks[step] - base_ranks.take(symbols)
            )
            low += increment
            carries = cursors[low < increment] - 1
            while carries.size:
                words[carries] += 1
                carries = carries[words[carries] == 0] - 1
            renorm_lanes = np.flatnonzero(span < _WORD)
            words[cursors[renorm_lanes]] = low[renorm_lanes] >> 32
            cursors[renorm_lanes] += 1
            low[renorm_lanes] <<= 32
            span[renorm_lanes] <<= 32
    words[cursors], words[cursors + 1] = low >> 32, low % _WORD
    lengths = cursors % lane_capacity + 2
    return (
        lengths,
        words.reshape(lanes, lane_capacity)[
            np.arange(lane_capacity) < lengths[:, None]
        ],
    )


def _decode_lanes(
    lengths: np.ndarray, words: np.ndarray, steps: int, edges: np.ndarray
) -> np.ndarray:
    """Decode the output of `_encode_lanes` into a (steps, lanes) rank matrix."""
    lanes = len(lengths)
    base_ranks = edges.astype(np.uint64)
    widths = np.diff(edges).astype(np.uint64)
    model = _ContextModel(lanes, steps, len(widths))
    cursors = np.cumsum(lengths, dtype=np.int64) - lengths + 2
    code = words[cursors - 2] << 32 | words[cursors - 1]
    span = np.full(lanes, 2**64 - 1, np.uint64)
    strides = [model.size >> level for level in range(1, model.size.bit_length())]
    ranks = np.empty((steps, lanes), np.uint32)
    for phase in model.phases():
        for step in phase:
            scale = span >> _PRECISION
            targets = (code // scale).astype(np.uint16)
            row_starts = model.rows(step)
            indices = row_starts.copy()
            for stride in strides:
                indices += (model.cumulative[stride:].take(indices) <= targets) * stride
            model.symbols[step] = symbols = indices - row_starts
            cum_freq = model.cumulative.take(indices)
            span = (
                scale
                * (model.cumulative[1:].take(indices) - cum_freq)
                // widths.take(symbols)
            )
            rank_offsets, code = np.divmod(code - scale * cum_freq, span)
            ranks[step] = base_ranks.take(symbols) + rank_offsets
            renorm_lanes = np.flatnonzero(span < _WORD)
            code[renorm_lanes] = code[renorm_lanes] << 32 | words[cursors[renorm_lanes]]
            cursors[renorm_lanes] += 1
            span[renorm_lanes] <<= 32
    return ranks
