"""Bounded-space online bin packing of tokenized documents into training sequences.

Each partition keeps a fixed number of open windows (bins). A piece is placed in the fullest window
that can hold it (best fit). If none can, the fullest window is emitted and a new one is opened.
Windows still open at the end are repacked with those of neighbouring partitions using best-fit
decreasing. Only these leftover windows are shuffled.
"""

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, crc32, expr, inline, substring
from pyspark.sql.pandas.types import from_arrow_schema

from tailrace.llm.tokens import ID_TYPE, SharedTokenizer
from tailrace.session import checkpointed

_PARTITIONS_PER_MERGE = 16
_WINDOWS_PER_BATCH = 512
# A sequence id has the partition or merge group id in its high bits and a counter in its low bits.
# The counter's top bit flags a merged sequence.
_COUNTER_BITS = 32
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_WINDOW_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
        "pieces": pa.list_(pa.struct({name: pa.int64() for name in _PIECE_FIELDS})),
        "leftover": pa.bool_(),
    }
)


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length, special token ids, and the packer's memory and padding limits.

    A window is never emitted early with more than `max_padding` padding tokens: the piece that did
    not fit is split to fill it. Set it to `length` to split only documents longer than a sequence.
    """

    length: int = 2048
    open_windows: int = 128
    max_padding: int = 32
    end_id: int = 1
    pad_id: int = 0

    def __post_init__(self):
        if self.length < 1 or self.open_windows < 1 or self.max_padding < 0:
            raise ValueError(
                "length and open_windows must be positive, max_padding not negative"
            )


class Piece(NamedTuple):
    """A contiguous slice of one document's token ids, beginning at token offset `start`."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        """The number of tokens in the piece."""
        return len(self.ids) // ID_TYPE.itemsize

    def part(self, start: int, stop: int) -> "Piece":
        """Return tokens `[start, stop)` of this piece as a new piece."""
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


@dataclass
class Window:
    """A sequence being packed. `leftover` is set if it was still open when the input ended."""

    pieces: list[Piece] = field(default_factory=list)
    used: int = 0
    leftover: bool = False

    def add(self, piece: Piece) -> "Window":
        """Append a piece and return the window."""
        self.pieces.append(piece)
        self.used += piece.length
        return self


def pack_sequences(
    docs: DataFrame,
    packing: PackingConfig = PackingConfig(),
    tokenizer_path: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize and pack documents so that each token is in exactly one piece of one sequence.

    Returns a unique `sequence_id`, `n_tokens` before padding, the padded `ids` as little-endian
    uint32, and the ordered `pieces`: `doc_id`, `start` in the document, `length`, `doc_tokens` and
    `offset` in the sequence. Null or empty text yields only the end token, and long text spans
    several sequences. Every row is treated as a document, including duplicates and rows with a
    null id. Which documents share a sequence depends on input partitioning and order. Other
    columns are ignored, and empty input produces no sequences.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)
    schema = from_arrow_schema(_WINDOW_SCHEMA)
    texts = docs.select(
        docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")
    )
    windows = checkpointed(
        texts.mapInArrow(partial(_pack_partition, tokenizer, packing), schema)
    )
    merge_key = expr(
        f"shiftright(sequence_id, {_COUNTER_BITS}) div {_PARTITIONS_PER_MERGE}"
    )
    merged = (
        windows.where("leftover")
        .withColumn("merge", merge_key)
        .groupBy("merge")
        .applyInArrow(lambda leftovers: _merge_leftovers(packing, leftovers), schema)
    )
    return windows.where("NOT leftover").unionByName(merged).drop("leftover")


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with the CRC-32 of its token ids."""
    token_bytes = ID_TYPE.itemsize
    piece_ids = substring(
        "ids", col("offset") * token_bytes + 1, col("length") * token_bytes
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pack_best_fit(pieces: Iterable[Piece], packing: PackingConfig) -> Iterator[Window]:
    """Pack pieces no longer than a sequence using online best fit, yielding each window once."""
    by_used = attrgetter("used")
    windows: list[Window] = []
    for piece in pieces:
        n_candidates = bisect_right(windows, packing.length - piece.length, key=by_used)
        if not n_candidates and len(windows) == packing.open_windows:
            fullest = windows.pop()
            free_slots = packing.length - fullest.used
            if free_slots > packing.max_padding:
                fullest.add(piece.part(0, free_slots))
                piece = piece.part(free_slots, piece.length)
                n_candidates = bisect_right(
                    windows, packing.length - piece.length, key=by_used
                )
            yield fullest
        window = (windows.pop(n_candidates - 1) if n_candidates else Window()).add(
            piece
        )
        if window.used == packing.length:
            yield window
        else:
            insort(windows, window, key=by_used)
    for window in windows:
        window.leftover = True
        yield window


def _pack_partition(
    tokenizer: SharedTokenizer,
    packing: PackingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    documents = (
        Piece(doc_id, len(ids) // ID_TYPE.itemsize, 0, ids)
        for doc_id, ids in tokenizer.documents(batches, packing.end_id)
    )
    pieces = (
        document.part(start, start + packing.length)
        for document in documents
        for start in range(0, document.length, packing.length)
    )
    first_id = TaskContext.get().partitionId() << _COUNTER_BITS
    return _windows_to_batches(pack_best_fit(pieces, packing), first_id, packing)


def _merge_leftovers(packing: PackingConfig, leftovers: pa.Table) -> pa.Table:
    token_bytes, pieces = ID_TYPE.itemsize, []
    for window in leftovers.sort_by("sequence_id").to_pylist():
        for piece in window["pieces"]:
            ids = window["ids"][piece["offset"] * token_bytes :][
                : piece["length"] * token_bytes
            ]
            pieces.append(
                Piece(piece["doc_id"], piece["doc_tokens"], piece["start"], ids)
            )
    pieces.sort(key=attrgetter("length"), reverse=True)
    # Allow one open window per input window so that few pieces need to be split again.
    merge_config = PackingConfig(packing.length, len(leftovers), packing.max_padding)
    first_id = (2 * leftovers["merge"][0].as_py() + 1) << (_COUNTER_BITS - 1)
    return pa.Table.from_batches(
        _windows_to_batches(pack_best_fit(pieces, merge_config), first_id, packing)
    )


def _windows_to_batches(
    windows: Iterable[Window], first_id: int, packing: PackingConfig
) -> Iterator[pa.RecordBatch]:
    padding = np.full(packing.length, packing.pad_id, ID_TYPE).tobytes()
    rows = (
        _window_to_row(seq_id, window, padding)
        for seq_id, window in enumerate(windows, first_id)
    )
    while batch := list(islice(rows, _WINDOWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, _WINDOW_SCHEMA)


def _window_to_row(sequence_id: int, window: Window, padding: bytes) -> dict:
    piece_metadata, offset = [], 0
    for piece in window.pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
        )
        offset += piece.length
    ids = b"".join(piece.ids for piece in window.pieces)
    return {
        "sequence_id": sequence_id,
        "n_tokens": window.used,
        "ids": ids + padding[len(ids) :],
        "pieces": piece_metadata,
        "leftover": window.leftover,
    }
