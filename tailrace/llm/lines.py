"""Fuzzy line deduplication using SimHash, a pigeonhole join, and edit distance verification.

Each line is normalised to lowercase words without ASCII punctuation. Its SimHash has eight 48-bit
blocks, so two lines within a Hamming distance of seven must match on at least one block. Each
distinct word counts once; otherwise frequent words would make all long lines look similar.

The projections are sparse: each block is computed from its own small sample of words, regardless of
line length. An edit therefore changes only some blocks, so most pairs well beyond seven bits also
become candidates. Candidates are linked only if their edit similarity meets the threshold, so no
line is removed on SimHash alone. Scripts without spaces are tokenised into character trigrams.
"""

import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    first,
    inline,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tailrace.llm.edit_distance import within_distance
from tailrace.llm.linking import TILE_BYTES, find_similar_components
from tailrace.llm.texts import (
    Words,
    lengths_to_offsets,
    iter_row_slices,
    salt_hashes,
    mix64,
    split_words,
)
from tailrace.operators.joins import (
    broadcast_if_small,
    deduplicate_skewed,
    aggregate_for_skewed_join,
)
from tailrace.operators.matrices import from_matrix
from tailrace.session import checkpointed

NUM_BLOCKS = 8
# Wide enough that random block collisions are rare even across a trillion lines.
BLOCK_BITS = 48
MAX_HAMMING = 132
MIN_SIMILARITY_PERCENT = 80

_WORD_BYTE_MASK = bytes(byte >= 0x80 or chr(byte).isalnum() for byte in range(256))
_NON_WORD_TO_SPACE = bytes(
    byte if _WORD_BYTE_MASK[byte] else ord(" ") for byte in range(256)
)
# Thai and Lao, Myanmar, Khmer, kana, and Han.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
)
_UNSPACED_TRIGRAM = re.compile(
    f"({_UNSPACED_SCRIPT_PATTERN})(?=({_UNSPACED_SCRIPT_PATTERN}{{0,2}}))"
)
# Per-block sampling rank of each word-initial byte. A byte gets each rank in exactly one block.
_PERMUTATIONS = (
    mix64(np.arange(NUM_BLOCKS * 256, dtype="u8")).reshape(NUM_BLOCKS, -1).argsort(0)
)
# A block samples words until they reach a byte quorum, which grows slowly with line length.
_MIN_QUORUM, _MAX_QUORUM = 19, 40
_LINE_BYTES_PER_QUORUM_BYTE = 14
# Cap each word's contribution to the quorum so a shared URL alone never determines a block.
_MAX_WORD_BYTES = 12
# A word's 64-bit sort key packs its line index, rank, hash-based tiebreaker and position.
_LINE_BITS, _DRAW_BITS, _PLACE_BITS = 15, 16, 29
# Votes are summed in all eight bytes of a uint64 at once. The quorum keeps each sum within a byte.
_BYTE_ONES = np.uint64(0x0101010101010101)
_BYTES_PER_VOTE = 3
_MAX_VOTES = 3
_OCCURRENCE_SCHEMA = (
    "doc_id LONG, row_key LONG, line INT, node LONG, simhash ARRAY<LONG>"
)


def deduplicate_lines(
    docs: DataFrame,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    tile_bytes: int = TILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the first line, by id and position, in each connected component of similar lines.

    Text is split on line feeds. Two lines are similar if their normalised forms are within an edit
    distance of `100 - min_percent` percent of the longer one. Lines with no words are always kept.

    Returns every row with its text rewritten and an `n_removed_lines` column, which replaces any
    existing column of that name. Null text stays null, and text with all lines removed becomes
    empty. Null ids sort last. Rows with the same id and text count as one document and get the
    same result.
    """
    keyed_df = docs.select(
        struct("*").alias("row"),
        docs[id_column].cast("long").alias("doc_id"),
        xxhash64(docs[id_column], docs[text_column]).alias("row_key"),
        docs[text_column].alias("text"),
    )
    removals_df = _find_lines_to_remove(keyed_df.drop("row"), min_percent, tile_bytes)
    row, removed = col("row"), col("removed")
    retained_lines = _select_lines(
        row[text_column], lambda indices: array_except(indices, removed)
    )
    text = when(removed.isNull(), row[text_column]).otherwise(
        array_join(retained_lines, "\n")
    )
    column_names = [name for name in docs.columns if name.lower() != "n_removed_lines"]
    joined_df = keyed_df.select("row", "row_key").join(
        broadcast_if_small(removals_df), "row_key", "left"
    )
    return joined_df.select(
        *(
            (text if name == text_column else row[name]).alias(name)
            for name in column_names
        ),
        zeroifnull(array_size(removed)).cast("long").alias("n_removed_lines"),
    )


def normalise_line(line: bytes) -> str:
    """Return the line's words in lowercase, joined by single spaces."""
    lowercased = line.decode(errors="replace").lower().encode()
    return b" ".join(lowercased.translate(_NON_WORD_TO_SPACE).split()).decode()


def fingerprint_lines(
    lines: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices, normalised-text hashes and SimHashes of the lines that contain words."""
    batch_size = 2**_LINE_BITS
    results = [
        _fingerprint_batch(lines[i : i + batch_size], i)
        for i in range(0, len(lines) + 1, batch_size)
    ]
    return tuple(map(np.concatenate, zip(*results)))


def _fingerprint_batch(
    lines: Sequence[bytes], start_index: int
) -> tuple[np.ndarray, ...]:
    words = split_words([_preprocess_line(line) for line in lines], _WORD_BYTE_MASK)
    nonempty_indices = np.flatnonzero(np.diff(words.bounds))
    words = words._replace(
        bounds=np.append(words.bounds[nonempty_indices], len(words.hashes))
    )
    positions = np.arange(len(words.hashes)) - words.bounds[:-1].repeat(
        np.diff(words.bounds)
    )
    line_hashes = np.add.reduceat(
        mix64(salt_hashes(words.hashes, positions)), words.bounds[:-1]
    )
    return (
        start_index + nonempty_indices,
        line_hashes.view(np.int64),
        _simhashes(words.distinct()),
    )


def _preprocess_line(line: bytes) -> bytes:
    """Lowercase the line and split scripts written without spaces into overlapping trigrams."""
    if line.isascii():
        return line.lower()
    return _UNSPACED_TRIGRAM.sub(
        r" \1\2 ", line.decode(errors="replace").lower()
    ).encode()


def _simhashes(words: Words) -> np.ndarray:
    """Compute SimHashes as a matrix with one row per line and one column per block.

    For each block, a line's words are sorted by the rank of their initial character, which most
    typos preserve, and then by hash. Words are sampled in that order until the quorum is reached.
    """
    first_bytes = words.heads & 0xFF
    second_bytes = words.heads >> 8
    initials = np.where(first_bytes < 0x80, first_bytes, second_bytes).astype(np.intp)
    # Weight long words higher because they contribute more to the edit distance.
    weights = np.minimum(-(-words.lengths // _BYTES_PER_VOTE), _MAX_VOTES).view(
        np.uint64
    )
    sizes = np.minimum(words.lengths, _MAX_WORD_BYTES)
    starts = words.bounds[:-1]
    line_sizes = np.add.reduceat(sizes, starts)
    target_sizes = np.minimum(
        _MIN_QUORUM + line_sizes // _LINE_BYTES_PER_QUORUM_BYTE, _MAX_QUORUM
    )
    quorums = np.minimum(target_sizes, line_sizes)
    rank_shift = _DRAW_BITS + _PLACE_BITS
    hashes = words.hashes.view(np.int64)
    base_keys = words.owners * NUM_BLOCKS << rank_shift | np.arange(len(hashes))
    simhashes = np.empty((len(starts), NUM_BLOCKS), np.int64)
    for block, ranks in enumerate(_PERMUTATIONS << rank_shift):
        tiebreakers = hashes << 4 * block & (2**_DRAW_BITS - 1) << _PLACE_BITS
        order = np.sort(base_keys | ranks.take(initials) | tiebreakers) & (
            2**_PLACE_BITS - 1
        )
        byte_offsets = lengths_to_offsets(sizes.take(order))
        counts = byte_offsets.searchsorted(byte_offsets.take(starts) + quorums) - starts
        bounds = lengths_to_offsets(counts)
        sample_indices = order.take(
            np.arange(bounds[-1]) + (starts - bounds[:-1]).repeat(counts)
        )
        sample_hashes = mix64(words.hashes.take(sample_indices) + block)
        simhashes[:, block] = _majority_bits(
            sample_hashes, weights.take(sample_indices), bounds[:-1]
        )
    return simhashes


def _majority_bits(
    hashes: np.ndarray, weights: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Compute the weighted bitwise majority of each segment of `hashes` delimited by `starts`."""
    packed_votes = (
        (hashes >> bit & _BYTE_ONES) * weights for bit in range(BLOCK_BITS // 8)
    )
    bit_weights = np.column_stack(
        [np.add.reduceat(votes, starts) for votes in packed_votes]
    ).view(np.uint8)
    thresholds = (np.add.reduceat(weights, starts) // 2).astype(np.uint8)
    bits = np.zeros((len(starts), 64), np.bool_)
    bits[:, :BLOCK_BITS] = bit_weights > thresholds[:, None]
    return np.packbits(bits).view("<i8")


def _select_lines(text: Column, select_indices: Callable[[Column], Column]) -> Column:
    """Return the lines of `text` chosen by applying `select_indices` to all its line indices.

    The split lines are bound to a lambda variable. If they were a column, the optimiser could
    inline the expression and split the text again for every line.
    """

    def take_lines(lines: Column) -> Column:
        return transform(
            select_indices(sequence(lit(0), size(lines) - 1)), lambda i: lines[i]
        )

    return transform(array(split(text, "\n")), take_lines)[0]


def _find_lines_to_remove(
    texts_df: DataFrame, min_percent: int, tile_bytes: int
) -> DataFrame:
    """Return the indices of duplicate lines for each `row_key`, in the `removed` column."""
    occurrences_df = checkpointed(
        texts_df.mapInArrow(_extract_line_occurrences, _OCCURRENCE_SCHEMA)
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "line")
    distinct_df = checkpointed(
        occurrences_df.groupBy("node").agg(
            F.min(sort_key).alias("first"),
            first("simhash").alias("simhash"),
            count("*").alias("copies"),
        )
    )
    factory = partial(_LineComparison, min_percent)
    components_df = find_similar_components(
        _join_line_texts(_pigeonhole_join(distinct_df), texts_df), factory, tile_bytes
    )
    duplicates_df = (
        distinct_df.join(broadcast_if_small(components_df), "node", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("node", "first", coalesce("component", "node").alias("group"))
    )
    canonical_df = aggregate_for_skewed_join(
        duplicates_df, "group", F.min("first").alias("keeper")
    )
    node_to_canonical_df = duplicates_df.join(canonical_df, "group").selectExpr(
        "node", "keeper.row_key AS kept_row", "keeper.line AS kept_line"
    )
    return (
        occurrences_df.join(broadcast_if_small(node_to_canonical_df), "node")
        .where("row_key <> kept_row OR line <> kept_line")
        .groupBy("row_key")
        .agg(collect_set("line").alias("removed"))
    )


def _pigeonhole_join(distinct_df: DataFrame) -> DataFrame:
    """Find lines that share a SimHash block, using its minimum node as the neighbourhood id."""
    blocks_df = distinct_df.select(
        "node", posexplode("simhash").alias("number", "bits")
    ).select("node", (col("bits") * NUM_BLOCKS + col("number")).alias("block"))
    block_stats_df = blocks_df.groupBy("block").agg(
        F.min("node").alias("least"), count("*").alias("n")
    )
    neighbourhoods_df = (
        blocks_df.join(
            broadcast_if_small(block_stats_df.where("n > 1").drop("n")), "block"
        )
        .groupBy("node")
        .agg(collect_set("least").alias("neighbourhoods"))
    )
    return checkpointed(distinct_df.join(broadcast_if_small(neighbourhoods_df), "node"))


def _join_line_texts(candidates_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join each candidate to the text of its first occurrence, splitting each document once."""
    locations_df = candidates_df.select(
        "first.row_key", "first.line", "node", "simhash", "neighbourhoods"
    )
    indices_df = locations_df.groupBy("row_key").agg(collect_list("line").alias("line"))
    indexed_lines = arrays_zip(
        "line", _select_lines(col("text"), lambda _: col("line")).alias("text")
    )
    lines_df = texts_df.join(broadcast_if_small(indices_df), "row_key").select(
        "row_key", inline(indexed_lines)
    )
    return (
        deduplicate_skewed(lines_df, "row_key", "line")
        .join(locations_df, ["row_key", "line"])
        .select("node", "simhash", "neighbourhoods", col("text").cast("binary"))
    )


def _extract_line_occurrences(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows, texts in iter_row_slices(batches):
        doc_lines = [text.split(b"\n") for text in texts]
        doc_offsets = lengths_to_offsets([len(lines) for lines in doc_lines])
        line_indices, nodes, simhashes = fingerprint_lines(
            [line for lines in doc_lines for line in lines]
        )
        doc_indices = np.searchsorted(doc_offsets, line_indices, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "row_key": rows["row_key"].take(doc_indices),
                "line": (line_indices - doc_offsets[doc_indices]).astype(np.int32),
                "node": nodes,
                "simhash": from_matrix(simhashes),
            }
        )


class _LineComparison:
    def __init__(self, min_percent: int, rows: list[dict]):
        self._min_percent = min_percent
        self._lines = [normalise_line(row["text"]) for row in rows]
        self._simhashes = np.array([row["simhash"] for row in rows])
        self._lengths = np.array([len(line) for line in self._lines])

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        block_distances = np.bitwise_count(
            self._simhashes[other_indices] ^ self._simhashes[index]
        )
        hash_mask = (block_distances.min(axis=1) == 0) & (
            block_distances.sum(axis=1) <= MAX_HAMMING
        )
        length = self._lengths[index]
        other_lengths = self._lengths[other_indices]
        length_mask = 100 * np.minimum(
            length, other_lengths
        ) >= self._min_percent * np.maximum(length, other_lengths)
        return other_indices[hash_mask & length_mask]

    def confirms(self, index: int, other_index: int) -> bool:
        pair = self._lines[index], self._lines[other_index]
        return within_distance(
            *pair, max(map(len, pair)) * (100 - self._min_percent) // 100
        )
