"""Exact Jaccard join on word shingles, using parity sketches and the pigeonhole principle.

Each shingle flips the bit indexed by its hash in a very wide, sparse sketch. Shared shingles
cancel, so the Hamming distance of two sketches is at most the size of their sets' symmetric
difference, which the threshold bounds by some `k`. Sketches in a size band are split into the same
blocks, more than `k` of them, so similar sets must agree on at least one block. The XOR digest of
each block is the join key.

Prefix filtering keeps only the `k + 1` rarest blocks of a sketch, which loses no matches and keeps
boilerplate out of the join. A set with that many unique blocks is pruned immediately. Candidate
sketches are then folded to a few machine words and filtered by Hamming distance, and the remaining
pairs are verified against their sets of 64-bit shingle hashes.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnull,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tailrace.llm.linking import TILE_BYTES, find_similar_components
from tailrace.llm.texts import iter_row_slices, mix64, split_words, rolling_hashes
from tailrace.operators.joins import (
    broadcast_if_small,
    deduplicate_skewed,
    aggregate_for_skewed_join,
)
from tailrace.session import checkpointed

_BAND_GROWTH = 1.5
_BLOCK_OVERHEAD_FACTOR = 1.15
_FOLDED_BITS_PER_SHINGLE = 4
_SKETCH_TYPE = pa.struct(
    {"sketch": pa.int64(), "slack": pa.int64(), "blocks": pa.list_(pa.int64())}
)
_SKETCHED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "row_key": pa.int64(),
        "n_shingles": pa.int64(),
        "node": pa.int64(),
        "sketches": pa.list_(_SKETCH_TYPE),
    }
)


@dataclass(frozen=True)
class ShingleConfig:
    """Shingle size (`words`) and minimum Jaccard similarity (`percent`) for matching documents.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than `words`
    words forms a single shingle. A null or blank text has no shingles and matches nothing.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError("words must be positive, and percent from 1 to 100")

    def sets(self, texts: Sequence[bytes]) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        words = split_words([text.lower() for text in texts])
        window_hashes = rolling_hashes(words.hashes, self.words)
        for start, stop in pairwise(words.bounds.tolist()):
            if stop - start >= self.words:
                shingles = np.sort(window_hashes[start : stop - self.words + 1])
                yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]
            else:
                yield rolling_hashes(words.hashes[start:stop], max(stop - start, 1))

    def slack(self, smaller_size: int) -> int:
        """Return the maximum symmetric difference of two matching sets, given the smaller size."""
        return smaller_size * (100 - self.percent) // self.percent

    def bands(self, size: int) -> Iterator[int]:
        """Yield the upper bound of each size band containing `size` or a possible smaller match."""
        lower_bound, upper_bound = 0, 1
        while lower_bound < size:
            if 100 * upper_bound >= self.percent * size:
                yield upper_bound
            lower_bound = upper_bound
            upper_bound = math.ceil(upper_bound * _BAND_GROWTH)


def group_near_duplicates(
    docs_df: DataFrame,
    shingling: ShingleConfig = ShingleConfig(),
    tile_bytes: int = TILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (its component's minimum id).

    Every row is returned, including duplicates. Rows with a null id are matched like any other, and
    `component_id` is null only if all ids in the component are null. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    groups_df = _assign_groups(docs_df, shingling, tile_bytes, id_column, text_column)
    min_ids_df = aggregate_for_skewed_join(
        groups_df, "group", F.min("doc_id").alias("component_id")
    )
    return groups_df.join(min_ids_df, "group").select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs_df: DataFrame,
    shingling: ShingleConfig = ShingleConfig(),
    tile_bytes: int = TILE_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id (nulls last) in each near-duplicate group, unchanged.

    Rows with the same id and text are deduplicated even if they have no shingles.
    """
    groups_df = _assign_groups(docs_df, shingling, tile_bytes, id_column, text_column)
    sort_key = struct(isnull("doc_id"), "doc_id", "row_key")
    canonical_df = aggregate_for_skewed_join(
        groups_df, "group", F.min(sort_key)["row_key"].alias("keeper")
    )
    duplicate_keys_df = broadcast_if_small(
        groups_df.join(canonical_df, "group")
        .groupBy("row_key", (col("row_key") == col("keeper")).alias("keep_one"))
        .count()
        .where("count > 1 OR NOT keep_one")
    )
    keyed_df = docs_df.select(
        struct("*").alias("row"), _row_key(docs_df, id_column, text_column)
    )
    deduped_df = keyed_df.join(duplicate_keys_df, "row_key", "anti")
    keep_one_df = duplicate_keys_df.where("keep_one")
    if not keep_one_df.isEmpty():
        deduped_df = deduped_df.union(
            deduplicate_skewed(keyed_df.join(keep_one_df, "row_key", "semi"), "row_key")
        )
    return deduped_df.select("row.*")


def _row_key(docs_df: DataFrame, id_column: str, text_column: str) -> Column:
    return xxhash64(docs_df[id_column], docs_df[text_column]).alias("row_key")


def _assign_groups(
    docs_df: DataFrame,
    shingling: ShingleConfig,
    tile_bytes: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Assign a `group` to every row. Rows with identical shingle sets share one graph node."""
    texts_df = docs_df.select(
        docs_df[id_column].cast("long").alias("doc_id"),
        _row_key(docs_df, id_column, text_column),
        docs_df[text_column].alias("text"),
    )
    sketched_df = checkpointed(
        texts_df.mapInArrow(
            partial(_sketch_rows, shingling), from_arrow_schema(_SKETCHED_SCHEMA)
        )
    )
    candidates_df = broadcast_if_small(_pigeonhole_join(sketched_df))
    nodes_df = texts_df.join(candidates_df, "row_key").select(
        "node", "neighbourhoods", col("text").cast("binary")
    )
    comparator_factory = partial(_JaccardComparison, shingling)
    components_df = find_similar_components(
        nodes_df.dropDuplicates(["node"]), comparator_factory, tile_bytes
    )
    group_key = coalesce("component", "node", "row_key").alias("group")
    joined_df = sketched_df.drop("sketches").join(components_df, "node", "left")
    return checkpointed(joined_df.select("doc_id", "row_key", "n_shingles", group_key))


def _pigeonhole_join(sketched_df: DataFrame) -> DataFrame:
    """Return each candidate `node` with its `neighbourhoods` and one representative `row_key`.

    Sketches that share a block are assigned to the neighbourhood of their minimum sketch id.
    Near-duplicates share hundreds of blocks but few such ids, which avoids comparing them once per
    block.
    """
    sketches_df = sketched_df.select("node", "row_key", inline("sketches"))
    block_stats_df = (
        sketches_df.select("sketch", explode("blocks").alias("block"))
        .groupBy("block")
        .agg(
            count("*").alias("n"),
            F.min("sketch").alias("least"),
            F.max("sketch").alias("most"),
        )
    )
    # Blocks unique to a sketch are counted in a single row for that sketch, with a null block.
    is_shared = col("least") != col("most")
    block_counts_df = checkpointed(
        block_stats_df.groupBy(
            when(is_shared, col("block")).alias("block"), "least"
        ).agg(F.sum(when(is_shared, col("n")).otherwise(1)).alias("n"))
    )
    unique_counts_df = block_counts_df.where("block IS NULL").selectExpr(
        "least AS sketch", "n AS own"
    )
    frequency_window = Window.partitionBy("sketch").orderBy("n", "block")
    candidates_df = (
        sketches_df.join(broadcast_if_small(unique_counts_df), "sketch", "left")
        .withColumn("wanted", col("slack") + 1 - zeroifnull("own"))
        .where("wanted > 0")
    )
    return (
        deduplicate_skewed(candidates_df, "sketch")
        .select("node", "row_key", "sketch", "wanted", explode("blocks").alias("block"))
        .join(block_counts_df, "block")
        .withColumn("rank", row_number().over(frequency_window))
        .where("rank <= wanted")
        .groupBy("node")
        .agg(
            F.min("row_key").alias("row_key"),
            collect_set("least").alias("neighbourhoods"),
        )
    )


def _sketch_rows(
    shingling: ShingleConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    layout_cache = {}

    def build_sketches(
        shingles: np.ndarray, prefix_xors: np.ndarray
    ) -> Iterator[tuple]:
        for band_max in shingling.bands(len(shingles)):
            if band_max not in layout_cache:
                layout_cache[band_max] = _block_layout(band_max, shingling)
            block_starts, salts = layout_cache[band_max]
            boundary_xors = prefix_xors[
                np.append(shingles.searchsorted(block_starts), len(shingles))
            ]
            slack = shingling.slack(min(band_max, len(shingles)))
            yield int(prefix_xors[-1]) ^ band_max, slack, boundary_xors[
                1:
            ] ^ boundary_xors[:-1] ^ salts

    for rows, texts in iter_row_slices(batches):
        columns = {"n_shingles": [], "node": [], "sketches": []}
        for shingles in shingling.sets(texts):
            prefix_xors = np.bitwise_xor.accumulate(
                np.append(0, shingles.view(np.int64))
            )
            columns["n_shingles"].append(len(shingles))
            columns["node"].append(int(prefix_xors[-1]) if len(shingles) else None)
            columns["sketches"].append(list(build_sketches(shingles, prefix_xors)))
        keys = {"doc_id": rows["doc_id"], "row_key": rows["row_key"]}
        yield pa.record_batch(keys | columns, schema=_SKETCHED_SCHEMA)


def _block_layout(
    band_max: int, shingling: ShingleConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start bit and a globally unique salt for each block in a size band."""
    num_blocks = int(_BLOCK_OVERHEAD_FACTOR * shingling.slack(band_max)) + 2
    indices = np.arange(num_blocks, dtype=np.uint64)
    return indices * (2**64 // num_blocks), mix64(indices + (band_max << 32)).view(
        np.int64
    )


def folded_sketch(shingles: np.ndarray, num_bits: int) -> np.ndarray:
    """Fold a set's parity sketch to `num_bits` (a power of two >= 64), packed as 64-bit words."""
    flips = np.bincount(shingles.view(np.int64) & (num_bits - 1), minlength=num_bits)
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint64)


class _JaccardComparison:
    def __init__(self, shingling: ShingleConfig, rows: list[dict]):
        self._percent = shingling.percent
        self._sets = list(shingling.sets([row["text"] for row in rows]))
        self._sizes = np.array([len(shingles) for shingles in self._sets])
        num_bits = max(
            1 << int(_FOLDED_BITS_PER_SHINGLE * self._sizes.mean()).bit_length(), 64
        )
        self._sketches = np.array(
            [folded_sketch(shingles, num_bits) for shingles in self._sets]
        )

    def _is_small(
        self, distance: np.ndarray | int, index: int, other_indices: np.ndarray | int
    ):
        total_size = self._sizes[index] + self._sizes[other_indices]
        return (100 + self._percent) * distance <= (100 - self._percent) * total_size

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        bit_diffs = np.bitwise_count(
            self._sketches[other_indices] ^ self._sketches[index]
        )
        return other_indices[
            self._is_small(bit_diffs.sum(axis=1, dtype=np.int64), index, other_indices)
        ]

    def confirms(self, index: int, other_index: int) -> bool:
        difference = np.setxor1d(
            self._sets[index], self._sets[other_index], assume_unique=True
        )
        return self._is_small(len(difference), index, other_index)
