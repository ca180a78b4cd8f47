"""Mix sources to target weights using a multivariate hypergeometric splitting tree.

Each source contributes some full epochs and one partial epoch. Every document has a seeded hash,
`draw`. The partial epoch includes documents up to the hash threshold that brings the source closest
to its target, and equal-width hash ranges form blocks. This gives an exact block quota per source.

The root of a binary tree over the output shards holds all quotas. Each node assigns a multivariate
hypergeometric sample of its blocks to its left child and the rest to its right, matching a global
shuffle. Each shard therefore gets a disjoint index range in each source's permuted block list.
Tasks compute a shard's ranges by traversing the tree from the root, so the full plan is never held
in one process. Rows are then shuffled within each shard.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    explode,
    floor,
    greatest,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tailrace.llm.texts import WORD_PATTERN, mix64
from tailrace.operators.joins import broadcast_if_small
from tailrace.session import checkpointed, create_local_dataframe

Source = str | None
SourceWeights = Mapping[Source, float]

_DRAW_BITS = 52
_BUCKET_SHIFTS = (_DRAW_BITS - 8, _DRAW_BITS - 16)
_FEISTEL_ROUNDS = 4
# Maximum population size supported by NumPy's hypergeometric sampler.
_MAX_BLOCKS = 10**9 - 1
_ADDED_COLUMNS = ("epoch", "shard")
_PLAN_SCHEMA = """name STRING, number LONG, source_size LONG, target DOUBLE, blocks LONG,
    epochs LONG, remainder DOUBLE"""


@dataclass(frozen=True)
class MixingConfig:
    """Sampling and sharding settings. Sizes use the same unit as the document sizes.

    The output is `share` times the input size, with at most `max_epochs` epochs per source.
    Per-source totals are collected to the driver, so exceeding `max_sources` raises an error.
    """

    share: float = 1.0
    max_epochs: int = 3
    block_size: int = 2**15
    shard_size: int = 2**20
    seed: int = 0
    max_sources: int = 100_000


class MixResult(NamedTuple):
    """The mixed `rows` and a `sources` summary with `source`, `source_size` and `target` columns."""

    rows: DataFrame
    sources: DataFrame


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def cycling_weights(sources: Sequence[Source]) -> SourceWeights:
    """Assign weights of 1, 2, 3, 1, ... to the sources in the given order."""
    return {source: index % 3 + 1 for index, source in enumerate(sources)}


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights | Callable[[Sequence[Source]], SourceWeights],
    size: Column,
    config: MixingConfig = MixingConfig(),
    id_column: str = "doc_id",
    source_column: str = "source",
) -> MixResult:
    """Upsample or downsample whole documents to bring each source within half a document of target.

    `weights` maps sources to weights, or is a function that builds that mapping from the sources
    sorted by code point, nulls last. Null is a valid source, and sources with no weight or size
    produce no rows. A null or negative `size` counts as 0. Within a source, rows with the same id
    are sampled together, as are rows with a null id and the same size.

    The output has the input columns plus `epoch` and `shard`, which replace any existing columns of
    those names. Each shard is in a single partition, in shuffled order. The result is independent
    of the input partitioning.
    """
    size = greatest(size.cast("long"), lit(0))
    sampling_keys = [docs[id_column], when(docs[id_column].isNull(), size)]
    sampling_hash = shiftrightunsigned(
        xxhash64(lit(config.seed), *sampling_keys), 64 - _DRAW_BITS
    )
    hashed_df = docs.select(
        struct("*").alias("row"),
        docs[source_column].cast("string").alias("source"),
        size.alias("size"),
        sampling_hash.alias("draw"),
    )
    doc_sizes_df = checkpointed(hashed_df.drop("row"))
    sizes = _collect_source_sizes(doc_sizes_df, config.max_sources)
    weights = weights(list(sizes)) if callable(weights) else weights
    targets = compute_capped_targets(sizes, weights, config.share, config.max_epochs)
    plan_df = _build_source_plan(docs.sparkSession, sizes, targets, config.block_size)
    join_condition = col("source").eqNullSafe(col("name"))
    thresholds_df = _partial_epoch_thresholds(
        doc_sizes_df.join(broadcast(plan_df), join_condition)
    )
    plan_df = checkpointed(plan_df.join(thresholds_df, "number", "left"))
    mixed_df = _assign_shards(
        hashed_df.join(broadcast(plan_df), join_condition), plan_df, config
    )
    return MixResult(
        mixed_df, plan_df.select(col("name").alias("source"), "source_size", "target")
    )


def compute_capped_targets(
    sizes: Mapping[Source, int], weights: SourceWeights, share: float, max_epochs: int
) -> dict[Source, Fraction]:
    """Allocate target sizes by weight, redistributing any excess over a source's `max_epochs` cap."""
    positive_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name, 0) > 0
    }
    budget = sum(sizes.values()) * Fraction(str(share))
    total_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, Fraction(0))
    for name in sorted(
        positive_weights, key=lambda name: sizes[name] / positive_weights[name]
    ):
        targets[name] = min(
            budget * positive_weights[name] / total_weight,
            Fraction(max_epochs * sizes[name]),
        )
        budget = budget - targets[name]
        total_weight = total_weight - positive_weights[name]
    return targets


def shard_ranges(
    quotas: np.ndarray, num_shards: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of a shard's range in each source's block list."""
    total = int(quotas.sum())
    starts = np.zeros_like(quotas)
    counts = quotas
    low = 0
    high = num_shards
    while high - low > 1:
        middle = (low + high) // 2
        sample_size = total * middle // num_shards - total * low // num_shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, sample_size)
        if shard < middle:
            counts, high = left_counts, middle
        else:
            starts = starts + left_counts
            counts = counts - left_counts
            low = middle
    return starts, counts


def permute_indices(indices: np.ndarray, count: int, key: int) -> np.ndarray:
    """Apply a keyed permutation of `range(count)`, using a Feistel network with cycle walking."""
    half_bits = max((count - 1).bit_length() + 1, 2) // 2
    mask = (1 << half_bits) - 1
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while pending.size:
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right + round_key) & mask)
        values[pending] = left << half_bits | right
        pending = pending[values[pending] >= count]
    return values.astype(np.int64)


def _collect_source_sizes(
    doc_sizes_df: DataFrame, max_sources: int
) -> dict[Source, int]:
    totals_df = doc_sizes_df.groupBy("source").agg(F.sum("size"))
    rows = totals_df.orderBy(asc_nulls_last("source")).limit(max_sources + 1).collect()
    if len(rows) > max_sources:
        raise ValueError(f"There are more than {max_sources} sources")
    return dict(rows)


def _build_source_plan(
    spark: SparkSession,
    sizes: dict[Source, int],
    targets: dict[Source, Fraction],
    block_size: int,
) -> DataFrame:
    """Compute each source's `blocks` per epoch, full `epochs`, and the `remainder` of its target."""
    rows = []
    for source_index, (name, size) in enumerate(sizes.items()):
        epochs, remainder = divmod(targets[name], size or 1)
        num_blocks = math.ceil(size / block_size)
        rows.append(
            (
                name,
                source_index,
                size,
                float(targets[name]),
                num_blocks,
                epochs,
                float(remainder),
            )
        )
    return create_local_dataframe(spark, rows, _PLAN_SCHEMA)


def _partial_epoch_thresholds(docs_with_plan_df: DataFrame) -> DataFrame:
    """Find the maximum sampling hash included in each source's partial epoch.

    Progressively finer histograms locate the hash bucket where the target is reached. Only that
    bucket's documents are sorted, which avoids sorting an entire source in one task.
    """

    def compute_running_totals(
        df: DataFrame, order_column: str, *extra_keys: str
    ) -> DataFrame:
        totals_df = df.groupBy("number", "missing", order_column, *extra_keys).agg(
            F.sum("size").alias("size")
        )
        running_total = F.sum("size").over(
            Window.partitionBy("number").orderBy(order_column)
        )
        return totals_df.withColumn("before", running_total - col("size"))

    df = docs_with_plan_df.selectExpr("number", "draw", "size", "remainder AS missing")
    for shift in _BUCKET_SHIFTS:
        df = df.withColumn("bucket", shiftleft(shiftright("draw", shift), shift))
        boundary_buckets_df = broadcast_if_small(
            compute_running_totals(df, "bucket")
            .where("before < missing AND missing <= before + size")
            .selectExpr("number", "bucket", "missing - before AS missing")
        )
        df = df.drop("missing").join(boundary_buckets_df, ["number", "bucket"])
    is_closer_to_target = col("before") + col("size") / 2 < col("missing")
    threshold = F.max(
        when(is_closer_to_target, col("draw")).otherwise(col("bucket") - 1)
    )
    return (
        compute_running_totals(df, "draw", "bucket")
        .groupBy("number")
        .agg(threshold.alias("last_draw"))
    )


def _block_index(hash_column: str) -> Column:
    return floor(col(hash_column) / 2.0**_DRAW_BITS * col("blocks"))


def _assign_shards(
    docs_with_plan_df: DataFrame, plan_df: DataFrame, config: MixingConfig
) -> DataFrame:
    """Replicate each row once per epoch and assign each copy to the shard that sampled its block."""
    spark = plan_df.sparkSession
    partial_blocks = zeroifnull(_block_index("last_draw") + 1)
    quota = col("epochs") * col("blocks") + partial_blocks
    counts = sorted(plan_df.select("number", "blocks", quota).collect())
    _, blocks_per_epoch, quotas = np.array(counts, np.int64).reshape(-1, 3).T
    if quotas.sum() > _MAX_BLOCKS:
        raise ValueError(
            f"The mix has more than {_MAX_BLOCKS} blocks; raise block_size"
        )
    num_shards = math.ceil(quotas.sum() * config.block_size / config.shard_size)
    sample_blocks = partial(
        _sample_shard_blocks, quotas.copy(), blocks_per_epoch, num_shards, config.seed
    )
    blocks_df = spark.range(num_shards).mapInArrow(
        sample_blocks, "number LONG, epoch LONG, block LONG, shard LONG"
    )
    num_partitions = min(
        max(num_shards, 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    num_copies = col("epochs") + zeroifnull(
        (col("draw") <= col("last_draw")).cast("long")
    )
    fields = docs_with_plan_df.schema["row"].dataType.names
    input_columns = [
        col("row")[name].alias(name)
        for name in fields
        if name.lower() not in _ADDED_COLUMNS
    ]
    return (
        docs_with_plan_df.where(num_copies > 0)
        .withColumn("epoch", explode(sequence(lit(0), num_copies - 1)))
        .select("row", "draw", "number", "epoch", _block_index("draw").alias("block"))
        .join(broadcast_if_small(blocks_df), ["number", "epoch", "block"])
        .repartitionById(num_partitions, col("shard").cast("int"))
        .sortWithinPartitions("shard", xxhash64("draw", "epoch"), "number")
        .select(*input_columns, *_ADDED_COLUMNS)
    )


def _sample_shard_blocks(
    quotas: np.ndarray,
    blocks_per_epoch: np.ndarray,
    num_shards: int,
    seed: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
        starts, counts = shard_ranges(quotas, num_shards, shard, seed)
        for source_index in np.flatnonzero(counts).tolist():
            indices = starts[source_index] + np.arange(counts[source_index])
            permuted_indices = permute_indices(
                indices, int(quotas[source_index]), seed * len(quotas) + source_index
            )
            epochs, blocks = np.divmod(permuted_indices, blocks_per_epoch[source_index])
            yield pa.record_batch(
                {
                    "number": np.full(len(permuted_indices), source_index),
                    "epoch": epochs,
                    "block": blocks,
                    "shard": np.full(len(permuted_indices), shard),
                }
            )
