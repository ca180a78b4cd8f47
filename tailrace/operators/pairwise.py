"""Exact pairwise statistics for the series within a group, computed in tiles.

A self-join would emit a row for every pair at every position. Instead, each group is partitioned
into tiles of members and blocks of positions. A task loads two tiles of one block into a matrix and
returns only partial aggregates, so task size is independent of group size and series length.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tailrace.functions.stats import RELATIVE_TOLERANCE
from tailrace.operators.matrices import to_matrix
from tailrace.operators.slots import CURVE
from tailrace.session import register_pickle_by_value

register_pickle_by_value(__name__)

_PAIR_STATS = (
    "shared",
    "mean_a",
    "mean_b",
    "squares_a",
    "squares_b",
    "products",
    "distance",
)
_PAIR_STATS_SCHEMA = "a STRING, b STRING, group STRING, " + ", ".join(
    f"{name} DOUBLE" for name in _PAIR_STATS
)


def compare_series(
    series: DataFrame, groups: DataFrame, tile_size: int = 128, block_size: int = 64
) -> DataFrame:
    """Compare every pair of members in a group over the slots in which both have a value.

    Args:
        series: `member` (string), `position` (integer) and a `curve` of finite values and
            nulls; one row per member and position. All curves must have the same length.
        groups: `member` and its `group` (string); one row per member.
        tile_size: Approximate number of members per tile.
        block_size: Number of positions per block.

    Returns:
        For each pair with a shared slot: `a`, which sorts before `b`, `group`, `shared`,
        `mean_diff`, `mean_abs_diff`, and `correlation`, which is null if either side is constant.
    """
    group_sizes = (
        groups.groupBy("group").agg(F.count("*").alias("members")).where("members > 1")
    )
    num_tiles = ceil(col("members") / tile_size)
    member_tiles = groups.join(group_sizes, "group").select(
        "member",
        "group",
        num_tiles.alias("tiles"),
        pmod(xxhash64("member"), num_tiles).alias("tile"),
    )
    replicated = (
        series.join(member_tiles, "member")
        .withColumn("facing", explode(sequence(lit(0), col("tiles") - 1)))
        .select(
            "group",
            floor(col("position") / block_size).alias("block"),
            least("tile", "facing").alias("low_tile"),
            greatest("tile", "facing").alias("high_tile"),
            "tile",
            "member",
            "position",
            CURVE,
        )
    )
    by_tile_pair = replicated.groupBy("group", "block", "low_tile", "high_tile")
    return _merge_block_stats(
        by_tile_pair.applyInArrow(_compare_tiles, _PAIR_STATS_SCHEMA)
    )


def _compare_tiles(table: pa.Table) -> pa.Table:
    """Compute partial statistics for every pair within one tile, or every pair across two tiles."""
    members = pc.unique(table["member"]).sort()
    row_idx = pc.index_in(table["member"], members).to_numpy()
    col_idx = table["position"].to_numpy() - pc.min(table["position"]).as_py()
    curves = to_matrix(table[CURVE])
    values = np.full((len(members), col_idx.max() + 1, curves.shape[1]), np.nan)
    values[row_idx, col_idx] = curves
    matrix = values.reshape(len(members), -1)
    tile_ids = np.zeros(len(members), np.int64)
    tile_ids[row_idx] = table["tile"].to_numpy()
    is_same_tile = table["low_tile"][0] == table["high_tile"][0]

    a_idx, b_idx = np.nonzero(
        np.triu(is_same_tile | (tile_ids[:, None] != tile_ids), 1)
    )
    stats = np.hstack(
        [
            _compute_pair_stats(series, matrix[b_idx[a_idx == i]])
            for i, series in enumerate(matrix)
        ]
    )
    key_columns = [
        members.take(a_idx),
        members.take(b_idx),
        pa.repeat(table["group"][0], len(a_idx)),
    ]
    pairs = pa.table([*key_columns, *stats], ["a", "b", "group", *_PAIR_STATS])
    return pairs.filter(pc.greater(pairs["shared"], 0))


def _compute_pair_stats(series: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compare `series` with each row of `others`, treating NaN as missing.

    Returns a matrix with one row per entry in `_PAIR_STATS` and one column per row of `others`.
    """
    valid_mask = ~np.isnan(series)
    shared_mask = ~np.isnan(others[:, valid_mask])
    count = shared_mask.sum(axis=1)
    a, b = series[valid_mask] * shared_mask, np.where(
        shared_mask, others[:, valid_mask], 0
    )
    mean_a, mean_b = (side.sum(axis=1) / np.maximum(count, 1) for side in (a, b))
    l1_distance = np.abs(a - b).sum(axis=1)
    a, b = (a - mean_a[:, None]) * shared_mask, (b - mean_b[:, None]) * shared_mask
    moments = [
        np.einsum("ij,ij->i", left, right) for left, right in ((a, a), (b, b), (a, b))
    ]
    return np.stack([count, mean_a, mean_b, *moments, l1_distance])


def _merge_block_stats(block_stats: DataFrame) -> DataFrame:
    """Merge each pair's per-block statistics. Centred moments avoid catastrophic cancellation."""
    pair_window = Window.partitionBy("a", "b")
    count = col("shared")

    def mean_offset(mean_col: str) -> Column:
        return col(mean_col) - F.sum(count * col(mean_col)).over(pair_window) / F.sum(
            count
        ).over(pair_window)

    def pooled_mean(total: Column) -> Column:
        return F.sum(total) / F.sum(count)

    def stddev_or_null(side: str) -> Column:
        stddev = sqrt(
            pooled_mean(col(f"squares_{side}") + count * col(f"offset_{side}") ** 2)
        )
        return when(stddev > F.max(F.abs(f"mean_{side}")) * RELATIVE_TOLERANCE, stddev)

    covariance = pooled_mean(
        col("products") + count * col("offset_a") * col("offset_b")
    )
    return (
        block_stats.withColumns(
            {"offset_a": mean_offset("mean_a"), "offset_b": mean_offset("mean_b")}
        )
        .groupBy("a", "b", "group")
        .agg(
            F.sum(count).cast("bigint").alias("shared"),
            pooled_mean(count * (col("mean_a") - col("mean_b"))).alias("mean_diff"),
            pooled_mean(col("distance")).alias("mean_abs_diff"),
            (covariance / (stddev_or_null("a") * stddev_or_null("b"))).alias(
                "correlation"
            ),
        )
    )
