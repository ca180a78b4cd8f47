"""Exact near-duplicate detection for embeddings, using PCA-ordered tiled comparison.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and
concentrates most of it in the leading dimensions. Two tiles are multiplied a few dimensions at a
time. The remaining dimensions contribute at most the product of the two suffix norms, so a vector
is pruned once none of its pairs can reach the threshold. Most tile pairs finish after one step.

Tiles are ordered along the first axis, and a vector is only compared with tiles within its search
radius on that axis. Exact duplicates are compared once. Tasks return link counts and a spanning
forest rather than the matching pairs.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from tailrace.operators.components import connected_components
from tailrace.operators.joins import broadcast_if_small, aggregate_for_skewed_join
from tailrace.session import checkpointed

MIN_COSINE = 0.98
TILE_VALUES = 2**20

_BLOCK_ROWS = 512
_STEPS = 4
_CELLS_PER_UNIT = 1024
# Well above the rounding error of a cosine. Pairs this close to the threshold are recomputed.
_MARGIN = 1e-9


def group_similar_embeddings(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_values: int = TILE_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Link vectors of the same label and dimension with cosine similarity of at least `min_cosine`.

    Returns one row per input row with `vec_id`, `n_links` (the number of matching rows),
    `component_id` (the minimum id in its connected component) and `kept` (whether the two ids are
    equal). A row has no links if its id or label is null, or if its vector is null, zero, or has a
    null or non-finite element. Rows with a null id are never kept.

    Duplicate rows link to each other, other columns are ignored, and empty input returns no rows.
    Similarities are computed in double precision. A tile holds about `tile_values` vector elements.
    """
    vector = embeddings_df[vector_column]
    is_valid = (
        embeddings_df[id_column].isNotNull()
        & embeddings_df[label_column].isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    group_key = xxhash64(embeddings_df[label_column], size(vector))
    keyed_df = embeddings_df.select(
        embeddings_df[id_column].cast("long").alias("vec_id"),
        group_key.alias("group"),
        when(is_valid, xxhash64(group_key, vector)).alias("node"),
        vector.alias("vector"),
    )
    nodes_df = checkpointed(
        keyed_df.where("node IS NOT NULL")
        .groupBy("node", "group", "vector")
        .agg(F.min("vec_id").alias("least_id"), count("*").alias("copies"))
    )
    edges_df = checkpointed(_compare_tiles(nodes_df, min_cosine, tile_values))
    link_counts_df = edges_df.groupBy("node").agg(F.sum("links").alias("links"))
    node_stats_df = checkpointed(
        nodes_df.join(link_counts_df, "node", "left")
        .join(connected_components(edges_df, "node", "root"), "node", "left")
        .select(
            "node",
            "least_id",
            coalesce("component", "node").alias("component"),
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
        )
    )
    min_ids_df = aggregate_for_skewed_join(
        node_stats_df, "component", F.min("least_id").alias("component_id")
    )
    component_id = coalesce("component_id", "vec_id")
    return keyed_df.join(
        node_stats_df.join(min_ids_df, "component"), "node", "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(component_id == col("vec_id"), lit(False)).alias("kept"),
    )


def _compare_tiles(
    nodes_df: DataFrame, min_cosine: float, tile_values: int
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, per tile pair."""
    width = nodes_df.agg(F.max(size("vector"))).first()[0] or 1
    axes = nodes_df.sparkSession.sparkContext.broadcast(
        _principal_axes(nodes_df, width)
    )

    def project_to_first_axis(vectors: pa.Array) -> pa.Array:
        return pa.array(
            _l2_normalise(_scaled_matrix(vectors, width)) @ axes.value[:, 0]
        )

    cell = floor(arrow_udf(project_to_first_axis, "DOUBLE")("vector") * _CELLS_PER_UNIT)
    binned_df = checkpointed(nodes_df.withColumn("cell", cell))
    cell_radius = math.ceil(
        math.sqrt(max(2 - 2 * min_cosine, 0) + _MARGIN) * _CELLS_PER_UNIT
    )
    tile_pairs_df = _assign_tile_pairs(
        binned_df, cell_radius, max(tile_values // width, 1)
    )
    return tile_pairs_df.groupBy("group", "low", "high").applyInArrow(
        lambda pair: _link_tile_pair(pair, axes, min_cosine),
        "node LONG, links LONG, root LONG",
    )


def _principal_axes(nodes_df: DataFrame, width: int) -> np.ndarray:
    """Return the unit vectors' principal axes as orthonormal columns, by descending second moment."""
    partials_df = nodes_df.select("vector").mapInArrow(
        partial(_partial_second_moments, width), "entry LONG, part DOUBLE"
    )
    sums = partials_df.groupBy("entry").agg(F.sum("part").alias("moment")).toArrow()
    moments = np.zeros(width * width)
    moments[sums["entry"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1].copy()


def _partial_second_moments(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((width, width))
    for batch in batches:
        unit_vectors = _l2_normalise(_scaled_matrix(batch["vector"], width))
        moments += unit_vectors.T @ unit_vectors
    entries = np.flatnonzero(moments)
    yield pa.record_batch({"entry": entries, "part": moments.take(entries)})


def _assign_tile_pairs(
    binned_df: DataFrame, cell_radius: int, rows_per_tile: int
) -> DataFrame:
    """Replicate each vector to every tile pair (`low`, `high`) that may contain a match.

    Tile boundaries come from a histogram of the cells along the first axis. Vectors are distributed
    by hash within a cell, so a skewed cell spans many tiles and no label is sorted in a single task.
    """

    def cumulative_count(offset: int) -> Column:
        cell_window = Window.partitionBy("group").orderBy("cell")
        cumulative_window = cell_window.rangeBetween(Window.unboundedPreceding, offset)
        return zeroifnull(F.sum("count").over(cumulative_window))

    def to_tile_index(position: Column) -> Column:
        return floor(position / rows_per_tile)

    histogram_df = (
        binned_df.groupBy("group", "cell")
        .count()
        .withColumns(
            {
                "earlier": cumulative_count(-1),
                "first_tile": to_tile_index(cumulative_count(-cell_radius - 1)),
                "last_tile": to_tile_index(cumulative_count(cell_radius) - 1),
            }
        )
    )
    return (
        binned_df.join(broadcast_if_small(histogram_df), ["group", "cell"])
        .withColumn("tile", to_tile_index(col("earlier") + pmod("node", "count")))
        .withColumn("partner", explode(sequence("first_tile", "last_tile")))
        .withColumns(
            {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
        )
        .select("group", "low", "high", "tile", "node", "copies", "vector")
    )


def _scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Build a zero-padded matrix, scaling each row by a power of two so squares cannot overflow."""
    matrix = np.zeros((len(vectors), width))
    value_mask = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalise(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return left indices, right indices and inner products of row pairs that meet `threshold`."""
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    products = 0.0
    step = math.ceil(left.shape[1] / _STEPS)
    while left.size:
        products = products + left[:, :step] @ right[:, :step].T
        left, right = left[:, step:], right[:, step:]
        residual_bound = np.outer(
            np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
        )
        is_candidate = products + residual_bound >= threshold
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left, right = left[row_mask], right[column_mask]
        rows = rows[row_mask]
        columns = columns[column_mask]
        products = products[np.ix_(row_mask, column_mask)]
    matches = np.nonzero(products >= threshold)
    return rows[matches[0]], columns[matches[1]], products[matches]


def _link_tile_pair(pair: pa.Table, axes: Broadcast, min_cosine: float) -> pa.Table:
    pair = pair.sort_by("node")
    nodes, copies, tiles = (
        pair[name].to_numpy() for name in ("node", "copies", "tile")
    )
    vectors = _scaled_matrix(pair["vector"], len(axes.value))
    rotated = _l2_normalise(vectors) @ axes.value
    low = pair["low"][0].as_py()
    high = pair["high"][0].as_py()
    degrees = np.zeros(len(pair), np.int64)
    roots = np.arange(len(pair))
    for left_block in _blocks(tiles == low):
        for right_block in _blocks(tiles == high):
            if low == high and right_block[0] < left_block[0]:
                continue
            src, dst, cosines = find_similar_pairs(
                rotated[left_block], rotated[right_block], min_cosine - _MARGIN
            )
            src, dst = left_block[src], right_block[dst]
            for borderline_index in np.flatnonzero(cosines < min_cosine + _MARGIN):
                u = vectors[src[borderline_index]]
                v = vectors[dst[borderline_index]]
                cosines[borderline_index] = u @ v / math.sqrt((u @ u) * (v @ v))
            is_linked = (cosines >= min_cosine) & ((low != high) | (src < dst))
            src, dst = src[is_linked], dst[is_linked]
            np.add.at(degrees, src, copies[dst])
            np.add.at(degrees, dst, copies[src])
            _union_components(roots, src, dst)
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )


def _blocks(mask: np.ndarray) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [
        indices[start : start + _BLOCK_ROWS]
        for start in range(0, len(indices), _BLOCK_ROWS)
    ]


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union a batch of edges into `roots` in place. Each root is its component's minimum index."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
