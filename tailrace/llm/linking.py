"""Find connected components of similar texts without materialising all pairs in a large group.

A blocking step, such as a pigeonhole join, assigns nodes to overlapping neighbourhoods so that any
two similar nodes share one. Each neighbourhood is split into tiles of bounded size. A task compares
the nodes in a tile, skips pairs that are already connected, and emits only a spanning forest.

If a neighbourhood has several tiles, the first pass assigns each node to two at random, which
connects a large cluster of near-duplicates in linear time. A second pass compares every pair of
tiles, except pairs within the neighbourhood's largest component by bytes, so no link is missed.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tailrace.operators.components import connected_components
from tailrace.operators.joins import broadcast_if_small
from tailrace.session import checkpointed

TILE_BYTES = 2**22
# Per-node overhead added to each text's size, which limits a tile's row count as well as its bytes.
_NODE_BYTES = 2048
# The first pass sends each node to two tiles regardless of tile count, so its tiles can be small.
_FIRST_TILE_NODES = 200
_LINKS_PER_BATCH = 2**16
_ROWS_PER_STEP = 256


class Comparison(Protocol):
    """Compares the nodes in one tile, identified by their indices in the input rows."""

    def candidates(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the subset of `other_indices` that passes a cheap similarity prefilter."""

    def confirms(self, index: int, other_index: int) -> bool:
        """Return whether two candidates are similar."""


ComparisonFactory = Callable[[list[dict]], Comparison]


def find_similar_components(
    nodes_df: DataFrame, factory: ComparisonFactory, tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Label each `node` that is similar to another with the minimum node id in its `component`.

    `nodes_df` has one row per `node` (a long), with its `neighbourhoods` (an array of longs), its
    `text`, and any other columns needed by the comparison that `factory` creates.
    """
    nodes_df = checkpointed(nodes_df)
    members_df = nodes_df.withColumns(
        {
            "hood": explode("neighbourhoods"),
            "weight": octet_length("text") + _NODE_BYTES,
        }
    )
    payload_columns = [name for name in nodes_df.columns if name != "neighbourhoods"]

    def count_tiles(size_bytes: Column) -> Column:
        return ceil(size_bytes / tile_bytes)

    def build_spanning_forest(
        df: DataFrame, cells: Column, component: Column
    ) -> DataFrame:
        exploded_df = df.select(
            *payload_columns, component.alias("known"), explode(cells).alias("cell")
        )
        sorted_df = exploded_df.repartition("cell").sortWithinPartitions("cell")
        return sorted_df.mapInArrow(
            partial(_link_cells, factory), "node LONG, component LONG"
        )

    initial_tile_count = greatest(
        count_tiles(F.sum("weight")), ceil(count("*") / _FIRST_TILE_NODES)
    )
    tile_counts_df = members_df.groupBy("hood").agg(initial_tile_count.alias("tiles"))
    multi_tile_df = broadcast_if_small(tile_counts_df.where("tiles > 1"))
    random_tiles = [pmod(xxhash64("node", lit(salt)), "tiles") for salt in range(2)]
    tile_keys = array_distinct(
        array(*(xxhash64("hood", tile) for tile in random_tiles))
    )
    edges_df = build_spanning_forest(
        members_df.join(multi_tile_df, "hood", "left"), tile_keys, col("node")
    )
    components_df = connected_components(edges_df, "node", "component")
    if multi_tile_df.isEmpty():
        return components_df

    multi_tile_members_df = checkpointed(
        members_df.join(multi_tile_df, "hood")
        .join(components_df, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    component_sizes_df = multi_tile_members_df.groupBy("hood", "component").agg(
        F.sum("weight").alias("weight")
    )
    unresolved_df = broadcast_if_small(
        component_sizes_df.groupBy("hood")
        .agg(
            max_by("component", "weight").alias("heaviest"),
            count_tiles(F.max("weight")).alias("heavy_tiles"),
            count_tiles(F.sum("weight") - F.max("weight")).alias("other_tiles"),
        )
        .where("other_tiles > 0")
    )
    if unresolved_df.isEmpty():
        return components_df
    new_edges_df = checkpointed(
        build_spanning_forest(
            multi_tile_members_df.join(unresolved_df, "hood"),
            _tile_pairs(),
            col("component"),
        )
    )
    if new_edges_df.isEmpty():
        return components_df
    return connected_components(
        components_df.unionByName(new_edges_df), "node", "component"
    )


def _tile_pairs() -> Column:
    """Return the tile-pair keys for a node. The largest component's tiles are numbered last."""
    in_largest = col("component") == col("heaviest")
    node_hash = xxhash64("node")
    other_tiles = col("other_tiles")
    largest_tiles = col("heavy_tiles")
    tile = when(in_largest, other_tiles + pmod(node_hash, largest_tiles)).otherwise(
        pmod(node_hash, other_tiles)
    )
    paired_tiles = sequence(
        lit(0), when(in_largest, other_tiles).otherwise(other_tiles + largest_tiles) - 1
    )
    return transform(
        paired_tiles,
        lambda other: xxhash64("hood", least(tile, other), greatest(tile, other)),
    )


def _link_cells(
    factory: ComparisonFactory, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_STEP)
        for row in batch.slice(start, _ROWS_PER_STEP).to_pylist()
    )
    cells = (list(cell) for _, cell in groupby(rows, itemgetter("cell")))
    edges = (edge for cell in cells for edge in _spanning_links(cell, factory))
    while edge_batch := list(islice(edges, _LINKS_PER_BATCH)):
        yield pa.record_batch(
            list(np.array(edge_batch, np.int64).T), ["node", "component"]
        )


def _spanning_links(
    rows: list[dict], factory: ComparisonFactory
) -> set[tuple[int, int]]:
    """Return an edge from each merged `known` component to the minimum id it is connected to."""
    initial_labels = [row["known"] for row in rows]
    if len(set(initial_labels)) == 1:
        return set()
    labels = np.array(initial_labels)
    comparison = factory(rows)
    for i in range(len(rows) - 1):
        unconnected_indices = i + np.flatnonzero(labels[i:] != labels[i])
        if not unconnected_indices.size:
            break
        for j in comparison.candidates(i, unconnected_indices).tolist():
            if labels[j] != labels[i] and comparison.confirms(i, j):
                low, high = sorted([labels[i], labels[j]])
                labels[labels == high] = low
    return {
        (old, new) for old, new in zip(initial_labels, labels.tolist()) if old != new
    }
