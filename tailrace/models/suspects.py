"""Anomaly detection for prices that pass every validation rule but still look like data errors.

A real spike affects a whole island and congestion a whole region, while a data error affects one
node. Each price is therefore compared with the median of its peers in the same half-hour, and each
node's typical distance from that median is estimated per time-of-day bucket. Medians and quartiles
keep both estimates robust to the anomalies themselves.

Both are exact aggregates, so the results do not depend on partitioning. Each median aggregation
collects only one group's curves for one date. The results are joined to daily curves, so individual
prices are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    element_at,
    floor,
    greatest,
    isnotnull,
    lit,
    percentile,
    sequence,
    shiftright,
    size,
    sort_array,
    stack,
    transform,
    when,
)

from tailrace.cleaning.prices import PRICE, PRICE_KEY, day_slots
from tailrace.market import NZ, Market
from tailrace.models.features import compress, decompress
from tailrace.operators.joins import (
    broadcast_by_size,
    broadcast_if_small,
    estimate_row_bytes,
)
from tailrace.operators.rules import filter_valid
from tailrace.operators.slots import CURVE, SlotSpec
from tailrace.session import in_scratch

MIN_PEERS = 3
PARTS_OF_DAY = 12
# Reference levels in order of preference, each with the minimum spread assumed for a node, on the
# compressed scale. More distant peers capture less of a real event, so their minimum is higher.
REFERENCE_SCALES = {"region": 0.04, "island": 0.1, "market": 0.15, "own_day": 0.6}

_PEER_GROUPS = ("region", "island", "market")
# Histogram bin width for distances. Binning bounds the aggregation state for a node's full history.
_DISTANCE_STEP = 0.001
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def detect_price_anomalies(
    curves: DataFrame, grid: DataFrame, threshold: float = 8.0, market: Market = NZ
) -> DataFrame:
    """Return anomalous prices with their `expected_price`, `score` and `reason`.

    The score is an absolute robust z-score: the distance from the expected price divided by the
    node's typical spread. Reasons are 'far_above' and 'far_below' for a score above `threshold`,
    and 'flat_day' for a day with one constant value, which suggests placeholder data.
    `compared_with` names the first level in `REFERENCE_SCALES` that had enough priced nodes.
    """
    node_days = in_scratch(with_peer_medians(curves, grid, market))
    node_stats = broadcast_if_small(
        _node_distance_stats(_compute_reference_distances(node_days, market))
    )
    prices = _compute_reference_distances(node_days.join(node_stats, "poc"), market)
    bucket = col("occasion")
    z_score = col("excess")
    median_distance = col("usual")[bucket]
    spread = greatest(
        col("spread")[bucket], lit(list(REFERENCE_SCALES.values()))[col("kind")]
    )
    scored = prices.select(
        *PRICE_KEY,
        PRICE,
        "kind",
        "is_flat",
        (col("yardstick") + median_distance).alias("expected"),
        ((col("distance") - median_distance) / spread).alias("excess"),
    )
    # A plain filter would be pushed below the scoring and re-evaluate each expression on every use.
    anomalies = filter_valid(
        scored, {"suspect": col("is_flat") | (F.abs(z_score) > threshold)}
    )
    reason = when(col("is_flat"), "flat_day").when(z_score > 0, "far_above")
    return anomalies.select(
        *PRICE_KEY,
        PRICE,
        decompress(col("expected")).alias("expected_price"),
        F.abs(z_score).alias("score"),
        reason.otherwise("far_below").alias("reason"),
        lit(list(REFERENCE_SCALES))[col("kind")].alias("compared_with"),
    )


def with_peer_medians(
    curves: DataFrame, grid: DataFrame, market: Market = NZ
) -> DataFrame:
    """Add the lower median curves of each node-day's `region`, `island` and `market`.

    A period's median is null where fewer than `MIN_PEERS` nodes of the group have a price.
    """
    locations = broadcast_if_small(grid.select("poc", "region", "island"))
    node_days = in_scratch(
        curves.join(locations, "poc", "left").withColumn("market", lit(""))
    )
    slots = sequence(lit(0), lit(market.max_period - 1))
    medians = in_scratch(
        # Every grouping key includes the date, so one shuffle serves all three peer levels.
        node_days.repartition("trading_date")
        .select(
            "trading_date", CURVE, stack(lit(len(_PEER_GROUPS)), *_named(_PEER_GROUPS))
        )
        .toDF("trading_date", CURVE, "peers", "place")
        .where("place IS NOT NULL")
        .groupBy("peers", "place", "trading_date")
        .agg(collect_list(CURVE).alias("curves"))
        .withColumn(
            "median", transform(slots, lambda slot: _median(col("curves"), slot))
        )
        .drop("curves")
    )
    for level in _PEER_GROUPS:
        level_medians = (
            medians.where(col("peers") == level)
            .withColumnRenamed("place", level)
            .drop("peers")
        )
        size_bytes = (
            level_medians.agg(F.sum(estimate_row_bytes(level_medians))).first()[0] or 0
        )
        joined = node_days.join(
            broadcast_by_size(level_medians, size_bytes),
            [level, "trading_date"],
            "left",
        )
        node_days = joined.drop(level).withColumnRenamed("median", level)
    return node_days


def _named(columns: Sequence[str]) -> list[Column]:
    return [expr for name in columns for expr in (lit(name), col(name))]


def _median(curves: Column, slot: Column) -> Column:
    """Return a slot's lower median across curves, or null with fewer than `MIN_PEERS` values."""

    def lower_median(sorted_prices: Column) -> Column:
        price_count = size(sorted_prices)
        return when(
            price_count >= MIN_PEERS, sorted_prices[shiftright(price_count - 1, 1)]
        )

    prices = array_compact(transform(curves, lambda curve: curve[slot]))
    # Bind the sorted array to a lambda variable so it is sorted once rather than on every use.
    return transform(array(sort_array(prices)), lower_median)[0]


def _compute_reference_distances(node_days: DataFrame, market: Market) -> DataFrame:
    """Return one row per price, with its `distance` from the best available reference price.

    `yardstick` is the compressed reference price and `kind` is the index of its level. `occasion`
    is the bucket index for the combination of reference level and time of day.
    """
    sorted_prices = col("ascending")
    period = col("trading_period")
    price_count = size(sorted_prices)
    with_day_stats = node_days.withColumn(
        "ascending", sort_array(array_compact(CURVE))
    ).withColumns(
        {
            "own_day": sorted_prices[floor((price_count - 1) / 2)],
            "is_flat": (sorted_prices[0] == sorted_prices[price_count - 1])
            & (2 * price_count >= market.max_period),
        }
    )
    region_ref, island_ref, market_ref = (
        element_at(level, period) for level in _PEER_GROUPS
    )
    # The register may put a node in the wrong region, so use the island median when it is closer.
    region_ref = when(
        _absolute_deviation(island_ref) < _absolute_deviation(region_ref), island_ref
    ).otherwise(region_ref)
    references = [region_ref, island_ref, market_ref, col("own_day")]
    level_index = coalesce(
        *(when(isnotnull(value), i) for i, value in enumerate(references))
    )
    time_bucket = floor((period - 1) * PARTS_OF_DAY / market.max_period)
    return (
        day_slots(market)
        .unpack(with_day_stats)
        .withColumns(
            {"yardstick": compress(coalesce(*references)), "kind": level_index}
        )
        .withColumn("distance", compress(col(PRICE)) - col("yardstick"))
        .withColumn("occasion", col("kind") * PARTS_OF_DAY + time_bucket)
    )


def _absolute_deviation(reference: Column) -> Column:
    return F.abs(col(PRICE) - reference)


def _node_distance_stats(prices: DataFrame) -> DataFrame:
    """Return each node's median distance (`usual`) and `spread` as arrays indexed by `occasion`."""
    distance_bin = floor(col("distance") / _DISTANCE_STEP + 0.5).alias("step")
    histogram = prices.groupBy("poc", "occasion", distance_bin).count()
    quartiles = percentile(
        col("step") * _DISTANCE_STEP, [0.25, 0.5, 0.75], col("count")
    )
    spread = (quartiles[2] - quartiles[0]) / _NORMAL_IQR
    bucket_stats = histogram.groupBy("poc", (col("occasion") + 1).alias("slot")).agg(
        quartiles[1].alias("usual"), spread.alias("spread")
    )
    num_buckets = len(REFERENCE_SCALES) * PARTS_OF_DAY
    stat_arrays = [
        SlotSpec("slot", name, num_buckets).collect().alias(name)
        for name in ("usual", "spread")
    ]
    return bucket_stats.groupBy("poc").agg(*stat_arrays)
