"""Locational price premiums: nodes compared with the benchmarks and with each other.

These functions scan their input layers or curves twice, so pass a table or a checkpoint.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    element_at,
    floor,
    isnotnull,
    lit,
    map_from_arrays,
    when,
)

from tailrace.analytics.summaries import is_spike
from tailrace.cleaning.prices import (
    PERIOD_KEY,
    NODE_DAY_KEY,
    PRICE,
    day_slots,
    layers_to_curves,
    select_prices,
)
from tailrace.functions.clock import month_start
from tailrace.market import NZ, Market
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.ranking import with_exclusive_prefix_sum
from tailrace.operators.slots import CURVE
from tailrace.session import checkpointed


def _benchmark_curves(layers: DataFrame, nodes: Sequence[str]) -> DataFrame:
    curves = layers_to_curves(select_prices(layers, nodes))
    return broadcast_if_small(
        curves.withColumnsRenamed({"poc": "benchmark", CURVE: "base"})
    )


def _paired_prices(joined_layers: DataFrame, market: Market) -> DataFrame:
    benchmark_price = element_at("base", col("trading_period"))
    prices = (
        day_slots(market)
        .unpack(joined_layers)
        .withColumn("benchmark_price", benchmark_price)
    )
    return prices.where(isnotnull("benchmark_price"))


def _mean_premium() -> Column:
    return avg(col(PRICE) - col("benchmark_price"))


def join_benchmark_prices(
    layers: DataFrame, node: str, market: Market = NZ
) -> DataFrame:
    """Inner join each price to the price at `node` in the same period, as `benchmark_price`."""
    return _paired_prices(
        layers.join(_benchmark_curves(layers, [node]), "trading_date"), market
    )


def node_premium(
    layers: DataFrame, grid: DataFrame, since: date, market: Market = NZ
) -> DataFrame:
    """Compute each node's mean premium over the northern benchmark, with its location if known."""
    paired = join_benchmark_prices(
        select_prices(layers, since=since), market.north.node, market
    )
    premiums = paired.groupBy("poc").agg(
        avg(PRICE).alias("avg_price"),
        _mean_premium().alias("premium_vs_ota"),
        count("*").alias("periods"),
    )
    return premiums.join(grid, "poc", "left")


def daily_premium(layers: DataFrame, market: Market = NZ) -> DataFrame:
    """Compute the mean premium over the northern benchmark per node and trading date."""
    by_node_day = join_benchmark_prices(layers, market.north.node, market).groupBy(
        *NODE_DAY_KEY
    )
    return by_node_day.agg(
        count("*").alias("periods"), _mean_premium().alias("premium_vs_ota")
    )


def regional_premium(premiums: DataFrame) -> DataFrame:
    """Rank regions by the mean of their nodes' `node_premium`; rank 1 is the highest."""
    regions = premiums.groupBy("region").agg(
        count("*").alias("nodes"),
        avg("premium_vs_ota").alias("avg_premium"),
        F.min("premium_vs_ota").alias("min_premium"),
        F.max("premium_vs_ota").alias("max_premium"),
    )
    sort_key = -col("avg_premium")
    ranked = with_exclusive_prefix_sum(
        checkpointed(regions), "dearer", lit(1), order=sort_key, block=floor(sort_key)
    )
    return ranked.withColumn("premium_rank", (col("dearer") + 1).cast("int")).drop(
        "dearer"
    )


def monthly_island_premium(
    layers: DataFrame, grid: DataFrame, market: Market = NZ
) -> DataFrame:
    """Compute each node's monthly premium over its island's benchmark, skipping nodes with none."""
    islands = [benchmark.island for benchmark in market.benchmarks]
    benchmark_by_island = map_from_arrays(lit(islands), lit(market.benchmark_nodes))
    node_benchmarks = grid.where(col("island").isin(islands)).select(
        "poc", benchmark_by_island[col("island")].alias("benchmark")
    )
    joined_layers = (
        layers.select("*", month_start("trading_date"))
        .join(node_benchmarks, "poc")
        .join(
            _benchmark_curves(layers, market.benchmark_nodes),
            ["trading_date", "benchmark"],
        )
    )
    by_node_month = _paired_prices(joined_layers, market).groupBy(
        "poc", "month", "benchmark"
    )
    return by_node_month.agg(
        count("*").alias("periods"),
        avg(PRICE).alias("avg_price"),
        _mean_premium().alias("premium"),
    )


def price_separation(layers: DataFrame, market: Market = NZ) -> DataFrame:
    """Find the lowest- and highest-priced node per period, breaking ties by lowest node code.

    Aggregating node codes forces a sort-based aggregation. The min and max prices are therefore
    computed first, and codes are aggregated only over the rows that match them.
    """
    prices = day_slots(market).unpack(layers)
    extremes = prices.groupBy(*PERIOD_KEY).agg(
        count("*").alias("nodes"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        count_if(is_spike(market)).alias("spiking_nodes"),
    )
    is_min, is_max = (col(PRICE) == col(name) for name in ("min_price", "max_price"))
    by_period = (
        prices.join(broadcast_if_small(extremes), PERIOD_KEY)
        .where(is_min | is_max)
        .groupBy(*PERIOD_KEY, "nodes", "min_price", "max_price")
    )
    return by_period.agg(
        F.min(when(is_min, col("poc"))).alias("cheapest_poc"),
        F.min(when(is_max, col("poc"))).alias("dearest_poc"),
        (col("max_price") - col("min_price")).alias("separation"),
        F.max("spiking_nodes").alias("spiking_nodes"),
    )
