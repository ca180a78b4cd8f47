"""Aggregations of cleaned prices by day, month, year and location."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_position,
    avg,
    bit_count,
    col,
    count,
    count_if,
    desc,
    element_at,
    get,
    grouping_id,
    lit,
    map_from_arrays,
    min_by,
    rank,
    size,
    sort_array,
    struct,
    when,
    year,
)

from tailrace.cleaning.prices import NODE_DAY_KEY, PRICE, select_prices
from tailrace.functions.clock import month_start
from tailrace.functions.stats import array_mean, nearest_rank
from tailrace.market import NZ, Market
from tailrace.operators.slots import CURVE

DAILY_MEASURES = ["avg_price", "max_price", "p95_price", "spike_periods", "periods"]


def is_spike(market: Market = NZ) -> Column:
    """Return a predicate for prices above the market's spike threshold."""
    return col(PRICE) > market.spike_threshold


def daily_means(prices: DataFrame) -> DataFrame:
    """Compute the mean price per node and trading date, as `avg_price`."""
    return prices.groupBy(*NODE_DAY_KEY).agg(avg(PRICE).alias("avg_price"))


def monthly_means(daily: DataFrame) -> DataFrame:
    """Average daily means per node and month, weighting days equally regardless of period count."""
    by_node_month = daily.groupBy("poc", month_start("trading_date"))
    return by_node_month.agg(avg("avg_price").alias("avg_price"))


def sorted_prices() -> Column:
    """Return a curve's non-null prices in ascending order."""
    return sort_array(array_compact(CURVE))


def daily_node_prices(curves: DataFrame, market: Market = NZ) -> DataFrame:
    """Compute the mean, min, max, exact p95, spike count and peak period per node and day."""
    period_count = size("ascending").cast("bigint")
    spikes = F.filter("ascending", lambda price: price > market.spike_threshold)
    max_price = element_at("ascending", -1)
    return curves.withColumn("ascending", sorted_prices()).select(
        "trading_date",
        "poc",
        array_mean("ascending").alias("avg_price"),
        max_price.alias("max_price"),
        element_at("ascending", nearest_rank(95, period_count)).alias("p95_price"),
        size(spikes).cast("bigint").alias("spike_periods"),
        period_count.alias("periods"),
        element_at("ascending", 1).alias("min_price"),
        array_position(CURVE, max_price).cast("int").alias("peak_period"),
    )


def daily_benchmark_prices(curves: DataFrame, market: Market = NZ) -> DataFrame:
    """Compute the daily measures for both benchmarks, with their labels in `node`."""
    labels = map_from_arrays(
        lit(market.benchmark_nodes),
        lit([benchmark.label for benchmark in market.benchmarks]),
    )
    daily = daily_node_prices(select_prices(curves, market.benchmark_nodes), market)
    return daily.select(
        "trading_date", "poc", *DAILY_MEASURES, labels[col("poc")].alias("node")
    )


def monthly_benchmark_prices(daily: DataFrame, market: Market = NZ) -> DataFrame:
    """Compute each benchmark's monthly mean of daily means and spike count, plus their spread.

    If a benchmark has no data for a month, its columns and the spread are null.
    """
    aggregations = []
    for benchmark in market.benchmarks:
        is_benchmark = col("poc") == benchmark.node
        aggregations += [
            avg(when(is_benchmark, col("avg_price"))).alias(benchmark.price_column),
            F.sum(when(is_benchmark, col("spike_periods"))).alias(
                benchmark.spikes_column
            ),
        ]
    spread = col(market.north.price_column) - col(market.south.price_column)
    monthly = daily.groupBy(month_start("trading_date")).agg(*aggregations)
    return monthly.withColumn("north_south_spread", spread)


def annual_summary(daily: DataFrame) -> DataFrame:
    """Compute the mean of daily means, spike count and highest-priced month per node and year.

    A `year_rank` of 1 marks the node's highest-priced year.
    """
    monthly = daily.groupBy("poc", month_start("trading_date")).agg(
        count("*").alias("days"),
        F.sum("avg_price").alias("total"),
        avg("avg_price").alias("price"),
        F.sum("spike_periods").alias("spike_periods"),
    )
    yearly = monthly.groupBy("poc", year("month").alias("year")).agg(
        F.sum("days").alias("days"),
        (F.sum("total") / F.sum("days")).alias("avg_price"),
        F.sum("spike_periods").alias("spike_periods"),
        min_by("month", struct(-col("price"), "month")).alias("dearest_month"),
        F.max("price").alias("dearest_month_price"),
    )
    rank_window = Window.partitionBy("poc").orderBy(desc("avg_price"))
    return yearly.withColumn("year_rank", rank().over(rank_window))


def location_rollup(
    prices: DataFrame, grid: DataFrame, market: Market = NZ
) -> DataFrame:
    """Roll up monthly prices by region, zone, island and market.

    Nodes missing from `grid` fall into null groups. Prices are pre-aggregated by node and month
    to reduce the input to the join and the four grouping sets.
    """
    monthly = prices.groupBy("poc", month_start("trading_date")).agg(
        count("*").alias("periods"),
        F.sum(PRICE).alias("total"),
        F.max(PRICE).alias("max_price"),
        count_if(is_spike(market)).alias("spike_periods"),
    )
    location_cols = ["island", "zone", "region"]
    grouping_sets = [
        ["month", *location_cols[:depth]] for depth in range(len(location_cols) + 1)
    ]
    level_index = bit_count(grouping_id())
    rollup = (
        monthly.join(grid, "poc", "left")
        .groupingSets(grouping_sets, "month", *location_cols)
        .agg(
            get(lit([*reversed(location_cols), "market"]), level_index).alias("level"),
            count("*").alias("nodes"),
            F.sum("periods").alias("periods"),
            (F.sum("total") / F.sum("periods")).alias("avg_price"),
            F.max("max_price").alias("max_price"),
            F.sum("spike_periods").alias("spike_periods"),
        )
    )
    measure_cols = ["nodes", "periods", "avg_price", "max_price", "spike_periods"]
    return rollup.select("month", "level", *location_cols, *measure_cols)
