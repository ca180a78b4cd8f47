"""Price analytics queries by time and location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tailrace.analytics import (
    extremes,
    premiums,
    profiles,
    summaries,
    trends,
    valuation,
    zones,
)
from tailrace.cleaning.prices import layers_to_prices
from tailrace.market import NZ, RECENT_SINCE
from tailrace.queries.cleaning import clean_prices, grid_points
from tailrace.queries.inputs import (
    read_daily_means,
    read_price_curves,
    read_price_layers,
)
from tailrace.session import checkpointed, in_scratch


def daily_benchmark_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean, peak, 95th percentile and spike count for both benchmarks."""
    return summaries.daily_benchmark_prices(
        read_price_curves(spark, data_dir, nodes=NZ.benchmark_nodes)
    )


def monthly_benchmark_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly prices and spike counts pivoted by benchmark, with the north-south spread."""
    return summaries.monthly_benchmark_prices(daily_benchmark_prices(spark, data_dir))


def annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each benchmark's yearly price, spike count, highest-priced month and year rank."""
    return summaries.annual_summary(daily_benchmark_prices(spark, data_dir))


def daily_node_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise prices by node and trading day, including the period of the peak price."""
    return summaries.daily_node_prices(read_price_curves(spark, data_dir))


def location_price_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly prices by region, zone, island and the whole market."""
    return summaries.location_rollup(
        clean_prices(spark, data_dir), grid_points(spark, data_dir)
    )


def _northern_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers_to_prices(read_price_layers(spark, data_dir, nodes=[NZ.north.node]))


def hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the northern benchmark's recent mean price by season and local hour."""
    return profiles.hourly_profile(_northern_prices(spark, data_dir), RECENT_SINCE)


def profile_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the northern benchmark's highest- and lowest-priced half-hour of day by season."""
    return profiles.profile_extremes(_northern_prices(spark, data_dir), RECENT_SINCE)


def _recent_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    recent_df = checkpointed(read_price_curves(spark, data_dir, RECENT_SINCE))
    return premiums.node_premium(recent_df, grid_points(spark, data_dir), RECENT_SINCE)


def node_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's recent premium over the northern benchmark, in descending order."""
    return _recent_premiums(spark, data_dir).orderBy(desc("premium_vs_ota"))


def regional_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by their nodes' recent mean premium."""
    return premiums.regional_premium(_recent_premiums(spark, data_dir))


def monthly_island_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's monthly premium over its island's benchmark."""
    curves_df = in_scratch(read_price_curves(spark, data_dir))
    return premiums.monthly_island_premium(curves_df, grid_points(spark, data_dir))


def price_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid-wide price spread for each half-hour and the nodes at either extreme."""
    return premiums.price_separation(in_scratch(read_price_curves(spark, data_dir)))


def node_pair_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure recent price similarity between pairs of nodes in the same region."""
    recent_df = read_price_curves(spark, data_dir, RECENT_SINCE)
    return zones.compare_node_pairs(recent_df, grid_points(spark, data_dir))


def price_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find zones: connected components of same-region nodes with near-identical recent prices."""
    recent_df = checkpointed(read_price_curves(spark, data_dir, RECENT_SINCE))
    return zones.price_zones(
        recent_df, zones.compare_node_pairs(recent_df, grid_points(spark, data_dir))
    )


def spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive half-hours above the spike threshold into episodes."""
    return extremes.spike_episodes(clean_prices(spark, data_dir))


def top_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced half-hours per node and year."""
    return extremes.top_prices(read_price_curves(spark, data_dir))


def price_duration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's exact yearly price percentiles in steps of five percent."""
    return extremes.duration_curve(read_price_curves(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail price quantiles over the full history, per node and market-wide."""
    return extremes.approx_quantiles(read_price_curves(spark, data_dir))


def rolling_price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's trailing 30-day mean price and volatility."""
    return trends.rolling_volatility(read_daily_means(spark, data_dir))


def price_level_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the change point in each node's monthly price level."""
    return trends.level_shifts(
        summaries.monthly_means(read_daily_means(spark, data_dir))
    )


def quarterly_settlement_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's quarterly base, peak and off-peak prices and hypothetical cap payout."""
    return valuation.quarterly_settlement(clean_prices(spark, data_dir))


def battery_arbitrage_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the potential earnings from intraday battery arbitrage at each node."""
    return valuation.arbitrage_value(read_price_curves(spark, data_dir))
