"""Queries on lake storage relative to normal levels and its relationship with prices."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.analytics import scarcity, storage
from tailrace.queries.inputs import read_daily_means, read_daily_lake_storage
from tailrace.queries.prices import daily_benchmark_prices, monthly_benchmark_prices


def national_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare total storage with the calendar-day normal, for days when all lakes reported."""
    return storage.national_storage(read_daily_lake_storage(spark, data_dir))


def lake_storage_vs_normal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lake's daily storage with its own calendar-day normal."""
    return storage.lake_storage_vs_normal(read_daily_lake_storage(spark, data_dir))


def price_vs_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly benchmark prices to storage as a percentage of normal."""
    monthly_df = monthly_benchmark_prices(spark, data_dir)
    return scarcity.price_vs_storage(monthly_df, national_storage(spark, data_dir))


def storage_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the northern benchmark price for months of low, normal and high storage."""
    return scarcity.storage_band_prices(price_vs_storage(spark, data_dir))


def storage_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate monthly storage with both benchmark prices and their spread."""
    return scarcity.storage_correlations(price_vs_storage(spark, data_dir))


def spread_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly north-south spread and storage, flagging years with higher southern prices."""
    return scarcity.spread_reversals(price_vs_storage(spark, data_dir))


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of low national storage with the prices during each episode."""
    daily_df = daily_benchmark_prices(spark, data_dir)
    return scarcity.low_storage_episodes(national_storage(spark, data_dir), daily_df)


def daily_prices_with_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each node's daily mean price to the latest national storage value as of that day."""
    storage_df = national_storage(spark, data_dir)
    return scarcity.with_latest_storage(read_daily_means(spark, data_dir), storage_df)


def lake_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lake's four-week fill or drawdown rate and projected time to depletion."""
    return storage.drawdown(read_daily_lake_storage(spark, data_dir))
