"""Shared readers that build query inputs from the extracts. All are lazily evaluated."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tailrace.analytics import summaries
from tailrace.cleaning import lakes, prices
from tailrace.sources.extracts import read_extract

Nodes = Sequence[str] | None


def read_raw_prices(
    spark: SparkSession, data_dir: str, nodes: Nodes = None
) -> DataFrame:
    """Read the unparsed price rows, optionally filtered to `nodes`."""
    raw = read_extract(spark, data_dir, "price_rows")
    return raw if nodes is None else prices.filter_by_nodes(raw, nodes)


def read_valid_prices(
    spark: SparkSession, data_dir: str, nodes: Nodes = None
) -> DataFrame:
    """Read the price rows that pass validation, including duplicates and revisions."""
    return prices.valid_prices(read_raw_prices(spark, data_dir, nodes))


def read_price_layers(
    spark: SparkSession, data_dir: str, since: date | None = None, nodes: Nodes = None
) -> DataFrame:
    """Read the current prices as layers, optionally filtered to dates from `since`."""
    layers = prices.clean_layers(read_raw_prices(spark, data_dir, nodes))
    return prices.select_prices(layers, since=since)


def read_price_curves(
    spark: SparkSession, data_dir: str, since: date | None = None, nodes: Nodes = None
) -> DataFrame:
    """Read the current prices as one curve per node-day."""
    return prices.layers_to_curves(read_price_layers(spark, data_dir, since, nodes))


def read_daily_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean current price per node-day."""
    return summaries.daily_means(
        prices.day_slots().unpack(read_price_layers(spark, data_dir))
    )


def read_daily_lake_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily storage per lake, without lake names."""
    return lakes.aggregate_daily_readings(
        read_extract(spark, data_dir, "lake_readings")
    )
