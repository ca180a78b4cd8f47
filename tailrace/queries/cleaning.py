"""Queries that parse, validate and deduplicate the raw feeds and track revision history."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tailrace.cleaning import grid, lakes, prices, revisions
from tailrace.operators.rules import apply_rules
from tailrace.queries.inputs import read_raw_prices, read_valid_prices
from tailrace.sources.extracts import read_extract

YEAR_END_CLOSE = datetime(2026, 1, 1, tzinfo=UTC)


def typed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every raw price row into typed columns; unparseable fields become null."""
    return prices.parse_prices(read_raw_prices(spark, data_dir))


def quarantined_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price rows that fail validation, with the names of all failed rules."""
    return prices.rejected_prices(read_raw_prices(spark, data_dir))


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid price per trading date, period and node, with interval timestamps."""
    return prices.clean_prices(read_raw_prices(spark, data_dir))


def period_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time of each trading period in the feed, accounting for daylight saving."""
    return prices.period_calendar(typed_prices(spark, data_dir))


def grid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate grid points to the preferred location record per node."""
    return grid.deduplicate_grid_points(read_extract(spark, data_dir, "supply_points"))


def lake_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily storage per lake, enriched with the lake's name, scheme and island."""
    readings = read_extract(spark, data_dir, "lake_readings")
    return lakes.lake_storage(readings, read_extract(spark, data_dir, "lake_index"))


def storage_rule_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lake readings that fail validation, with the names of the failed rules."""
    readings = lakes.parse_readings(read_extract(spark, data_dir, "lake_readings"))
    return apply_rules(readings, lakes.READING_RULES).rejected


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each price, with its validity interval in ingestion time."""
    return revisions.revision_history(read_valid_prices(spark, data_dir))


def prices_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of prices as of the end of 2025, alongside the current prices."""
    return revisions.prices_as_of(read_valid_prices(spark, data_dir), YEAR_END_CLOSE)


def conflicting_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys with conflicting prices within a single load."""
    return revisions.conflicting_prices(read_valid_prices(spark, data_dir))


def revision_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each node's monthly mean price caused by revisions."""
    return revisions.revision_impact(read_valid_prices(spark, data_dir))
