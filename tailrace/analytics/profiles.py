"""Intraday price profiles for the northern benchmark.

Times are local, so both occurrences of the repeated hour at the end of daylight saving time are
grouped into the same slot.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, format_string, hour, min_by, minute, struct

from tailrace.cleaning.prices import PRICE, select_prices
from tailrace.functions.clock import season
from tailrace.market import NZ, Market


def _seasonal_means(
    prices: DataFrame, slot: Column, since: date, market: Market
) -> DataFrame:
    recent = select_prices(prices, [market.north.node], since)
    return recent.groupBy(season("trading_date", market), slot).agg(
        avg(PRICE).alias("avg_price")
    )


def hourly_profile(prices: DataFrame, since: date, market: Market = NZ) -> DataFrame:
    """Compute the mean price by season and hour of day."""
    return _seasonal_means(
        prices, hour("interval_start_nz").alias("hour"), since, market
    )


def profile_extremes(prices: DataFrame, since: date, market: Market = NZ) -> DataFrame:
    """Find each season's peak and trough time of day by mean price, taking the earliest on ties."""
    # Avoid date_format: it converts via the session time zone and shifts times in its DST gaps.
    start_col = "interval_start_nz"
    slot = format_string("%02d:%02d", hour(start_col), minute(start_col)).alias("slot")
    return (
        _seasonal_means(prices, slot, since, market)
        .groupBy("season")
        .agg(
            min_by("slot", struct(-col("avg_price"), "slot")).alias("peak_time"),
            F.max("avg_price").alias("peak_price"),
            min_by("slot", struct("avg_price", "slot")).alias("trough_time"),
            F.min("avg_price").alias("trough_price"),
        )
    )
