"""Rebuild the analytics tables from the clean tables."""

from datetime import date

from pyspark.sql import DataFrame

from tailrace import tables
from tailrace.analytics import premiums, profiles, scarcity, storage, summaries
from tailrace.cleaning.prices import prices_to_curves
from tailrace.plans.price_store import PriceStore
from tailrace.session import run_concurrently


def publish_benchmark_prices(store: PriceStore) -> DataFrame:
    """Overwrite the daily and monthly benchmark tables and return the monthly one."""
    curves = prices_to_curves(store.clean.read(), store.market)
    daily = store.warehouse.replace(
        tables.DAILY_BENCHMARKS,
        summaries.daily_benchmark_prices(curves, store.market),
        "Mean, peak, 95th percentile and spikes of each benchmark's trading days",
    )
    return store.warehouse.replace(
        tables.MONTHLY_BENCHMARKS,
        summaries.monthly_benchmark_prices(daily, store.market),
        "The benchmarks side by side, month by month, and the spread from north to south",
    )


def _publish_prices_and_storage(store: PriceStore) -> None:
    warehouse = store.warehouse
    lakes = warehouse.read(tables.LAKE_STORAGE)
    monthly, national = run_concurrently(
        warehouse.spark,
        lambda: publish_benchmark_prices(store),
        lambda: warehouse.replace(
            tables.NATIONAL_STORAGE,
            storage.national_storage(lakes),
            "All lakes' storage on the days when each reported, against the seasonal normal",
        ),
    )
    warehouse.replace(
        tables.PRICE_VS_STORAGE,
        scarcity.price_vs_storage(monthly, national),
        "The months that have both benchmark prices and a national storage figure",
    )


def rebuild_analytics(store: PriceStore, since: date) -> None:
    """Overwrite all six analytics tables. Profile and premiums cover trading dates from `since`.

    Independent tables are written concurrently. Downstream tables read the newly written upstream
    tables to avoid rescanning the half-hourly prices.
    """
    warehouse, market = store.warehouse, store.market
    recent = store.clean.read(since)
    grid = warehouse.read(tables.GRID_POINTS)
    run_concurrently(
        warehouse.spark,
        lambda: _publish_prices_and_storage(store),
        lambda: warehouse.replace(
            tables.HOURLY_PROFILE,
            profiles.hourly_profile(recent, since, market),
            f"The daily price curve of {market.north.node} in each season, from {since} on",
        ),
        lambda: warehouse.replace(
            tables.NODE_PREMIUM,
            premiums.node_premium(
                prices_to_curves(recent, market), grid, since, market
            ),
            f"What each location pays over {market.north.node}, from {since} on",
        ),
    )
