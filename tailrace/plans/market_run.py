"""End-to-end pipeline from landing files to published tables, run report and quality gate."""

from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from tailrace.market import NZ, RECENT_SINCE, Market
from tailrace.plans.audit import stored_report
from tailrace.plans.dimensions import refresh_grid_points, refresh_lake_storage
from tailrace.plans.loading import load_pending_files
from tailrace.plans.price_store import PriceStore
from tailrace.plans.publishing import publish_benchmark_prices, rebuild_analytics
from tailrace.quality.report import enforce_quality_gate
from tailrace.session import run_concurrently
from tailrace.sources.landing import LandingZone
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.cleaning import clean_new_prices
from tailrace.streaming.ingest import ingest_price_files


def run_market_pipeline(
    spark: SparkSession,
    landing: str,
    schema: str,
    since: date = RECENT_SINCE,
    *,
    location: str | None = None,
    reload_rewritten: bool = False,
    market: Market = NZ,
) -> Row:
    """Update every table from the landing zone and return the run report.

    Directories, schema and tables are created if missing. The job can be restarted at any point
    without losing or duplicating rows, but it must not run concurrently with another run.

    Args:
        spark: The Spark session.
        landing: Root path of the landing zone.
        schema: Catalog schema of the tables.
        since: First trading date of the hourly profile and the node premiums.
        location: Directory of the tables. Defaults to the schema's location in the catalog.
        reload_rewritten: Track files by size and modification time, so that a file overwritten
            in place is reloaded. Otherwise each path is loaded once.
        market: Market calendar, benchmarks and validation rules.

    Raises:
        QualityGateError: The tables were published, but the report failed the quality gate.
    """
    zone = LandingZone(spark, landing)
    warehouse = Warehouse(spark, schema, location)
    store = PriceStore(warehouse, market)

    def update_prices() -> None:
        load_prices = load_pending_files if reload_rewritten else ingest_price_files
        load_prices(zone, warehouse)
        clean_new_prices(store)

    run_concurrently(
        spark,
        update_prices,
        lambda: refresh_grid_points(zone, warehouse),
        lambda: refresh_lake_storage(zone, warehouse),
    )
    report, _ = run_concurrently(
        spark, lambda: stored_report(store), lambda: rebuild_analytics(store, since)
    )
    enforce_quality_gate(report)
    return report


def run_price_pipeline(zone: LandingZone, store: PriceStore) -> DataFrame:
    """Process only new price files and return the refreshed monthly benchmark table."""
    ingest_price_files(zone, store.warehouse)
    clean_new_prices(store)
    return publish_benchmark_prices(store)
