"""Incrementally update all live tables from the raw price table."""

from functools import partial

from tailrace import tables
from tailrace.market import NZ, Market
from tailrace.session import run_concurrently
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming import monitors, summaries

LIVE_JOBS = (
    summaries.track_daily_prices,
    summaries.track_node_premium,
    monitors.raise_spike_alerts,
    monitors.track_load_quality,
    monitors.track_latest_prices,
)


def update_live_tables(warehouse: Warehouse, market: Market = NZ) -> None:
    """Run all live jobs concurrently on unprocessed raw rows. Each job has its own checkpoint."""
    raw_table = BatchTable(warehouse, tables.RAW_PRICES)
    jobs = [partial(job, warehouse, raw_table.stream(), market) for job in LIVE_JOBS]
    run_concurrently(warehouse.spark, *jobs)
