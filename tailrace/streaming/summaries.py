"""Daily summaries maintained incrementally from a stream of prices and revisions.

Prices can be revised years later, too late for a watermark or the state store. Each stream
therefore keeps current prices in its own table and recomputes the affected dates from it after
every batch. Those dates come from the batch's rows, not from the rows the merge changed, so
replaying a failed batch refreshes the same dates.
"""

from pyspark.sql import DataFrame

from tailrace import tables
from tailrace.analytics.premiums import daily_premium
from tailrace.analytics.summaries import daily_node_prices
from tailrace.cleaning import prices
from tailrace.market import NZ, Market
from tailrace.session import checkpointed
from tailrace.sources.dated_table import (
    DatePartitionedTable,
    Transform,
    collect_trading_dates,
)
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.drain import process_available_batches


def track_daily_prices(
    warehouse: Warehouse, raw_stream: DataFrame, market: Market = NZ
) -> DataFrame:
    """Update the benchmark nodes' daily price summary from the stream and return it."""
    return _maintain_summary(
        prices.select_prices(
            prices.valid_prices(raw_stream, market), market.benchmark_nodes
        ),
        market,
        current=DatePartitionedTable(warehouse, tables.LIVE_BENCHMARK_PRICES),
        summary=DatePartitionedTable(warehouse, tables.LIVE_DAILY_PRICES),
        summarise=lambda layers_df: daily_node_prices(
            prices.layers_to_curves(layers_df), market
        ),
    )


def track_node_premium(
    warehouse: Warehouse, raw_stream: DataFrame, market: Market = NZ
) -> DataFrame:
    """Update each node's daily premium from the stream and return the summary.

    A price that arrives before its benchmark is stored and summarised once the benchmark arrives.
    A benchmark price affects every node on that date, so entire trading dates are refreshed.
    """
    return _maintain_summary(
        prices.valid_prices(raw_stream, market),
        market,
        current=DatePartitionedTable(warehouse, tables.LIVE_NODE_PRICES),
        summary=DatePartitionedTable(warehouse, tables.LIVE_NODE_PREMIUM),
        summarise=lambda layers_df: daily_premium(layers_df, market),
    )


def _maintain_summary(
    valid_stream: DataFrame,
    market: Market,
    current: DatePartitionedTable,
    summary: DatePartitionedTable,
    summarise: Transform,
) -> DataFrame:
    """Merge price layers into `current`, then `summarise` the affected dates into `summary`."""
    slots = prices.day_slots(market)

    def refresh_summary(_batch_name: str, valid_df: DataFrame) -> None:
        incoming_df = checkpointed(prices.delivered_layers(valid_df, market))
        current.rewrite(
            incoming_df.select(*prices.NODE_DAY_KEY),
            lambda existing_df: prices.apply_revisions(
                slots.unpack(existing_df), incoming_df, market
            ),
            rows_per_key=slots.count,
        )
        summary.upsert(
            checkpointed(
                summarise(current.read_days(collect_trading_dates(incoming_df)))
            )
        )

    process_available_batches(
        valid_stream,
        summary.warehouse.progress_folder(summary.spec.name),
        refresh_summary,
    )
    return summary.read()
