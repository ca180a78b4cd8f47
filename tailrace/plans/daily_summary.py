"""An incrementally maintained summary table of prices per node and trading day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tailrace import tables
from tailrace.analytics.summaries import daily_node_prices
from tailrace.cleaning.prices import NODE_DAY_KEY, prices_to_curves
from tailrace.plans.price_store import PriceStore
from tailrace.session import checkpointed
from tailrace.sources.dated_table import DatePartitionedTable, collect_trading_dates


def build_daily_summary(store: PriceStore) -> DatePartitionedTable:
    """Create the summary, or update it from the price partitions written since the last build.

    Only changed node-days are replaced, and those with no remaining prices are deleted.
    """
    summary = DatePartitionedTable(store.warehouse, tables.DAILY_NODE_PRICES)
    summary.recover()
    with store.clean.rewritten_spans(summary.spec.name) as partitions:
        if partitions:
            daily_stats = _summarise(
                store, store.clean.read_spans(partitions), batch=None
            )
            new, old = (
                df.drop("refreshed_by")
                for df in (daily_stats, summary.read_spans(partitions))
            )
            changed_keys = checkpointed(
                new.subtract(old).union(old.subtract(new)).select(*NODE_DAY_KEY)
            )
            summary.rewrite(
                changed_keys,
                lambda _replaced: daily_stats.join(changed_keys, NODE_DAY_KEY, "semi"),
            )
    return summary


def refresh_daily_summary(store: PriceStore) -> None:
    """Refresh the summary from the clean table, if the summary table exists."""
    if store.warehouse.has(tables.DAILY_NODE_PRICES.name):
        build_daily_summary(store)


def update_daily_summary(
    store: PriceStore, batch: str, raw: DataFrame
) -> DatePartitionedTable:
    """Merge a batch of updates into the prices and summarise the node-days that it changed.

    A changed day is recomputed from all its current prices, because a maximum or a percentile
    cannot be derived from the updates alone. Its `refreshed_by` is set to the batch name.
    """
    changed_keys = store.merge_updates(batch, raw).select(*NODE_DAY_KEY).distinct()
    prices = store.clean.read_days(collect_trading_dates(changed_keys)).join(
        changed_keys, NODE_DAY_KEY, "semi"
    )
    summary = DatePartitionedTable(store.warehouse, tables.DAILY_NODE_PRICES)
    summary.upsert(_summarise(store, prices, batch))
    return summary


def _summarise(store: PriceStore, prices: DataFrame, batch: str | None) -> DataFrame:
    daily_stats = daily_node_prices(
        prices_to_curves(prices, store.market), store.market
    )
    return checkpointed(
        daily_stats.withColumn("refreshed_by", lit(batch).cast("string"))
    )
