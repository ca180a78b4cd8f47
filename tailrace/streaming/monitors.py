"""Streaming monitors for the price feed: spike alerts, load quality and latest price per node.

Out-of-order and late rows are always accepted, so there are no watermarks. The state store holds
one row per ingestion date; all other state is kept in the published tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    unix_date,
    unix_seconds,
    when,
)

from tailrace import tables
from tailrace.analytics.summaries import is_spike
from tailrace.cleaning import prices
from tailrace.cleaning.prices import PERIOD_KEY, PRICE, PRICE_KEY, VERSION_COLUMNS
from tailrace.market import NZ, Market
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.ranking import first_per_key
from tailrace.operators.rules import meets, meets_all
from tailrace.session import checkpointed
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.dated_table import DatePartitionedTable, collect_trading_dates
from tailrace.sources.warehouse import TableSpec, Warehouse
from tailrace.streaming.drain import process_available_batches


def raise_spike_alerts(
    warehouse: Warehouse, raw_stream: DataFrame, market: Market = NZ
) -> DataFrame:
    """Append an alert for each node and period that spikes for the first time; return all alerts.

    Spikes are deduplicated against the alert table, which works across restarts and for prices of
    any age. Only the dates in each batch are read. A downward revision does not retract an alert.
    """
    alerts_table = DatePartitionedTable(warehouse, tables.SPIKE_ALERTS)
    alerts_table.recover()

    def append_alerts(_batch_name: str, spikes_df: DataFrame) -> None:
        max_prices_df = checkpointed(
            spikes_df.groupBy(*PRICE_KEY).agg(F.max(PRICE).alias("alert_price"))
        )
        alerts_table.upsert(
            checkpointed(
                prices.with_interval_starts(
                    filter_unalerted_spikes(max_prices_df, alerts_table), market
                )
            )
        )

    spike_stream = prices.valid_prices(raw_stream, market).where(is_spike(market))
    process_available_batches(
        spike_stream, warehouse.progress_folder(tables.SPIKE_ALERTS.name), append_alerts
    )
    return alerts_table.read()


def filter_unalerted_spikes(
    spikes_df: DataFrame, alerts_table: DatePartitionedTable
) -> DataFrame:
    """Return spikes with no existing alert, reading only the partitions for their dates."""
    return spikes_df.join(
        alerts_table.read_days(collect_trading_dates(spikes_df)), PRICE_KEY, "anti"
    )


def summarise_load_quality(raw_df: DataFrame, market: Market = NZ) -> DataFrame:
    """Aggregate row counts, rejects and the valid trading date range per UTC ingestion date."""
    rules = prices.price_rules(market)
    load_day = date_from_unix_date(
        floor(unix_seconds("ingested_at") / 86400).cast("int")
    )
    flagged_df = prices.parse_prices(raw_df).select(
        load_day.alias("load_day"),
        "trading_date",
        meets_all(rules).alias("valid"),
        (~meets(rules["not_placeholder"])).alias("placeholder"),
    )
    rejected_count = count_if(~col("valid"))
    valid_date = when(col("valid"), col("trading_date"))
    return flagged_df.groupBy("load_day").agg(
        count("*").alias("raw_rows"),
        rejected_count.alias("rejected_rows"),
        count_if("placeholder").alias("placeholder_rows"),
        (rejected_count / count("*")).alias("rejected_share"),
        F.min(valid_date).alias("oldest_day"),
        F.max(valid_date).alias("newest_day"),
    )


def track_load_quality(
    warehouse: Warehouse, raw_stream: DataFrame, market: Market = NZ
) -> DataFrame:
    """Publish changed `summarise_load_quality` rows after each batch; return current metrics."""
    state_table = _LatestStateTable(
        warehouse, tables.LOAD_QUALITY, tables.LOAD_QUALITY_UPDATES, ["raw_rows"]
    )
    process_available_batches(
        summarise_load_quality(raw_stream, market),
        state_table.progress,
        state_table.publish,
        output_mode="update",
    )
    return state_table.read()


def get_latest_prices(valid_df: DataFrame, market: Market = NZ) -> DataFrame:
    """Return the current price for each node's latest period, sorting only that period's rows."""
    epoch_day = unix_date("trading_date").cast("long")
    indexed_df = valid_df.withColumn(
        "half_hour", epoch_day * market.max_period + col("trading_period")
    )
    latest_periods_df = broadcast_if_small(
        indexed_df.groupBy("poc").agg(F.max("half_hour").alias("half_hour"))
    )
    candidates_df = indexed_df.join(
        latest_periods_df, ["poc", "half_hour"], "semi"
    ).select(*valid_df.columns)
    return first_per_key(
        candidates_df, ["poc"], [desc(name) for name in VERSION_COLUMNS]
    )


def track_latest_prices(
    warehouse: Warehouse, raw_stream: DataFrame, market: Market = NZ
) -> DataFrame:
    """Publish changes to each node's latest price after every batch; return the full snapshot.

    A late row for an older period never replaces the latest price, but a revision of it does.
    """
    order_columns = [*PERIOD_KEY, *VERSION_COLUMNS]
    state_table = _LatestStateTable(
        warehouse, tables.LATEST_PRICES, tables.LATEST_PRICE_UPDATES, order_columns
    )

    def publish_batch(batch_name: str, valid_df: DataFrame) -> None:
        state_table.publish(batch_name, get_latest_prices(valid_df, market))

    process_available_batches(
        prices.valid_prices(raw_stream, market), state_table.progress, publish_batch
    )
    return state_table.read()


class _LatestStateTable:
    """A snapshot table with the latest row per key, plus a change feed of each batch's updates.

    The latest row for a key is the one that sorts highest by `order_columns`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        change_feed_spec: TableSpec,
        order_columns: list[str],
    ):
        self.progress = warehouse.progress_folder(name)
        self._warehouse = warehouse
        self._name = name
        self._growing = order_columns
        self._feed = BatchTable(warehouse, change_feed_spec)

    def read(self) -> DataFrame:
        """Return the current snapshot."""
        if not self._warehouse.has(self._name):
            return self._feed.read().limit(0)
        return self._warehouse.read(self._name)

    def publish(self, batch_name: str, batch_df: DataFrame) -> None:
        """Upsert a batch. The change feed is written first so a replay yields the same changes."""
        current_df = self.read()
        latest_first = [desc(name) for name in self._growing]
        merged_df = checkpointed(
            first_per_key(
                batch_df.unionByName(current_df), self._feed.spec.key, latest_first
            )
        )
        self._feed.add(batch_name, merged_df.subtract(current_df))
        self._warehouse.replace(
            self._name, merged_df, f"The newest rows of {self._feed.spec.name}"
        )
