"""The clean price and quarantine tables, updated by incremental loads and correction batches."""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from tailrace import tables
from tailrace.cleaning import prices
from tailrace.cleaning.revisions import effective_updates
from tailrace.market import NZ, Market
from tailrace.operators.joins import broadcast_if_small
from tailrace.session import checkpointed, run_concurrently
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.dated_table import DatePartitionedTable, collect_trading_dates
from tailrace.sources.warehouse import Warehouse


class PriceStore:
    """The clean and quarantine tables of a warehouse, created if missing.

    Each batch of raw rows has a name that must not be reused for other rows. Writes are idempotent:
    replaying a batch completes any unfinished work without creating duplicates.
    """

    def __init__(self, warehouse: Warehouse, market: Market = NZ):
        self.warehouse = warehouse
        self.market = market
        self.clean = DatePartitionedTable(warehouse, tables.CLEAN_PRICES)
        self.quarantine = BatchTable(warehouse, tables.QUARANTINE)

    @cached_property
    def raw(self) -> BatchTable:
        """The raw table, created on first access."""
        return BatchTable(self.warehouse, tables.RAW_PRICES)

    def recover(self) -> None:
        """Complete any interrupted overwrite of the clean and quarantine tables."""
        self.clean.recover()
        self.quarantine.recover()

    def admitted(self, raw: DataFrame) -> DataFrame:
        """Filter out raw rows from withdrawn loads."""
        if not self.warehouse.has(tables.WITHDRAWN_LOADS.name):
            return raw
        withdrawn = BatchTable(self.warehouse, tables.WITHDRAWN_LOADS).read()
        return raw.join(broadcast_if_small(withdrawn), "_ingested_at", "anti")

    def add_deliveries(self, batch: str, raw: DataFrame) -> None:
        """Process a raw batch: quarantine its invalid rows and upsert its valid prices."""
        raw = self.admitted(raw)
        steps = partial(self.store_rejects, batch, raw), partial(self.upsert_valid, raw)
        run_concurrently(raw.sparkSession, *steps)

    def store_rejects(self, batch: str, raw: DataFrame) -> None:
        """Append rows that fail validation to the quarantine table, once per batch name."""
        # Rejects are sparse; without rebalancing, every scan task would write a tiny file.
        rejects = prices.rejected_prices(raw, self.market).hint(
            "rebalance", "ingested_at"
        )
        self.quarantine.add(batch, rejects)

    def upsert_valid(self, raw: DataFrame) -> None:
        """Upsert the valid rows, deduplicating only the affected node-days.

        The latest load takes precedence. Within a load, the usual tie-break also covers stored
        rows, so the table matches `clean_prices` of all raw rows even if a load spans two batches.
        """
        incoming = checkpointed(prices.valid_layers(raw, self.market))
        self.clean.rewrite(
            incoming.select(*prices.NODE_DAY_KEY),
            lambda existing: prices.apply_revisions(existing, incoming, self.market),
            expand=partial(prices.layers_to_prices, market=self.market),
            rows_per_key=self.market.max_period,
        )

    def merge_updates(self, batch: str, updates: DataFrame) -> DataFrame:
        """Merge a batch of corrections, replacing a price only with one from a strictly later load.

        The batch is appended to the raw table with its own lineage; the cleaning stream skips it.
        Returns the rows that changed the clean table, with `outcome` 'inserted' or 'updated'.
        Changes are logged before they are applied, so a retry returns the same rows.
        """
        batch = tables.MERGED + batch
        self.recover()
        self.raw.add(batch, updates)
        raw = self.admitted(self.raw.read(batch))
        steps = partial(self.store_rejects, batch, raw), partial(
            self._apply_updates, batch, raw
        )
        return run_concurrently(raw.sparkSession, *steps)[-1]

    def _apply_updates(self, batch: str, raw: DataFrame) -> DataFrame:
        """Recompute and upsert the changes, since later loads may have superseded the logged ones."""
        valid = prices.valid_prices(raw, self.market)
        existing = self.clean.read_days(collect_trading_dates(valid))
        changes = checkpointed(effective_updates(valid, existing, self.market))
        change_log = BatchTable(self.warehouse, tables.PRICE_CHANGES)
        change_log.add(batch, changes)
        self.clean.upsert(
            prices.with_interval_starts(changes, self.market), prices.PRICE_KEY
        )
        return change_log.read(batch)
