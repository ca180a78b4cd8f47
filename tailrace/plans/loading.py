"""Batch loads of price files from the landing zone into the raw table, tracked by a manifest."""

import logging
import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
)

from tailrace import tables
from tailrace.session import checkpointed
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.deliveries import read_price_files
from tailrace.sources.landing import PRICE_FOLDER, LandingZone, find_pending_files
from tailrace.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadReport(NamedTuple):
    """Row counts of the raw table before and after a load."""

    rows_before: int
    rows_after: int

    @property
    def rows_added(self) -> int:
        """The number of rows added by the load."""
        return self.rows_after - self.rows_before


class RawLoad:
    """Track one load's ingestion timestamp and the raw table's initial row count.

    Both come from the table's batch receipts, so previously loaded data is never scanned.
    """

    def __init__(self, warehouse: Warehouse):
        self.table = BatchTable(warehouse, tables.RAW_PRICES)
        self._rows_before, last_load = _read_load_stats(self.table)
        # The latest load takes precedence, so timestamps must increase despite writer clock skew.
        self._micros = max(time.time_ns() // 1000, last_load + 1)

    @property
    def ingested_at(self) -> Column:
        """The ingestion timestamp shared by all rows of this load, later than any stored one."""
        return timestamp_micros(lit(self._micros))

    def report(self) -> LoadReport:
        """Log and return the row counts before and after the load."""
        report = LoadReport(self._rows_before, _read_load_stats(self.table)[0])
        log.info("Raw price rows: %d before the load, %d after", *report)
        return report


def _read_load_stats(table: BatchTable) -> tuple[int, int]:
    """Return the row count and last load time in microseconds, or (0, 0) for an empty table."""
    row_count, last_load = (
        table.receipts().agg(F.sum("row_count"), F.max("last_load")).first()
    )
    return row_count or 0, last_load or 0


def backfill_prices(zone: LandingZone, warehouse: Warehouse) -> LoadReport | None:
    """Create the raw table from the whole price folder, or return None if the table exists.

    The load plan is persisted before the table is created, so an interrupted backfill can resume.
    The files are recorded in the manifest so that neither incremental loader ingests them again.
    """
    tracker = FileLoadTracker(zone, warehouse)
    if warehouse.has(tables.RAW_PRICES.name):
        log.info("The raw price table exists; nothing new is backfilled")
        if tracker.number == 1:
            tracker.finish()
        return None
    tracker.plan(zone.deliveries(PRICE_FOLDER), current_timestamp())
    load = RawLoad(warehouse)
    tracker.finish()
    return load.report()


def load_pending_files(zone: LandingZone, warehouse: Warehouse) -> LoadReport:
    """Append the price files that are new or were modified since they were last loaded.

    A load writes its plan, then its rows, and finally its manifest entry. After a failure, the
    next call resumes that plan before looking for more files.
    """
    tracker = FileLoadTracker(zone, warehouse)
    tracker.finish()
    load = RawLoad(warehouse)
    pending = find_pending_files(zone.deliveries(PRICE_FOLDER), tracker.manifest.read())
    # The stream doesn't record file sizes, so its files are pending only if modified after ingestion.
    is_loaded = expr(
        "path = _source_file AND status = 'new' AND modified_at <= _ingested_at"
    )
    tracker.plan(
        pending.join(_streamed_files(load.table), is_loaded, "anti"), load.ingested_at
    )
    tracker.finish()
    return load.report()


def _streamed_files(raw: BatchTable) -> DataFrame:
    """Update and return the index of streamed files, scanning each micro-batch only once."""
    file_index = BatchTable(raw.warehouse, tables.STREAMED_FILES)
    is_new = col("batch").startswith(tables.STREAMED) & (
        col("last_load") > _read_load_stats(file_index)[1]
    )
    if new_batches := dict(
        raw.receipts().where(is_new).select("batch", "last_load").collect()
    ):
        files = raw.read(*new_batches).select(*file_index.schema.names).distinct()
        file_index.add(f"until-{max(new_batches.values())}", files)
    return file_index.read()


class FileLoadTracker:
    """Track the planned and committed files of a warehouse's sequentially numbered loads.

    `number` identifies the first uncommitted load, which may or may not have a plan yet.
    """

    def __init__(self, zone: LandingZone, warehouse: Warehouse):
        self.manifest = BatchTable(warehouse, tables.MANIFEST)
        self.number = self.manifest.receipts().count() + 1
        self._plans = BatchTable(warehouse, tables.LOAD_PLANS)
        self._zone = zone

    def plan(self, files: DataFrame, ingested_at: Column) -> None:
        """Persist the next load's files and timestamp, unless it is already planned or empty."""
        files = checkpointed(files)
        if not files.isEmpty():
            metadata = {"load_number": lit(self.number), "ingested_at": ingested_at}
            self._plans.add(
                f"{tables.PLANNED}{self.number}", files.withColumns(metadata)
            )

    def finish(self) -> None:
        """Load exactly the planned files, and only then commit them to the manifest."""
        batch = f"{tables.PLANNED}{self.number}"
        if self._plans.holds(batch):
            plan = self._plans.read(batch)
            (micros,) = plan.select(unix_micros("ingested_at")).first()
            rows = read_price_files(self._zone, plan)
            raw = BatchTable(self.manifest.warehouse, tables.RAW_PRICES)
            raw.add(
                batch, rows.withColumn("_ingested_at", timestamp_micros(lit(micros)))
            )
            self.manifest.add(batch, plan)
            self.number += 1
