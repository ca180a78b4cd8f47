"""Validate new raw rows and route them to the clean and quarantine tables."""

from pyspark.sql import DataFrame

from tailrace import tables
from tailrace.plans.daily_summary import refresh_daily_summary
from tailrace.plans.price_store import PriceStore
from tailrace.sources.batch_table import BYTES_PER_MICRO_BATCH
from tailrace.streaming.drain import process_available_batches


def clean_price_stream(store: PriceStore, raw_stream: DataFrame) -> None:
    """Quarantine invalid rows and upsert valid prices for each unprocessed micro-batch.

    State lives in the clean table, so there is no watermark and late data is never dropped. If a
    failure occurs between the two writes, the next call recovers by replaying the batch.
    """
    store.recover()
    checkpoint_location = store.warehouse.progress_folder(tables.CLEAN_PRICES.name)
    process_available_batches(raw_stream, checkpoint_location, store.add_deliveries)
    refresh_daily_summary(store)


def clean_new_prices(store: PriceStore, max_bytes: int = BYTES_PER_MICRO_BATCH) -> None:
    """Clean raw rows loaded since the last call, reading `max_bytes` of files per micro-batch.

    Correction batches are skipped because `merge_updates` has applied them with its own logic.
    """
    clean_price_stream(store, store.raw.stream(max_bytes, without=tables.MERGED))
