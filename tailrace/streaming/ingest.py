"""Ingest landed price files into the raw table, exactly once per path."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tailrace import tables
from tailrace.plans.loading import FileLoadTracker, LoadReport, RawLoad
from tailrace.session import run_concurrently
from tailrace.sources.deliveries import stream_price_files
from tailrace.sources.landing import PRICE_FOLDER, LandingZone, is_hidden_from_spark
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.drain import process_available_batches


def ingest_price_files(
    zone: LandingZone, warehouse: Warehouse, max_files: int = 20_000
) -> LoadReport:
    """Append all new price files with one ingestion timestamp, `max_files` per micro-batch.

    Files that the stream skips as hidden are ingested afterwards in a batch load. Files already in
    the manifest are skipped. A file overwritten at the same path is not read again; use
    `load_pending_files` for feeds that update files in place.
    """
    loaded_files_df = None
    if warehouse.has(tables.MANIFEST.name):
        tracker = FileLoadTracker(zone, warehouse)
        tracker.finish()
        loaded_files_df = tracker.manifest.read().select(
            col("path").alias("_source_file")
        )
    load = RawLoad(warehouse)

    def append_batch(batch_name: str, batch_df: DataFrame) -> None:
        if loaded_files_df is not None:
            batch_df = batch_df.join(loaded_files_df, "_source_file", "anti")
        load.table.add(
            tables.STREAMED + batch_name,
            batch_df.withColumn("_ingested_at", load.ingested_at),
        )

    checkpoint_location = warehouse.progress_folder(tables.RAW_PRICES.name)
    hidden_files_df = zone.deliveries(PRICE_FOLDER).where(is_hidden_from_spark("path"))
    stream = stream_price_files(zone, max_files)
    _, hidden_count = run_concurrently(
        zone.spark,
        lambda: process_available_batches(stream, checkpoint_location, append_batch),
        hidden_files_df.count,
    )
    if hidden_count:
        tracker = FileLoadTracker(zone, warehouse)
        tracker.plan(
            hidden_files_df.join(tracker.manifest.read(), "path", "anti"),
            load.ingested_at,
        )
        tracker.finish()
    return load.report()
