"""Queries that run write jobs on the extracts in a new scratch warehouse and read the results."""

from dataclasses import replace
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, unix_micros

from tailrace import tables
from tailrace.cleaning.prices import PRICE_KEY, select_prices, value_rules
from tailrace.cleaning.revisions import with_outcomes
from tailrace.market import NZ, RECENT_SINCE
from tailrace.plans.corrections import release_quarantine, withdraw_load
from tailrace.plans.daily_summary import build_daily_summary, update_daily_summary
from tailrace.plans.dimensions import store_grid_points, store_lake_storage
from tailrace.plans.export import export_prices
from tailrace.plans.price_store import PriceStore
from tailrace.plans.publishing import rebuild_analytics
from tailrace.queries.inputs import read_raw_prices
from tailrace.session import checkpointed, run_concurrently, new_scratch_path
from tailrace.sources.extracts import read_extract
from tailrace.sources.warehouse import create_scratch_warehouse

_HISTORY, _UPDATES = "history", "price_updates"
_WIDER_RANGE = replace(NZ, price_range=(-50000.0, 80000.0))
# The column summed to produce each published table's control total.
_CONTROL_COLUMNS = {
    tables.DAILY_BENCHMARKS: "avg_price",
    tables.MONTHLY_BENCHMARKS: NZ.north.price_column,
    tables.HOURLY_PROFILE: "avg_price",
    tables.NATIONAL_STORAGE: "pct_of_mean",
    tables.PRICE_VS_STORAGE: "storage_pct_of_mean",
    tables.NODE_PREMIUM: "avg_price",
}


def _build_price_store(spark: SparkSession, data_dir: str) -> PriceStore:
    store = PriceStore(create_scratch_warehouse(spark))
    store.upsert_valid(read_raw_prices(spark, data_dir))
    return store


def clustered_price_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read recent benchmark prices from a table clustered by date and node."""
    recent_df = _build_price_store(spark, data_dir).clean.read(since=RECENT_SINCE)
    return select_prices(recent_df, NZ.benchmark_nodes)


def price_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a batch of updates and return stored prices labelled as inserted, updated or kept."""
    store = _build_price_store(spark, data_dir)
    changes_df = store.merge_updates(_UPDATES, read_extract(spark, data_dir, _UPDATES))
    return with_outcomes(store.clean.read(), changes_df)


def daily_node_prices_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored daily summary from a batch of updates, flagging the recomputed days."""
    store = _build_price_store(spark, data_dir)
    build_daily_summary(store)
    summary_table = update_daily_summary(
        store, _UPDATES, read_extract(spark, data_dir, _UPDATES)
    )
    is_refreshed = col("refreshed_by").eqNullSafe(_UPDATES)
    return (
        summary_table.read().withColumn("refreshed", is_refreshed).drop("refreshed_by")
    )


def quarantine_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean and quarantined rows after widening the valid price range to -50000..80000."""
    store = PriceStore(create_scratch_warehouse(spark))
    store.add_deliveries(_HISTORY, read_raw_prices(spark, data_dir))
    changes_df = release_quarantine(store, value_rules(_WIDER_RANGE))
    clean_df = store.clean.read().withColumn(
        "failed_rules", array().cast("array<string>")
    )
    rejected_df = store.quarantine.read().withColumn("outcome", lit("quarantined"))
    return with_outcomes(clean_df, changes_df).unionByName(
        rejected_df, allowMissingColumns=True
    )


def load_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back the largest load, then the latest remaining load, and return the stored prices."""
    store = PriceStore(create_scratch_warehouse(spark))
    raw_df = read_raw_prices(spark, data_dir)
    loads_df = raw_df.groupBy(unix_micros("_ingested_at").alias("micros")).count()
    _, _, load_counts_df = run_concurrently(
        spark,
        lambda: store.raw.add(_HISTORY, raw_df),
        lambda: store.add_deliveries(_HISTORY, raw_df),
        lambda: checkpointed(loads_df),
    )
    largest = load_counts_df.orderBy(desc("count"), "micros").take(1)
    latest = load_counts_df.orderBy(desc("micros")).take(2)
    affected_keys_df = store.clean.read().select(*PRICE_KEY).limit(0)
    for micros, _ in list(dict.fromkeys(largest + latest))[:2]:
        load_time = datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
        affected_keys_df = affected_keys_df.union(withdraw_load(store, load_time))
    changes_df = affected_keys_df.withColumn("outcome", lit("restored"))
    return with_outcomes(store.clean.read(), changes_df, ["restored"])


def clean_prices_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export stored prices as gzipped CSV and return monthly control totals from the export."""
    clean_df = _build_price_store(spark, data_dir).clean.read()
    return export_prices(clean_df, new_scratch_path(spark, "export"))


def analytics_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six analytics tables and return their row counts, control totals and comments."""
    warehouse = create_scratch_warehouse(spark)
    store = PriceStore(warehouse)
    feeds = ("supply_points", "lake_readings", "lake_index")
    register_df, readings_df, index_df = (
        read_extract(spark, data_dir, feed) for feed in feeds
    )
    run_concurrently(
        spark,
        lambda: store.upsert_valid(read_raw_prices(spark, data_dir)),
        lambda: store_grid_points(warehouse, register_df),
        lambda: store_lake_storage(warehouse, readings_df, index_df),
    )
    rebuild_analytics(store, RECENT_SINCE)
    control_totals = [
        warehouse.read(name).agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            F.sum(column).alias("measure_sum"),
            lit(warehouse.comment(name)).alias("table_comment"),
        )
        for name, column in _CONTROL_COLUMNS.items()
    ]
    return reduce(DataFrame.union, control_totals)
