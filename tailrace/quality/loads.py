"""Ingestion metrics and row count reconciliation by source file and load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    unix_seconds,
    when,
    xxhash64,
    year,
)

from tailrace.cleaning.prices import (
    DELIVERY_COLUMNS,
    NODE_DAY_KEY,
    PRICE_KEY,
    day_slots,
    flag_price_validity,
    latest_delivery_order,
)
from tailrace.functions.bitsets import set_size
from tailrace.functions.clock import days_since_close, month_start
from tailrace.functions.parsing import extract_path_key
from tailrace.market import NZ, Market
from tailrace.operators.ranking import with_exclusive_prefix_sum
from tailrace.session import checkpointed

# Price files are named YYYYMM_FinalEnergyPrices, with an arbitrary suffix.
MONTH_IN_PATH = "([0-9]{6})_FinalEnergyPrices"


def build_load_ledger(raw: DataFrame, months: int = 12) -> DataFrame:
    """Count raw rows for each of the latest `months` in file paths; other files fall under ''."""
    files = raw.groupBy("_source_file").count()
    month = coalesce(extract_path_key("_source_file", MONTH_IN_PATH), lit(""))
    ledger = files.groupBy(month.alias("source_month")).agg(
        F.sum("count").alias("raw_rows")
    )
    return ledger.orderBy(desc("source_month")).limit(months)


def compute_load_deltas(raw: DataFrame) -> DataFrame:
    """Count the files and rows added per load, with the raw table's row count before and after."""
    loads = raw.groupBy(col("_ingested_at").alias("ingested_at")).agg(
        count_distinct("_source_file").alias("files"), count("*").alias("rows_added")
    )
    week = floor(unix_seconds("ingested_at") / (7 * 86400))
    added = col("rows_added")
    order_by = col("ingested_at")
    running = with_exclusive_prefix_sum(
        checkpointed(loads), "rows_before", added, order_by, week
    )
    rows_after = (col("rows_before") + added).alias("rows_after")
    return running.select("ingested_at", "files", "rows_before", added, rows_after)


def file_reconciliation(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Count the quarantined, current and superseded rows of each source file.

    The periods in each file determine which one holds a key's current price, so prices are not
    shuffled. Rejected rows are excluded from deduplication and grouped by source file.
    """
    slots = day_slots(market)
    key_if_valid = {name: when(col("is_valid"), col(name)) for name in PRICE_KEY}
    current_rows = set_size(
        slots.uncovered(NODE_DAY_KEY, latest_delivery_order()), slots.count
    )
    count_columns = ("raw_rows", "quarantined_rows", "current_rows")
    return (
        flag_price_validity(raw, market)
        .withColumns(key_if_valid)
        .withColumn("poc", coalesce("poc", "source_file"))
        .groupBy(*NODE_DAY_KEY, *DELIVERY_COLUMNS)
        .agg(
            count("*").alias("raw_rows"),
            count_if(~col("is_valid")).alias("quarantined_rows"),
            slots.collect_filled(),
        )
        .withColumn("current_rows", current_rows)
        .groupBy("source_file")
        .agg(*[F.sum(name).alias(name) for name in count_columns])
        .withColumn(
            "superseded_rows", expr("raw_rows - quarantined_rows - current_rows")
        )
    )


def compute_delivery_latency(valid: DataFrame, market: Market = NZ) -> DataFrame:
    """Compute latency from end of day to each price's first and last delivery, by trading month."""
    slots = day_slots(market)
    orders = {
        "first": [asc(name) for name in DELIVERY_COLUMNS],
        "last": latest_delivery_order(),
    }
    price_counts = {
        name: set_size(slots.uncovered(NODE_DAY_KEY, order), slots.count)
        for name, order in orders.items()
    }
    delay = col("delay")
    aggregations = []
    for name in orders:
        aggregations += [
            (F.sum(delay * col(name)) / F.sum(name)).alias(f"avg_days_to_{name}"),
            F.max(when(col(name) > 0, delay)).alias(f"max_days_to_{name}"),
        ]
    return (
        valid.groupBy(*NODE_DAY_KEY, *DELIVERY_COLUMNS)
        .agg(slots.collect_filled())
        .withColumns(
            {
                **price_counts,
                "delay": days_since_close("trading_date", "ingested_at", market),
            }
        )
        .groupBy(month_start("trading_date"))
        .agg(F.sum("first").alias("periods"), *aggregations)
    )


def estimate_cardinality(valid: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct keys and nodes per year, plus a grand total row with a null year.

    Only HyperLogLog sketches are shuffled, and the total is their union. Each sketch has
    2**`precision` registers; the default gives a standard error of 0.8 percent.
    """
    yearly_sketches = valid.groupBy(year("trading_date").alias("year")).agg(
        count("*").alias("valid_rows"),
        hll_sketch_agg(xxhash64(*PRICE_KEY), precision).alias("keys"),
        hll_sketch_agg(xxhash64("poc"), precision).alias("nodes"),
    )
    return yearly_sketches.rollup("year").agg(
        F.sum("valid_rows").alias("valid_rows"),
        hll_sketch_estimate(hll_union_agg("keys")).alias("approx_keys"),
        hll_sketch_estimate(hll_union_agg("nodes")).alias("approx_nodes"),
    )
