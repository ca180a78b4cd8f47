"""Price revisions across deliveries. Every function takes valid rows, before deduplication.

Each function scans its input once and packs it with a map-side aggregation, so a key that was
delivered millions of times is shuffled as one row per load and file.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    element_at,
    lag,
    lead,
    lit,
    row_number,
    unix_micros,
    when,
)

from tailrace.cleaning.prices import (
    DELIVERY_COLUMNS,
    NODE_DAY_KEY,
    PRICE,
    PRICE_KEY,
    TYPED_COLUMNS,
    day_slots,
    delivered_layers,
    latest_delivery_order,
)
from tailrace.functions.bitsets import collect_bitset, has_member, union_over
from tailrace.functions.clock import month_start
from tailrace.market import NZ, Market
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.slots import CURVE, FILLED, SlotSpec, merge_curves

_NODE_DAY_LOAD_KEY = [*NODE_DAY_KEY, "ingested_at"]


def revision_history(valid_df: DataFrame, market: Market = NZ) -> DataFrame:
    """Build the SCD Type 2 history of each price, with validity ranges based on load time.

    Redelivering the same price does not create a version; reverting to an older price does. Most
    node-days are delivered once, so only redelivered ones go through the versioning window.
    """
    slots = day_slots(market)
    is_redelivered = count("*").over(Window.partitionBy(*NODE_DAY_KEY)) > 1
    layers_df = delivered_layers(valid_df, market).withColumn(
        "redelivered", is_redelivered
    )
    loads_df = slots.unpack(
        slots.overlay(layers_df, _NODE_DAY_LOAD_KEY, [desc("source_file")])
    )
    valid_from = col("ingested_at").alias("valid_from")

    version_window = Window.partitionBy(*NODE_DAY_KEY, "trading_period").orderBy(
        "ingested_at"
    )
    history_df = (
        loads_df.where("redelivered")
        .withColumn("repeats", lag(PRICE).over(version_window).eqNullSafe(col(PRICE)))
        .where("NOT repeats")
        .select(
            *PRICE_KEY,
            row_number().over(version_window).alias("version"),
            PRICE,
            valid_from,
            lead("ingested_at").over(version_window).alias("valid_to"),
        )
    )
    unrevised_df = loads_df.where("NOT redelivered")
    return history_df.union(
        unrevised_df.select(*PRICE_KEY, lit(1), PRICE, valid_from, lit(None))
    )


def prices_as_of(
    valid_df: DataFrame, cutoff: datetime, market: Market = NZ
) -> DataFrame:
    """Return the prices in effect just before `cutoff`, alongside the current prices."""
    slots = day_slots(market)
    layers_df = (
        slots.overlay(
            delivered_layers(valid_df, market),
            NODE_DAY_KEY,
            latest_delivery_order(),
            "now",
        )
        .withColumn("now", collect_list("now").over(Window.partitionBy(*NODE_DAY_KEY)))
        .where(col("ingested_at") < cutoff)
        .withColumn("now", merge_curves(col("now")))
    )
    current_price = element_at("now", col("trading_period"))
    return slots.unpack(
        slots.overlay(layers_df, NODE_DAY_KEY, latest_delivery_order())
    ).select(
        *PRICE_KEY,
        col(PRICE).alias("price_then"),
        "ingested_at",
        current_price.alias("price_now"),
        (col(PRICE) != current_price).alias("revised"),
    )


def conflicting_prices(valid_df: DataFrame) -> DataFrame:
    """Find keys with conflicting prices within one load, where load time cannot break the tie.

    Each period needs three aggregates here, so days are packed in blocks narrow enough for code
    generation. A block is unpacked only if it has conflicting prices within a file or appears in
    multiple files of the same load.
    """
    slots = SlotSpec("slot", PRICE, 16)
    offset = col("trading_period") - 1
    slot_cols = {
        "block": (offset / slots.count).cast("int"),
        "slot": offset % slots.count + 1,
    }
    by_block = valid_df.withColumns(slot_cols).groupBy(
        *NODE_DAY_KEY, "block", *DELIVERY_COLUMNS
    )
    layers_df = by_block.agg(
        slots.collect("count").alias("copies"),
        slots.collect("min").alias("lowest"),
        slots.collect("max").alias(CURVE),
        slots.collect_filled(),
        (-unix_micros("ingested_at")).alias("age"),
    )
    age_window = Window.partitionBy(*NODE_DAY_KEY, "block").orderBy("age")
    later_loads_window = age_window.rangeBetween(Window.unboundedPreceding, -1)
    same_load_window = age_window.rangeBetween(Window.currentRow, Window.currentRow)
    candidates_df = layers_df.withColumns(
        {
            "superseded": union_over(col(FILLED), later_loads_window, slots.count),
            "files": count("*").over(same_load_window),
        }
    ).where((col("files") > 1) | (col("lowest") != col(CURVE)))

    slot = col("slot")
    prices_df = slots.unpack(candidates_df).withColumn(
        "trading_period", col("block") * slots.count + slot
    )
    loads_df = prices_df.groupBy(*PRICE_KEY, "ingested_at").agg(
        F.sum(element_at("copies", slot)).alias("deliveries"),
        count("*").alias("files"),
        F.min(element_at("lowest", slot)).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        bool_and(~has_member(col("superseded"), slot)).alias("is_latest_load"),
    )
    return loads_df.where("min_price < max_price")


def revision_impact(valid_df: DataFrame, market: Market = NZ) -> DataFrame:
    """Compare the current prices with the first delivered prices, per node and month."""
    slots = day_slots(market)
    earliest_first = [asc("ingested_at"), desc("source_file")]
    layers_df = slots.overlay(
        delivered_layers(valid_df, market), NODE_DAY_KEY, earliest_first, "first"
    )
    daily_df = (
        slots.overlay(layers_df, NODE_DAY_KEY, latest_delivery_order())
        .groupBy(*NODE_DAY_KEY)
        .agg(
            *[merge_curves(collect_list(name)).alias(name) for name in ("first", CURVE)]
        )
        .select("poc", month_start("trading_date"), "first", CURVE)
    )
    first_price = element_at("first", col("trading_period"))
    abs_change = F.abs(col(PRICE) - first_price)
    by_node_month = slots.unpack(daily_df).groupBy("poc", "month")
    return by_node_month.agg(
        count("*").alias("periods"),
        count_if(abs_change > 0).alias("revised_periods"),
        avg(first_price).alias("first_avg_price"),
        avg(PRICE).alias("current_avg_price"),
        F.max(abs_change).alias("max_abs_change"),
    )


def effective_updates(
    valid_df: DataFrame, stored_df: DataFrame, market: Market = NZ
) -> DataFrame:
    """Return the rows to upsert into the clean prices in `stored_df`, each with its `outcome`.

    A new key is 'inserted', and a key stored by a strictly earlier load is 'updated'.
    """
    slots = day_slots(market)
    old_df, new_df = (
        df.select(*TYPED_COLUMNS, lit(is_stored).alias("is_stored"))
        for df, is_stored in ((stored_df, True), (valid_df, False))
    )
    stored_periods = when(col("is_stored"), col(FILLED))
    layers_df = slots.pack(
        old_df.union(new_df), [*NODE_DAY_KEY, *DELIVERY_COLUMNS, "is_stored"]
    ).withColumn(
        "known",
        union_over(stored_periods, Window.partitionBy(*NODE_DAY_KEY), slots.count),
    )
    precedence = [desc("ingested_at"), desc("is_stored"), desc("source_file")]
    upserts_df = slots.unpack(
        slots.overlay(layers_df, NODE_DAY_KEY, precedence).where("NOT is_stored")
    )
    key_exists = has_member(col("known"), col("trading_period"))
    outcome = when(key_exists, "updated").otherwise("inserted")
    return upserts_df.select(*TYPED_COLUMNS, outcome.alias("outcome"))


def with_outcomes(
    prices_df: DataFrame,
    changes_df: DataFrame,
    outcomes: Sequence[str] = ("inserted", "updated"),
    market: Market = NZ,
) -> DataFrame:
    """Add each key's `outcome` from `changes_df` to the clean prices, defaulting to 'kept'.

    Before the join, changes are aggregated into one bitset of periods per node-day and outcome.
    """
    period = col("trading_period")
    outcome = col("outcome")
    bitsets = [
        collect_bitset(when(outcome == name, period), market.max_period).alias(name)
        for name in outcomes
    ]
    changed_days_df = broadcast_if_small(
        changes_df.groupBy(*NODE_DAY_KEY).agg(*bitsets)
    )
    labels = [when(has_member(col(name), period), name) for name in outcomes]
    joined_df = prices_df.join(changed_days_df, NODE_DAY_KEY, "left")
    return joined_df.select(
        *prices_df.columns, coalesce(*labels, lit("kept")).alias("outcome")
    )
