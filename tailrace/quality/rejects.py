"""Reports on quarantined rows and the prices that need to be redelivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_overlap,
    bool_or,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    explode,
    lit,
    try_divide,
    unix_date,
    when,
)

from tailrace.cleaning.prices import PERIOD_KEY, NODE_DAY_KEY, key_rules, value_rules
from tailrace.functions.bitsets import collect_bitset, has_member
from tailrace.market import NZ, Market
from tailrace.operators.runs import find_consecutive_runs


def _date_span() -> list[Column]:
    return [
        F.min("trading_date").alias("first_day"),
        F.max("trading_date").alias("last_day"),
    ]


def summarise_quarantine(rejects: DataFrame) -> DataFrame:
    """Return the row count and date range for each combination of failed rules."""
    return rejects.groupBy("failed_rules").agg(
        count("*").alias("row_count"), *_date_span()
    )


def rule_failure_counts(
    raw: DataFrame, rejects: DataFrame, rule_names: list[str]
) -> DataFrame:
    """Count failing rows and nodes per rule, with the rows' share of `raw`; 0 if none failed."""
    counts = [count("*").alias("failed_rows"), count_distinct("poc").alias("nodes")]
    failures = (
        rejects.withColumn("rule_name", explode("failed_rules"))
        .groupBy("rule_name")
        .agg(*counts, *_date_span())
    )
    rules = raw.agg(count("*").alias("raw_rows")).withColumn(
        "rule_name", explode(lit(rule_names))
    )
    return (
        rules.join(failures, "rule_name", "left")
        .fillna(0, ["failed_rows", "nodes"])
        .withColumn("failed_share", try_divide("failed_rows", "raw_rows"))
        .drop("raw_rows")
    )


def placeholder_runs(rejects: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which a node had placeholder prices."""
    days = (
        rejects.where(array_contains("failed_rules", "not_placeholder"))
        .dropna(subset=NODE_DAY_KEY)
        .groupBy(*NODE_DAY_KEY)
        .agg(count("*").alias("placeholder_rows"))
    )
    runs = find_consecutive_runs(
        days, ["poc"], unix_date("trading_date"), {"placeholder_rows": F.sum}
    )
    return runs.select(
        "poc",
        date_from_unix_date("run_first").alias("first_day"),
        date_from_unix_date("run_last").alias("last_day"),
        col("run_length").cast("int").alias("days"),
        "placeholder_rows",
    )


def find_unrecovered_rejects(
    rejects: DataFrame, prices: DataFrame, market: Market = NZ
) -> DataFrame:
    """Find valid keys that need redelivery: their price was rejected and no valid one exists.

    `prices` may be valid or clean rows. They are reduced to one bitset per node-day for the join.
    """
    failed_rules = [
        when(bool_or(array_contains("failed_rules", name)), name)
        for name in sorted(value_rules(market))
    ]
    rejected_keys = (
        rejects.where(~arrays_overlap("failed_rules", lit(list(key_rules(market)))))
        .groupBy(*PERIOD_KEY, "poc")
        .agg(
            count("*").alias("rejected_rows"),
            F.max("ingested_at").alias("last_rejected_at"),
            array_compact(array(*failed_rules)).alias("rules"),
        )
    )
    period = col("trading_period")
    period_bitset = collect_bitset(period, market.max_period)
    priced = prices.groupBy(*NODE_DAY_KEY).agg(period_bitset.alias("priced"))
    unpriced = rejected_keys.join(priced, NODE_DAY_KEY, "left").where(
        ~has_member(col("priced"), period)
    )
    return unpriced.select(*rejected_keys.columns)
