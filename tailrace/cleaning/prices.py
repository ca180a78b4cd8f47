"""Parse, validate and deduplicate raw prices to one per trading date, period and node.

Raw rows have the four source fields as strings, plus `_source_file` and `_ingested_at`. Current
prices have three representations, and analytics parameters are named after the one they expect:

- `prices`: one row per node, trading date and period;
- `curves`: one row per node and trading date, with a `curve` array of prices by period;
- `layers`: one curve per load and file that has current prices for a node and trading date.
"""

import operator
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, isnotnull, isnull, lit, trim

from tailrace.functions import clock
from tailrace.functions.parsing import as_date, as_double, as_int
from tailrace.market import NZ, Market
from tailrace.operators.rules import (
    Rules,
    filter_rejected,
    filter_valid,
    with_validity_flag,
)
from tailrace.operators.slots import CURVE, FILLED, SlotSpec, merge_curves

PRICE = "price_nzd_mwh"
PERIOD_KEY = ["trading_date", "trading_period"]
NODE_DAY_KEY = ["poc", "trading_date"]
PRICE_KEY = [*PERIOD_KEY, "poc"]
TYPED_COLUMNS = [*PRICE_KEY, PRICE, "source_file", "ingested_at"]
DELIVERY_COLUMNS = ["ingested_at", "source_file"]
# For each key, the current row is the one that sorts highest by these columns, in order.
VERSION_COLUMNS = [*DELIVERY_COLUMNS, PRICE]
# Each row the scan cannot skip is checked against every term, so pushdown only helps with a few.
_MAX_PUSHDOWN_TERMS = 8


def parse_price_fields() -> dict[str, Column]:
    """Return named expressions parsing the four source fields. Unparseable values become null."""
    return {
        "trading_date": as_date("tradingdate"),
        "trading_period": as_int("tradingperiod"),
        "poc": trim("pointofconnection"),
        PRICE: as_double("dollarspermegawatthour"),
    }


def parse_prices(raw: DataFrame) -> DataFrame:
    """Apply `parse_price_fields` to the raw rows and keep their lineage columns."""
    lineage = {"source_file": col("_source_file"), "ingested_at": col("_ingested_at")}
    return raw.withColumns(parse_price_fields() | lineage).select(*TYPED_COLUMNS)


def filter_by_nodes(raw: DataFrame, nodes: Sequence[str]) -> DataFrame:
    """Filter raw rows to `nodes`. The substring predicate can be pushed down; the trim cannot."""
    node_code = col("pointofconnection")
    contains_node = reduce(operator.or_, map(node_code.contains, nodes), lit(False))
    return raw.where(contains_node & trim(node_code).isin(list(nodes)))


def prefilter_by_dates(raw: DataFrame, dates: Collection[str]) -> DataFrame:
    """Return a superset of the raw rows for `dates` (e.g. 2025-09-01) using a pushdown filter.

    Every parseable date contains its year and month as 2025-09 or 2025-9, except 1 January, which
    can be a bare year. With too many months, filter by year; with too many years, skip filtering.
    """
    month_terms = {
        term for day in dates for term in (day[:7], f"{day[:4]}-{int(day[5:7])}")
    }
    bare_years = {day[:4] for day in dates if day.endswith("-01-01")}
    for terms in (month_terms | bare_years, {day[:4] for day in dates}):
        if len(terms) <= _MAX_PUSHDOWN_TERMS:
            predicates = map(col("tradingdate").contains, sorted(terms))
            return raw.where(reduce(operator.or_, predicates, lit(False)))
    return raw


def key_rules(market: Market = NZ) -> Rules:
    """Return validation rules for the key columns: trading date, period and node."""
    period = col("trading_period")
    in_range = period.between(1, market.max_period)
    if market.strict_periods:
        in_range &= clock.is_within_day("trading_date", period, market)
    return {
        "date_present": isnotnull("trading_date"),
        "period_in_range": in_range,
        "poc_format": col("poc").rlike(rf"\A(?:{market.node_pattern})\z"),
    }


def value_rules(market: Market = NZ) -> Rules:
    """Return validation rules for the price. An invalid price fails exactly one built-in rule."""
    is_missing = isnull(PRICE)
    is_placeholder = F.abs(PRICE).eqNullSafe(market.placeholder)
    return {
        "price_present": ~is_missing,
        "not_placeholder": ~is_placeholder,
        "price_plausible": is_missing
        | is_placeholder
        | col(PRICE).between(*market.price_range),
        **market.extra_price_rules,
    }


def price_rules(market: Market = NZ) -> Rules:
    """Return all validation rules for parsed prices, in the order failures are reported."""
    return {**key_rules(market), **value_rules(market)}


def valid_prices(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Return parsed rows that pass validation, including duplicates and revisions."""
    return filter_valid(parse_prices(raw), price_rules(market))


def rejected_prices(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Return parsed rows that fail validation, including duplicates, with `failed_rules`."""
    return filter_rejected(parse_prices(raw), price_rules(market))


def flag_price_validity(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Parse rows and add `is_valid`, so reports can count valid and rejected rows in one scan."""
    return with_validity_flag(parse_prices(raw), price_rules(market), "is_valid")


def day_slots(market: Market = NZ) -> SlotSpec:
    """Return the curve layout: one price slot for each period of the longest day."""
    return SlotSpec("trading_period", PRICE, market.max_period)


def latest_delivery_order() -> list[Column]:
    """Return the sort order that puts the latest delivery for a node and day first."""
    return [desc(name) for name in DELIVERY_COLUMNS]


def delivered_layers(valid: DataFrame, market: Market = NZ) -> DataFrame:
    """Pack valid rows into one layer per node, day, load and file, including superseded ones."""
    return day_slots(market).pack(valid, [*NODE_DAY_KEY, *DELIVERY_COLUMNS])


def current_layers(valid: DataFrame, market: Market = NZ) -> DataFrame:
    """Deduplicate valid rows. Downstream filters on node or date are pushed down to the scan."""
    return _visible_layers(delivered_layers(valid, market), market)


def apply_revisions(
    existing: DataFrame, updates: DataFrame, market: Market = NZ
) -> DataFrame:
    """Merge `delivered_layers` output into the existing prices and return the current layers."""
    combined = delivered_layers(existing, market).unionByName(updates)
    return _visible_layers(
        day_slots(market).pool_ties(combined, NODE_DAY_KEY, latest_delivery_order()),
        market,
    )


def _visible_layers(layers: DataFrame, market: Market) -> DataFrame:
    overlaid = day_slots(market).overlay(layers, NODE_DAY_KEY, latest_delivery_order())
    return overlaid.where(isnotnull(CURVE)).drop(FILLED)


def layers_to_prices(layers: DataFrame, market: Market = NZ) -> DataFrame:
    """Explode layers into one row per price with lineage and timestamps, keeping extra columns."""
    extra_cols = [
        name for name in layers.columns if name not in (*TYPED_COLUMNS, CURVE)
    ]
    with_clock = layers.withColumn("_clock", clock.day_clock("trading_date", market))
    start_cols = _interval_starts(col("_clock"), market)
    return (
        day_slots(market)
        .unpack(with_clock)
        .select(*TYPED_COLUMNS, *start_cols, *extra_cols)
    )


def layers_to_curves(layers: DataFrame) -> DataFrame:
    """Merge layers into one curve per node and day.

    The collected list is bounded, because a day has at most one current layer per period.
    """
    collected = layers.groupBy(*NODE_DAY_KEY).agg(collect_list(CURVE).alias(CURVE))
    return collected.withColumn(CURVE, merge_curves(col(CURVE)))


def prices_to_curves(prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Aggregate cleaned rows, such as the stored table, into one curve per node and day."""
    return prices.groupBy(*NODE_DAY_KEY).agg(day_slots(market).collect().alias(CURVE))


def _interval_starts(day_clock: Column, market: Market) -> list[Column]:
    period = col("trading_period")
    return [
        clock.period_start(day_clock, period, market).alias("interval_start_utc"),
        clock.wall_clock(day_clock, period, market).alias("interval_start_nz"),
    ]


def with_interval_starts(df: DataFrame, market: Market = NZ) -> DataFrame:
    """Add the start timestamp of each row's trading period, in UTC and in local time."""
    return df.select(
        "*", *_interval_starts(clock.day_clock("trading_date", market), market)
    )


def clean_layers(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Build `current_layers` from the valid rows. Invalid revisions never replace valid prices."""
    return _build_valid_layers(raw, current_layers, market)


def valid_layers(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Build `delivered_layers` from the valid rows."""
    return _build_valid_layers(raw, delivered_layers, market)


def _build_valid_layers(
    raw: DataFrame, pack_fn: Callable[[DataFrame, Market], DataFrame], market: Market
) -> DataFrame:
    """Validate raw rows and pack them into layers with `pack_fn`.

    Rows are only deduplicated within a node, so the node code check, the most expensive rule,
    runs once per layer instead of once per row.
    """
    rules = dict(price_rules(market))
    # A market's override of `poc_format` may reference any column, so it must run per row.
    layer_rules = {
        name: rules.pop(name) for name in {"poc_format"} - set(market.extra_price_rules)
    }
    return filter_valid(
        pack_fn(filter_valid(parse_prices(raw), rules), market), layer_rules
    )


def clean_prices(raw: DataFrame, market: Market = NZ) -> DataFrame:
    """Return the latest valid price for each key, with interval start timestamps."""
    return layers_to_prices(clean_layers(raw, market), market)


def select_prices(
    prices: DataFrame, nodes: Sequence[str] | None = None, since: date | None = None
) -> DataFrame:
    """Filter to `nodes` and to trading dates on or after `since`. None disables that filter."""
    if nodes is not None:
        prices = prices.where(col("poc").isin(list(nodes)))
    if since is not None:
        prices = prices.where(col("trading_date") >= since)
    return prices


def drop_overrun_periods(prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Drop periods past the end of their trading day, so each node has one price per timestamp."""
    return prices.where(
        clock.is_within_day("trading_date", col("trading_period"), market)
    )


def trim_curve_to_day(market: Market = NZ) -> Column:
    """Truncate a row's curve to the number of periods in its trading day."""
    return F.slice(CURVE, 1, clock.periods_in_day("trading_date", market))


def period_calendar(parsed: DataFrame, market: Market = NZ) -> DataFrame:
    """Return the distinct trading dates and periods, with start timestamps and `periods_in_day`."""
    rules = {
        "date_present": isnotnull("trading_date"),
        "period_in_range": col("trading_period").between(1, market.max_period),
    }
    periods = with_interval_starts(
        filter_valid(parsed.select(*PERIOD_KEY), rules).distinct(), market
    )
    return periods.withColumn(
        "periods_in_day", clock.periods_in_day("trading_date", market)
    )
