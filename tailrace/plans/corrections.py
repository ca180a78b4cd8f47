"""Corrections to stored data: releasing quarantined rows and rolling back a faulty load.

Both jobs update the clean table first and the quarantine last, and each step derives its pending
work from the tables. They are therefore idempotent, and rerunning one after a failure completes it.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    unix_micros,
    when,
)

from tailrace import tables
from tailrace.cleaning import prices
from tailrace.cleaning.prices import (
    NODE_DAY_KEY,
    PRICE_KEY,
    TYPED_COLUMNS,
    VERSION_COLUMNS,
)
from tailrace.functions.bitsets import has_member
from tailrace.operators.joins import broadcast_if_small
from tailrace.operators.ranking import first_per_key
from tailrace.operators.rules import Rules, failed_rule_names, filter_valid
from tailrace.operators.slots import FILLED
from tailrace.plans.daily_summary import refresh_daily_summary
from tailrace.plans.price_store import PriceStore
from tailrace.session import checkpointed, create_local_dataframe
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.dated_table import collect_trading_dates


def release_quarantine(store: PriceStore, rule_overrides: Rules) -> DataFrame:
    """Revalidate quarantined rows with the given rule overrides, and upsert those that pass.

    A released row is compared with the stored price by its original load time, and leaves the
    quarantine even if it is superseded. The remaining rows get updated `failed_rules`. Clean rows
    are not revalidated, and later runs need the same rules configured in their market.

    Returns the rows that changed the clean table, with `outcome` 'inserted' or 'updated'.
    """
    rules = {**prices.price_rules(store.market), **rule_overrides}
    failed_rules = failed_rule_names(rules)
    store.recover()
    released = checkpointed(store.quarantine.read().where(size(failed_rules) == 0))
    upserts = checkpointed(
        _select_rows_to_upsert(
            released, store.clean.read_days(collect_trading_dates(released))
        )
    )
    store.clean.upsert(prices.with_interval_starts(upserts, store.market), PRICE_KEY)
    store.quarantine.revise(
        col("failed_rules") != failed_rules,
        lambda df: df.withColumn("failed_rules", failed_rules).where(
            "size(failed_rules) > 0"
        ),
    )
    refresh_daily_summary(store)
    return upserts


def _select_rows_to_upsert(released: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the latest released row per key, if the key is new or its stored version is older."""
    latest = first_per_key(
        released, PRICE_KEY, [desc(name) for name in VERSION_COLUMNS]
    )
    version = struct(*VERSION_COLUMNS)
    stored_version = col("rival")
    matched = stored.join(
        broadcast_if_small(latest.select(*PRICE_KEY)), PRICE_KEY, "semi"
    )
    outcome = when(stored_version.isNull(), "inserted").otherwise("updated")
    return (
        latest.join(
            matched.select(*PRICE_KEY, version.alias("rival")), PRICE_KEY, "left"
        )
        .where(stored_version.isNull() | (version > stored_version))
        .select(*TYPED_COLUMNS, outcome.alias("outcome"))
    )


def withdraw_load(store: PriceStore, load_time: datetime) -> DataFrame:
    """Remove one load from the clean and quarantine tables, and restore the prices it replaced.

    Its rows stay in the raw table, but it is recorded as withdrawn so that no later cleaning or
    withdrawal restores them. A key with no price from another load is deleted. The load's keys are
    joined as one bitset of periods per node-day, so they can be broadcast even for a large load.

    Returns the keys whose price was restored or deleted.
    """
    load_time, market = load_time.astimezone(UTC), store.market
    withdrawn_loads = BatchTable(store.warehouse, tables.WITHDRAWN_LOADS)
    entry = create_local_dataframe(
        withdrawn_loads.spark, [(load_time,)], withdrawn_loads.spec.columns
    )
    withdrawn_loads.add(f"{load_time:%Y%m%dT%H%M%S.%f}", entry.coalesce(1))
    store.recover()

    is_from_load = col("ingested_at") == load_time
    dates = collect_trading_dates(
        prices.parse_prices(_read_batches_for_load(store, load_time)).where(
            is_from_load
        )
    )
    load_prices = store.clean.read_days(dates).where(is_from_load)
    affected = checkpointed(
        load_prices.groupBy(*NODE_DAY_KEY).agg(
            prices.day_slots(market).collect_filled()
        )
    )
    period = col("trading_period")
    is_affected = has_member(col(FILLED), when(period > 0, period))

    def restore_previous_versions(_withdrawn: DataFrame) -> DataFrame:
        raw = prices.prefilter_by_dates(store.raw.read(), dates)
        earlier_rows = store.admitted(raw).where(col("_ingested_at") < load_time)
        candidates = prices.parse_prices(earlier_rows).join(
            broadcast_if_small(affected), NODE_DAY_KEY
        )
        valid = filter_valid(
            candidates.where(is_affected).select(*TYPED_COLUMNS),
            prices.price_rules(market),
        )
        return prices.current_layers(valid, market)

    store.clean.rewrite(
        affected.select(*NODE_DAY_KEY),
        restore_previous_versions,
        expand=partial(prices.layers_to_prices, market=market),
        rows_per_key=market.max_period,
        only=is_from_load,
    )
    store.quarantine.revise(is_from_load, lambda df: df.where(~is_from_load))
    refresh_daily_summary(store)
    periods = explode(sequence(lit(1), lit(market.max_period)))
    return (
        affected.withColumn("trading_period", periods)
        .where(is_affected)
        .select(*PRICE_KEY)
    )


def _read_batches_for_load(store: PriceStore, load_time: datetime) -> DataFrame:
    """Read the raw batches whose recorded load time range includes `load_time`."""
    includes_load = unix_micros(lit(load_time)).between(
        col("first_load"), col("last_load")
    )
    batches = [
        receipt.batch for receipt in store.raw.receipts().where(includes_load).collect()
    ]
    return store.raw.read(*batches) if batches else store.raw.read().limit(0)
