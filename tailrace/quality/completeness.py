"""Completeness checks for missing trading periods, days, nodes and lakes.

Audits that only check which keys have a price count distinct keys. They accept valid rows as well
as clean ones, so a run over raw data can skip deduplication.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    date_from_unix_date,
    date_sub,
    explode,
    expr,
    get,
    isnull,
    lag,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    when,
)

from tailrace.cleaning.prices import (
    PERIOD_KEY,
    NODE_DAY_KEY,
    PRICE,
    day_slots,
    trim_curve_to_day,
)
from tailrace.functions.bitsets import count_distinct_members
from tailrace.functions.clock import (
    day_clock,
    period_start,
    periods_in_day,
    is_within_day,
)
from tailrace.market import NZ, Market
from tailrace.operators.slots import CURVE


def count_periods_per_day(prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Count the distinct `periods` per node and trading date."""
    period_count = count_distinct_members(col("trading_period"), market.max_period)
    return prices.groupBy(*NODE_DAY_KEY).agg(period_count.alias("periods"))


def has_invalid_period_count(market: Market = NZ) -> Column:
    """Flag audited benchmark days in `count_periods_per_day` that match no valid day length."""
    return (
        (col("poc") == market.north.node)
        & (col("trading_date") >= market.audited_from)
        & ~col("periods").isin(market.day_lengths)
    )


def period_count_audit(prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Return days that fail the quality gate. Only `audit_calendar` detects fully missing days."""
    return (
        count_periods_per_day(prices, market)
        .where(has_invalid_period_count(market))
        .drop("poc")
    )


def _dates_between(start: Column, end: Column) -> Column:
    """Return the epoch days from `start` to `end`, inclusive."""
    return sequence(unix_date(start), unix_date(end))


def audit_calendar(prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Return the dates with missing or surplus periods within each node's date range."""
    period = col("trading_period")
    is_regular = is_within_day("trading_date", period, market)
    daily_counts = prices.groupBy("poc", col("trading_date").alias("priced_day")).agg(
        count_distinct_members(when(is_regular, period), market.max_period).alias(
            "regular"
        ),
        count_distinct_members(when(~is_regular, period), market.max_period).alias(
            "surplus"
        ),
    )

    # Explode each priced day to include the missing days after it, avoiding a calendar join.
    next_priced_day = lead("priced_day").over(
        Window.partitionBy("poc").orderBy("priced_day")
    )
    calendar = (
        daily_counts.withColumn(
            "until", coalesce(date_sub(next_priced_day, 1), "priced_day")
        )
        .withColumn("day", explode(_dates_between(col("priced_day"), col("until"))))
        .withColumn("trading_date", date_from_unix_date("day"))
        .where(col("trading_date") >= market.audited_from)
    )
    is_priced = (col("trading_date") == col("priced_day")).cast("int")
    expected = periods_in_day("trading_date", market)
    return calendar.select(
        *NODE_DAY_KEY,
        expected.alias("expected_periods"),
        (expected - is_priced * col("regular")).cast("int").alias("missing_periods"),
        (is_priced * col("surplus")).cast("int").alias("surplus_periods"),
    ).where("missing_periods > 0 OR surplus_periods > 0")


def filter_near_midnight(df: DataFrame, market: Market = NZ) -> DataFrame:
    """Prefilter for `find_overrun_periods`: keep possible overruns and the periods they overlap."""
    min_day_length = min(market.day_lengths)
    period = col("trading_period")
    return df.where(
        ~period.between(market.max_period - min_day_length + 1, min_day_length)
    )


def find_overrun_periods(clean: DataFrame, market: Market = NZ) -> DataFrame:
    """Return prices past the end of their day, with the next day's price for the same instant."""
    period = col("trading_period")
    day_length = periods_in_day("trading_date", market)
    overruns = clean.where(~is_within_day("trading_date", period, market)).select(
        *PERIOD_KEY,
        "poc",
        PRICE,
        "interval_start_utc",
        day_length.alias("periods_in_day"),
        (period - day_length).alias("next_day_period"),
    )
    next_day_prices = clean.where(
        period <= market.max_period - min(market.day_lengths)
    ).select(
        "poc",
        date_sub("trading_date", 1).alias("trading_date"),
        period.alias("next_day_period"),
        col(PRICE).alias("next_day_price"),
    )
    joined = overruns.join(next_day_prices, [*NODE_DAY_KEY, "next_day_period"], "left")
    return joined.select(*overruns.columns, "next_day_price")


def price_gaps(curves: DataFrame, market: Market = NZ) -> DataFrame:
    """Find the gaps between consecutive prices of each node, measured in elapsed time.

    Only the first and last price of each contiguous run within a day are sorted: two rows for a
    complete day. The calendar therefore bounds the size of each node's window partition.
    """
    step = market.period_seconds
    period = col("trading_period")
    day_columns = {
        CURVE: trim_curve_to_day(market),
        "clock": day_clock("trading_date", market),
    }
    boundaries = (
        day_slots(market)
        .unpack(curves.withColumns(day_columns))
        .withColumn("opens", isnull(get(CURVE, period - 2)))
        .where(col("opens") | isnull(get(CURVE, period)))
        .withColumn("start", unix_seconds(period_start(col("clock"), period, market)))
    )
    window = Window.partitionBy("poc").orderBy("start")
    lag_columns = {
        "due": lag("start").over(window) + step,
        "previous": lag(PRICE).over(window),
    }
    gaps = boundaries.withColumns(lag_columns).where("opens AND start > due")
    return gaps.select(
        "poc",
        timestamp_seconds("due").alias("gap_start"),
        timestamp_seconds("start").alias("gap_end"),
        expr(f"(start - due) DIV {step}").alias("missing_periods"),
        col("previous").alias("price_before"),
        col(PRICE).alias("price_after"),
    )


def interpolate_gaps(
    gaps: DataFrame, max_periods: int = 6, market: Market = NZ
) -> DataFrame:
    """Linearly interpolate prices for gaps from `price_gaps` of up to `max_periods` periods.

    For gaps longer than a few hours, the boundary prices are poor predictors.
    """
    step = col("step")
    missing = col("missing_periods")
    start = unix_seconds("gap_start") + (step - 1) * market.period_seconds
    price_delta = col("price_after") - col("price_before")
    return (
        gaps.where(missing <= max_periods)
        .withColumn("step", explode(sequence(lit(1), missing)))
        .select(
            "poc",
            timestamp_seconds(start).alias("interval_start_utc"),
            (col("price_before") + price_delta * step / (missing + 1)).alias(
                "estimated_price"
            ),
            missing,
        )
    )


def compute_node_coverage(
    prices: DataFrame, grid: DataFrame, market: Market = NZ
) -> DataFrame:
    """Return each node's price date range and whether it has prices, a location record or both."""
    coverage = (
        count_periods_per_day(prices, market)
        .groupBy("poc")
        .agg(
            F.min("trading_date").alias("first_day"),
            F.max("trading_date").alias("last_day"),
            count("*").alias("days"),
            F.sum("periods").alias("periods"),
        )
    )
    grid_nodes = grid.select("poc", "region", lit(True).alias("listed"))
    status = (
        when(isnull("listed"), "prices_only")
        .when(isnull("days"), "grid_only")
        .otherwise("both")
    )
    return (
        coverage.join(grid_nodes, "poc", "full")
        .select(
            "poc",
            status.alias("status"),
            "region",
            "first_day",
            "last_day",
            "days",
            "periods",
        )
        .fillna(0, ["days", "periods"])
    )


def find_incomplete_storage_days(lakes: DataFrame) -> DataFrame:
    """Return the dates excluded from national storage, with the lakes missing a reading on each.

    The collected arrays are bounded in size because site codes have three letters.
    """
    calendar = (
        lakes.agg(
            collect_set("site_code").alias("lakes"),
            _dates_between(F.min("date"), F.max("date")).alias("span"),
        )
        .withColumn("day", explode("span"))
        .select(date_from_unix_date("day").alias("date"), "lakes")
    )
    sites_by_date = lakes.groupBy("date").agg(collect_set("site_code").alias("present"))
    reported = coalesce("present", array())
    return (
        calendar.join(sites_by_date, "date", "left")
        .where(size(reported) < size("lakes"))
        .select(
            "date",
            size(reported).cast("bigint").alias("lakes_reported"),
            sort_array(array_except("lakes", reported)).alias("missing_lakes"),
        )
    )
