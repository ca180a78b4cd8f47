"""Hedge contract settlement prices and battery arbitrage valuation."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_compact,
    avg,
    col,
    count,
    greatest,
    hour,
    least,
    lit,
    reduce,
    struct,
    trunc,
    weekday,
    when,
)

from tailrace.cleaning.prices import PRICE, trim_curve_to_day, drop_overrun_periods
from tailrace.functions.clock import month_start, periods_between
from tailrace.market import NZ, Market


def quarterly_settlement(
    prices: DataFrame, peak_hours: range = range(7, 22), market: Market = NZ
) -> DataFrame:
    """Compute settlement prices per node for quarterly base, peak, off-peak and cap contracts.

    Peak periods start in `peak_hours` from Monday to Friday, including holidays. A cap pays the
    excess over the spike threshold. `coverage` is the share of the quarter's periods with a price.
    """
    price = col(PRICE)
    is_peak = (weekday("trading_date") < 5) & hour("interval_start_nz").isin(
        *peak_hours
    )
    quarter = trunc("trading_date", "quarter").alias("quarter")
    expected_periods = periods_between("quarter", add_months("quarter", 3), market)
    return (
        drop_overrun_periods(prices, market)
        .groupBy("poc", quarter)
        .agg(
            avg(price).alias("base_price"),
            avg(when(is_peak, price)).alias("peak_price"),
            avg(when(~is_peak, price)).alias("off_peak_price"),
            avg(greatest(price - market.spike_threshold, lit(0.0))).alias("cap_payout"),
            count("*").alias("periods"),
        )
        .withColumn("coverage", col("periods") / expected_periods)
    )


def arbitrage_value(
    curves: DataFrame, efficiency: float = 0.875, market: Market = NZ
) -> DataFrame:
    """Compute the mean and maximum daily battery arbitrage margin per node and month.

    The battery buys one unit in one period and sells `efficiency` units in a later period of the
    same trading day, with perfect foresight. Days with no profitable trade have a margin of 0.
    """

    def update_state(acc: Column, price: Column) -> Column:
        return struct(
            least(acc["cheapest"], price).alias("cheapest"),
            greatest(acc["margin"], price * efficiency - acc["cheapest"]).alias(
                "margin"
            ),
        )

    initial = struct(lit(math.inf).alias("cheapest"), lit(0.0).alias("margin"))
    margin = reduce(array_compact(trim_curve_to_day(market)), initial, update_state)[
        "margin"
    ]
    by_node_month = curves.withColumn("margin", margin).groupBy(
        "poc", month_start("trading_date")
    )
    return by_node_month.agg(
        count("*").alias("days"),
        avg("margin").alias("avg_margin"),
        F.max("margin").alias("best_margin"),
    )
