"""Price distribution and upper-tail analytics: quantiles, top prices and spike episodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    collect_list,
    desc,
    element_at,
    flatten,
    get,
    inline,
    lit,
    percentile_approx,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    year,
)

from tailrace.analytics.summaries import is_spike
from tailrace.cleaning.prices import (
    PERIOD_KEY,
    PRICE,
    day_slots,
    with_interval_starts,
    drop_overrun_periods,
)
from tailrace.functions.stats import nearest_rank
from tailrace.market import NZ, Market
from tailrace.operators.ranking import top_n_per_key
from tailrace.operators.runs import find_consecutive_runs
from tailrace.operators.slots import CURVE

WHOLE_MARKET = "ALL"


def yearly_sorted_prices(curves: DataFrame) -> DataFrame:
    """Collect prices per node and year into a sorted array, `ascending`, of size `periods`.

    The array size is bounded regardless of duplicate deliveries: 366 days of 50 half-hours give
    at most 18,300 prices, or about 150 kB.
    """
    prices = flatten(collect_list(array_compact(CURVE)))
    by_node_year = curves.groupBy("poc", year("trading_date").alias("year"))
    yearly_prices = by_node_year.agg(sort_array(prices).alias("ascending"))
    period_count = size("ascending").cast("bigint").alias("periods")
    return yearly_prices.select("poc", "year", period_count, "ascending")


def duration_curve(curves: DataFrame, step: int = 5) -> DataFrame:
    """Compute exact percentiles from 0 to 100 per node and year, without interpolation."""
    percentiles = sequence(lit(0), lit(100), lit(step))
    points = transform(
        percentiles,
        lambda percentile: struct(
            percentile.alias("percentile"),
            element_at("ascending", nearest_rank(percentile, col("periods"))).alias(
                "price"
            ),
        ),
    )
    exploded = yearly_sorted_prices(curves).select(
        "poc", "year", "periods", inline(points)
    )
    return exploded.select("poc", "year", "percentile", "periods", "price")


def approx_quantiles(
    curves: DataFrame, accuracy: int = 5000, market: Market = NZ
) -> DataFrame:
    """Estimate p50, p95 and p99 prices per node and market-wide using mergeable sketches.

    Each estimate is an observed price with a relative rank error of at most about 1/`accuracy`.
    Curves (at most one per node and day) are repartitioned by node first, because they are
    smaller to shuffle than each node's many partial sketches would be.
    """
    percentiles = (50, 95, 99)
    estimates = percentile_approx(PRICE, [pct / 100 for pct in percentiles], accuracy)
    aggregations = [
        F.count("*").alias("periods"),
        *[
            get(estimates, i).alias(f"p{pct}_price")
            for i, pct in enumerate(percentiles)
        ],
    ]
    prices = day_slots(market).unpack(curves.repartition("poc"))
    market_quantiles = prices.agg(lit(WHOLE_MARKET), *aggregations).where("periods > 0")
    return prices.groupBy("poc").agg(*aggregations).union(market_quantiles)


def top_prices(curves: DataFrame, count: int = 10, market: Market = NZ) -> DataFrame:
    """Return the `count` highest-priced periods per node and year, earliest first on ties.

    They all fall within the `count` days with the highest peaks, so only those days are unpacked.
    """
    node_year = ["poc", "year"]
    daily = curves.withColumns({"year": year("trading_date"), "peak": array_max(CURVE)})
    top_days = top_n_per_key(
        daily, node_year, [desc("peak"), "trading_date"], count, "day_rank"
    )
    candidates = day_slots(market).unpack(top_days)
    ranked = top_n_per_key(
        candidates, node_year, [desc(PRICE), *PERIOD_KEY], count, "price_rank"
    )
    timestamped = with_interval_starts(ranked, market)
    return timestamped.select(
        *node_year, "price_rank", *PERIOD_KEY, PRICE, "interval_start_nz"
    )


def spike_episodes(prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Find runs of consecutive spikes per node in UTC, so runs span midnight and DST changes."""
    spikes = drop_overrun_periods(prices, market).where(is_spike(market))
    runs = find_consecutive_runs(
        spikes.withColumns({"peak_price": col(PRICE), "total": col(PRICE)}),
        ["poc"],
        unix_seconds("interval_start_utc"),
        {"peak_price": F.max, "total": F.sum},
        step=market.period_seconds,
    )
    return runs.select(
        "poc",
        timestamp_seconds("run_first").alias("episode_start"),
        timestamp_seconds(col("run_last") + market.period_seconds).alias("episode_end"),
        col("run_length").alias("periods"),
        "peak_price",
        (col("total") / col("run_length")).alias("avg_price"),
    )
