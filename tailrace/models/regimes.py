"""Latent market regimes, learned from prices, the inter-island spread and lake storage."""

import math

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    date_add,
    exp,
    explode,
    expr,
    lit,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
    year,
    zeroifnull,
)

from tailrace.analytics.scarcity import with_latest_storage
from tailrace.market import NZ, Market
from tailrace.models.features import clamp, compress
from tailrace.session import checkpointed

# Regime names keyed by centroid count, in order of increasing scarcity.
REGIMES = {
    1: ["normal"],
    2: ["surplus", "scarcity"],
    3: ["surplus", "normal", "scarcity"],
}
MAX_STORAGE_AGE_DAYS = 31
ERA_YEARS = 2
SMOOTHING_DAYS = 3
_SIGNALS = ("dearness", "southern_premium", "dryness")


def classify_market_regimes(
    daily_prices: DataFrame, national_storage: DataFrame, market: Market = NZ
) -> DataFrame:
    """Label each trading date in the daily node averages with a `regime` and a `confidence`.

    Each day has three signals that increase with scarcity: its price relative to the surrounding
    years, the south's premium over the north, and the storage shortfall. These are clustered with
    k-means. Because regimes persist, soft cluster memberships are smoothed with a centred moving
    average. The output also includes the day's mean price, spread and storage.
    """
    market_days = checkpointed(
        _aggregate_market_days(daily_prices, national_storage, market)
    )
    signals = _standardise(checkpointed(_build_signals(market_days)))
    centroids = _fit_centroids(signals)
    names = REGIMES[len(centroids)]

    day_offset = explode(sequence(lit(-SMOOTHING_DAYS), lit(SMOOTHING_DAYS)))
    total_similarity = expr(" + ".join(names))
    memberships = (
        signals.withColumns(
            {
                name: _centroid_similarity(centroid)
                for name, centroid in zip(names, centroids)
            }
        )
        .withColumn("offset", day_offset)
        .groupBy(date_add("trading_date", "offset").alias("trading_date"))
        .agg(*[avg(col(name) / total_similarity).alias(name) for name in names])
    )
    candidates = [
        struct(col(name).alias("share"), lit(name).alias("name")) for name in names
    ]
    best = array_max(array(*candidates))
    return market_days.join(memberships, "trading_date").select(
        *market_days.columns,
        best["name"].alias("regime"),
        best["share"].alias("confidence")
    )


def _aggregate_market_days(
    daily_prices: DataFrame, national_storage: DataFrame, market: Market
) -> DataFrame:
    north_price, south_price = (
        F.max(when(col("poc") == node, col("avg_price")))
        for node in market.benchmark_nodes
    )
    market_days = daily_prices.groupBy("trading_date").agg(
        avg("avg_price").alias("avg_price"),
        (north_price - south_price).alias("north_south_spread"),
    )
    storage_pct = when(col("age_days") <= MAX_STORAGE_AGE_DAYS, col("pct_of_mean"))
    return with_latest_storage(market_days, national_storage).select(
        *market_days.columns, storage_pct.alias("pct_of_mean")
    )


def _build_signals(market_days: DataFrame) -> DataFrame:
    """Build the scarcity signals. Nominal prices drift, so they are detrended using nearby years."""
    price = col("avg_price")
    half_spread = col("north_south_spread") / 2
    with_year = market_days.withColumn("year", year("trading_date"))
    yearly_levels = with_year.groupBy("year").agg(avg(compress(price)).alias("level"))
    year_window = Window.orderBy("year").rangeBetween(-ERA_YEARS, ERA_YEARS)
    return with_year.join(
        yearly_levels.withColumn("level", avg("level").over(year_window)), "year"
    ).select(
        "trading_date",
        (compress(price) - col("level")).alias("dearness"),
        (compress(price - half_spread) - compress(price + half_spread)).alias(
            "southern_premium"
        ),
        when(F.abs("pct_of_mean") < math.inf, -col("pct_of_mean")).alias("dryness"),
    )


def _standardise(signals: DataFrame) -> DataFrame:
    """Convert the signals to z-scores clamped to ±3, imputing missing values with the mean."""
    moments = signals.agg(
        *[array(avg(name), stddev_pop(name)) for name in _SIGNALS]
    ).first()
    z_scores = {
        name: clamp(zeroifnull(try_divide(col(name) - mean, lit(stddev))), -3.0, 3.0)
        for name, (mean, stddev) in zip(_SIGNALS, moments)
    }
    return signals.withColumns(z_scores)


def _fit_centroids(signals: DataFrame) -> list[np.ndarray]:
    """Fit up to three k-means centroids, sorted by increasing scarcity."""
    points = checkpointed(
        signals.select(array_to_vector(array(*_SIGNALS)).alias("features"))
    )
    if points.isEmpty():
        return [np.zeros(len(_SIGNALS))]
    model = KMeans(k=max(REGIMES), seed=0, maxIter=50, tol=1e-2).fit(points)
    return sorted(model.clusterCenters(), key=np.sum)


def _centroid_similarity(centroid: np.ndarray) -> Column:
    squared_diffs = [
        (col(name) - float(mean)) ** 2 for name, mean in zip(_SIGNALS, centroid)
    ]
    return exp(-sum(squared_diffs, lit(0.0)))
