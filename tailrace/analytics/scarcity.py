"""Price response to low hydro storage.

`national` is the output of `national_storage`; `storage_prices` is that of `price_vs_storage`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    inline,
    isnotnull,
    lit,
    ln,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from tailrace.analytics.storage import monthly_storage
from tailrace.cleaning.prices import select_prices
from tailrace.functions.stats import pearson
from tailrace.market import NZ, Market
from tailrace.operators.joins import join_as_of
from tailrace.operators.runs import find_consecutive_runs

_STORAGE = "storage_pct_of_mean"


def price_vs_storage(monthly: DataFrame, national: DataFrame) -> DataFrame:
    """Inner join monthly benchmark prices with monthly storage."""
    return monthly.join(monthly_storage(national), "month")


def storage_band_prices(storage_prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Average the northern benchmark's monthly price by storage band: low, normal or high."""
    price_col = market.north.price_column
    storage = col(_STORAGE)
    band = (
        when(storage < market.low_storage_pct, "low")
        .when(storage > market.high_storage_pct, "high")
        .otherwise("normal")
    )
    return (
        storage_prices.where(isnotnull(price_col) & isnotnull(storage))
        .groupBy(band.alias("band"))
        .agg(
            count("*").alias("months"),
            avg(price_col).alias("avg_price"),
            avg(storage).alias("avg_storage_pct"),
        )
    )


def storage_correlations(storage_prices: DataFrame, market: Market = NZ) -> DataFrame:
    """Correlate storage with the northern price, the log of the southern price and the spread."""
    north_col = market.north.price_column
    south_col = market.south.price_column
    measures = {
        north_col: col(north_col),
        f"log_{south_col}": when(col(south_col) > 0, ln(south_col)),
        "north_south_spread": col("north_south_spread"),
    }
    correlations = []
    for name, measure in measures.items():
        storage = when(isnotnull(measure), col(_STORAGE))
        value = when(isnotnull(_STORAGE), measure)
        correlations.append(
            struct(
                lit(name).alias("measure"),
                count(value).alias("months"),
                pearson(storage, value).alias("correlation"),
            )
        )
    return storage_prices.agg(array(*correlations).alias("findings")).select(
        inline("findings")
    )


def spread_reversals(storage_prices: DataFrame) -> DataFrame:
    """Average the island spread and storage by year; `reversed` flags a higher southern price."""
    return (
        storage_prices.where(isnotnull("north_south_spread"))
        .groupBy(year("month").alias("year"))
        .agg(
            count("*").alias("months"),
            avg("north_south_spread").alias("avg_spread"),
            avg(_STORAGE).alias("avg_storage_pct"),
        )
        .withColumn("reversed", col("avg_spread") < 0)
    )


def low_storage_episodes(
    national: DataFrame, daily: DataFrame, market: Market = NZ
) -> DataFrame:
    """Find runs of consecutive low-storage days, with northern benchmark price statistics."""
    north = select_prices(daily, [market.north.node]).withColumnRenamed(
        "trading_date", "date"
    )
    low_storage = national.where(col("pct_of_mean") < market.low_storage_pct)
    joined = low_storage.join(north, "date", "left").select(
        "date",
        col("pct_of_mean").alias("min_pct"),
        isnotnull("avg_price").cast("bigint").alias("priced_days"),
        col("avg_price").alias("total"),
        coalesce("spike_periods", lit(0)).alias("spike_periods"),
    )
    aggregations = {
        "min_pct": F.min,
        "priced_days": F.sum,
        "total": F.sum,
        "spike_periods": F.sum,
    }
    return find_consecutive_runs(joined, [], unix_date("date"), aggregations).select(
        date_from_unix_date("run_first").alias("first_day"),
        date_from_unix_date("run_last").alias("last_day"),
        col("run_length").cast("int").alias("days"),
        "min_pct",
        "priced_days",
        try_divide("total", "priced_days").alias("avg_price"),
        "spike_periods",
    )


def with_latest_storage(daily: DataFrame, national: DataFrame) -> DataFrame:
    """As-of join national storage to each trading date and add its age, with no staleness limit."""
    storage = national.select(
        col("date").alias("storage_date"), "storage_mm3", "pct_of_mean"
    )
    joined = join_as_of(daily, storage, "trading_date", "storage_date")
    return joined.withColumn("age_days", datediff("trading_date", "storage_date"))
