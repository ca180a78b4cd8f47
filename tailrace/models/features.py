"""Features shared by the models. All are point-in-time: none uses data after its own date."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    cos,
    date_add,
    date_sub,
    dayofyear,
    greatest,
    least,
    lit,
    sin,
    sinh,
    try_divide,
    weekday,
)

from tailrace.operators.joins import join_as_of

# In currency units. `compress` is roughly logarithmic well above this price and linear below it.
PRICE_SCALE = 20.0


def compress(price: Column) -> Column:
    """Apply an asinh transform, which dampens spikes and, unlike log, accepts prices <= 0."""
    return asinh(price / PRICE_SCALE)


def decompress(compressed: Column) -> Column:
    """Invert `compress`."""
    return sinh(compressed) * PRICE_SCALE


def calendar_features(date_column: str) -> dict[str, Column]:
    """Build weekend flags for a date and the previous day, and a cyclical day-of-year encoding."""
    angle = dayofyear(date_column) * (2 * math.pi / 365.25)
    return {
        "weekend": (weekday(date_column) >= 5).cast("double"),
        "after_weekend_day": (weekday(date_sub(date_column, 1)) >= 5).cast("double"),
        "year_sine": sin(angle),
        "year_cosine": cos(angle),
    }


def compute_lake_surplus(lakes: DataFrame) -> DataFrame:
    """Compute the reporting lakes' fractional storage surplus, keyed by the next day (`known_on`).

    Each lake is compared with its own expanding mean. The published percentage of normal would
    leak future data, since its normals include later years.
    """
    expanding_window = Window.partitionBy("site_code").orderBy("date")
    return (
        lakes.where(F.abs("storage_mm3") < math.inf)
        .withColumn("usual", avg("storage_mm3").over(expanding_window))
        .groupBy(date_add("date", 1).alias("known_on"))
        .agg(
            (try_divide(F.sum("storage_mm3"), F.sum("usual")) - 1).alias("lake_surplus")
        )
    )


def with_lake_surplus(df: DataFrame, surplus: DataFrame) -> DataFrame:
    """Add `lake_surplus` as of each trading date, clamped to [-1, 1] and defaulting to 0."""
    clamped_surplus = clamp(coalesce("lake_surplus", lit(0.0)), -1.0, 1.0)
    joined = join_as_of(df, surplus, "trading_date", "known_on")
    return joined.withColumn("lake_surplus", clamped_surplus).drop("known_on")


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return least(greatest(value, lit(low)), lit(high))
