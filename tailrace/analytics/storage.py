"""Hydro storage relative to seasonal averages.

`lakes` always has one row per `site_code` and `date`, with a `storage_mm3` column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_add,
    dayofmonth,
    dayofyear,
    greatest,
    isnotnull,
    lit,
    month,
    when,
)

from tailrace.functions.clock import month_start
from tailrace.functions.stats import percent_of

# Daily changes smaller than this are treated as floating-point error from averaging.
_STORAGE_TOLERANCE_MM3 = 1e-9


def national_storage(lakes: DataFrame) -> DataFrame:
    """Compute total daily storage and its percentage of the mean for that day of the year.

    Only days on which every lake reported are used. A missing reading would look like a drought,
    so incomplete days are excluded from both the output and the mean.
    """
    # Referencing the storage column lets Spark reuse the totals' shuffle for the lake count.
    reporting_site = when(isnotnull("storage_mm3"), col("site_code"))
    lake_count = lakes.agg(count_distinct(reporting_site)).scalar()
    daily_totals = lakes.groupBy("date").agg(
        F.sum("storage_mm3").alias("storage_mm3"), count("*").alias("reported")
    )
    seasonal_mean = avg("storage_mm3").over(Window.partitionBy(dayofyear("date")))
    return (
        daily_totals.where(col("reported") == lake_count)
        .select("date", "storage_mm3", seasonal_mean.alias("mean_for_doy"))
        .withColumn(
            "pct_of_mean", F.round(percent_of("storage_mm3", "mean_for_doy"), 1)
        )
    )


def monthly_storage(national: DataFrame) -> DataFrame:
    """Average the daily `pct_of_mean` by month, as `storage_pct_of_mean`."""
    by_month = national.groupBy(month_start("date"))
    return by_month.agg(avg("pct_of_mean").alias("storage_pct_of_mean"))


def lake_storage_vs_normal(lakes: DataFrame) -> DataFrame:
    """Compare each lake's storage with its mean by month and day, avoiding leap-year offsets."""
    day_window = Window.partitionBy("site_code", "month_and_day")
    with_day_key = lakes.withColumn(
        "month_and_day", month("date") * 100 + dayofmonth("date")
    )
    return with_day_key.select(
        "site_code",
        "date",
        "storage_mm3",
        avg("storage_mm3").over(day_window).alias("normal_mm3"),
        count("*").over(day_window).alias("years"),
    ).withColumn("pct_of_normal", percent_of("storage_mm3", "normal_mm3"))


def drawdown(lakes: DataFrame, days: int = 28) -> DataFrame:
    """Compute each lake's mean daily change over the last `days`, and `days_left` at that rate.

    The change is null if there is no reading exactly `days` earlier. `days_left` is null unless
    storage is falling.
    """
    lagged = lakes.select(
        "site_code",
        date_add("date", days).alias("date"),
        col("storage_mm3").alias("earlier"),
    )
    change = (col("storage_mm3") - col("earlier")) / days
    days_left = when(
        change < -_STORAGE_TOLERANCE_MM3, greatest("storage_mm3", lit(0.0)) / -change
    )
    return lakes.join(lagged, ["site_code", "date"], "left").select(
        "site_code",
        "date",
        "storage_mm3",
        change.alias("daily_change_mm3"),
        days_left.alias("days_left"),
    )
