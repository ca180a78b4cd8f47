"""Price trends per node: rolling volatility and change point detection.

Window partitions hold one row per day or month for a node, so the date range bounds their size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, stddev_samp, unix_date

from tailrace.functions.stats import RELATIVE_TOLERANCE
from tailrace.operators.ranking import first_per_key


def rolling_volatility(daily: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the rolling mean and sample standard deviation of each node's daily means.

    The window covers `window_days` calendar days, up to and including each date.
    """
    window = (
        Window.partitionBy("poc").orderBy("day_number").rangeBetween(1 - window_days, 0)
    )
    return daily.withColumn("day_number", unix_date("trading_date")).select(
        "poc",
        "trading_date",
        "avg_price",
        count("*").over(window).alias("window_days"),
        avg("avg_price").over(window).alias("rolling_mean"),
        stddev_samp("avg_price").over(window).alias("rolling_stddev"),
    )


def level_shifts(monthly: DataFrame, min_months: int = 6) -> DataFrame:
    """Find the month that best splits each node's history into two price levels.

    Minimising the within-segment sum of squares is equivalent to maximising the between-segment
    sum of squares, so running sums can score all splits in one pass. Ties go to the earliest month.
    """
    node_window = Window.partitionBy("poc")
    prior_window = node_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    n_before = col("months_before")
    n_after = col("months_after")
    splits = monthly.select(
        "poc",
        col("month").alias("shift_month"),
        count("*").over(prior_window).alias("months_before"),
        (count("*").over(node_window) - count("*").over(prior_window)).alias(
            "months_after"
        ),
        F.sum("avg_price").over(prior_window).alias("total_before"),
        F.sum("avg_price").over(node_window).alias("total"),
    )
    candidates = splits.where(
        (n_before >= min_months) & (n_after >= min_months)
    ).select(
        "poc",
        "shift_month",
        n_before,
        n_after,
        (col("total_before") / n_before).alias("price_before"),
        ((col("total") - col("total_before")) / n_after).alias("price_after"),
    )
    weight = sqrt(n_before * n_after / (n_before + n_after))
    score = weight * F.abs(col("price_after") - col("price_before"))
    tolerance = (
        weight * (F.abs("price_before") + F.abs("price_after")) * RELATIVE_TOLERANCE
    )
    flagged = candidates.withColumn(
        "is_best", score + tolerance >= F.max(score).over(node_window)
    )
    return first_per_key(
        flagged.where("is_best").drop("is_best"), ["poc"], ["shift_month"]
    )
