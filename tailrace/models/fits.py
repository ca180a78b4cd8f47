"""Per-node linear regressions, computed as grouped aggregates so all are fitted in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, exp, isnotnull, ln, year

from tailrace.analytics.premiums import join_benchmark_prices
from tailrace.analytics.storage import monthly_storage
from tailrace.cleaning.prices import PRICE
from tailrace.functions.stats import intercept, pearson, slope
from tailrace.market import NZ, Market


def fit_loss_factors(curves: DataFrame, market: Market = NZ) -> DataFrame:
    """Regress each node's price on the northern benchmark price, per year.

    The slope captures effects proportional to price, such as transmission losses; the intercept is
    a fixed offset.
    """
    pairs = join_benchmark_prices(curves, market.north.node, market).where(
        col("poc") != market.north.node
    )
    return pairs.groupBy("poc", year("trading_date").alias("year")).agg(
        count("*").alias("periods"),
        slope("benchmark_price", PRICE).alias("loss_factor"),
        intercept("benchmark_price", PRICE).alias("intercept"),
        (pearson("benchmark_price", PRICE) ** 2).alias("r_squared"),
    )


def fit_storage_response(
    monthly_prices: DataFrame,
    national_storage: DataFrame,
    min_months: int = 3,
    market: Market = NZ,
) -> DataFrame:
    """Regress each node's log monthly price on storage; predict prices at low and high storage."""
    storage_column = "storage_pct_of_mean"
    log_price = ln("avg_price")
    regressions = (
        monthly_prices.where(col("avg_price") > 0)
        .join(
            monthly_storage(national_storage).where(isnotnull(storage_column)), "month"
        )
        .groupBy("poc")
        .agg(
            count("*").alias("months"),
            slope(storage_column, log_price).alias("slope"),
            intercept(storage_column, log_price).alias("intercept"),
            pearson(storage_column, log_price).alias("correlation"),
        )
    )
    predictions = {
        f"price_at_{storage_pct}": exp(col("intercept") + col("slope") * storage_pct)
        for storage_pct in (market.low_storage_pct, market.high_storage_pct)
    }
    is_valid_fit = (col("months") >= min_months) & isnotnull("slope")
    return regressions.where(is_valid_fit).withColumns(predictions)
