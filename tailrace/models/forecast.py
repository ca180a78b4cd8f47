"""A day-ahead forecast of every node's half-hourly prices.

A single linear model is shared by all nodes. It predicts the change in compressed price from the
same period on the previous day, using features that are also differences. It therefore generalises
to new nodes and price levels, and predicts no change when there is no training data.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_compact,
    avg,
    col,
    collect_list,
    element_at,
    expr,
    isnotnull,
    lag,
    transform,
    unix_date,
)

from tailrace.cleaning.prices import PRICE, PRICE_KEY, day_slots, select_prices
from tailrace.functions.stats import array_mean
from tailrace.market import NZ, Market
from tailrace.models import features
from tailrace.models.linear import fit_least_squares
from tailrace.operators.slots import CURVE
from tailrace.session import run_concurrently, in_scratch

LEVEL_DAYS = 7
SHAPE_DAYS = 14


def forecast_day_ahead(
    curves: DataFrame, lakes: DataFrame, since: date, market: Market = NZ
) -> DataFrame:
    """Train on dates before `since`, then forecast remaining periods with a previous-day price."""
    tasks = [
        partial(in_scratch, df) for df in (curves, features.compute_lake_surplus(lakes))
    ]
    node_days = features.with_lake_surplus(
        *run_concurrently(curves.sparkSession, *tasks)
    )
    calendar = features.calendar_features("trading_date")
    node_days = node_days.withColumns(calendar)

    train_df = _build_features(node_days.where(col("trading_date") < since), market)
    feature_columns = ["surprise", "drift", "shape", "lake_surplus", *calendar]
    predicted_change = fit_least_squares(
        train_df, feature_columns, features.compress(col(PRICE)) - col("previous")
    )

    lookback_start = since - timedelta(days=max(LEVEL_DAYS, SHAPE_DAYS))
    forecast = features.decompress(col("previous") + predicted_change)
    return select_prices(
        _build_features(select_prices(node_days, since=lookback_start), market),
        since=since,
    ).select(
        *PRICE_KEY,
        col(PRICE).alias("actual_price"),
        "previous_price",
        features.clamp(forecast, *market.price_range).alias("forecast_price"),
    )


def _build_features(node_days: DataFrame, market: Market) -> DataFrame:
    """Build lag and rolling features for each period that has a previous-day price.

    A day's `level` is its mean compressed price, and a period's `shape` is its recent mean offset
    from that level. Windows run over daily rows, which are only then unpacked into periods.
    """
    node_window = Window.partitionBy("poc").orderBy("day")
    level = col("level")
    period = col("trading_period")
    history_features = {
        "previous_day": lag("day").over(node_window),
        "previous_curve": lag(CURVE).over(node_window),
        "previous_level": lag(level).over(node_window),
        "usual_level": avg(level).over(node_window.rangeBetween(-LEVEL_DAYS, -1)),
        "shapes": collect_list("above_level").over(
            node_window.rangeBetween(-SHAPE_DAYS, -1)
        ),
    }
    consecutive_days = (
        node_days.withColumn("day", unix_date("trading_date"))
        .withColumn("compressed", transform(CURVE, features.compress))
        .withColumn("level", array_mean(array_compact("compressed")))
        .withColumn("above_level", transform("compressed", lambda price: price - level))
        .withColumns(history_features)
        .where("previous_day = day - 1")
    )
    return (
        day_slots(market)
        .unpack(consecutive_days)
        .withColumn("previous_price", element_at("previous_curve", period))
        .where(isnotnull("previous_price"))
        .withColumn("previous", features.compress(col("previous_price")))
        .withColumn("shape", _mean_shape())
        .withColumn("surprise", expr("previous - previous_level - shape"))
        .withColumn("drift", expr("previous_level - usual_level"))
    )


def _mean_shape() -> Column:
    """Average a period's `shapes`. Unrolled because Spark's higher-order functions lack codegen."""
    values = [
        f"get(get(shapes, {day}), trading_period - 1)" for day in range(SHAPE_DAYS)
    ]
    sum_expr = " + ".join(f"coalesce({value}, 0)" for value in values)
    count_expr = " + ".join(f"int({value} IS NOT NULL)" for value in values)
    return expr(f"({sum_expr}) / ({count_expr})")
