"""Predict the probability of a price spike on a node's next trading day."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, lag, unix_date

from tailrace.analytics.summaries import is_spike
from tailrace.cleaning.prices import NODE_DAY_KEY, PRICE, select_prices
from tailrace.market import NZ, Market
from tailrace.models import features
from tailrace.models.linear import fit_logistic_regression
from tailrace.session import checkpointed, run_concurrently

_HISTORY_FEATURES = ("previous_level", "previous_peak", "week_level", "spike_rate")


def predict_spike_probabilities(
    prices: DataFrame, lakes: DataFrame, since: date, market: Market = NZ
) -> DataFrame:
    """Train a logistic regression on node-days before `since` and score those on or after it.

    Only node-days with prices on the previous day are included. `spiked` is the observed label.
    """
    feature_dfs = _with_history_features(prices, market), features.compute_lake_surplus(
        lakes
    )
    tasks = [partial(checkpointed, df) for df in feature_dfs]
    node_days = features.with_lake_surplus(
        *run_concurrently(prices.sparkSession, *tasks)
    )
    calendar = features.calendar_features("trading_date")
    examples = checkpointed(node_days.withColumns(calendar))
    train_df = examples.where(col("trading_date") < since)
    probability = fit_logistic_regression(
        train_df, [*_HISTORY_FEATURES, "lake_surplus", *calendar], "spiked"
    )
    scoring_df = select_prices(examples, since=since)
    return scoring_df.select(
        *NODE_DAY_KEY, "spiked", probability.alias("spike_probability")
    )


def _with_history_features(prices: DataFrame, market: Market) -> DataFrame:
    node_days = prices.groupBy(*NODE_DAY_KEY).agg(
        unix_date("trading_date").alias("day"),
        bool_or(is_spike(market)).alias("spiked"),
        features.compress(avg(PRICE)).alias("level"),
        features.compress(F.max(PRICE)).alias("peak"),
    )
    node_window = Window.partitionBy("poc").orderBy("day")
    return node_days.select(
        *NODE_DAY_KEY,
        "spiked",
        (col("day") - lag("day").over(node_window)).alias("days_since_priced"),
        lag("level").over(node_window).alias("previous_level"),
        lag("peak").over(node_window).alias("previous_peak"),
        avg("level").over(node_window.rangeBetween(-7, -1)).alias("week_level"),
        avg(col("spiked").cast("int"))
        .over(node_window.rangeBetween(-30, -1))
        .alias("spike_rate"),
    ).where("days_since_priced = 1")
