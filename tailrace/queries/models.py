"""Statistical and ML models. Predictors train before `RECENT_SINCE` and score from that date on."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.analytics.summaries import monthly_means
from tailrace.cleaning.prices import select_prices
from tailrace.market import RECENT_SINCE
from tailrace.models import (
    baseline,
    fits,
    forecast,
    regimes,
    shapes,
    spike_risk,
    suspects,
)
from tailrace.queries.cleaning import clean_prices, grid_points
from tailrace.queries.inputs import (
    read_daily_means,
    read_daily_lake_storage,
    read_price_curves,
)
from tailrace.queries.storage import national_storage
from tailrace.session import in_scratch


def spike_free_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's yearly baseline price and dispersion, excluding outliers."""
    return baseline.compute_baseline_prices(read_price_curves(spark, data_dir))


def node_loss_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly linear regression of each node's price on the northern benchmark price."""
    return fits.fit_loss_factors(in_scratch(read_price_curves(spark, data_dir)))


def storage_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each node's monthly price against storage, with estimates at low and high storage."""
    monthly_df = monthly_means(read_daily_means(spark, data_dir))
    return fits.fit_storage_response(monthly_df, national_storage(spark, data_dir))


def node_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nodes by the shape of their recent daily price curve."""
    return shapes.cluster_daily_shapes(
        select_prices(clean_prices(spark, data_dir), since=RECENT_SINCE)
    )


def day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recent half-hourly prices with their day-ahead forecasts."""
    curves_df = read_price_curves(spark, data_dir)
    storage_df = read_daily_lake_storage(spark, data_dir)
    return forecast.forecast_day_ahead(curves_df, storage_df, RECENT_SINCE)


def spike_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the day-ahead spike probability for each recent node-day."""
    prices_df = clean_prices(spark, data_dir)
    storage_df = read_daily_lake_storage(spark, data_dir)
    return spike_risk.predict_spike_probabilities(prices_df, storage_df, RECENT_SINCE)


def suspect_price_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect prices that pass validation but look like errors or unknown placeholders."""
    return suspects.detect_price_anomalies(
        read_price_curves(spark, data_dir), grid_points(spark, data_dir)
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each trading day as surplus, normal supply or scarcity."""
    return regimes.classify_market_regimes(
        read_daily_means(spark, data_dir), national_storage(spark, data_dir)
    )
