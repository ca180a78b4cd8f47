"""Tests for models on synthetic market data with known ground truth, scored on held-out dates."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tailrace.models.baseline import compute_baseline_prices
from tailrace.models.forecast import forecast_day_ahead
from tailrace.models.linear import fit_least_squares
from tailrace.models.regimes import classify_market_regimes
from tailrace.models.shapes import cluster_daily_shapes
from tailrace.models.spike_risk import predict_spike_probabilities
from tailrace.models.suspects import detect_price_anomalies, with_peer_medians
from tailrace.session import create_local_dataframe
from tests.builders import (
    TRADING_DATE,
    NORTH,
    SOUTH,
    make_price_curves_df,
    day,
    make_grid_points_df,
    make_lake_storage_df,
    make_prices_df,
    values,
)

PERIODS = range(1, 49)
NODES = [f"AAA{number:04}" for number in range(12)]


def make_noisy_prices(num_days, nodes, noise_sigma):
    """Generate prices with an evening peak and independent noise, keyed by (date, period, node)."""
    rng = random.Random(6)
    return {
        (day(n), period, node): (90 - 40 * math.sin(period / 8))
        * rng.lognormvariate(0, noise_sigma)
        for n in range(num_days)
        for period in PERIODS
        for node in nodes
    }


def to_price_rows(prices):
    return [(*key, price) for key, price in prices.items()]


def make_storage_corrupted_after(spark, last_valid_date):
    """Build slowly increasing lake storage readings with extreme values after `last_valid_date`."""
    readings = [
        (day(n), 100 + n if day(n) <= last_valid_date else 9e9) for n in range(1, 200)
    ]
    return make_lake_storage_df(
        spark, [("AAA", *reading) for reading in [(TRADING_DATE, math.nan), *readings]]
    )


def test_least_squares_fits_linear_target_with_constant_feature(spark):
    df = spark.range(200).selectExpr(
        "sin(id) AS a", "cos(id * 3) AS b", "1D AS constant"
    )
    label = expr("4 + 2 * a - 3 * b")
    prediction = fit_least_squares(df, ["a", "b", "constant"], label)
    assert df.agg(F.max(F.abs(prediction - label))).first()[0] < 1e-3


def test_forecast_beats_previous_day_baseline_without_data_leakage(spark):
    holdout_start, cutoff_date = day(30), day(35)
    prices = make_noisy_prices(40, NODES[:3], 0.2) | {
        (day(32), 1, NODES[0]): -50,
        (TRADING_DATE, 1, NODES[0]): 0,
    }
    del prices[day(33), 7, NODES[0]]

    def run_forecast(prices, last_valid_date):
        curves_df = make_price_curves_df(spark, to_price_rows(prices))
        return values(
            forecast_day_ahead(
                curves_df,
                make_storage_corrupted_after(spark, last_valid_date),
                holdout_start,
            )
        )

    rows = run_forecast(prices, day(200))
    assert len(rows) == 10 * 48 * 3 - 2
    actual, baseline, predicted = np.array([row[3:] for row in rows]).T
    assert abs(predicted - actual).mean() < 0.85 * abs(baseline - actual).mean()

    perturbed_prices = {
        key: price * (9 if key[0] >= cutoff_date else 1)
        for key, price in prices.items()
    }
    perturbed_forecasts = [
        row[-1]
        for row in run_forecast(perturbed_prices, day(-1, cutoff_date))
        if row[0] <= cutoff_date
    ]
    assert perturbed_forecasts == pytest.approx(
        [row[-1] for row in rows if row[0] <= cutoff_date]
    )


def test_spike_model_ranks_spike_days_higher_without_data_leakage(spark):
    rng = random.Random(7)
    holdout_start = day(100)
    cutoff_date = day(120)
    prices = {}
    for n in range(160):
        base_price, spike_probability = (250, 0.5) if n // 20 % 2 else (60, 0.03)
        prices |= {(day(n), 1, node): base_price for node in NODES}
        prices |= {
            (day(n), 2, node): 900 if rng.random() < spike_probability else base_price
            for node in NODES
        }

    def score_spike_risk(prices, last_valid_date):
        prices_df = make_prices_df(spark, to_price_rows(prices))
        return values(
            predict_spike_probabilities(
                prices_df,
                make_storage_corrupted_after(spark, last_valid_date),
                holdout_start,
            )
        )

    rows = score_spike_risk(prices, day(200))
    spike_scores, non_spike_scores = (
        np.array([row[3] for row in rows if row[2] == label]) for label in (True, False)
    )
    assert len(rows) == 60 * len(NODES)
    assert (spike_scores[:, None] > non_spike_scores).mean() > 0.65

    perturbed_prices = {
        key: 5000 if key[0] >= cutoff_date else price for key, price in prices.items()
    }
    perturbed_scores = [
        row[3]
        for row in score_spike_risk(perturbed_prices, day(-1, cutoff_date))
        if row[1] <= cutoff_date
    ]
    assert perturbed_scores == pytest.approx(
        [row[3] for row in rows if row[1] <= cutoff_date], abs=1e-6
    )


def test_baseline_removes_outliers_masked_by_larger_outliers(spark):
    prices = [*[9, 11] * 20, 40, 300, 9000]
    curves_df = make_price_curves_df(
        spark, [(TRADING_DATE, n, NORTH, price) for n, price in enumerate(prices, 1)]
    )
    assert values(compute_baseline_prices(curves_df)) == [(NORTH, 2026, 43, 40, 10, 1)]


def test_nodes_cluster_by_shape_regardless_of_price_level(spark):
    rng = random.Random(8)
    rows = [
        (
            TRADING_DATE,
            period,
            node,
            (n + 1) * (30 if (period - 1) // 12 == n % 4 else 10 + rng.random()),
        )
        for n, node in enumerate(NODES)
        for period in PERIODS
    ]
    excluded_rows = [
        (TRADING_DATE, 1, NORTH, 5),
        *[(TRADING_DATE, period, SOUTH, -5) for period in PERIODS],
    ]
    assignments = values(
        cluster_daily_shapes(make_prices_df(spark, rows + excluded_rows))
    )
    assert [row[2] for row in assignments] == [0, 1, 2, 3] * 3

    hourly_prices = np.array([row[3] for row in rows]).reshape(3, 4, 24, 2).mean(axis=3)
    shapes = hourly_prices / hourly_prices.mean(axis=2, keepdims=True)
    distances = np.linalg.norm(shapes - shapes.mean(axis=0), axis=2)
    assert [row[3] for row in assignments] == pytest.approx(distances.ravel())


def test_identical_shapes_form_single_cluster(spark):
    rows = [
        (TRADING_DATE, p, node, p * (n + 0.1))
        for n, node in enumerate(NODES)
        for p in PERIODS
    ]
    assert set(
        values(cluster_daily_shapes(make_prices_df(spark, rows)), "cluster")
    ) == {0}


def test_peer_medians_are_exact_for_large_groups(spark):
    num_nodes, num_days = 600, 30
    prices = (
        np.random.default_rng(1).integers(0, 10**6, (num_nodes, num_days)).astype(float)
    )
    price_rows = [
        (day(d - 9), 1, f"N{n:03}", price) for (n, d), price in np.ndenumerate(prices)
    ]
    grid_points = [
        (f"N{n:03}", f"I{n // 300}", f"R{n // 100}") for n in range(num_nodes)
    ]
    medians_df = with_peer_medians(
        make_price_curves_df(spark, price_rows), make_grid_points_df(spark, grid_points)
    )
    rows = values(
        medians_df.selectExpr(
            "poc", "trading_date", "array(region, island, market) AS m"
        )
    )
    medians = np.array([[curve[0] for curve in row[2]] for row in rows]).reshape(
        num_nodes, num_days, 3
    )
    for level, group_size in enumerate([100, 300, 600]):
        expected = np.quantile(
            prices.reshape(-1, group_size, num_days), 0.5, axis=1, method="lower"
        )
        assert np.array_equal(medians[:, :, level], expected.repeat(group_size, axis=0))


@pytest.mark.parametrize("partitions", [1, 7])
def test_anomaly_detection_flags_data_errors_but_not_spikes_or_congestion(
    spark, settings, partitions
):
    settings("spark.sql.shuffle.partitions", partitions)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    nodes = [f"BBB{number:04}" for number in range(30)]
    prices = make_noisy_prices(10, nodes, 0.02)
    for node in nodes:
        prices[day(2), 36, node] *= 30
    for node in nodes[:5]:
        prices[day(6), 16, node] *= 4
    prices |= {(day(3), 10, nodes[0]): 125, (day(3), 10, nodes[20]): 9999}
    prices |= {(day(4), 20, nodes[29]): -9999, (day(400), 1, NORTH): 70}
    prices |= {(day(5), period, nodes[2]): 88 for period in PERIODS}
    grid_points = [
        (node, "NI", f"R{n // 5}" if n < 20 else None)
        for n, node in enumerate(nodes[:25])
    ]

    curves_df = make_price_curves_df(spark, to_price_rows(prices))
    anomalies_df = detect_price_anomalies(
        curves_df, make_grid_points_df(spark, grid_points)
    )
    assert Counter(
        values(anomalies_df, "trading_date", "poc", "reason", "compared_with")
    ) == {
        (day(3), nodes[0], "far_above", "region"): 1,
        (day(3), nodes[20], "far_above", "island"): 1,
        (day(4), nodes[29], "far_below", "market"): 1,
        (day(5), nodes[2], "flat_day", "region"): 48,
    }


def test_classifier_recovers_synthetic_market_regimes(spark):
    rng = random.Random(9)
    regime_params = {
        "surplus": (30, 0.8, 125),
        "normal": (80, 0.95, 100),
        "scarcity": (260, 1.2, 60),
    }
    expected = {day(n): list(regime_params)[n // 40 % 3] for n in range(360)}
    price_rows, storage_rows = [], []
    for trading_date, regime in expected.items():
        price, south_price_ratio, storage = (
            x * rng.lognormvariate(0, 0.05) for x in regime_params[regime]
        )
        price_rows += [
            (NORTH, trading_date, price),
            (SOUTH, trading_date, price * south_price_ratio),
        ][: 1 if trading_date.day == 9 else 2]
        storage_rows += [(trading_date, storage, storage)] * (trading_date.day != 20)
    regimes_df = classify_market_regimes(
        create_local_dataframe(
            spark, price_rows, "poc STRING, trading_date DATE, avg_price DOUBLE"
        ),
        create_local_dataframe(
            spark, storage_rows, "date DATE, storage_mm3 DOUBLE, pct_of_mean DOUBLE"
        ),
    )
    predicted = dict(values(regimes_df, "trading_date", "regime"))
    assert predicted.keys() == expected.keys()
    assert (
        np.mean(
            [
                predicted[trading_date] == expected[trading_date]
                for trading_date in expected
            ]
        )
        > 0.95
    )
