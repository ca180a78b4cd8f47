"""Test storage analytics against hand-calculated results for thresholds, gaps and leap days."""

import math
from datetime import date

import pytest

from tailrace.analytics import scarcity, storage, summaries
from tailrace.models import fits
from tailrace.quality.completeness import find_incomplete_storage_days
from tailrace.session import create_local_dataframe
from tests.builders import (
    NORTH,
    OTHER,
    SOUTH,
    make_price_curves_df,
    day,
    make_lake_storage_df,
    values,
)


def make_monthly_storage_prices_df(spark, rows):
    """Build a monthly DataFrame from (year, storage %, north price, south price, spread) tuples."""
    schema = (
        "month DATE, storage_pct_of_mean DOUBLE, ota2201_price DOUBLE, ben2201_price DOUBLE, "
        "north_south_spread DOUBLE"
    )
    monthly_rows = [
        (date(year, month, 1), *metrics)
        for month, (year, *metrics) in enumerate(rows, 1)
    ]
    return create_local_dataframe(spark, monthly_rows, schema)


def make_national_storage_df(spark, pct_by_date):
    rows = [
        (reading_date, 1000.0, storage_pct)
        for reading_date, storage_pct in pct_by_date.items()
    ]
    return create_local_dataframe(
        spark, rows, "date DATE, storage_mm3 DOUBLE, pct_of_mean DOUBLE"
    )


def test_leap_day_storage_is_compared_only_with_leap_days(spark):
    readings = {
        (2020, 2, 29): 10,
        (2023, 3, 1): 100,
        (2024, 2, 29): 30,
        (2024, 3, 1): 300,
    }
    rows = [
        ("AAA", date(*date_parts), volume) for date_parts, volume in readings.items()
    ]
    lake_storage_df = make_lake_storage_df(spark, [*rows, ("BBB", date(2024, 3, 1), 0)])
    actual = [
        row[3:] for row in values(storage.lake_storage_vs_normal(lake_storage_df))
    ]
    assert actual == [
        (20, 2, 50),
        (200, 2, 50),
        (20, 2, 150),
        (200, 2, 150),
        (0, 1, None),
    ]


def test_normal_storage_band_includes_70_and_115_percent_boundaries(spark):
    rows = [(69.5, 200), (70, 90), (115, 70), (115.5, 20), (None, 999), (10, None)]
    monthly_df = make_monthly_storage_prices_df(
        spark, [(2025, storage_pct, price, 1, 1) for storage_pct, price in rows]
    )
    assert values(scarcity.storage_band_prices(monthly_df)) == [
        ("high", 1, 20, 115.5),
        ("low", 1, 200, 69.5),
        ("normal", 2, 80, 92.5),
    ]


def test_storage_correlations_use_pairwise_complete_months_and_are_null_for_constant_series(
    spark,
):
    rows = [
        (80, 30, 1, 4),
        (90, 10, 10, 4),
        (100, 20, 100, 4),
        (70, None, 0, 4),
        (None, 1, 1, 1),
    ]
    monthly_df = make_monthly_storage_prices_df(spark, [(2025, *row) for row in rows])
    assert values(scarcity.storage_correlations(monthly_df)) == [
        ("log_ben2201_price", 3, pytest.approx(1)),
        ("north_south_spread", 4, None),
        ("ota2201_price", 3, pytest.approx(-0.5)),
    ]


def test_spread_reversals_flags_only_years_with_negative_mean_spread(spark):
    rows = [
        (2023, 60, 5),
        (2023, None, -5),
        (2023, 999, None),
        (2024, None, -1),
        (2025, 9, None),
    ]
    monthly_df = make_monthly_storage_prices_df(
        spark, [(year, storage_pct, 1, 1, spread) for year, storage_pct, spread in rows]
    )
    actual = values(scarcity.spread_reversals(monthly_df))
    assert actual == [(2023, 2, 0, 60, False), (2024, 1, -1, None, True)]


def test_low_storage_episode_ends_at_70_percent_or_missing_day_or_null(spark):
    pct_by_offset = {0: 69.9, 1: 50, 2: 70, 3: 60, 5: 61, 6: None, 7: 62}
    price_rows = [
        (day(0), 1, NORTH, 600),
        (day(0), 2, NORTH, 200),
        (day(1), 1, NORTH, 100),
    ]
    price_rows += [(day(2), 1, NORTH, 9000), (day(3), 1, SOUTH, 9000)]
    daily_df = summaries.daily_benchmark_prices(make_price_curves_df(spark, price_rows))
    episodes_df = scarcity.low_storage_episodes(
        make_national_storage_df(
            spark, {day(offset): pct_by_offset[offset] for offset in pct_by_offset}
        ),
        daily_df,
    )
    single_day_episodes = [
        (day(offset), day(offset), 1, pct_by_offset[offset], 0, None, 0)
        for offset in (3, 5, 7)
    ]
    assert values(episodes_df) == [
        (day(0), day(1), 2, 50, 2, 250, 1),
        *single_day_episodes,
    ]


def test_storage_as_of_join_has_unbounded_lookback_and_ignores_future_readings(spark):
    rows = [(NORTH, day(offset), 1.0) for offset in (0, 1, 4, 1005)]
    daily_df = create_local_dataframe(
        spark, rows, "poc STRING, trading_date DATE, avg_price DOUBLE"
    )
    result_df = scarcity.with_latest_storage(
        daily_df, make_national_storage_df(spark, {day(1): 80, day(5): 90})
    )
    assert [row[3:] for row in values(result_df)] == [
        (None, None, None, None),
        (day(1), 1000, 80, 0),
        (day(1), 1000, 80, 3),
        (day(5), 1000, 90, 1000),
    ]


def test_storage_response_fit_requires_three_months_with_positive_prices(spark):
    months = [date(2025, month, 1) for month in (1, 2, 3, 4)]
    prices_by_node = {
        NORTH: [400, 200, 100, -5],
        OTHER: [50, 50, 50, 50],
        SOUTH: [9, 8, 0, -1],
    }
    rows = [
        (node, month_start, float(price))
        for node in prices_by_node
        for month_start, price in zip(months, prices_by_node[node])
    ]
    monthly_df = create_local_dataframe(
        spark, rows, "poc STRING, month DATE, avg_price DOUBLE"
    )
    national_storage_df = make_national_storage_df(
        spark, dict(zip(months, [70, 85, 100, 130]))
    )
    constant_fit, decay_fit = values(
        fits.fit_storage_response(monthly_df, national_storage_df)
    )
    slope = -math.log(2) / 15
    assert constant_fit == pytest.approx((OTHER, 4, 0, math.log(50), None, 50, 50))
    assert decay_fit == pytest.approx(
        (NORTH, 3, slope, math.log(400) - 70 * slope, -1, 400, 50)
    )


def test_days_with_no_readings_or_before_first_lake_reading_are_incomplete(spark):
    lake_storage_df = make_lake_storage_df(
        spark, [("BBB", day(0), 1), ("BBB", day(2), 1), ("AAA", day(2), 1)]
    )
    actual = values(find_incomplete_storage_days(lake_storage_df))
    assert actual == [(day(0), 1, ["AAA"]), (day(1), 0, ["AAA", "BBB"])]
