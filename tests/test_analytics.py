"""Tests for the analytics queries, using inputs small enough to verify by hand."""

import bisect
import random
from datetime import date

import pytest

from tailrace.analytics import (
    extremes,
    premiums,
    profiles,
    storage,
    summaries,
    valuation,
    zones,
)
from tests.builders import (
    TRADING_DATE,
    LONG_DAY,
    NORTH,
    OTHER,
    SHORT_DAY,
    SOUTH,
    make_price_curves_df,
    day,
    make_grid_points_df,
    make_lake_storage_df,
    make_prices_df,
    values,
)


def test_p95_is_an_observed_price_for_any_day_length(spark):
    rows = [
        (day(n), period, NORTH, period)
        for n in (1, 46, 48, 50)
        for period in range(1, n + 1)
    ]
    daily_df = summaries.daily_node_prices(make_price_curves_df(spark, rows))
    assert values(daily_df, "periods", "p95_price") == [
        (1, 1),
        (46, 44),
        (48, 46),
        (50, 48),
    ]


def test_spike_threshold_is_exclusive_and_peak_ties_use_earliest_period(spark):
    rows = [
        (TRADING_DATE, 2, NORTH, 500),
        (TRADING_DATE, 9, NORTH, 501),
        (TRADING_DATE, 30, NORTH, 501),
    ]
    daily_df = summaries.daily_node_prices(make_price_curves_df(spark, rows))
    assert values(daily_df, "spike_periods", "peak_period") == [(2, 9)]


def test_monthly_average_weights_days_equally_and_missing_benchmark_is_null(spark):
    rows = [
        (TRADING_DATE, 1, NORTH, 10),
        *[(day(1), period, NORTH, 30) for period in (1, 2, 3)],
    ]
    daily_df = summaries.daily_benchmark_prices(
        make_price_curves_df(spark, [*rows, (TRADING_DATE, 1, OTHER, 99)])
    )
    monthly_df = summaries.monthly_benchmark_prices(daily_df)
    assert values(monthly_df) == [
        (TRADING_DATE.replace(day=1), 20, 0, None, None, None)
    ]


def test_repeated_dst_hour_aggregates_into_one_bucket(spark):
    prices_df = make_prices_df(
        spark, [(LONG_DAY, 5, NORTH, 10), (LONG_DAY, 7, NORTH, 30)]
    )
    assert values(profiles.hourly_profile(prices_df, LONG_DAY)) == [("Autumn", 2, 20)]


def test_premiums_exclude_periods_without_benchmark_price(spark):
    rows = [
        (TRADING_DATE, 1, NORTH, 100),
        (TRADING_DATE, 1, OTHER, 107),
        (TRADING_DATE, 2, OTHER, 900),
        (day(1), 1, SOUTH, 5),
    ]
    grid_df = make_grid_points_df(spark, [(NORTH, "NI", "Harbour")])
    assert values(
        premiums.node_premium(make_price_curves_df(spark, rows), grid_df, TRADING_DATE)
    ) == [
        (OTHER, 107, 7, 1, None, None),
        (NORTH, 100, 0, 1, "NI", "Harbour"),
    ]


def test_national_storage_skips_incomplete_days_and_averages_by_day_of_year(spark):
    totals = {date(2023, 3, 1): 10, date(2024, 2, 29): 30, date(2024, 6, 1): 0}
    rows = [
        (site, reading_date, total / 2)
        for reading_date, total in totals.items()
        for site in ("AAA", "BBB")
    ]
    national_df = storage.national_storage(
        make_lake_storage_df(spark, [*rows, ("AAA", date(2025, 3, 1), 999)])
    )
    assert [row[1:] for row in values(national_df)] == [
        (10, 20, 50),
        (30, 20, 150),
        (0, 0, None),
    ]


def test_days_remaining_is_null_unless_storage_is_decreasing(spark):
    rows = [("AAA", day(0), 156), ("AAA", day(28), 100), ("AAA", day(56), 128)]
    actual = values(storage.drawdown(make_lake_storage_df(spark, rows)))
    assert [row[3:] for row in actual] == [(None, None), (-2, 50), (1, None)]


def test_spike_episode_spans_end_of_short_dst_day(spark):
    next_day = day(1, SHORT_DAY)
    spikes = [
        (SHORT_DAY, 46, 600),
        (SHORT_DAY, 47, 9000),
        (next_day, 1, 800),
        (next_day, 3, 501),
    ]
    prices_df = make_prices_df(
        spark,
        [
            (trading_date, period, NORTH, price)
            for trading_date, period, price in spikes
        ],
    )
    episodes = values(
        extremes.spike_episodes(prices_df), "periods", "peak_price", "avg_price"
    )
    assert episodes == [(1, 501, 501), (2, 800, 700)]


def test_top_prices_break_ties_by_earliest_date_and_period(spark):
    rows = [(day(n), period, NORTH, 5) for n in range(6) for period in (1, 2)]
    top_df = extremes.top_prices(
        make_price_curves_df(spark, [*rows, (day(5), 3, NORTH, 6)]), count=3
    )
    actual = values(top_df, "price_rank", "trading_date", "trading_period")
    assert actual == [(1, day(5), 3), (2, day(0), 1), (3, day(0), 2)]


def test_approx_quantiles_are_within_rank_error_bound(spark):
    rng = random.Random(5)
    keys = [(day(n), period, NORTH) for n in range(700) for period in range(1, 49)]
    rows = [
        (*key, rng.lognormvariate(4, 1)) for key in [*keys, (TRADING_DATE, 1, OTHER)]
    ]
    estimates = extremes.approx_quantiles(make_price_curves_df(spark, rows)).collect()
    assert {row.poc for row in estimates} == {NORTH, OTHER, extremes.WHOLE_MARKET}
    for group, periods, *quantiles in estimates:
        prices = sorted(
            row[3] for row in rows if group in (row[2], extremes.WHOLE_MARKET)
        )
        assert periods == len(prices)
        for probability, price in zip((0.5, 0.95, 0.99), quantiles):
            assert price in prices
            assert (
                abs(bisect.bisect(prices, price) - probability * periods)
                <= periods / 1000 + 1
            )


def test_price_zones_are_connected_components_within_a_region(spark):
    node_prices = {
        "AAA0001": 10,
        "BBB0001": 13,
        "CCC0001": 16,
        "DDD0001": 30,
        "EEE0001": 10,
    }
    rows = [
        (TRADING_DATE, period, *node_price)
        for node_price in node_prices.items()
        for period in range(1, 49)
    ]
    curves_df = make_price_curves_df(spark, rows)
    grid_df = make_grid_points_df(
        spark, [(node, "NI", "Far" if node > "E" else "Near") for node in node_prices]
    )
    actual = values(
        zones.price_zones(curves_df, zones.compare_node_pairs(curves_df, grid_df))
    )
    assert [row[1:] for row in actual] == [
        *[("AAA0001", 3)] * 3,
        ("DDD0001", 1),
        ("EEE0001", 1),
    ]


def test_peak_is_weekday_daytime(spark):
    wednesday, saturday = TRADING_DATE, day(3)
    rows = [
        (wednesday, 14, 10),
        (wednesday, 15, 900),
        (wednesday, 45, 20),
        (saturday, 20, 30),
    ]
    prices_df = make_prices_df(
        spark,
        [(trading_date, period, NORTH, price) for trading_date, period, price in rows],
    )
    (actual,) = values(valuation.quarterly_settlement(prices_df))
    assert actual[2:] == pytest.approx((240, 900, 20, 100, 4, 4 / (91 * 48 + 2)))


def test_battery_arbitrage_requires_buying_before_selling(spark):
    prices_by_date = {day(0): [200, 10, 80, 5], day(1): [90, 50, 10]}
    rows = [
        (trading_date, period, NORTH, price)
        for trading_date in prices_by_date
        for period, price in enumerate(prices_by_date[trading_date], 1)
    ]
    arbitrage_df = valuation.arbitrage_value(
        make_price_curves_df(spark, rows), efficiency=0.5
    )
    assert values(arbitrage_df, "days", "avg_margin", "best_margin") == [(2, 15, 30)]
