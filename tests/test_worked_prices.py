"""Test price analytics against hand-calculated results, covering ties, nulls and edge cases."""

from datetime import date

import pytest

from tailrace.analytics import extremes, premiums, profiles, summaries, trends
from tailrace.models import fits
from tailrace.session import create_local_dataframe
from tests.builders import (
    TRADING_DATE,
    LONG_DAY,
    NORTH,
    OTHER,
    SOUTH,
    make_price_curves_df,
    day,
    make_grid_points_df,
    make_prices_df,
    values,
)

MONTH_START = TRADING_DATE.replace(day=1)


def test_annual_summary_weights_days_equally_shares_tied_ranks_and_picks_earliest_month(
    spark,
):
    rows = [
        (date(2023, 3, 1), 1, NORTH, 500),
        (date(2023, 3, 1), 2, NORTH, 700),
        (date(2023, 3, 2), 1, NORTH, 0),
        (date(2023, 9, 1), 1, NORTH, 300),
        (date(2024, 2, 29), 1, NORTH, 300),
        (date(2025, 1, 1), 1, NORTH, 10),
        (date(2025, 1, 1), 1, SOUTH, 5),
    ]
    daily_df = summaries.daily_benchmark_prices(make_price_curves_df(spark, rows))
    assert values(summaries.annual_summary(daily_df)) == [
        (SOUTH, 2025, 1, 5, 0, date(2025, 1, 1), 5, 1),
        (NORTH, 2023, 3, 300, 1, date(2023, 3, 1), 300, 1),
        (NORTH, 2024, 1, 300, 0, date(2024, 2, 1), 300, 1),
        (NORTH, 2025, 1, 10, 0, date(2025, 1, 1), 10, 3),
    ]


def test_location_rollup_puts_unmatched_nodes_in_null_group_separate_from_totals(spark):
    rows = [
        (TRADING_DATE, 1, NORTH, 100),
        (TRADING_DATE, 2, NORTH, 500),
        (TRADING_DATE, 1, OTHER, 900),
        (TRADING_DATE, 1, SOUTH, 20),
    ]
    grid_rows = [(NORTH, "NI", "Z", "Harbour"), (OTHER, "NI", "Z", None)]
    grid_df = create_local_dataframe(
        spark, grid_rows, "poc STRING, island STRING, zone STRING, region STRING"
    )
    assert values(summaries.location_rollup(make_prices_df(spark, rows), grid_df)) == [
        (MONTH_START, "island", None, None, None, 1, 1, 20, 20, 0),
        (MONTH_START, "island", "NI", None, None, 2, 3, 500, 900, 1),
        (MONTH_START, "market", None, None, None, 3, 4, 380, 900, 1),
        (MONTH_START, "region", None, None, None, 1, 1, 20, 20, 0),
        (MONTH_START, "region", "NI", "Z", None, 1, 1, 900, 900, 1),
        (MONTH_START, "region", "NI", "Z", "Harbour", 1, 2, 300, 500, 0),
        (MONTH_START, "zone", None, None, None, 1, 1, 20, 20, 0),
        (MONTH_START, "zone", "NI", "Z", None, 2, 3, 500, 900, 1),
    ]


def test_profile_extremes_merges_repeated_dst_half_hour_and_breaks_ties_by_earliest_slot(
    spark,
):
    price_by_period = {1: 10, 5: 100, 7: 20, 9: 10, 39: 70, 40: 70}
    rows = [
        (LONG_DAY, period, NORTH, price) for period, price in price_by_period.items()
    ]
    rows += [(day(-1, LONG_DAY), 3, NORTH, 999), (LONG_DAY, 3, SOUTH, 999)]
    result_df = profiles.profile_extremes(make_prices_df(spark, rows), LONG_DAY)
    assert values(result_df) == [("Autumn", "18:00", 70, "00:00", 10)]


def test_regional_premium_shares_tied_ranks_and_ranks_null_region(spark):
    rows = [("A", 1.0), ("A", 5.0), (None, 3.0), ("a", 2.5), ("B", -4.0)]
    node_premiums_df = create_local_dataframe(
        spark, rows, "region STRING, premium_vs_ota DOUBLE"
    )
    assert values(premiums.regional_premium(node_premiums_df)) == [
        (None, 1, 3, 3, 3, 1),
        ("A", 2, 3, 1, 5, 1),
        ("B", 1, -4, -4, -4, 4),
        ("a", 1, 2.5, 2.5, 2.5, 3),
    ]


def test_island_premium_requires_matching_benchmark_price_and_exact_island_code(spark):
    rows = [
        (TRADING_DATE, 1, NORTH, 100),
        (TRADING_DATE, 1, SOUTH, 40),
        (TRADING_DATE, 2, SOUTH, 60),
        (TRADING_DATE, 1, "AAA0001", 7),
    ]
    rows += [
        (TRADING_DATE, 1, OTHER, 50),
        (TRADING_DATE, 2, OTHER, 80),
        (TRADING_DATE, 3, OTHER, 9000),
    ]
    grid_rows = [(NORTH, "NI", None), (OTHER, "SI", None), ("AAA0001", "si", None)]
    result_df = premiums.monthly_island_premium(
        make_price_curves_df(spark, rows), make_grid_points_df(spark, grid_rows)
    )
    assert values(result_df) == [
        (OTHER, MONTH_START, SOUTH, 2, 65, 15),
        (NORTH, MONTH_START, NORTH, 1, 100, 0),
    ]


def test_price_separation_breaks_min_and_max_ties_by_node_code(spark):
    prices_by_period = {
        1: {NORTH: 5, OTHER: 5, SOUTH: 500},
        2: {NORTH: 501, OTHER: 501, SOUTH: -9},
    }
    rows = [
        (TRADING_DATE, period, *node_price)
        for period, prices in prices_by_period.items()
        for node_price in prices.items()
    ]
    assert values(
        premiums.price_separation(
            make_price_curves_df(spark, [*rows, (TRADING_DATE, 3, NORTH, 8)])
        )
    ) == [
        (TRADING_DATE, 1, 3, 5, 500, OTHER, SOUTH, 495, 0),
        (TRADING_DATE, 2, 3, -9, 501, SOUTH, OTHER, 510, 2),
        (TRADING_DATE, 3, 1, 8, 8, NORTH, NORTH, 0, 0),
    ]


@pytest.mark.parametrize(
    ("prices", "curve"),
    [
        ([9, 2, 2], [2] * 14 + [9] * 7),
        (range(1, 21), [1, *range(1, 21)]),
        ([4], [4] * 21),
    ],
)
def test_duration_curve_uses_nearest_rank_percentiles(spark, prices, curve):
    rows = [(day(offset), 1, NORTH, price) for offset, price in enumerate(prices)]
    actual = values(
        extremes.duration_curve(make_price_curves_df(spark, rows)),
        "percentile",
        "price",
    )
    assert actual == list(zip(range(0, 101, 5), curve))


def test_rolling_volatility_window_looks_back_exactly_29_days(spark):
    rows = [(NORTH, day(0), 10.0), (NORTH, day(29), 30.0), (NORTH, day(30), 30.0)]
    daily_df = create_local_dataframe(
        spark, rows, "poc STRING, trading_date DATE, avg_price DOUBLE"
    )
    actual = [row[3:] for row in values(trends.rolling_volatility(daily_df))]
    assert actual == [(1, 10, None), (2, 20, pytest.approx(200**0.5)), (2, 30, 0)]


def test_level_shift_requires_six_months_per_segment_and_splits_constant_series_earliest(
    spark,
):
    prices_by_node = {NORTH: [10] * 8 + [40] * 6, OTHER: [7] * 14, SOUTH: [1] * 11}
    prices_by_node["AAA0001"] = [70] * 3 + [10] * 9
    rows = [
        (node, date(2000 + offset, 1, 1), float(price))
        for node, prices in prices_by_node.items()
        for offset, price in enumerate(prices)
    ]
    monthly_df = create_local_dataframe(
        spark, rows, "poc STRING, month DATE, avg_price DOUBLE"
    )
    assert values(trends.level_shifts(monthly_df)) == [
        ("AAA0001", date(2006, 1, 1), 6, 6, 40, 10),
        (OTHER, date(2006, 1, 1), 6, 8, 7, 7),
        (NORTH, date(2008, 1, 1), 8, 6, 10, 40),
    ]


def test_loss_factors_are_null_when_series_is_constant_or_too_short(spark):
    prices_by_node = {NORTH: [10, 10, 30], OTHER: [20, 30, 65], SOUTH: [8, 8, 8]}
    prices_by_node |= {"AAA0001": [1, 2], "BBB0002": [1]}
    rows = [
        (TRADING_DATE, period, node, price)
        for node in prices_by_node
        for period, price in enumerate(prices_by_node[node], 1)
    ]
    assert values(fits.fit_loss_factors(make_price_curves_df(spark, rows))) == [
        ("AAA0001", 2026, 2, None, None, None),
        ("BBB0002", 2026, 1, None, None, None),
        (SOUTH, 2026, 3, 0, 8, None),
        (OTHER, 2026, 3, pytest.approx(2), pytest.approx(5), pytest.approx(64 / 67)),
    ]
