"""Tests for column functions: the period calendar, parsing, headers, bitsets and statistics."""

from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, sequence

from tailrace import NZ
from tailrace.cleaning.prices import period_calendar
from tailrace.functions import bitsets, headers, parsing, stats
from tailrace.session import create_local_dataframe
from tests.builders import LONG_DAY, SHORT_DAY, day, values


def apply_parser(spark, parser, texts):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text STRING")
    return dict(df.select("text", parser("text")).collect())


@pytest.mark.parametrize(
    ("market_zone", "period_seconds", "session_zone"),
    [
        ("Pacific/Auckland", 1800, "UTC"),
        ("Pacific/Auckland", 1800, "Pacific/Auckland"),
        ("Europe/Berlin", 900, "America/Los_Angeles"),
        ("America/Santiago", 3600, "Europe/London"),
    ],
)
def test_period_calendar_matches_zoneinfo_for_full_year(
    spark, settings, market_zone, period_seconds, session_zone
):
    settings("spark.sql.session.timeZone", session_zone)
    market = replace(NZ, time_zone=market_zone, period_seconds=period_seconds)
    market_tz = ZoneInfo(market_zone)
    period_duration = timedelta(seconds=period_seconds)
    keys = [
        (day(offset), n + 1) for offset in range(366) for n in range(market.max_period)
    ]

    def get_day_start_utc(trading_date):
        return datetime.combine(trading_date, time(), market_tz).astimezone(UTC)

    calendar_df = period_calendar(
        create_local_dataframe(spark, keys, "trading_date DATE, trading_period INT"),
        market,
    )
    rows = calendar_df.toArrow().to_pylist()
    assert len(rows) == len(keys)
    for trading_date, period, start_utc, start_local, periods_in_day in map(
        dict.values, rows
    ):
        assert (
            start_utc
            == get_day_start_utc(trading_date) + (period - 1) * period_duration
        )
        assert start_local == start_utc.astimezone(market_tz).replace(tzinfo=None)
        assert (
            periods_in_day
            == (
                get_day_start_utc(day(1, trading_date))
                - get_day_start_utc(trading_date)
            )
            / period_duration
        )


def test_period_calendar_skips_and_repeats_hour_at_dst_transitions(spark):
    keys = [
        (SHORT_DAY, 4),
        (SHORT_DAY, 5),
        (SHORT_DAY, 47),
        (LONG_DAY, 5),
        (LONG_DAY, 7),
    ]
    calendar_df = period_calendar(
        create_local_dataframe(spark, keys, "trading_date DATE, trading_period INT")
    )
    local_starts = [
        f"{start:%d %H:%M}" for start in values(calendar_df, "interval_start_nz")
    ]
    assert local_starts == ["28 01:30", "28 03:00", "29 00:00", "05 02:00", "05 02:00"]


def test_parses_dates(spark):
    expected = {
        " 2024-2-9 ": date(2024, 2, 9),
        "2024": date(2024, 1, 1),
        "2024-02-09T23:30": date(2024, 2, 9),
        **dict.fromkeys(["2023-02-29", "09-02-2024", "2024/02/09", "45839", "", None]),
    }
    assert apply_parser(spark, parsing.as_date, expected) == expected


def test_parses_numbers(spark):
    expected_ints = {" +7 ": 7, "-1": -1, "1.0": None, "2147483648": None, "": None}
    assert apply_parser(spark, parsing.as_int, expected_ints) == expected_ints
    expected_doubles = {
        "1e2": 100.0,
        " -.5": -0.5,
        "Infinity": float("inf"),
        "$5": None,
        "1,000": None,
    }
    assert apply_parser(spark, parsing.as_double, expected_doubles) == expected_doubles


def test_header_normalisation_matches_in_python_and_spark(spark):
    expected = {
        "Spill (Mm³)": "spill_mm3",
        " Flow--rate, m/s ": "flow_rate_m_s",
        "_Row id": "_row_id",
        "Ōhau": "hau",
        "%": "",
    }
    assert {header: headers.normalise_header(header) for header in expected} == expected
    assert (
        apply_parser(
            spark, lambda name: headers.normalise_header_expr(col(name)), expected
        )
        == expected
    )


@given(st.text())
def test_header_normalisation_is_idempotent(header):
    normalised = headers.normalise_header(header)
    assert headers.normalise_header(normalised) == normalised


def test_header_collision_error_lists_conflicting_headers():
    with pytest.raises(ValueError, match="Site code.*site_code"):
        headers.normalise_headers(["Site code", "Island", "site_code"])


def test_bitsets_span_multiple_words(spark):
    members = [0, 1, 63, 64, 127, 200]
    df = create_local_dataframe(
        spark, [(number,) for number in [*members, 63, None]], "number INT"
    )
    number = col("number")
    assert df.agg(bitsets.count_distinct_members(number, 200)).first()[0] == len(
        members
    )
    members_df = (
        df.agg(bitsets.collect_bitset(number, 200).alias("members"))
        .withColumn("number", explode(sequence(lit(0), lit(200))))
        .where(bitsets.has_member(col("members"), number))
    )
    assert values(members_df, "number") == members


def test_regression_statistics_are_null_for_constant_series(spark):
    points = [(x, 3 * x + 1, 0.1) for x in (1.0, 2.0, 4.0)]
    df = create_local_dataframe(spark, points, "x DOUBLE, y DOUBLE, flat DOUBLE")
    agg_funcs = (stats.slope, stats.intercept, stats.pearson)
    linear_fit = df.agg(*[agg_func("x", "y") for agg_func in agg_funcs]).first()
    assert linear_fit == pytest.approx((3, 1, 1))
    assert set(df.agg(*[agg_func("flat", "y") for agg_func in agg_funcs]).first()) == {
        None
    }
