"""Tests for audits, the run report and the quality gate, using inputs with injected errors."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tailrace.cleaning.prices import clean_prices, rejected_prices, valid_prices
from tailrace.quality import completeness, loads, rejects, report
from tests.builders import (
    TRADING_DATE,
    NORTH,
    OTHER,
    SHORT_DAY,
    make_price_curves_df,
    day,
    make_raw_price_row,
    make_prices_df,
    make_raw_prices_df,
    values,
)


def test_calendar_audit_detects_errors_missed_by_period_count_audit(spark):
    periods_by_date = {day(0): range(1, 47), day(2): range(2, 50), day(3): range(1, 49)}
    prices_df = make_prices_df(
        spark,
        [
            (trading_date, n, NORTH, 1)
            for trading_date in periods_by_date
            for n in periods_by_date[trading_date]
        ],
    )
    assert completeness.period_count_audit(prices_df).isEmpty()
    assert [row[1:] for row in values(completeness.audit_calendar(prices_df))] == [
        (day(0), 48, 2, 0),
        (day(1), 48, 48, 0),
        (day(2), 48, 1, 1),
    ]


def test_dst_transition_is_not_a_gap_and_only_short_gaps_are_interpolated(spark):
    next_day = day(1, SHORT_DAY)
    price_rows = [(SHORT_DAY, 46, 5), (SHORT_DAY, 48, 9)]
    price_rows += [(next_day, 1, 10), (next_day, 4, 40), (next_day, 12, 0)]
    curves_df = make_price_curves_df(
        spark,
        [
            (trading_date, period, NORTH, price)
            for trading_date, period, price in price_rows
        ],
    )
    gaps_df = completeness.price_gaps(curves_df)
    assert values(gaps_df, "missing_periods", "price_before") == [(2, 10), (7, 40)]
    assert values(completeness.interpolate_gaps(gaps_df), "estimated_price") == [20, 30]


def test_file_reconciliation_accounts_for_every_raw_row(spark):
    first_load_rows = [
        make_raw_price_row(1),
        make_raw_price_row(1, 2),
        make_raw_price_row(1, 2),
        make_raw_price_row(None, 99),
    ]
    raw_df = make_raw_prices_df(
        spark, *first_load_rows, make_raw_price_row(2, load=2, file="b.csv")
    )
    assert values(loads.file_reconciliation(raw_df)) == [
        ("a.csv", 4, 1, 1, 2),
        ("b.csv", 1, 0, 1, 0),
    ]


def test_valid_row_from_any_load_recovers_rejected_key(spark):
    raw_df = make_raw_prices_df(
        spark,
        make_raw_price_row(5),
        make_raw_price_row("", load=2),
        make_raw_price_row("", 2),
        make_raw_price_row(1e5, 2),
    )
    unrecovered_df = rejects.find_unrecovered_rejects(
        rejected_prices(raw_df), valid_prices(raw_df)
    )
    actual = values(unrecovered_df, "trading_period", "rejected_rows", "rules")
    assert actual == [(2, 2, ["not_placeholder", "price_present"])]


def test_cardinality_estimates_are_within_five_percent(spark):
    keys = [(day(n), p, f"AAA{n % 300:04}") for n in range(700) for p in range(1, 49)]
    valid_df = make_prices_df(spark, [(*key, 1) for key in keys + keys[::3]])
    estimates = loads.estimate_cardinality(valid_df).collect()
    assert {row.year for row in estimates} == {2026, 2027, 2028, None}
    for year, _, approx_keys, approx_nodes in estimates:
        nodes = [
            node for trading_date, _, node in keys if year in (trading_date.year, None)
        ]
        assert (approx_keys, approx_nodes) == pytest.approx(
            (len(nodes), len(set(nodes))), rel=0.05
        )


def test_report_exempts_first_week_and_other_nodes_from_period_check(spark):
    first_week_date = date(1996, 10, 7)
    rows = [
        make_raw_price_row(1),
        make_raw_price_row(2),
        make_raw_price_row(1, on=first_week_date),
        make_raw_price_row(1, node=OTHER),
    ]
    raw_df = make_raw_prices_df(spark, *rows, make_raw_price_row(""))
    expected = [(5, 3, 1, first_week_date, TRADING_DATE, 2, 1)]
    raw_counts_df = raw_df.selectExpr("count(*) AS row_count")
    node_totals_df = report.compute_node_totals(
        clean_prices(raw_df), F.year("trading_date")
    )
    assert (
        values(
            report.run_report(raw_counts_df, node_totals_df, rejected_prices(raw_df))
        )
        == expected
    )
    assert values(report.build_dry_run_report(raw_df)) == expected


@pytest.mark.parametrize(
    ("periods", "broken"), [(0, "silver_not_empty"), (47, "no_odd_period_days")]
)
def test_quality_gate_reports_failed_check(spark, periods, broken):
    raw_df = make_raw_prices_df(
        spark, *[make_raw_price_row(1, period + 1) for period in range(periods)]
    )
    with pytest.raises(report.QualityGateError, match=broken) as exc_info:
        report.enforce_quality_gate(report.build_dry_run_report(raw_df).first())
    assert [check.name for check in exc_info.value.results if not check.passed] == [
        broken
    ]
