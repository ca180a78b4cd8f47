"""Releases, withdrawals and exports must match a full rebuild, even after a failure."""

import gzip
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, isnull, raise_error

from tailrace import NZ, cli
from tailrace.cleaning.prices import (
    PRICE,
    PRICE_KEY,
    clean_prices,
    rejected_prices,
    parse_prices,
)
from tailrace.plans.corrections import release_quarantine, withdraw_load
from tailrace.plans.daily_summary import build_daily_summary
from tailrace.plans.export import export_prices
from tailrace.plans.price_store import PriceStore
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.dated_table import DatePartitionedTable
from tailrace.sources.deliveries import read_price_files
from tailrace.streaming.cleaning import clean_new_prices
from tests.awkward import generate_edge_case_feeds
from tests.builders import (
    TRADING_DATE,
    PRICE_CSV_HEADER,
    NORTH,
    make_raw_price_row,
    load_time,
    make_prices_df,
    make_raw_prices_df,
    values,
)
from tests.comparison import assert_dataframes_equal

HISTORICAL_DATE = date(1999, 1, 1)


def build_clean_store(warehouse, raw_df):
    store = PriceStore(warehouse)
    store.raw.add("history", raw_df)
    clean_new_prices(store)
    return store


@pytest.fixture(params=[DatePartitionedTable, BatchTable])
def interrupted(request, monkeypatch):
    """Return a runner that makes a job fail after truncating the partitions it is overwriting."""

    def truncate_partitions_and_fail(table, df):
        for (partition,) in df.select(table._partition).distinct().collect():
            table._read_folders([]).write.parquet(
                str(table._folder(partition)), mode="overwrite"
            )
        raise OSError("storage went away")

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(request.param, "_overwrite", truncate_partitions_and_fail)
            job(*args)

    return run_with_failure


def test_quarantine_release_matches_rebuild_with_updated_rules(
    spark, warehouse, interrupted
):
    rules = {
        "price_plausible": f"{PRICE} IS NULL OR {PRICE} < 1e9",
        "not_placeholder": "true",
    }
    market = replace(NZ, extra_price_rules=rules)
    raw_df = make_raw_prices_df(spark, *generate_edge_case_feeds()["price_rows"])
    store = build_clean_store(warehouse, raw_df)
    interrupted(release_quarantine, store, rules)
    for _ in range(2):
        assert release_quarantine(store, rules).isEmpty()
    assert_dataframes_equal(store.clean.read(), clean_prices(raw_df, market))
    assert_dataframes_equal(store.quarantine.read(), rejected_prices(raw_df, market))


def test_withdrawal_matches_rebuild_without_withdrawn_loads(
    spark, warehouse, interrupted
):
    raw_df = make_raw_prices_df(spark, *generate_edge_case_feeds()["price_rows"])
    store = build_clean_store(warehouse, raw_df)
    interrupted(withdraw_load, store, load_time(1))
    for load in (1, 2):
        withdraw_load(store, load_time(load))
    assert withdraw_load(store, load_time(2)).isEmpty()
    remaining_df = raw_df.where(col("_ingested_at") < load_time(1))
    assert_dataframes_equal(store.clean.read(), clean_prices(remaining_df))
    assert_dataframes_equal(store.quarantine.read(), rejected_prices(remaining_df))


def test_withdrawal_can_empty_a_month_and_excludes_replayed_rows(spark, warehouse):
    bad_rows = [
        make_raw_price_row(9, load=2),
        make_raw_price_row(9, on=HISTORICAL_DATE, load=2),
        make_raw_price_row("", load=2),
    ]
    store = build_clean_store(
        warehouse, make_raw_prices_df(spark, make_raw_price_row(1), *bad_rows)
    )
    summary = build_daily_summary(store)
    assert cli.main(["withdraw", warehouse.schema, load_time(2).isoformat()]) == 0
    store.raw.add("straggler", make_raw_prices_df(spark, *bad_rows))
    clean_new_prices(store)
    assert values(store.clean.read(), "trading_date", PRICE) == [(TRADING_DATE, 1)]
    assert values(summary.read(), "trading_date", "avg_price") == [(TRADING_DATE, 1)]
    assert store.quarantine.read().isEmpty()


def test_withdrawal_does_not_restore_rows_with_invalid_periods(spark, warehouse):
    invalid_rows = [make_raw_price_row(7, period) for period in (-63, -1, 0, 65, None)]
    rows = [
        make_raw_price_row(1),
        make_raw_price_row(2, 2),
        *invalid_rows,
        make_raw_price_row(9, load=2),
        make_raw_price_row(9, 3, load=2),
    ]
    store = build_clean_store(warehouse, make_raw_prices_df(spark, *rows))
    assert values(withdraw_load(store, load_time(2))) == [
        (TRADING_DATE, 1, NORTH),
        (TRADING_DATE, 3, NORTH),
    ]
    assert values(store.clean.read(), "trading_period", PRICE) == [(1, 1), (2, 2)]


@pytest.mark.parametrize("further_years", [0, 2, 9])
def test_withdrawal_restores_rows_in_any_supported_date_format(
    spark, warehouse, further_years
):
    raw_dates = [
        "2026-6-1",
        " 2026-06-01 ",
        "+002026-06-01T00:00",
        "2026-6",
        "2025",
        "0999-11-3",
    ]
    iso_dates = [*["2026-06-01"] * 4, "2025-01-01", "0999-11-03"]
    iso_dates += [f"{1950 + n}-03-03" for n in range(further_years)]
    earlier_rows = [
        make_raw_price_row(n, n, on=date_str)
        for n, date_str in enumerate([*raw_dates, "", None], 1)
    ] * 2
    bad_rows = [
        make_raw_price_row(99, n, on=date_str, load=2)
        for n, date_str in enumerate([*iso_dates, None], 1)
    ]
    remaining_rows = [*earlier_rows, make_raw_price_row(7, 48, on=iso_dates[0], load=3)]
    store = build_clean_store(
        warehouse, make_raw_prices_df(spark, *remaining_rows, *bad_rows)
    )
    withdraw_load(store, load_time(2))
    assert values(store.clean.read(), PRICE) == [1, 2, 3, 4, 5, 6, 7]
    assert (
        store.clean.read()
        .exceptAll(clean_prices(make_raw_prices_df(spark, *remaining_rows)))
        .isEmpty()
    )


def test_release_removes_row_from_quarantine_even_if_superseded(spark, warehouse):
    rows = [
        make_raw_price_row(1),
        make_raw_price_row(60000, load=0),
        make_raw_price_row(2, 2),
        make_raw_price_row(70000, 2),
    ]
    store = build_clean_store(
        warehouse, make_raw_prices_df(spark, *rows, make_raw_price_row(60000, 99))
    )
    rule_args = ["--rule", "price_plausible", f"{PRICE} <= 80000"]
    assert cli.main(["release", warehouse.schema, *rule_args]) == 0
    assert values(store.clean.read(), PRICE) == [1, 70000]
    assert values(store.quarantine.read(), "failed_rules") == [["period_in_range"]]


def test_export_round_trips_and_overwrites_only_previous_export(spark, zone, landing):
    export_dir = landing / "prices"
    (export_dir / "notes.txt").write_text("Not part of any export")
    previous_df = make_prices_df(
        spark,
        [
            (trading_date, n, NORTH, 5)
            for trading_date in (TRADING_DATE, HISTORICAL_DATE)
            for n in range(1, 9)
        ],
    )
    export_prices(previous_df.repartition(3), str(export_dir))
    rows = [
        (TRADING_DATE, n, NORTH, price)
        for n, price in enumerate([-1e-7, 0.1 + 0.2, 49999.99], 1)
    ]
    prices_df = make_prices_df(spark, rows).coalesce(1)
    (totals,) = export_prices(prices_df, str(export_dir)).collect()

    assert totals == (
        "202606",
        1,
        3,
        1,
        TRADING_DATE,
        TRADING_DATE,
        -1e-7,
        49999.99,
        pytest.approx(50000.29 / 3),
    )
    reloaded_df = parse_prices(
        read_price_files(zone, zone.deliveries("prices", "*.gz"), True)
    )
    assert values(reloaded_df, *PRICE_KEY, PRICE) == rows
    assert all(
        gzip.open(file, "rt").readline() == f"{PRICE_CSV_HEADER}\n"
        for file in export_dir.glob("*.gz")
    )

    with pytest.raises(Exception, match="power went out"):
        export_prices(
            prices_df.where(isnull(raise_error("power went out"))), str(export_dir)
        )
    assert values(reloaded_df, *PRICE_KEY, PRICE) == rows
    assert (export_dir / "notes.txt").read_text() == "Not part of any export"


@pytest.mark.parametrize("open_files", [1, 512])
def test_export_preserves_duplicates_and_rows_with_nulls(spark, tmp_path, open_files):
    rows = [
        (TRADING_DATE, 1, NORTH, 4),
        (HISTORICAL_DATE, 1, NORTH, 2),
        (TRADING_DATE, None, None, None),
    ] * 2
    totals_df = export_prices(
        make_prices_df(spark, rows).coalesce(1), str(tmp_path), open_files
    )
    counts = values(totals_df, "source_month", "files", "data_rows", "nodes")
    assert counts == [("199901", 1, 2, 1), ("202606", 1, 4, 1)]
    assert export_prices(make_prices_df(spark, []), str(tmp_path), open_files).isEmpty()
