"""Tests for validation, deduplication and revisions. The malformed values are synthetic."""

from dataclasses import replace

from tailrace import NZ
from tailrace.cleaning import revisions
from tailrace.cleaning.grid import deduplicate_grid_points
from tailrace.cleaning.lakes import lake_storage
from tailrace.cleaning.prices import PRICE, clean_prices, rejected_prices, valid_prices
from tailrace.session import create_local_dataframe
from tailrace.sources.extracts import FEED_SCHEMAS
from tests.builders import (
    TRADING_DATE,
    LONG_DAY,
    NORTH,
    make_raw_price_row,
    load_time,
    make_raw_prices_df,
    values,
)


def test_rejected_prices_list_all_failed_rules_in_order(spark):
    cases = {
        "no day": ({"on": "31/12/2025"}, ["date_present"]),
        "period 0": ({"period": 0}, ["period_in_range"]),
        "line end": ({"node": f"{NORTH}\n"}, ["poc_format"]),
        "blank": ({"price": " "}, ["price_present"]),
        "placeholder": ({"price": "-1e5"}, ["not_placeholder"]),
        "too low": ({"price": -10000.01}, ["price_plausible"]),
        "not a number": ({"price": "NaN"}, ["price_plausible"]),
        "nothing": (
            dict.fromkeys(["on", "period", "node", "price"]),
            ["date_present", "period_in_range", "poc_format", "price_present"],
        ),
    }
    invalid_rows = [
        make_raw_price_row(**{"price": 1, **fields}, file=name)
        for name, (fields, _) in cases.items()
    ]
    valid_rows = [
        make_raw_price_row(-10000),
        make_raw_price_row(50000, period=50, node=f" {NORTH} "),
    ]
    raw_df = make_raw_prices_df(spark, *invalid_rows, *valid_rows)
    actual = dict(values(rejected_prices(raw_df), "source_file", "failed_rules"))
    assert actual == {name: failed_rules for name, (_, failed_rules) in cases.items()}
    assert values(valid_prices(raw_df), PRICE) == [-10000, 50000]


def test_deduplication_ranks_valid_rows_by_load_time_then_file_then_price(spark):
    raw_df = make_raw_prices_df(
        spark,
        *[make_raw_price_row(90, 1, file="z"), make_raw_price_row(10, 1, load=2)],
        *[make_raw_price_row(90, 2, file="B"), make_raw_price_row(20, 2, file="a")],
        *[
            make_raw_price_row(30, 3),
            make_raw_price_row(-5, 3),
            make_raw_price_row(30, 3),
        ],
        *[make_raw_price_row(40, 4), make_raw_price_row(100000, 4, load=3)],
    )
    assert values(clean_prices(raw_df), PRICE) == [10, 20, 30, 40]


def test_market_config_supports_stricter_validation(spark):
    market = replace(
        NZ, strict_periods=True, extra_price_rules={"not_free": f"{PRICE} <> 0"}
    )
    raw_df = make_raw_prices_df(
        spark,
        make_raw_price_row(1, 49),
        make_raw_price_row(2, 49, on=LONG_DAY),
        make_raw_price_row(0),
    )
    assert values(clean_prices(raw_df), PRICE) == [0, 1, 2]
    assert values(clean_prices(raw_df, market), PRICE) == [2]
    failed_rules = values(rejected_prices(raw_df, market), "failed_rules")
    assert failed_rules == [["not_free"], ["period_in_range"]]


def test_market_config_supports_15_minute_periods_and_custom_node_pattern(spark):
    market = replace(
        NZ, time_zone="Europe/Berlin", period_seconds=900, node_pattern="[a-z]+"
    )
    rows = [make_raw_price_row(period, period, "hub") for period in (1, 64, 96)]
    clean_df = clean_prices(
        make_raw_prices_df(spark, *rows, make_raw_price_row(7, 96, "hub", load=2)),
        market,
    )
    actual = values(clean_df, "interval_start_nz", PRICE)
    assert [(f"{start:%H:%M}", price) for start, price in actual] == [
        ("00:00", 1),
        ("15:45", 64),
        ("23:45", 7),
    ]


def test_revision_history_drops_only_consecutive_duplicates(spark):
    rows = [
        make_raw_price_row(price, load=load)
        for load, price in enumerate([5, 5, 8, 5], 1)
    ]
    valid_df = valid_prices(make_raw_prices_df(spark, *rows))
    history = (
        revisions.revision_history(valid_df).orderBy("version").toArrow().to_pydict()
    )
    assert history[PRICE] == [5, 8, 5]
    assert history["valid_to"] == [load_time(3), load_time(4), None]

    as_of_df = revisions.prices_as_of(valid_df, load_time(4))
    assert values(as_of_df, "price_then", "price_now", "revised") == [(8, 5, True)]
    assert values(revisions.revision_impact(valid_df), "revised_periods") == [0]


def test_detects_price_conflicts_within_and_between_files(spark):
    raw_df = make_raw_prices_df(
        spark,
        *[
            make_raw_price_row(1, 16),
            make_raw_price_row(2, 16),
            make_raw_price_row(2, 16),
            make_raw_price_row(9, 16, load=2),
        ],
        *[make_raw_price_row(3, 17), make_raw_price_row(4, 17, file="b.csv")],
        *[make_raw_price_row(5, 50), make_raw_price_row(5, 50, file="b.csv")],
    )
    conflicts_df = revisions.conflicting_prices(valid_prices(raw_df))
    actual = values(conflicts_df.drop("trading_date", "poc", "ingested_at"))
    assert actual == [(16, 3, 1, 1, 2, False), (17, 2, 2, 3, 4, True)]


def test_grid_deduplication_prefers_current_row_with_coordinates(spark):
    def make_supply_point_row(poc, current_flag, description, easting):
        return (
            poc,
            current_flag,
            "NI",
            "Z",
            "R",
            description,
            easting,
            "2",
            "register.csv",
            load_time(1),
        )

    rows = [
        *[make_supply_point_row(NORTH, "0", "Retired", "1")] * 3,
        make_supply_point_row(NORTH, "1", "Adrift", "tbc"),
        make_supply_point_row(f"{NORTH} ", "1", "Wanted", "1"),
        make_supply_point_row(None, "1", "Nameless", "1"),
    ]
    grid_df = deduplicate_grid_points(
        create_local_dataframe(spark, rows, FEED_SCHEMAS["supply_points"])
    )
    assert values(grid_df, "poc", "description") == [(NORTH, "Wanted")]


def test_lake_index_join_preserves_row_count(spark):
    def make_reading_row(site, storage, quality_code):
        return (
            str(TRADING_DATE),
            None,
            storage,
            quality_code,
            f"hydro/SI_{site}_Storage_L.csv",
            load_time(1),
        )

    readings = [
        *[
            make_reading_row("AAA", "10", "1"),
            make_reading_row("AAA", "30", "5"),
            make_reading_row("AAA", "dry", "9"),
        ],
        *[make_reading_row("BBB", "7", None), make_reading_row("Total", "99", "1")],
    ]
    index_rows = [
        ("AAA", "f", name, "Upper", "SI") for name in (None, "Second", "First")
    ]
    lakes_df = lake_storage(
        create_local_dataframe(spark, readings, FEED_SCHEMAS["lake_readings"]),
        create_local_dataframe(spark, index_rows, FEED_SCHEMAS["lake_index"]),
    )
    actual = values(lakes_df, "site_code", "storage_mm3", "quality_code", "lake")
    assert actual == [("AAA", 20, 5, "First"), ("BBB", 7, None, None)]
