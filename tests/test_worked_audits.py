"""Compare audits with hand-calculated results. The malformed fields are synthetic."""

from datetime import UTC, datetime

from tailrace.cleaning.prices import price_rules, rejected_prices, valid_prices
from tailrace.quality import completeness, loads, profile, rejects
from tailrace.sources.deliveries import count_rows_per_file
from tests.builders import (
    TRADING_DATE,
    LONG_DAY,
    NORTH,
    OTHER,
    SHORT_DAY,
    day,
    make_raw_price_row,
    make_grid_points_df,
    write_landing_file,
    load_time,
    make_prices_df,
    make_raw_prices_df,
    values,
)


def test_load_ledger_groups_by_first_month_in_file_path(spark):
    paths = [
        "202601_FinalEnergyPrices.csv",
        "x/9202601_FinalEnergyPrices/202699_FinalEnergyPrices",
    ]
    paths += [
        "199912_FinalEnergyPrices",
        "202605_finalenergyprices.csv",
        "fix.csv",
        "fix.csv",
    ]
    raw_df = make_raw_prices_df(
        spark, *[make_raw_price_row("", file=path) for path in paths]
    )
    assert loads.build_load_ledger(raw_df).collect() == [
        ("202601", 2),
        ("199912", 1),
        ("", 3),
    ]
    assert loads.build_load_ledger(raw_df, months=2).collect() == [
        ("202601", 2),
        ("199912", 1),
    ]


def test_load_deltas_carry_running_total_across_time_gaps(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (90, "c"), (90, "c")]
    raw_df = make_raw_prices_df(
        spark, *[make_raw_price_row("", load=load, file=file) for load, file in rows]
    )
    assert [
        (ingested_at.astimezone(UTC), *counts)
        for ingested_at, *counts in values(loads.compute_load_deltas(raw_df))
    ] == [
        (load_time(1), 2, 0, 3, 3),
        (load_time(2), 1, 3, 1, 4),
        (load_time(90), 1, 4, 2, 6),
    ]


def test_rejects_are_counted_once_per_rule_combination_and_per_failed_rule(spark):
    rows = [
        make_raw_price_row("", on=day(3)),
        *[make_raw_price_row("")] * 2,
        make_raw_price_row("", node="ota2201", on="never"),
    ]
    raw_df = make_raw_prices_df(spark, *rows, make_raw_price_row(1))
    rejected_df = rejected_prices(raw_df)
    assert values(rejects.summarise_quarantine(rejected_df)) == [
        (["date_present", "poc_format", "price_present"], 1, None, None),
        (["price_present"], 3, TRADING_DATE, day(3)),
    ]
    assert values(
        rejects.rule_failure_counts(raw_df, rejected_df, list(price_rules()))
    ) == [
        ("date_present", 1, 1, None, None, 0.2),
        ("not_placeholder", 0, 0, None, None, 0),
        ("period_in_range", 0, 0, None, None, 0),
        ("poc_format", 1, 1, None, None, 0.2),
        ("price_plausible", 0, 0, None, None, 0),
        ("price_present", 4, 2, TRADING_DATE, day(3), 0.8),
    ]


def test_placeholder_runs_ignore_sign_and_other_failures_but_split_on_date_gaps(spark):
    rows = [
        *[make_raw_price_row(100000)] * 2,
        make_raw_price_row(-100000, 99, on=day(1)),
        make_raw_price_row(5, on=day(1)),
    ]
    rows += [
        make_raw_price_row(5, on=day(2)),
        make_raw_price_row("1e5", on=day(3)),
        make_raw_price_row(100000, on=None),
    ]
    runs_df = rejects.placeholder_runs(
        rejected_prices(make_raw_prices_df(spark, *rows))
    )
    assert values(runs_df) == [
        (NORTH, TRADING_DATE, day(1), 2, 3),
        (NORTH, day(3), day(3), 1, 1),
    ]


def test_overrun_periods_account_for_dst_day_length(spark):
    rows = [
        (SHORT_DAY, 46, NORTH, 1),
        (SHORT_DAY, 47, NORTH, 2),
        (LONG_DAY, 50, NORTH, 3),
    ]
    rows += [
        (TRADING_DATE, 50, NORTH, 4),
        (day(1), 2, NORTH, 5),
        (day(1, SHORT_DAY), 1, OTHER, 6),
    ]
    overrun_rows = values(
        completeness.find_overrun_periods(make_prices_df(spark, rows))
    )
    assert [(*row[:4], row[4].astimezone(UTC), *row[5:]) for row in overrun_rows] == [
        (SHORT_DAY, 47, NORTH, 2, datetime(2025, 9, 28, 11, tzinfo=UTC), 46, 1, None),
        (
            TRADING_DATE,
            50,
            NORTH,
            4,
            datetime(2026, 6, 10, 12, 30, tzinfo=UTC),
            48,
            2,
            5,
        ),
    ]


def test_node_coverage_matches_codes_case_sensitively(spark):
    rows = [
        (TRADING_DATE, 1, NORTH, 1),
        (TRADING_DATE, 2, NORTH, 1),
        (day(9), 1, NORTH, 1),
        (TRADING_DATE, 1, OTHER, 1),
    ]
    grid_df = make_grid_points_df(
        spark, [(NORTH, "NI", None), (OTHER.lower(), "NI", "Hills")]
    )
    assert values(
        completeness.compute_node_coverage(make_prices_df(spark, rows), grid_df)
    ) == [
        (OTHER, "prices_only", None, TRADING_DATE, TRADING_DATE, 1, 1),
        (NORTH, "both", None, TRADING_DATE, day(9), 2, 3),
        (OTHER.lower(), "grid_only", "Hills", None, None, 0, 0),
    ]


def test_delivery_latency_starts_at_local_end_of_day_and_counts_each_price_once(spark):
    rows = [
        *[make_raw_price_row(1, load=0)] * 3,
        make_raw_price_row(2, load=10),
        make_raw_price_row(1, 2, load=2),
    ]
    latency_df = loads.compute_delivery_latency(
        valid_prices(make_raw_prices_df(spark, *rows))
    )
    assert values(latency_df) == [
        (TRADING_DATE.replace(day=1), 2, 21.5, 22.5, 26.5, 30.5)
    ]


def test_count_rows_per_file_counts_only_data_rows_in_matching_files(zone, landing):
    files = {
        "hydro/FileIndex_Storage.csv": "h\n1\n",
        "hydro/_2024/[a b]_Storage_.csv": "\nh\r\n1\r\n\r\n1\r\n,,\r\n",
        "hydro/._Storage_B.csv": "h\n1",
        "hydro/A_Storage_header_only.csv": "h\n",
        "hydro/a_storage_b.csv": "h\n1\n",
        "hydro/A_Storage_B/readme.csv": "h\n1\n",
        "hydro/NetworkSupplyPoints.csv": "h\n1\n",
        "reference/NetworkSupplyPoints.csv": "h\n1\n2\n",
    }
    for path, text in files.items():
        write_landing_file(landing, path, text)
    assert values(count_rows_per_file(zone)) == [
        ("grid", "reference/NetworkSupplyPoints.csv", 2),
        ("lake_index", "hydro/FileIndex_Storage.csv", 1),
        ("storage", "hydro/._Storage_B.csv", 1),
        ("storage", "hydro/_2024/[a b]_Storage_.csv", 3),
    ]


def test_profile_classifies_values_independently_and_counts_values_beyond_top_n(spark):
    raw_values = [" ", "", None, "$5", "NaN", "1e5", "1e5", "7", " 7"]
    raw_df = make_raw_prices_df(
        spark,
        *[
            make_raw_price_row(raw_value, 0, load=n)
            for n, raw_value in enumerate(raw_values)
        ]
    )
    profile_df = profile.profile_fields(raw_df, top=2).where("field LIKE 'dollars%'")
    columns = "kind", "text_rank", "raw_text", "occurrences", "kind_rows", "kind_texts"
    assert values(profile_df, *columns) == [
        ("missing", 1, None, 1, 3, 3),
        ("missing", 2, "", 1, 3, 3),
        ("rejected", 1, "1e5", 2, 3, 2),
        ("rejected", 2, "NaN", 1, 3, 2),
        ("unreadable", 1, "$5", 1, 1, 1),
        ("valid", 1, " 7", 1, 2, 2),
        ("valid", 2, "7", 1, 2, 2),
    ]
