"""Integration tests for the batch jobs and CLI, using real files and tables."""

from datetime import date

import pytest

from tailrace import cli, tables
from tailrace.analytics.summaries import daily_node_prices
from tailrace.cleaning.prices import PRICE, prices_to_curves
from tailrace.plans.audit import stored_report
from tailrace.plans.daily_summary import build_daily_summary, update_daily_summary
from tailrace.plans.dimensions import refresh_lake_storage
from tailrace.plans.market_run import run_market_pipeline
from tailrace.plans.price_store import PriceStore
from tailrace.quality.report import QualityGateError, build_dry_run_report
from tailrace.queries.catalog import discover_queries
from tailrace.sources.dated_table import DatePartitionedTable
from tailrace.sources.warehouse import Warehouse
from tailrace.streaming.cleaning import clean_new_prices
from tailrace.streaming.monitors import track_latest_prices
from tests.builders import (
    TRADING_DATE,
    NORTH,
    OTHER,
    STORAGE_CSV_HEADER,
    day,
    make_raw_price_row,
    write_landing_file,
    write_dimension_files,
    make_price_csv,
    make_raw_prices_df,
    values,
)
from tests.comparison import assert_dataframes_equal


def corrupt_files(files):
    """Make data files unreadable, so that a job fails if it opens one."""
    assert [file.write_text("made-up garbage") for file in files]


def test_merge_replaces_price_only_when_update_is_strictly_newer(spark, warehouse):
    store = PriceStore(warehouse)
    store.upsert_valid(
        make_raw_prices_df(
            spark, *[make_raw_price_row(10, n, load=2) for n in (1, 2, 3, 4)]
        )
    )
    updates_df = make_raw_prices_df(
        spark,
        make_raw_price_row(11, 1, load=1),
        make_raw_price_row(12, 2, load=2, file="z.csv"),
        make_raw_price_row(13, 3, load=3),
        make_raw_price_row("", 4, load=3),
        make_raw_price_row(15, 5, load=1),
    )
    for _ in range(2):
        changes_df = store.merge_updates("fixes", updates_df)
        assert values(changes_df, "trading_period", "outcome") == [
            (3, "updated"),
            (5, "inserted"),
        ]
        assert values(store.clean.read(), PRICE) == [10, 10, 10, 13, 15]
        assert store.quarantine.read().count() == 1


def test_rejects_and_stale_updates_do_not_rewrite_clean_files(spark, warehouse):
    store = PriceStore(warehouse)
    store.upsert_valid(make_raw_prices_df(spark, make_raw_price_row(1, load=2)))
    original_files = store.clean.read().inputFiles()
    store.add_deliveries(
        "rejects", make_raw_prices_df(spark, make_raw_price_row("", load=3))
    )
    store.merge_updates(
        "stale", make_raw_prices_df(spark, make_raw_price_row(5, load=1))
    )
    assert store.clean.read().inputFiles() == original_files


def test_replayed_merge_does_not_overwrite_newer_load(spark, warehouse):
    store = PriceStore(warehouse)
    updates_df = make_raw_prices_df(spark, make_raw_price_row(1))
    store.merge_updates("fixes", updates_df)
    store.upsert_valid(make_raw_prices_df(spark, make_raw_price_row(2, load=2)))
    store.merge_updates("fixes", updates_df)
    assert values(store.clean.read(), PRICE) == [2]


def test_upsert_supports_min_and_max_dates(spark, warehouse):
    store = PriceStore(warehouse)
    for load in (1, 2):
        rows = [
            make_raw_price_row(load, 50, on=trading_date, load=load)
            for trading_date in (date.min, date.max)
        ]
        store.upsert_valid(make_raw_prices_df(spark, *rows))
    assert values(store.clean.read(), "trading_date", PRICE) == [
        (date.min, 2),
        (date.max, 2),
    ]


def test_revision_can_lower_stored_daily_maximum(spark, warehouse):
    store = PriceStore(warehouse)
    store.upsert_valid(
        make_raw_prices_df(
            spark,
            make_raw_price_row(900),
            make_raw_price_row(20, 2),
            make_raw_price_row(7, on=day(1)),
        )
    )
    build_daily_summary(store)
    updates_df = make_raw_prices_df(
        spark, make_raw_price_row(10, load=2), make_raw_price_row(99, on=day(1), load=0)
    )
    summary_df = update_daily_summary(store, "fixes", updates_df).read()
    actual = values(summary_df, "max_price", "periods", "refreshed_by")
    assert actual == [(7, 1, None), (20, 2, "fixes")]


def test_storage_refresh_fails_before_writing_when_index_is_missing(
    zone, landing, warehouse
):
    write_landing_file(
        landing,
        "hydro/SI_AAA_Storage_A.csv",
        f"{STORAGE_CSV_HEADER}\n{TRADING_DATE},1,2,3\n",
    )
    with pytest.raises(FileNotFoundError, match="FileIndex_Storage"):
        refresh_lake_storage(zone, warehouse)
    assert not warehouse.has(tables.RAW_STORAGE)


def test_pipeline_publishes_before_quality_gate_fails_and_recovers(
    spark, landing, warehouse
):
    def run_pipeline():
        return run_market_pipeline(spark, str(landing), warehouse.schema, TRADING_DATE)

    write_dimension_files(landing)
    write_landing_file(
        landing,
        "prices/z.csv.gz",
        make_price_csv(80, periods=47) + f"{TRADING_DATE},48,{NORTH},100000\n",
    )
    with pytest.raises(QualityGateError, match="no_odd_period_days"):
        run_pipeline()
    assert values(warehouse.read(tables.MONTHLY_BENCHMARKS), "ota2201_price") == [80]

    write_landing_file(landing, "prices/a.csv", make_price_csv(60, periods=48))
    assert (
        run_pipeline()
        == run_pipeline()
        == (96, 48, 1, TRADING_DATE, TRADING_DATE, 1, 0)
    )
    assert values(warehouse.read(tables.PRICE_VS_STORAGE), "ota2201_price") == [60]
    assert values(warehouse.read(tables.NODE_PREMIUM), "region") == ["Harbour"]
    assert all(warehouse.comment(name) for name in tables.ANALYTICAL_TABLES)


def test_pipeline_does_not_read_raw_files_without_new_data(
    spark, landing, warehouse, tmp_path
):
    def run_pipeline(by_manifest):
        return run_market_pipeline(
            spark, str(landing), warehouse.schema, reload_rewritten=by_manifest
        )

    write_dimension_files(landing)
    write_landing_file(landing, "prices/a.csv", make_price_csv(80, periods=48))
    run_pipeline(by_manifest=False)
    write_landing_file(landing, "prices/b.csv", make_price_csv(90, periods=48))
    report = run_pipeline(by_manifest=True)
    corrupt_files(tmp_path.glob("tables/bronze_prices/*/*.parquet"))
    assert run_pipeline(by_manifest=False) == run_pipeline(by_manifest=True) == report


def test_report_scans_only_new_partitions_and_recovers_from_failures(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_storage_error(*_args):
        raise OSError("storage went away")

    store = PriceStore(warehouse)
    store.raw.add(
        "first",
        make_raw_prices_df(
            spark, make_raw_price_row(1), make_raw_price_row(1, on=date(1999, 1, 1))
        ),
    )
    clean_new_prices(store)
    stored_report(store)
    corrupt_files(tmp_path.glob("tables/silver_prices/span=1999-01/*.parquet"))
    store.raw.add(
        "second",
        make_raw_prices_df(
            spark,
            make_raw_price_row(2, node=OTHER),
            make_raw_price_row(3),
            make_raw_price_row(""),
        ),
    )
    steps = [
        (clean_new_prices, DatePartitionedTable, "_overwrite"),
        (stored_report, Warehouse, "replace"),
    ]
    for job, *patch_target in steps:
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="went away"
        ):
            patch.setattr(*patch_target, raise_storage_error)
            job(store)
        job(store)
    assert stored_report(store) == build_dry_run_report(store.raw.read()).first()


def test_tables_stay_consistent_with_merge_between_pipeline_runs(
    spark, landing, warehouse, capsys
):
    write_dimension_files(landing)
    write_landing_file(
        landing, "prices/202606_FinalEnergyPrices.csv", make_price_csv(10, periods=48)
    )
    run_market_pipeline(spark, str(landing), warehouse.schema)
    store = PriceStore(warehouse)
    summary = build_daily_summary(store)
    update_daily_summary(
        store,
        "fixes",
        make_raw_prices_df(
            spark, make_raw_price_row(5, node=OTHER), make_raw_price_row("")
        ),
    )
    assert stored_report(store)[:3] == (50, 49, 1)
    write_landing_file(landing, "prices/b.csv", make_price_csv(99, periods=48))
    assert run_market_pipeline(spark, str(landing), warehouse.schema)[:3] == (98, 49, 1)

    rebuilt_df = daily_node_prices(prices_to_curves(store.clean.read()))
    assert_dataframes_equal(summary.read().drop("refreshed_by"), rebuilt_df)
    assert values(summary.read(), "avg_price", "refreshed_by") == [
        (5, "fixes"),
        (99, None),
    ]
    assert values(track_latest_prices(warehouse, store.raw.stream()), PRICE) == [5, 99]
    assert cli.main(["audit", warehouse.schema]) == 0
    stdout = capsys.readouterr().out.replace(" ", "")
    assert (
        "|ledger|1|202606|48|" in stdout and "|quarantine|1|price_present|1|" in stdout
    )
    assert (
        stdout.index("|Winter|2|")
        < stdout.index("|Winter|3|")
        < stdout.index("|Winter|10|")
    )


def test_cli_commands_run_against_shared_warehouse(landing, warehouse, capsys):
    landing_path = str(landing)
    schema = warehouse.schema
    write_landing_file(landing, "prices/a.csv", make_price_csv(600, periods=48))
    write_landing_file(landing, "prices/renamed.csv", "Day,Period,Node,Price\n")
    assert cli.main(["backfill", landing_path, schema]) == 0
    assert cli.main(["report", schema]) == 1
    assert cli.main(["prices", landing_path, schema]) == 0
    assert cli.main(["run", landing_path, schema]) == 1

    write_dimension_files(landing)
    write_landing_file(landing, "prices/a.csv", make_price_csv(7000, periods=48))
    assert cli.main(["run", landing_path, schema, "--reload-rewritten"]) == 0
    assert values(warehouse.read(tables.DAILY_BENCHMARKS), "avg_price") == [7000]
    assert cli.main(["rebuild", schema, "--since", str(day(1))]) == 0
    assert warehouse.read(tables.HOURLY_PROFILE).isEmpty()
    assert cli.main(["live", schema]) == 0
    assert warehouse.read(tables.SPIKE_ALERTS.name).count() == 48
    assert cli.main(["inspect", landing_path]) == 0
    assert "prices/renamed.csv" in capsys.readouterr().out


def test_merge_command_refreshes_summary_only_if_it_exists(spark, warehouse, tmp_path):
    def run_merge(price):
        updates_path = str(tmp_path / f"updates-{price}")
        make_raw_prices_df(spark, make_raw_price_row(price, load=price)).write.parquet(
            updates_path
        )
        assert cli.main(["merge", warehouse.schema, updates_path, f"fix-{price}"]) == 0

    run_merge(1)
    assert not warehouse.has(tables.DAILY_NODE_PRICES.name)
    assert cli.main(["summarise", warehouse.schema]) == 0
    run_merge(2)
    assert values(warehouse.read(tables.DAILY_NODE_PRICES.name), "avg_price") == [2]


def test_query_command_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and query.__doc__ in help_text
        for name, query in discover_queries().items()
    )


def test_query_command_writes_result_to_parquet(spark, data_root, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["query", "run_report", str(data_root / "sf0.001"), "--output", output_path]
        )
        == 0
    )
    assert spark.read.parquet(output_path).count() == 1
