"""Test that streaming matches batch results across micro-batch splits, restarts and failures."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tailrace import tables
from tailrace.analytics.summaries import daily_benchmark_prices
from tailrace.cleaning.prices import (
    PRICE,
    clean_prices,
    prices_to_curves,
    rejected_prices,
)
from tailrace.plans.price_store import PriceStore
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.dated_table import DatePartitionedTable
from tailrace.streaming import monitors, summaries
from tailrace.streaming.cleaning import clean_new_prices
from tailrace.streaming.ingest import ingest_price_files
from tests.awkward import generate_edge_case_feeds
from tests.builders import (
    NORTH,
    OTHER,
    make_raw_price_row,
    write_landing_file,
    make_price_csv,
    make_raw_prices_df,
    values,
)
from tests.comparison import assert_dataframes_equal


@pytest.fixture
def raw(warehouse):
    return BatchTable(warehouse, tables.RAW_PRICES)


@pytest.fixture
def arrive(spark, raw):
    """Return a function that appends rows to the raw table as one file and returns its stream."""
    batch_ids = count()

    def append_batch(*rows):
        raw.add(f"wave-{next(batch_ids)}", make_raw_prices_df(spark, *rows).coalesce(1))
        return raw.stream()

    return append_batch


@pytest.fixture
def fail_after_storing(monkeypatch):
    """Return a function that runs a job, injecting a failure between a batch's write and commit."""

    def inject_failure(write_method):
        def write_then_fail(*args):
            write_method(*args)
            raise OSError("power went out")

        return write_then_fail

    def run_with_failure(job, *args):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(BatchTable, "add", inject_failure(BatchTable.add))
            patch.setattr(
                DatePartitionedTable,
                "upsert",
                inject_failure(DatePartitionedTable.upsert),
            )
            job(*args)

    return run_with_failure


def test_files_are_ingested_exactly_once_regardless_of_age(
    zone, landing, warehouse, raw, fail_after_storing
):
    write_landing_file(landing, "prices/a.csv.gz", make_price_csv(1))
    write_landing_file(landing, "prices/b.csv", make_price_csv(2))
    fail_after_storing(ingest_price_files, zone, warehouse, 1)
    ingest_price_files(zone, warehouse)
    write_landing_file(landing, "prices/old/c.csv", make_price_csv(3), modified=1000)
    assert ingest_price_files(zone, warehouse) == (2, 3)
    assert ingest_price_files(zone, warehouse) == (3, 3)
    assert values(raw.read(), "dollarspermegawatthour") == ["1", "2", "3"]


def test_cleaning_matches_batch_result_when_loads_span_micro_batches(
    warehouse, raw, arrive
):
    store = PriceStore(warehouse)
    rows = generate_edge_case_feeds()["price_rows"]
    arrive(*rows[0::3])
    clean_new_prices(store)
    arrive(*rows[1::3])
    arrive(*rows[2::3])
    clean_new_prices(store, max_bytes=1)
    assert store.quarantine.receipts().count() == 3
    assert_dataframes_equal(store.clean.read(), clean_prices(raw.read()))
    assert_dataframes_equal(store.quarantine.read(), rejected_prices(raw.read()))


def test_failure_between_quarantine_and_clean_writes_does_not_duplicate_rejects(
    warehouse, arrive
):
    class FailingPriceStore(PriceStore):
        def upsert_valid(self, raw_df):
            raise OSError("power went out")

    arrive(make_raw_price_row(5), make_raw_price_row("", 2), make_raw_price_row("", 2))
    with pytest.raises(StreamingQueryException, match="power"):
        clean_new_prices(FailingPriceStore(warehouse))
    store = PriceStore(warehouse)
    assert (store.quarantine.read().count(), store.clean.read().count()) == (2, 0)
    arrive(make_raw_price_row(6, 3))
    clean_new_prices(store)
    assert (store.quarantine.read().count(), store.clean.read().count()) == (2, 2)


def test_streaming_summary_matches_batch_result_after_each_run(warehouse, raw, arrive):
    rows = generate_edge_case_feeds()["price_rows"]
    for batch_rows in (rows[:3000], rows[3000:]):
        actual_df = summaries.track_daily_prices(warehouse, arrive(*batch_rows))
        expected_df = daily_benchmark_prices(prices_to_curves(clean_prices(raw.read())))
        assert_dataframes_equal(actual_df, expected_df.drop("node"))


def test_node_premium_handles_late_and_revised_benchmark_prices(warehouse, arrive):
    def ingest_and_get_premiums(*rows):
        premiums_df = summaries.track_node_premium(warehouse, arrive(*rows))
        return values(premiums_df, "poc", "premium_vs_ota")

    assert ingest_and_get_premiums(make_raw_price_row(50, node=OTHER)) == []
    assert ingest_and_get_premiums(make_raw_price_row(40)) == [(OTHER, 10), (NORTH, 0)]
    assert ingest_and_get_premiums(make_raw_price_row(55, load=2)) == [
        (OTHER, -5),
        (NORTH, 0),
    ]


def test_spike_alerts_are_not_duplicated_or_retracted(
    warehouse, arrive, fail_after_storing
):
    initial_stream = arrive(
        make_raw_price_row(600),
        make_raw_price_row(600),
        make_raw_price_row(500, 2),
        make_raw_price_row(100000, 3),
    )
    fail_after_storing(monitors.raise_spike_alerts, warehouse, initial_stream)
    revised_stream = arrive(
        make_raw_price_row(900, load=2),
        make_raw_price_row(10, load=3),
        make_raw_price_row(700, 2, load=2),
    )
    alerts_df = monitors.raise_spike_alerts(warehouse, revised_stream)
    assert values(alerts_df, "trading_period", "alert_price") == [(1, 600), (2, 700)]


def test_load_counts_are_idempotent_on_batch_replay(
    warehouse, raw, arrive, fail_after_storing
):
    fail_after_storing(
        monitors.track_load_quality,
        warehouse,
        arrive(make_raw_price_row(1), make_raw_price_row(1e5)),
    )
    counts_df = monitors.track_load_quality(
        warehouse, arrive(make_raw_price_row(""), make_raw_price_row(1, load=0))
    )
    assert values(counts_df, "raw_rows", "rejected_rows", "placeholder_rows") == [
        (1, 0, 0),
        (3, 2, 1),
    ]
    assert_dataframes_equal(counts_df, monitors.summarise_load_quality(raw.read()))


def test_latest_prices_apply_revisions_and_ignore_older_periods(warehouse, arrive):
    def ingest_and_get_latest(*rows):
        return values(
            monitors.track_latest_prices(warehouse, arrive(*rows)), "poc", PRICE
        )

    assert ingest_and_get_latest(
        make_raw_price_row(10, 9), make_raw_price_row(1, node=OTHER)
    ) == [(OTHER, 1), (NORTH, 10)]
    assert ingest_and_get_latest(
        make_raw_price_row(99, 8, load=5), make_raw_price_row(7, 9, load=2)
    ) == [(OTHER, 1), (NORTH, 7)]
    assert ingest_and_get_latest(make_raw_price_row(5, 8, load=6)) == [
        (OTHER, 1),
        (NORTH, 7),
    ]
    assert values(warehouse.read(tables.LATEST_PRICE_UPDATES.name), PRICE) == [1, 7, 10]
