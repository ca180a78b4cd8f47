"""Tests that the loaders ingest every landing file exactly once."""

import pytest

from tailrace import tables
from tailrace.plans.loading import backfill_prices, load_pending_files
from tailrace.sources.batch_table import BatchTable
from tailrace.streaming.ingest import ingest_price_files
from tests.builders import PRICE_CSV_HEADER, write_landing_file, make_price_csv, values

LOADERS = [backfill_prices, load_pending_files, ingest_price_files]
HIDDEN_PATHS = [
    "prices/.a.csv.gz",
    "prices/_fix.csv",
    "prices/_late/x.csv",
    "prices/_x=1/y.csv",
]


def read_raw_column(warehouse, column="dollarspermegawatthour"):
    return values(BatchTable(warehouse, tables.RAW_PRICES).read(), column)


def test_backfill_runs_once_and_stream_resumes_from_it(zone, landing, warehouse):
    write_landing_file(landing, "prices/a.csv.gz", make_price_csv(1))
    assert backfill_prices(zone, warehouse) == (0, 1)
    write_landing_file(landing, "prices/b.csv", make_price_csv(2))
    assert backfill_prices(zone, warehouse) is None
    assert ingest_price_files(zone, warehouse) == (1, 2)
    assert read_raw_column(warehouse) == ["1", "2"]


@pytest.mark.parametrize("first_delivery", [{}, {"prices/a.csv": PRICE_CSV_HEADER}])
def test_backfill_skips_existing_table_even_if_empty(
    zone, landing, warehouse, first_delivery
):
    for path, text in first_delivery.items():
        write_landing_file(landing, path, text)
    assert backfill_prices(zone, warehouse) == (0, 0)
    write_landing_file(landing, "prices/b.csv", make_price_csv(2))
    assert backfill_prices(zone, warehouse) is None
    assert read_raw_column(warehouse) == []


def test_manifest_loader_resumes_from_streaming_ingest(zone, landing, warehouse):
    write_landing_file(landing, "prices/a.csv", make_price_csv(1))
    write_landing_file(landing, "prices/b.csv", make_price_csv(2))
    ingest_price_files(zone, warehouse)
    write_landing_file(landing, "prices/b.csv", make_price_csv(3))
    assert load_pending_files(zone, warehouse) == (2, 3)
    write_landing_file(landing, "prices/c.csv", make_price_csv(4))
    assert ingest_price_files(zone, warehouse) == (3, 4)
    assert load_pending_files(zone, warehouse) == (4, 4)


def test_loads_only_new_and_modified_files(zone, landing, warehouse):
    write_landing_file(landing, "prices/a.csv", make_price_csv(1), modified=1000)
    write_landing_file(landing, "prices/b.csv", make_price_csv(2), modified=1000)
    load_pending_files(zone, warehouse)
    write_landing_file(landing, "prices/b.csv", make_price_csv(3), modified=2000)
    assert load_pending_files(zone, warehouse).rows_added == 1
    assert load_pending_files(zone, warehouse).rows_added == 0
    assert read_raw_column(warehouse) == ["1", "2", "3"]


@pytest.mark.parametrize("load", LOADERS)
def test_loads_hidden_files_once_and_skips_temp_and_checksum_files(
    zone, landing, warehouse, load
):
    paths = [*HIDDEN_PATHS, "prices/a.csv"]
    for path in [
        *paths,
        "prices/b.csv._COPYING_",
        "prices/.b.csv.crc",
        "prices/_temporary/0/c",
    ]:
        write_landing_file(landing, path, make_price_csv(1))
    load(zone, warehouse)
    load(zone, warehouse)
    assert read_raw_column(warehouse, "_source_file") == paths
    assert len(set(read_raw_column(warehouse, "_ingested_at"))) == 1


def test_loads_every_file_in_large_load_plan(zone, landing, warehouse):
    paths = [*HIDDEN_PATHS, *(f"prices/p{number:04}.csv" for number in range(5001))]
    for path in paths:
        write_landing_file(landing, path, make_price_csv(1))
    load_pending_files(zone, warehouse)
    assert read_raw_column(warehouse, "_source_file") == paths
    assert values(warehouse.read(tables.MANIFEST.name), "path") == paths


def test_corrupt_file_is_reported_and_excluded_from_manifest(zone, landing, warehouse):
    # Simulate a gzip file truncated partway through its compressed data.
    write_landing_file(landing, "prices/_cut.csv.gz", make_price_csv(1, periods=48))
    file = landing / "prices/_cut.csv.gz"
    file.write_bytes(file.read_bytes()[:60])
    with pytest.raises(Exception, match="Cannot read prices/_cut.csv.gz"):
        load_pending_files(zone, warehouse)
    assert warehouse.read(tables.MANIFEST.name).isEmpty()


@pytest.mark.parametrize(
    ("load", "failing", "expected"),
    [
        (load_pending_files, tables.MANIFEST, ["1", "2"]),
        (backfill_prices, tables.RAW_PRICES, ["1"]),
    ],
)
def test_interrupted_load_resumes_from_saved_plan(
    zone, landing, warehouse, monkeypatch, load, failing, expected
):
    original_add = BatchTable.add

    def add_with_injected_failure(table, batch, df):
        if table.spec is failing:
            raise OSError("storage went away")
        original_add(table, batch, df)

    write_landing_file(landing, "prices/a.csv", make_price_csv(1))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(BatchTable, "add", add_with_injected_failure)
        load(zone, warehouse)
    write_landing_file(landing, "prices/b.csv", make_price_csv(2))
    load(zone, warehouse)
    assert read_raw_column(warehouse) == expected
