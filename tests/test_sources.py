"""Tests for landing zone readers. All file contents, including malformed lines, are synthetic."""

import random

import pytest
from pyspark.sql.functions import lit

from tailrace.sources import deliveries
from tailrace.sources.landing import PRICE_FOLDER, LandingZone, find_pending_files
from tailrace.streaming.ingest import ingest_price_files
from tailrace.tables import RAW_PRICES
from tests.builders import (
    PRICE_CSV_HEADER,
    STORAGE_CSV_HEADER,
    write_landing_file,
    make_price_csv,
    values,
)


def test_price_reader_maps_columns_by_position_and_preserves_raw_text(zone, landing):
    lines = ['a," 1,5",c ,d', "", "a,,c", 'a,"",c,d,extra', ",,,"]
    write_landing_file(
        landing,
        "prices/odd.csv.gz",
        "\r\n".join(["\ufeffFour,Other,Column,Names", *lines]),
    )
    write_landing_file(
        landing, "prices/late_header.csv", f"\n\n{PRICE_CSV_HEADER}\nw,x,y,z\n"
    )
    write_landing_file(landing, "prices/header_only.csv", PRICE_CSV_HEADER)
    write_landing_file(landing, "prices/empty.csv", "")
    assert values(
        deliveries.read_price_files(zone).drop("_source_file", "_ingested_at")
    ) == [
        (None, None, None, None),
        ("a", None, "c", None),
        ("a", None, "c", "d"),
        ("a", " 1,5", "c ", "d"),
        ("w", "x", "y", "z"),
    ]


def test_batch_and_streaming_readers_parse_identically(zone, landing, warehouse):
    rng = random.Random(1)
    fragments = [
        ",",
        ",",
        '"',
        '""',
        " ",
        "\t",
        "a",
        "é",
        "#",
        "\\",
        "\n",
        "\r\n",
        "\r",
    ]
    for index in range(30):
        write_landing_file(
            landing, f"prices/{index}.csv", "".join(rng.choices(fragments, k=200))
        )
    write_landing_file(
        landing,
        "prices/long.csv.gz",
        make_price_csv("x" * 50, periods=40_000).replace("\n", "\r\n"),
    )
    ingest_price_files(zone, warehouse)
    columns = [*deliveries.PRICE_FIELDS, "_source_file"]
    streamed_rows = values(warehouse.read(RAW_PRICES.name), *columns)
    assert values(deliveries.read_price_files(zone), *columns) == streamed_rows


def test_readers_return_decoded_paths_relative_to_root(spark, warehouse, tmp_path):
    root = tmp_path / "landing [zone]"
    paths = ["prices/50% [new] a+b.csv", "prices/nested/Ōtaki.csv.gz"]
    for path in paths:
        write_landing_file(root, path, make_price_csv(1))
    zone = LandingZone(spark, str(root))
    assert values(deliveries.read_price_files(zone), "_source_file") == paths
    assert values(zone.files(PRICE_FOLDER), "path") == paths
    assert values(deliveries.read_whole_files(zone, PRICE_FOLDER), "path") == paths
    uncompressed_df = deliveries.read_file_set(
        zone, deliveries.FileSet(PRICE_FOLDER, "*.csv")
    )
    assert values(uncompressed_df, "_source_file") == paths[:1]
    ingest_price_files(zone, warehouse)
    assert values(warehouse.read(RAW_PRICES.name), "_source_file") == paths


def test_header_validation_reports_file_with_reordered_columns(zone, landing):
    write_landing_file(landing, "prices/usual.csv", make_price_csv(1))
    assert deliveries.read_price_files(zone, check_headers=True).count() == 1
    reordered_header = ",".join(reversed(PRICE_CSV_HEADER.split(",")))
    write_landing_file(landing, "prices/swapped.csv", f"{reordered_header}\n1,2,3,4\n")
    with pytest.raises(Exception, match="swapped.csv"):
        deliveries.read_price_files(zone, check_headers=True).collect()


def test_file_set_matches_full_file_names_recursively(zone, landing):
    matching_path = "hydro/upload/2026/SI_AAA_Storage_A.csv"
    for path in (
        matching_path,
        f"{matching_path}.part",
        matching_path.lower(),
        "reference/SI_AAA_Storage_A.csv",
    ):
        write_landing_file(landing, path, f"{STORAGE_CSV_HEADER}\n2026-01-01,1,2,3\n")
    storage_df = deliveries.read_file_set(zone, deliveries.STORAGE_FILES)
    assert values(storage_df, "active_storage_mm3", "_source_file") == [
        ("2", matching_path)
    ]


def test_missing_file_set_error_includes_folder_and_pattern(zone):
    with pytest.raises(
        FileNotFoundError, match=r"hydro holds no file named \*_Storage_\*\.csv"
    ):
        deliveries.read_file_set(zone, deliveries.STORAGE_FILES)


def test_inventory_counts_empty_and_hidden_files(zone, landing):
    for path, text in {
        "a.csv": "12345",
        "deep/er/_b": "ü",
        ".c": "",
        "d.csv": "",
    }.items():
        write_landing_file(landing, f"prices/{path}", text)
    assert values(zone.inventory()) == [
        ("hydro", 0, 0),
        ("prices", 4, 7e-6),
        ("reference", 0, 0),
    ]


def test_file_is_pending_when_new_or_size_or_mtime_changes(spark, zone, landing):
    for name in ("same", "older", "longer"):
        write_landing_file(landing, f"prices/{name}", "one", modified=2000)
    loaded_df = spark.createDataFrame(zone.files(PRICE_FOLDER).toArrow())
    write_landing_file(landing, "prices/same", "two", modified=2000)
    write_landing_file(landing, "prices/older", "one", modified=1000)
    write_landing_file(landing, "prices/longer", "three", modified=2000)
    write_landing_file(landing, "prices/unseen", "")
    pending_df = find_pending_files(
        zone.files(PRICE_FOLDER), loaded_df.withColumn("load_number", lit(1))
    )
    assert values(pending_df, "path", "status") == [
        ("prices/longer", "changed"),
        ("prices/older", "changed"),
        ("prices/unseen", "new"),
    ]
