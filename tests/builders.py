"""Builders for small test inputs. All nodes, prices and readings are synthetic."""

import gzip
import os
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tailrace.cleaning.prices import prices_to_curves, with_interval_starts
from tailrace.session import create_local_dataframe
from tailrace.sources.deliveries import PRICE_HEADER, RAW_PRICE_SCHEMA

NORTH = "OTA2201"
SOUTH = "BEN2201"
OTHER = "KIW0331"
TRADING_DATE = date(2026, 6, 10)
SHORT_DAY = date(2025, 9, 28)
LONG_DAY = date(2026, 4, 5)
PRICE_CSV_HEADER = ",".join(PRICE_HEADER)
REGISTER_CSV_HEADER = (
    "POC code,Current flag,Island,Zone,Network reporting region,Description,"
    "NZTM easting,NZTM northing"
)
STORAGE_CSV_HEADER = "Date,Lake level (m),Active storage (Mm³),QualityCode"


def day(offset: int, start: date = TRADING_DATE) -> date:
    return start + timedelta(days=offset)


def load_time(load_number: int) -> datetime:
    return datetime(2026, 7, 1, tzinfo=UTC) + timedelta(days=load_number)


def make_raw_price_row(
    price, period=1, node=NORTH, on=TRADING_DATE, load=1, file="a.csv"
) -> tuple:
    """Build a raw price row. Any data field can be malformed text or None."""
    fields = [
        None if value is None else str(value) for value in (on, period, node, price)
    ]
    return (*fields, file, load_time(load))


def make_raw_prices_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_local_dataframe(spark, rows, RAW_PRICE_SCHEMA)


def make_prices_df(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame of cleaned prices from (date, period, node, price) tuples."""
    schema = "trading_date DATE, trading_period INT, poc STRING, price_nzd_mwh DOUBLE"
    return with_interval_starts(create_local_dataframe(spark, list(rows), schema))


def make_price_curves_df(spark: SparkSession, rows) -> DataFrame:
    """Build one price curve per node-day from (date, period, node, price) tuples."""
    return prices_to_curves(make_prices_df(spark, rows))


def make_lake_storage_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_dataframe(
        spark, list(rows), "site_code STRING, date DATE, storage_mm3 DOUBLE"
    )


def make_grid_points_df(spark: SparkSession, rows) -> DataFrame:
    return create_local_dataframe(
        spark, list(rows), "poc STRING, island STRING, region STRING"
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows as sorted tuples, or as sorted scalars if exactly one column is requested."""
    rows = [tuple(row) for row in df.select(*columns or df.columns).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def write_landing_file(
    root: Path, path: str, text: str, modified: int | None = None
) -> None:
    """Write a file, gzipped if its path ends in .gz. `modified` sets its mtime in epoch seconds."""
    target = root / path
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_bytes(
        gzip.compress(text.encode()) if path.endswith(".gz") else text.encode()
    )
    if modified is not None:
        os.utime(target, (modified, modified))


def make_price_csv(price, periods=1, node=NORTH, on=TRADING_DATE) -> str:
    lines = [f"{on},{period},{node},{price}" for period in range(1, periods + 1)]
    return "\n".join([PRICE_CSV_HEADER, *lines, ""])


def write_dimension_files(root: Path) -> None:
    """Write landing files with one register row, one lake reading and the lake's index entry."""
    register_csv = f"{REGISTER_CSV_HEADER}\n{NORTH},1,NI,N1,Harbour,Main yard,10,20\n"
    write_landing_file(root, "reference/NetworkSupplyPointsTable.csv", register_csv)
    write_landing_file(
        root,
        "hydro/SI_AAA_Storage_LakeA.csv",
        f"{STORAGE_CSV_HEADER}\n{TRADING_DATE},300,50,1\n",
    )
    index_csv = (
        "FileName,SiteCode,Description,PlantGroup,Island\nx,AAA,Lake A,Upper,SI\n"
    )
    write_landing_file(root, "hydro/FileIndex_Storage.csv", index_csv)
