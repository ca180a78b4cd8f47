"""Read landed CSV files as string columns with lineage, without casting or dropping records."""

import csv
from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    current_timestamp,
    desc,
    from_csv,
    inline,
    lit,
    raise_error,
    replace,
    substr,
    url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tailrace.functions.headers import ascii_lower, split_csv_fields, normalise_headers
from tailrace.session import checkpointed
from tailrace.sources.filesystem import escape_glob
from tailrace.sources.landing import (
    HYDRO_FOLDER,
    PRICE_FOLDER,
    REGISTER_FOLDER,
    LandingZone,
)
from tailrace.sources.listing import read_lines, read_texts


def string_schema(column_names: Iterable[str]) -> str:
    """Build a DDL schema that declares every column as STRING."""
    return ", ".join(f"`{name}` STRING" for name in column_names)


class FileSet(NamedTuple):
    """Files at any depth in a landing folder whose full name matches a `*` wildcard pattern."""

    folder: str
    pattern: str


# Expected price file header and the file name patterns of the other feeds.
PRICE_HEADER = (
    "TradingDate",
    "TradingPeriod",
    "PointOfConnection",
    "DollarsPerMegawattHour",
)
REGISTER_FILES = FileSet(REGISTER_FOLDER, "*NetworkSupplyPoints*.csv")
STORAGE_FILES = FileSet(HYDRO_FOLDER, "*_Storage_*.csv")
LAKE_INDEX_FILES = FileSet(HYDRO_FOLDER, "FileIndex_Storage.csv")

PRICE_FIELDS = tuple(normalise_headers(PRICE_HEADER))
LINEAGE_SCHEMA = "_source_file STRING, _ingested_at TIMESTAMP"
RAW_PRICE_SCHEMA = f"{string_schema(PRICE_FIELDS)}, {LINEAGE_SCHEMA}"

_CSV_OPTIONS = {"escape": '"'}


def file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a recursive file stream reader that picks up unprocessed files of any age.

    By default, Spark ignores files over a week older than the newest, which can skip late copies.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )


def read_price_files(
    zone: LandingZone, files_df: DataFrame | None = None, check_headers: bool = False
) -> DataFrame:
    """Read the plain or gzipped price files listed in `files_df.path`, or all of them by default.

    Columns are mapped by position. With `check_headers`, a header that does not match
    `PRICE_HEADER` fails the read with an error naming the file.
    """
    lines_df = _lines(
        zone, zone.deliveries(PRICE_FOLDER) if files_df is None else files_df
    )
    if check_headers:
        is_invalid_header = col("is_header") & (
            split_csv_fields(ascii_lower("line")) != lit(list(PRICE_FIELDS))
        )
        header_error = raise_error(concat(lit("Unexpected header in "), "path"))
        lines_df = lines_df.withColumn(
            "is_header",
            when(is_invalid_header, header_error).otherwise(col("is_header")),
        )
    return _parse_csv_lines(lines_df, PRICE_FIELDS)


def stream_price_files(zone: LandingZone, max_files: int) -> DataFrame:
    """Stream the same rows as `read_price_files`, excluding files that Spark treats as hidden."""
    reader = file_stream_reader(zone.spark, string_schema(PRICE_FIELDS))
    reader = reader.options(**_CSV_OPTIONS, header=True, maxFilesPerTrigger=max_files)
    lineage = {
        "_source_file": _relative_source_path(zone),
        "_ingested_at": current_timestamp(),
    }
    return reader.csv(escape_glob(f"{zone.root}/{PRICE_FOLDER}")).withColumns(lineage)


def read_file_set(zone: LandingZone, file_set: FileSet) -> DataFrame:
    """Read CSV files that share a column order, using the largest file's normalised header.

    Raises FileNotFoundError if no matching file has a header, or ValueError on duplicate columns.
    """
    files_df = checkpointed(zone.deliveries(*file_set))
    largest_file_df = files_df.orderBy(desc("size_bytes"), "path").limit(1)
    header = (
        read_lines(zone.root, largest_file_df).first()
        or read_lines(zone.root, files_df).first()
    )
    if header is None:
        raise FileNotFoundError(
            f"{zone.root / file_set.folder} holds no file named {file_set.pattern}"
        )
    (raw_names,) = csv.reader([header.line])
    raw_names = [name or f"_c{index}" for index, name in enumerate(raw_names)]
    column_names = normalise_headers([*raw_names, "_source_file", "_ingested_at"])
    return _parse_csv_lines(_lines(zone, files_df), column_names[: len(raw_names)])


def count_rows_per_file(zone: LandingZone) -> DataFrame:
    """Count the data rows in each file that a reload of the grid and storage tables would read."""
    datasets = {
        "grid": REGISTER_FILES,
        "storage": STORAGE_FILES,
        "lake_index": LAKE_INDEX_FILES,
    }
    path = col("_source_file").alias("path")
    dataset_dfs = [
        read_file_set(zone, file_set).select(lit(name).alias("dataset"), path)
        for name, file_set in datasets.items()
    ]
    by_file = reduce(DataFrame.union, dataset_dfs).groupBy("dataset", "path")
    return by_file.agg(count("*").alias("data_rows"))


def read_whole_files(zone: LandingZone, folder: str) -> DataFrame:
    """Return each file's `path` and decompressed `content`, as expected by the header audits."""
    return read_texts(zone.root, _repartition_files(zone.deliveries(folder)))


def _repartition_files(files_df: DataFrame) -> DataFrame:
    """Repartition by path to parallelise reads; the listing is too small for Spark to split."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "path"
    )


def _lines(zone: LandingZone, files_df: DataFrame) -> DataFrame:
    return read_lines(zone.root, _repartition_files(files_df))


def _parse_csv_lines(lines_df: DataFrame, column_names: Iterable[str]) -> DataFrame:
    lineage = col("path").alias("_source_file"), current_timestamp().alias(
        "_ingested_at"
    )
    fields = from_csv("line", string_schema(column_names), _CSV_OPTIONS)
    # The inline generator blocks predicate pushdown on fields, which would parse each line twice.
    return lines_df.where("NOT is_header").select(inline(array(fields)), *lineage)


def _relative_source_path(zone: LandingZone) -> Column:
    """Return each row's URL-decoded source file path, relative to the landing root."""
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    path = when(uri.contains("%"), decoded).otherwise(uri)
    return substr(path, lit(len(f"{zone.root}/") + 1))
