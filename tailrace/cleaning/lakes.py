"""Parse raw lake readings and aggregate them to one storage value per lake and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, broadcast, col, isnotnull

from tailrace.functions.parsing import as_date, as_double, as_int, extract_path_key
from tailrace.operators.ranking import first_per_key
from tailrace.operators.rules import filter_valid

# A reading's lake is identified only by its file name: <island>_<SITE>_Storage_<lake>.csv.
SITE_CODE_PATTERN = "[A-Z]{3}"
SITE_PATH_PATTERN = f"_({SITE_CODE_PATTERN})_Storage_"

# Predefined validation rules for running `apply_rules` on the output of `parse_readings`.
READING_RULES = {
    "date_present": "date IS NOT NULL",
    "site_known": "site_code IS NOT NULL",
    "storage_not_negative": "storage_mm3 >= 0",
    "level_positive": "lake_level_m > 0",
}


def parse_readings(raw: DataFrame) -> DataFrame:
    """Extract each reading's site code and cast its fields. Unparseable values become null."""
    columns = {
        "site_code": extract_path_key("_source_file", SITE_PATH_PATTERN),
        "date": as_date("date"),
        "lake_level_m": as_double("lake_level_m"),
        "storage_mm3": as_double("active_storage_mm3"),
        "quality_code": as_int("qualitycode"),
        "source_file": col("_source_file"),
    }
    return raw.withColumns(columns).select(*columns)


def aggregate_daily_readings(raw: DataFrame) -> DataFrame:
    """Compute the mean level, mean storage and maximum quality code per lake and day.

    Readings with a null site code, date or storage value are unusable and are dropped.
    """
    not_null_rules = {
        name: isnotnull(name) for name in ("site_code", "date", "storage_mm3")
    }
    means = [avg(name).alias(name) for name in ("lake_level_m", "storage_mm3")]
    return (
        filter_valid(parse_readings(raw), not_null_rules)
        .groupBy("site_code", "date")
        .agg(*means, F.max("quality_code").alias("quality_code"))
    )


def clean_lake_index(index: DataFrame) -> DataFrame:
    """Deduplicate the index to one row per valid site code, giving at most 26^3 rows."""
    attribute_cols = ["lake", "scheme", "island"]
    entries = index.select("sitecode", "description", "plantgroup", "island")
    lakes = entries.toDF("site_code", *attribute_cols).where(
        col("site_code").rlike(rf"\A{SITE_CODE_PATTERN}\z")
    )
    return first_per_key(
        lakes, ["site_code"], [asc_nulls_last(name) for name in attribute_cols]
    )


def lake_storage(raw: DataFrame, index: DataFrame) -> DataFrame:
    """Enrich `aggregate_daily_readings` with lake name, scheme and island, preserving row count."""
    return aggregate_daily_readings(raw).join(
        broadcast(clean_lake_index(index)), "site_code", "left"
    )
