"""Parquet extracts of the raw feeds: a folder with one `<feed>.parquet` file or folder per feed."""

from pyspark.sql import DataFrame, SparkSession

from tailrace.session import tune_parallelism
from tailrace.sources.deliveries import LINEAGE_SCHEMA, RAW_PRICE_SCHEMA, string_schema

_FILE_SCHEMA = "path STRING, modified_at TIMESTAMP, content STRING"
_READING_FIELDS = ("date", "lake_level_m", "active_storage_mm3", "qualitycode")
_INDEX_FIELDS = ("sitecode", "filename", "description", "plantgroup", "island")
_REGISTER_FIELDS = (
    "poc_code",
    "current_flag",
    "island",
    "zone",
    "network_reporting_region",
    "description",
    "nztm_easting",
    "nztm_northing",
)

FEED_SCHEMAS = {
    "price_rows": RAW_PRICE_SCHEMA,
    "price_updates": RAW_PRICE_SCHEMA,
    "lake_readings": f"{string_schema(_READING_FIELDS)}, {LINEAGE_SCHEMA}",
    "lake_index": string_schema(_INDEX_FIELDS),
    "supply_points": f"{string_schema(_REGISTER_FIELDS)}, {LINEAGE_SCHEMA}",
    "price_files": _FILE_SCHEMA,
    "redelivered_files": _FILE_SCHEMA,
    "reference_files": _FILE_SCHEMA,
}


def read_extract(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read one feed with an explicit schema to avoid a schema inference job."""
    tune_parallelism(spark)
    return spark.read.schema(FEED_SCHEMAS[feed]).parquet(f"{folder}/{feed}.parquet")
