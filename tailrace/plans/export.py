"""Export clean prices as monthly gzipped CSV files in the same layout as the source files."""

import gzip
import uuid
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, date_format, substring

from tailrace.cleaning.prices import PRICE, PRICE_KEY
from tailrace.session import with_concurrent_writers
from tailrace.sources.deliveries import PRICE_HEADER
from tailrace.sources.filesystem import QualifiedPath, escape_glob

_FILE_NAME = "{month}_FinalEnergyPrices_export{number}.csv.gz"
_FILE_GLOB = _FILE_NAME.format(month="??????", number="[0-9]*")
_FILE_SCHEMA = f"trading_date DATE, trading_period INT, poc STRING, {PRICE} DOUBLE"
# Gzip is not splittable, so this limits how much a single reader task has to process.
_LINES_PER_FILE = 5_000_000


def export_prices(prices: DataFrame, folder: str, open_files: int = 512) -> DataFrame:
    """Export all prices to a folder, replacing any earlier export, and return `read_export_totals`.

    Files are written to a staging directory and moved once all are complete. Only files matching
    the export name pattern are overwritten, and none is deleted: stale files from an earlier
    export are truncated to their header.

    Each task writes rows directly to their month's file, and falls back to sorting them only once
    it has `open_files` months open.
    """
    spark = prices.sparkSession
    target_dir = QualifiedPath(spark, folder)
    staging_dir = target_dir / f"_temporary-{uuid.uuid4().hex}"
    export_df = prices.select(*PRICE_KEY, PRICE).toDF(*PRICE_HEADER)
    export_df = export_df.withColumn("month", date_format(PRICE_HEADER[0], "yyyyMM"))
    writer = with_concurrent_writers(export_df, open_files).write
    writer = writer.partitionBy("month").option("maxRecordsPerFile", _LINES_PER_FILE)
    writer.csv(str(staging_dir), header=True, compression="gzip")

    stale_files = set(target_dir.find(_FILE_GLOB))
    files_per_month = Counter()
    for part_file in staging_dir.find("month=*/*.csv.gz"):
        month = part_file.removeprefix("month=").partition("/")[0]
        files_per_month[month] += 1
        name = _FILE_NAME.format(month=month, number=files_per_month[month])
        (staging_dir / part_file).move_to(target_dir / name)
        stale_files.discard(name)
    for name in stale_files:
        (target_dir / name).write_bytes(
            gzip.compress(f"{','.join(PRICE_HEADER)}\n".encode())
        )
    staging_dir.remove()
    return read_export_totals(spark, folder)


def read_export_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read the exported files and compute control totals for each month."""
    reader = spark.read.schema(_FILE_SCHEMA).options(header=True, mode="FAILFAST")
    export_df = reader.csv(escape_glob(folder), pathGlobFilter=_FILE_GLOB)
    node_totals = export_df.groupBy("_metadata.file_name", "poc").agg(
        count("*").alias("data_rows"),
        F.min("trading_date").alias("first_day"),
        F.max("trading_date").alias("last_day"),
        F.min(PRICE).alias("min_price"),
        F.max(PRICE).alias("max_price"),
        F.sum(PRICE).alias("total"),
    )
    return node_totals.groupBy(substring("file_name", 1, 6).alias("source_month")).agg(
        count_distinct("file_name").alias("files"),
        F.sum("data_rows").alias("data_rows"),
        count_distinct("poc").alias("nodes"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
        (F.sum("total") / F.sum("data_rows")).alias("avg_price"),
    )
