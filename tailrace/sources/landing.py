"""Landing zone layout, file listing and change detection based on file metadata."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    substring_index,
    when,
)

from tailrace.operators.ranking import first_per_key
from tailrace.sources.filesystem import QualifiedPath
from tailrace.sources.listing import list_files

PRICE_FOLDER = "prices"
HYDRO_FOLDER = "hydro"
REGISTER_FOLDER = "reference"
FOLDERS = (PRICE_FOLDER, HYDRO_FOLDER, REGISTER_FOLDER)

# Checksum and in-progress files that Hadoop tools create alongside data files.
_TEMP_FILE_PATTERN = r"/\.[^/]*\.crc$|\._COPYING_$|/_temporary(-[0-9a-f]{32})?(/|$)"
# File and folder names that Spark's file sources skip.
_HIDDEN_PATH_PATTERN = r"/(\.|_(?![^/]*=|(common_)?metadata[^/]*/))"


class LandingZone:
    """A root folder with one subfolder per feed type. Missing subfolders are created.

    File paths are relative to the root, so the zone can be moved without losing lineage.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = QualifiedPath(spark, root)
        for folder in FOLDERS:
            (self.root / folder).make_folder()

    def files(self, *folders: str) -> DataFrame:
        """Recursively list the `path`, `size_bytes` and `modified_at` of files in `folders`."""
        return list_files(self.spark, self.root, folders)

    def deliveries(self, folder: str, pattern: str = "*") -> DataFrame:
        """List the data files in `folder` whose full name matches a `*` wildcard pattern."""
        name_regex = "[^/]*".join(map(re.escape, pattern.split("*")))
        path = col("path")
        return self.files(folder).where(
            path.rlike(rf"/{name_regex}\z") & ~path.rlike(_TEMP_FILE_PATTERN)
        )

    def inventory(self) -> DataFrame:
        """Return the file count and size in megabytes of each folder, including empty ones."""
        stats_df = (
            self.files(*FOLDERS)
            .groupBy(substring_index("path", "/", 1).alias("folder"))
            .agg(
                count("*").alias("files"),
                (F.sum("size_bytes") / 1e6).alias("megabytes"),
            )
        )
        folders_df = self.spark.tvf.explode(lit(list(FOLDERS))).toDF("folder")
        return folders_df.join(stats_df, "folder", "left").fillna(0)


def is_hidden_from_spark(path_column: str) -> Column:
    """Return whether Spark's batch and streaming file sources would skip the path as hidden."""
    return col(path_column).rlike(_HIDDEN_PATH_PATTERN)


def find_pending_files(listing_df: DataFrame, manifest_df: DataFrame) -> DataFrame:
    """Return the listed files that are 'new' to the manifest or 'changed' since their last load.

    Any difference in size or modification time counts as a change, including a decrease.
    """
    latest_loads_df = first_per_key(manifest_df, ["path"], [desc("load_number")])
    signature = struct("size_bytes", "modified_at")
    joined_df = listing_df.join(
        latest_loads_df.select("path", signature.alias("as_loaded")), "path", "left"
    )
    status = when(isnull("as_loaded"), "new").otherwise("changed")
    return joined_df.where(~signature.eqNullSafe(col("as_loaded"))).select(
        "path", status.alias("status"), "size_bytes", "modified_at"
    )
