"""Catalog tables backed by plain Parquet, with idempotent writes.

There are three write modes: replace a whole table, append a named batch to a `BatchTable`, or
rewrite selected dates of a `DatePartitionedTable`. All assume one writer per table at a time. The
files are the source of truth and the catalog only references them, so a session without a
persistent metastore can resume where the previous one stopped.
"""

import json
import re
import uuid
from collections.abc import Sequence
from enum import IntEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tailrace.session import new_scratch_path, tune_parallelism
from tailrace.sources.filesystem import QualifiedPath


class PartitionGrain(IntEnum):
    """Partition granularity, expressed as the length of the ISO date prefix to partition by."""

    YEAR = 4
    MONTH = 7
    DAY = 10


class TableSpec(NamedTuple):
    """A table's name, DDL schema and comment.

    A date-partitioned table also has a sort `key` and the partition `grain` used at creation.
    A batch table may specify a `load_time` column, which is summarised in its batch metadata.
    """

    name: str
    columns: str
    comment: str
    key: Sequence[str] = ()
    grain: PartitionGrain = PartitionGrain.MONTH
    load_time: str | None = None


def sql_text(text: object) -> str:
    """Format a value as an escaped SQL string literal."""
    escaped = re.sub(r"[\\']", r"\\\g<0>", str(text))
    return f"'{escaped}'"


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Create a Parquet writer with small row groups to allow file splitting and data skipping.

    Prices compress so well that a default 128 MB row group would hold fifty million rows.
    """
    row_group_limits = {
        "parquet.block.row.count.limit": 250_000,
        "parquet.block.size": 8 * 2**20,
    }
    return df.write.format("parquet").options(**row_group_limits)


class Warehouse:
    """A catalog schema, created if missing, and the storage for its tables and checkpoints."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        tune_parallelism(spark)
        location_clause = (
            f"LOCATION {sql_text(QualifiedPath(spark, location))}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} {location_clause}")
        self.spark = spark
        self.schema = schema
        self.location = QualifiedPath(
            spark, spark.catalog.getDatabase(schema).locationUri
        )
        if location and str(QualifiedPath(spark, location)) != str(self.location):
            raise ValueError(
                f"Schema {schema} already lives in {self.location}, not in {location}"
            )

    def full_name(self, name: str) -> str:
        """Return the schema-qualified table name."""
        return f"{self.schema}.{name}"

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream that writes to this warehouse."""
        return str(self.location / f"progress/{stream_name}")

    def has(self, name: str) -> bool:
        """Return whether a table exists in storage, from this session or an earlier one."""
        return (self.location / name).exists() or self._version(name) > 0

    def is_registered(self, name: str) -> bool:
        """Return whether a table is registered in this session's catalog."""
        return self.spark.catalog.tableExists(self.full_name(name))

    def read(self, name: str) -> DataFrame:
        """Read a table's current data, even if an earlier session wrote it with `replace`."""
        self._publish(name)
        self.spark.catalog.refreshTable(self.full_name(name))
        return self.spark.table(self.full_name(name))

    def comment(self, name: str) -> str | None:
        """Return the table comment."""
        self._publish(name)
        return self.spark.catalog.getTable(self.full_name(name)).description

    def replace(self, name: str, df: DataFrame, comment: str) -> DataFrame:
        """Replace a table's data, schema and comment, and return the stored table.

        Versions alternate between two folders and are committed by writing a metadata file. A
        failed write leaves the table unchanged, and `df` may be derived from the table itself.
        """
        version = self._publish(name) + 1
        parquet_writer(df).save(str(self._folder(name, version)), mode="overwrite")
        metadata = {"columns": df.schema.toNullable().toDDL(), "comment": comment}
        (self._folder(name, version) / f"_VERSION-{version}").write_text(
            json.dumps(metadata)
        )
        self._publish(name)
        return self.spark.table(self.full_name(name))

    def _folder(self, name: str, version: int) -> QualifiedPath:
        return self.location / f"published/{name}/{version % 2}"

    def _version(self, name: str) -> int:
        """Return the latest version committed by `replace`, or 0 if there is none."""
        metadata_files = (self.location / f"published/{name}").find("*/_VERSION-*")
        return max((int(path.rpartition("-")[2]) for path in metadata_files), default=0)

    def _publish(self, name: str) -> int:
        """Register a table's latest version in the catalog if needed, and return that version."""
        qualified_name = self.full_name(name)
        version = self._version(name)
        if version and self._registered_version(name) != str(version):
            folder = self._folder(name, version)
            metadata = json.loads((folder / f"_VERSION-{version}").read_text())
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({metadata['columns']}) USING parquet "
                f"LOCATION {sql_text(folder)} COMMENT {sql_text(metadata['comment'])} "
                f"TBLPROPERTIES (version = {version})"
            )
        return version

    def _registered_version(self, name: str) -> str | None:
        if not self.is_registered(name):
            return None
        properties_df = self.spark.sql(f"SHOW TBLPROPERTIES {self.full_name(name)}")
        return dict(properties_df.collect()).get("version")


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared scratch space to run a job in isolation."""
    return Warehouse(
        spark, f"scratch_{uuid.uuid4().hex}", new_scratch_path(spark, "warehouse")
    )
