"""Catalog registration and recoverable overwrites for batch and date-partitioned tables."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailrace.session import run_concurrently, create_local_dataframe
from tailrace.sources.filesystem import QualifiedPath, escape_glob
from tailrace.sources.warehouse import TableSpec, Warehouse, parquet_writer, sql_text

_TRUNCATE_BATCH_SIZE = 16


class PartitionedTable(ABC):
    """A table with a schema, a comment and one string partition column, created if missing.

    Partition overwrites are not atomic on plain Parquet, so new data is staged first. If an
    overwrite is interrupted, `recover` replays it.
    """

    _KEPT = "_kept"
    _STAGED = "_STAGED"
    _OVERWRITTEN = "_OVERWRITTEN"
    _APPLIED = "_APPLIED"

    def __init__(self, warehouse: Warehouse, spec: TableSpec, partition_column: str):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.spec = spec
        self.full_name = warehouse.full_name(spec.name)
        self.location = warehouse.location / spec.name
        self.schema = StructType.fromDDL(spec.columns)
        self._partition = partition_column
        self._staging = warehouse.location / f"staging/{spec.name}"
        if not warehouse.is_registered(spec.name):
            self._register_table()

    def recover(self) -> None:
        """Complete any staged overwrite left by an interrupted writer."""
        for marker in self._staging.find(f"*/{self._STAGED}"):
            staging_path = self._staging / marker.removesuffix(self._STAGED)
            if not (staging_path / self._APPLIED).exists():
                self._apply(staging_path)
                (staging_path / self._APPLIED).touch()

    @abstractmethod
    def _arranged(self, df: DataFrame, size_bytes: int) -> DataFrame:
        """Repartition `df`, estimated at `size_bytes`, to match the target file layout."""

    def _replace_partitions(
        self,
        partitions: Iterable[str],
        df: DataFrame,
        retained_df: DataFrame | None = None,
    ) -> None:
        """Overwrite `partitions` with `df` and `retained_df`. Both need the partition column.

        `retained_df` must already be partitioned to match the target file layout. It is written
        only once, without a shuffle, and its files are moved into place.
        """
        staging_path = self._staging / uuid.uuid4().hex
        writes = [partial(parquet_writer(df).save, str(staging_path), mode="append")]
        if retained_df is not None:
            writer = parquet_writer(retained_df).partitionBy(self._partition)
            writes.append(partial(writer.save, str(staging_path / self._KEPT)))
        run_concurrently(self.spark, *writes)
        (staging_path / self._STAGED).write_text(" ".join(partitions))
        self._apply(staging_path)
        # Delete the marker first so that partially deleted staging data is never applied.
        (staging_path / self._STAGED).remove()
        staging_path.remove()

    def _apply(self, staging_path: QualifiedPath) -> None:
        partitions = (staging_path / self._STAGED).read_text().split()
        retained_path = staging_path / self._KEPT
        # Repeating a completed overwrite would delete retained files already moved into place.
        if not (staging_path / self._OVERWRITTEN).exists():
            old_files = self._versions(partitions)
            reader = self.spark.read.schema(
                f"{self.spec.columns}, {self._partition} STRING"
            )
            staged_df = reader.parquet(escape_glob(str(staging_path)))
            self._overwrite(
                self._arranged(staged_df, staging_path.size() - retained_path.size())
            )
            # Dynamic overwrite skips partitions with no incoming rows, so truncate them explicitly.
            stale_partitions = [
                name
                for name, old_file in old_files.items()
                if (self._folder(name) / old_file).exists()
            ]
            for start in range(0, len(stale_partitions), _TRUNCATE_BATCH_SIZE):
                batch = stale_partitions[start : start + _TRUNCATE_BATCH_SIZE]
                run_concurrently(
                    self.spark, *(partial(self._empty, name) for name in batch)
                )
            (staging_path / self._OVERWRITTEN).touch()
        for folder in retained_path.find(f"{self._partition}=*"):
            (self.location / folder).make_folder()
        for file in retained_path.find(f"{self._partition}=*/*.parquet"):
            (retained_path / file).move_to(self.location / file)
        self._register_partitions(partitions)

    def _empty(self, partition: str) -> None:
        parquet_writer(self._read_folders([])).save(
            str(self._folder(partition)), mode="overwrite"
        )

    def _overwrite(self, df: DataFrame) -> None:
        writer = parquet_writer(df.select(*self.schema.names, self._partition))
        writer = writer.partitionBy(self._partition).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(str(self.location), mode="overwrite")

    def _versions(self, partitions: Iterable[str]) -> dict[str, str]:
        """Return one file name for each partition that has files.

        Every write generates new file names, so the name identifies the partition's version.
        """
        files = {
            name: self._folder(name).find("*.parquet", limit=1) for name in partitions
        }
        return {name: matches[0] for name, matches in files.items() if matches}

    def _folder(self, partition: str) -> QualifiedPath:
        return self.location / f"{self._partition}={partition}"

    def _read_folders(
        self, partitions: Collection[str], spark: SparkSession | None = None
    ) -> DataFrame:
        """Read partition folders directly, since the catalog may be stale after a failed write."""
        if not partitions:
            return create_local_dataframe(self.spark, [], self.spec.columns).limit(0)
        table_path = escape_glob(str(self.location))
        folders = [f"{table_path}/{self._partition}={name}" for name in partitions]
        return (spark or self.spark).read.schema(self.schema).parquet(*folders)

    def _scan(self, partition_filter: str) -> DataFrame:
        return (
            self.warehouse.read(self.spec.name)
            .where(partition_filter)
            .select(*self.schema.names)
        )

    def _register_table(self) -> None:
        location_existed = self.location.exists()
        self.location.make_folder()
        self.spark.sql(
            f"CREATE TABLE {self.full_name} ({self.spec.columns}) USING parquet "
            f"PARTITIONED BY ({self._partition} STRING) LOCATION {sql_text(self.location)} "
            f"COMMENT {sql_text(self.spec.comment)}"
        )
        if location_existed:
            self.spark.catalog.recoverPartitions(self.full_name)

    def _register_partitions(self, partitions: Iterable[str]) -> None:
        clauses = " ".join(
            f"PARTITION ({self._partition} = {sql_text(name)})" for name in partitions
        )
        self.spark.sql(f"ALTER TABLE {self.full_name} ADD IF NOT EXISTS {clauses}")
