"""Tables partitioned by named batch, with idempotent appends."""

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from tailrace.session import create_local_dataframe, with_settings
from tailrace.sources.deliveries import file_stream_reader
from tailrace.sources.filesystem import QualifiedPath, escape_glob
from tailrace.sources.partitioned_table import PartitionedTable
from tailrace.sources.warehouse import TableSpec, Warehouse, parquet_writer, sql_text

BYTES_PER_MICRO_BATCH = 64 * 2**30
_COMMIT_MARKER_SCHEMA = (
    "batch STRING, row_count BIGINT, first_load BIGINT, last_load BIGINT"
)
# Spark's default timestamp encoding has no statistics, so load time filters can't skip row groups.
_TIMESTAMP_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


class BatchTable(PartitionedTable):
    """A table with one partition per named batch and exactly-once batch writes.

    A batch is committed once its commit marker, a small file under `receipts/`, exists.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        self._receipts = warehouse.location / f"receipts/{spec.name}"
        self._begun = warehouse.location / f"begun/{spec.name}"
        super().__init__(warehouse, spec, "batch")

    def read(self, *batches: str) -> DataFrame:
        """Read the given batches, or the whole table if none are given."""
        return self._scan(
            f"batch IN ({', '.join(map(sql_text, batches))})" if batches else "true"
        )

    def receipts(self) -> DataFrame:
        """Read the commit markers, one row per committed `batch`, without scanning data files.

        If the table has a load time column, each marker also records the `row_count` written and
        the minimum and maximum load times (`first_load` and `last_load`) in epoch microseconds.
        """
        if not self._receipts.exists():
            return create_local_dataframe(self.spark, [], _COMMIT_MARKER_SCHEMA).limit(
                0
            )
        return self.spark.read.schema(_COMMIT_MARKER_SCHEMA).json(
            escape_glob(str(self._receipts))
        )

    def holds(self, batch: str) -> bool:
        """Return whether a batch has been committed."""
        return self._receipt(batch).exists()

    def add(self, batch: str, df: DataFrame) -> None:
        """Write a batch unless it is already committed, overwriting any incomplete attempt."""
        if not self.holds(batch):
            in_progress_marker = self._begun / f"batch={batch}"
            in_progress_marker.touch()
            df = df.to(self.schema)
            if self.spec.load_time is not None:
                df = with_settings(df, _TIMESTAMP_PUSHDOWN_SETTINGS)
            observation = Observation()
            df = self._observed(df, observation)
            parquet_writer(df).save(str(self._folder(batch)), mode="overwrite")
            self._receipt(batch).write_text(
                json.dumps({"batch": batch, **self._measure(observation)})
            )
            in_progress_marker.remove()
        self._register_partitions([batch])

    def revise(
        self, condition: Column, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the batches that have a row matching `condition` by applying `transform`.

        The transform may update or delete rows but must keep all columns. Commit markers are
        preserved, so replaying a batch does not restore its original rows.
        """
        self.recover()
        df = self.warehouse.read(self.spec.name)
        batches = [
            row.batch
            for row in df.where(condition).select("batch").distinct().collect()
        ]
        if batches:
            self._replace_partitions(
                batches, transform(df.where(col("batch").isin(batches)))
            )

    def stream(
        self, max_bytes: int = BYTES_PER_MICRO_BATCH, without: str = ""
    ) -> DataFrame:
        """Stream the table, excluding batches whose names start with `without`, if given.

        Raises RuntimeError if a batch is partially written, as a stream would read its rows twice.
        """
        if incomplete_batches := ", ".join(self._versions(self._unfinished())):
            raise RuntimeError(
                f"Batch {incomplete_batches} of {self.full_name} must be loaded again"
            )
        reader = file_stream_reader(self.spark, self.spec.columns).option(
            "maxBytesPerTrigger", max_bytes
        )
        df = reader.parquet(escape_glob(str(self.location)))
        is_excluded = col("_metadata.file_path").contains(f"/batch={without}")
        return df.where(~is_excluded) if without else df

    def _arranged(self, df: DataFrame, size_bytes: int) -> DataFrame:
        return df.hint("rebalance", "batch")

    def _observed(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Attach `observation` to collect the commit marker's metrics during the write."""
        if self.spec.load_time is None:
            return df
        load_micros = unix_micros(self.spec.load_time)
        return df.observe(
            observation,
            count("*").alias("row_count"),
            F.min(load_micros).alias("first_load"),
            F.max(load_micros).alias("last_load"),
        )

    def _measure(self, observation: Observation) -> dict[str, int | None]:
        return {} if self.spec.load_time is None else observation.get

    def _unfinished(self) -> list[str]:
        started_batches = [
            name.removeprefix("batch=") for name in self._begun.find("batch=*")
        ]
        return [batch for batch in started_batches if not self.holds(batch)]

    def _register_table(self) -> None:
        super()._register_table()
        for batch in self._unfinished():
            partition = f"PARTITION (batch = {sql_text(batch)})"
            self.spark.sql(f"ALTER TABLE {self.full_name} DROP IF EXISTS {partition}")

    def _receipt(self, batch: str) -> QualifiedPath:
        if not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
            raise ValueError(
                f"Batch name {batch!r} may only hold letters, digits and '_.-'"
            )
        return self._receipts / f"batch={batch}.json"
