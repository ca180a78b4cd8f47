"""Upserts on plain Parquet tables that overwrite only the affected date partitions."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, raise_error, shiftright, unix_date, when

from tailrace.functions.bitsets import collect_bitset, has_member
from tailrace.operators.joins import (
    MAX_BROADCAST_BYTES,
    broadcast_by_size,
    estimate_row_bytes,
)
from tailrace.operators.rules import meets
from tailrace.session import checkpointed, clone_session, with_concurrent_writers
from tailrace.sources.partitioned_table import PartitionedTable
from tailrace.sources.warehouse import PartitionGrain, TableSpec, Warehouse, sql_text

Transform = Callable[[DataFrame], DataFrame]

_BYTES_PER_ROW = 6
# A task may sort its output, and a row takes twenty times more space in memory than on disk.
_SMALL_TASK_BYTES = 2**20
_LARGE_TASK_BYTES = 16 * 2**20
# Each open file buffers a row group.
_OPEN_FILES = 32


def collect_trading_dates(df: DataFrame) -> list[str]:
    """Collect distinct trading dates as ISO strings. The result is bounded at one value per day."""
    dates_df = df.select("trading_date").dropna().distinct()
    return [day for (day,) in dates_df.selectExpr("string(trading_date)").collect()]


def _in_predicate_sql(
    column: str, values: Iterable[str], literal_type: str = ""
) -> str:
    literals = (f"{literal_type} {sql_text(value)}" for value in sorted(set(values)))
    return f"{column} IN ({', '.join(literals) or 'NULL'})"


def _partition_key_sql(prefix_length: int) -> str:
    return f"left(string(trading_date), {prefix_length})"


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by `trading_date` and clustered by its key within partitions.

    The partition column, `span`, is an ISO date prefix: 2025, 2025-09 or 2025-09-01. The grain is
    taken from the spec on the first write and never changes afterwards.
    """

    def __init__(self, warehouse: Warehouse, spec: TableSpec):
        super().__init__(warehouse, spec, "span")

    @property
    def grain(self) -> PartitionGrain:
        """The partition granularity: year, month or day."""
        partition_dirs = self.location.find("span=*", limit=1)
        return (
            PartitionGrain(len(partition_dirs[0].removeprefix("span=")))
            if partition_dirs
            else self.spec.grain
        )

    @property
    def span(self) -> Column:
        """The partition key expression, aliased as `span`."""
        return expr(_partition_key_sql(self.grain)).alias("span")

    def read(self, since: date | None = None) -> DataFrame:
        """Read all rows, or only those on or after `since`, pruning earlier partitions."""
        if since is None:
            return self._scan("true")
        first_partition = sql_text(since.isoformat()[: self.grain])
        return self._scan(
            f"span >= {first_partition} AND trading_date >= DATE '{since}'"
        )

    def read_days(self, days: Collection[str]) -> DataFrame:
        """Read the rows for the given trading dates, pruning other partitions."""
        grain = self.grain
        partition_filter = _in_predicate_sql("span", (day[:grain] for day in days))
        return self._scan(
            f"{partition_filter} AND {_in_predicate_sql('trading_date', days, 'DATE')}"
        )

    def read_spans(self, date_prefixes: Collection[str]) -> DataFrame:
        """Read rows matching date prefixes of a single grain, which may differ from the table's."""
        prefix_length = max(map(len, date_prefixes), default=0)
        common_length = min(prefix_length, self.grain)
        partition_filter = _in_predicate_sql(
            f"left(span, {common_length})",
            (prefix[:common_length] for prefix in date_prefixes),
        )
        return self._scan(
            f"{partition_filter} AND {_in_predicate_sql(_partition_key_sql(prefix_length), date_prefixes)}"
        )

    def upsert(self, df: DataFrame, key: Sequence[str] | None = None) -> None:
        """Insert rows, replacing any existing rows with the same key.

        `df` must be unique by key. It is read more than once, so pass a table or a checkpoint.
        """
        self.rewrite(
            df.select(*key or self.spec.key), lambda _matched_df: df.to(self.schema)
        )

    def rewrite(
        self,
        keys_df: DataFrame,
        transform: Transform,
        expand: Transform = lambda df: df,
        rows_per_key: int = 1,
        only: Column | str = "true",
    ) -> None:
        """Replace the rows matching `keys_df` with the result of applying `transform` to them.

        Unmatched rows in the affected partitions are copied once. Other partitions are not read.

        Args:
            keys_df: Key columns, including `trading_date`, from a table or a checkpoint.
            transform: May insert, update and delete rows, but only for the dates in `keys_df`.
            expand: Converts the output of `transform` to table rows, preserving other columns and
                key order. This lets new partitions be shuffled and sorted in a compact form and
                expanded only at write time.
            rows_per_key: Estimated number of table rows per row of `keys_df`.
            only: An additional condition that an existing row must satisfy to be replaced.
        """
        self.recover()
        key_counts = dict(keys_df.groupBy(self.span).count().collect())
        if not key_counts:
            return
        partitions = list(key_counts)
        if existing_partitions := self._stored_spans() & set(partitions):
            matched_df, unmatched_df = self._divided(existing_partitions, keys_df, only)
            output_df = expand(self._with_span(transform(matched_df), partitions))
            self._replace_partitions(
                partitions, output_df.select(*unmatched_df.columns), unmatched_df
            )
        else:
            transformed_df = self._with_span(
                transform(self._read_folders([])), partitions
            )
            size_bytes = sum(key_counts.values()) * rows_per_key * _BYTES_PER_ROW
            output_df = expand(self._arranged(transformed_df, size_bytes))
            self._overwrite(with_concurrent_writers(output_df, _OPEN_FILES))
            self._register_partitions(partitions)

    @contextmanager
    def rewritten_spans(self, consumer: str) -> Iterator[set[str]]:
        """Yield the partitions written since `consumer` last exited this block successfully."""
        self.recover()
        progress_file = (
            self.warehouse.location / f"progress/{consumer}/{self.spec.name}"
        )
        processed = (
            set(progress_file.read_text().splitlines())
            if progress_file.exists()
            else set()
        )
        files = self._versions(self._stored_spans())
        versions = {
            partition: f"{partition}/{file}" for partition, file in files.items()
        }
        rewritten = {
            partition
            for partition, version in versions.items()
            if version not in processed
        }
        yield rewritten
        if rewritten:
            progress_file.write_text("\n".join(versions.values()))

    def _divided(
        self, partitions: Collection[str], keys_df: DataFrame, only: Column | str
    ) -> tuple[DataFrame, DataFrame]:
        """Split partitions into rows matching `keys_df` and `only`, and the rest, sorted for writing.

        The affected dates are joined as one bitset per 64-day block. That keeps a batch of millions
        of node-days small enough to broadcast, which avoids shuffling the existing rows.
        """
        epoch_day = unix_date("trading_date")
        block = shiftright(epoch_day, 6).alias("_block")
        day_offset = epoch_day.bitwiseAND(63)
        non_date_keys = [name for name in keys_df.columns if name != "trading_date"]
        bitsets_df = keys_df.groupBy(*non_date_keys, block).agg(
            collect_bitset(day_offset, 63).alias("_days")
        )
        bitsets_df = checkpointed(bitsets_df)
        size_bytes = bitsets_df.agg(F.sum(estimate_row_bytes(bitsets_df))).first()[0]
        bitsets_df = broadcast_by_size(bitsets_df, size_bytes, MAX_BROADCAST_BYTES)

        def read_filtered(condition: Column, spark: SparkSession) -> DataFrame:
            existing_df = self._read_folders(partitions, spark).select("*", block)
            joined_df = existing_df.join(bitsets_df, [*non_date_keys, "_block"], "left")
            return joined_df.where(condition).select(*self.schema.names)

        is_matched = has_member(col("_days"), day_offset) & meets(only)
        unmatched_df = read_filtered(~is_matched, self._in_small_tasks).withColumn(
            "span", self.span
        )
        if size_bytes <= MAX_BROADCAST_BYTES:
            unmatched_df = unmatched_df.sortWithinPartitions("span", *self.spec.key)
        else:
            unmatched_df = self._arranged(
                unmatched_df,
                sum(self._folder(partition).size() for partition in partitions),
            )
        return read_filtered(is_matched, self.spark), unmatched_df

    @cached_property
    def _in_small_tasks(self) -> SparkSession:
        overrides = {"spark.sql.files.maxPartitionBytes": str(_LARGE_TASK_BYTES)}
        return clone_session(self.spark, overrides)

    def _stored_spans(self) -> set[str]:
        return {name.removeprefix("span=") for name in self.location.find("span=*")}

    def _with_span(self, df: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Add `span`, failing on rows outside `partitions` to avoid overwriting unread data."""
        partition_sql = _partition_key_sql(self.grain)
        out_of_range_error = raise_error(
            f"A row for {self.full_name} lies outside the dates given with it"
        )
        validated_key = when(
            expr(_in_predicate_sql(partition_sql, partitions)), expr(partition_sql)
        ).otherwise(out_of_range_error)
        return df.withColumn("span", validated_key)

    def _arranged(self, df: DataFrame, size_bytes: int) -> DataFrame:
        """Range-partition and sort rows, combining small partitions and splitting large ones by key.

        The task count is high enough to use all cores, but otherwise low to avoid small files.
        """
        cores = self.spark.sparkContext.defaultParallelism
        num_tasks = max(
            cores,
            min(size_bytes // _SMALL_TASK_BYTES, 6 * cores),
            size_bytes // _LARGE_TASK_BYTES,
        )
        sort_columns = ["span", *self.spec.key]
        return df.repartitionByRange(num_tasks, *sort_columns).sortWithinPartitions(
            *sort_columns
        )
