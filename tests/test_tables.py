"""Tests for warehouse tables: idempotent writes, file layout and recovery from failed writes."""

import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest

from tailrace.session import create_local_dataframe
from tailrace.sources.batch_table import BatchTable
from tailrace.sources.dated_table import DatePartitionedTable
from tailrace.sources.filesystem import QualifiedPath
from tailrace.sources.warehouse import PartitionGrain, TableSpec, Warehouse
from tests.builders import values

SPEC = TableSpec(
    "readings",
    "trading_date DATE, name STRING, n INT",
    "It's a test",
    ["name", "trading_date"],
)
OLD = date(2020, 5, 5)
SPRING = date(2025, 9, 30)
SUMMER = date(2025, 12, 1)


@pytest.fixture
def rows(spark):
    return lambda *records: create_local_dataframe(spark, records, SPEC.columns)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "tables" / SPEC.name


def list_span_partitions(table_dir):
    return sorted(path.name.removeprefix("span=") for path in table_dir.glob("span=*"))


def reopen_with_empty_catalog(warehouse):
    """Reopen the warehouse location under a new schema to simulate an empty catalog."""
    return Warehouse(
        warehouse.spark, f"test_{uuid.uuid4().hex}", str(warehouse.location)
    )


def test_replace_overwrites_data_and_schema(spark, warehouse, rows):
    warehouse.replace("whole", spark.range(5), "First")
    warehouse.replace("whole", rows((OLD, "a", 1)), SPEC.comment)
    assert warehouse.comment("whole") == SPEC.comment
    assert values(reopen_with_empty_catalog(warehouse).read("whole")) == [(OLD, "a", 1)]


def test_failed_replace_preserves_data_and_comment_across_catalogs(spark, warehouse):
    for row_count in (1, 2, 3):
        warehouse.replace("whole", spark.range(row_count), f"Version {row_count}")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace(
            "whole", spark.range(9).selectExpr("1 / (id - 5) AS id"), "Broken"
        )
    for reader in (warehouse, reopen_with_empty_catalog(warehouse)):
        assert reader.comment("whole") == "Version 3"
        assert values(reader.read("whole"), "id") == [0, 1, 2]
    reopen_with_empty_catalog(warehouse).replace(
        "whole", warehouse.read("whole").where("id > 1"), "From itself"
    )
    assert values(warehouse.read("whole"), "id") == [2]


def test_opening_existing_schema_at_different_location_raises(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError, match="already lives in"):
        Warehouse(spark, warehouse.schema, str(tmp_path / "elsewhere"))


def test_batch_write_is_idempotent(warehouse, rows):
    table = BatchTable(warehouse, SPEC)
    for batch_name, n in (("one", 1), ("one", 1), ("two", 2)):
        table.add(batch_name, rows((OLD, "a", n)))
    assert values(table.read("two"), "n") == [2]
    assert values(
        BatchTable(reopen_with_empty_catalog(warehouse), SPEC).read(), "n"
    ) == [1, 2]
    with pytest.raises(ValueError, match="Batch name"):
        table.add("../escape", rows())


def test_large_file_is_splittable_by_row_group(spark, warehouse, folder):
    large_df = spark.range(0, 600_000, 1, 1).selectExpr("int(id % 9) AS n")
    BatchTable(warehouse, SPEC).add("one", large_df)
    (file,) = folder.glob("batch=one/*.parquet")
    assert pq.ParquetFile(file).num_row_groups == 3


def test_uncommitted_batch_is_hidden_and_overwritten_on_retry(warehouse, rows):
    class FailingBatchTable(BatchTable):
        def _measure(self, batch):
            raise OSError("storage went away")

    with pytest.raises(OSError):
        FailingBatchTable(warehouse, SPEC).add("one", rows((OLD, "a", 1)))
    for table in (
        BatchTable(warehouse, SPEC),
        BatchTable(reopen_with_empty_catalog(warehouse), SPEC),
    ):
        assert table.read().isEmpty()
        with pytest.raises(RuntimeError, match="Batch one"):
            table.stream()
    table.add("one", rows((OLD, "a", 1), (OLD, "b", 2)))
    assert values(table.read(), "n") == [1, 2]


def test_upsert_rewrites_only_affected_partitions(warehouse, rows, folder):
    table = DatePartitionedTable(warehouse, SPEC)
    table.upsert(rows((OLD, "a", 1), (SPRING, "a", 2), (SPRING, "b", 3)))
    old_files = set(folder.glob("span=2020-05/*"))
    DatePartitionedTable(reopen_with_empty_catalog(warehouse), SPEC).upsert(
        rows((SPRING, "a", 4))
    )
    table.upsert(rows((SUMMER, "a", 5)))
    assert set(folder.glob("span=2020-05/*")) == old_files
    assert values(table.read(), "n") == [1, 3, 4, 5]
    assert values(table.read(since=SUMMER), "n") == [5]
    assert values(table.read_days([str(SPRING)]), "n") == [3, 4]


@pytest.mark.parametrize("grain", PartitionGrain)
def test_table_preserves_original_partition_grain(warehouse, rows, folder, grain):
    DatePartitionedTable(warehouse, SPEC._replace(grain=grain)).upsert(
        rows((OLD, "a", 1), (SPRING, "a", 2))
    )
    table = DatePartitionedTable(warehouse, SPEC)
    updates_df = rows((SUMMER, "a", 3))
    table.rewrite(
        updates_df.select(*SPEC.key),
        lambda _existing_df: updates_df,
        rows_per_key=10**7,
    )
    assert list_span_partitions(folder) == sorted(
        {str(trading_date)[:grain] for trading_date in (OLD, SPRING, SUMMER)}
    )
    assert values(table.read(since=SPRING), "n") == [2, 3]
    assert values(table.read_spans(["2020-05", "2025-12"]), "n") == [1, 3]


def test_rewrite_updates_only_matching_rows_in_partition(warehouse, rows):
    table = DatePartitionedTable(warehouse, SPEC)
    table.upsert(rows((SPRING, "a", 1), (SPRING, "b", 2)))
    table.rewrite(
        rows((SPRING, "b", 0)).drop("n"),
        lambda existing_df: existing_df.replace([1, 2], [8, 9]),
    )
    assert values(table.read(), "n") == [1, 9]


def test_recovers_from_failure_during_partition_swap(warehouse, rows, folder):
    class FailingPartitionedTable(DatePartitionedTable):
        """Simulate a failure after a partition is emptied but before its new files are in place."""

        def _overwrite(self, *args):
            rows().write.parquet(str(folder / "span=2025-09"), mode="overwrite")
            raise OSError("storage went away")

    DatePartitionedTable(warehouse, SPEC).upsert(rows((OLD, "a", 1), (SPRING, "a", 2)))
    with pytest.raises(OSError):
        FailingPartitionedTable(warehouse, SPEC).upsert(rows((SPRING, "b", 3)))

    table = DatePartitionedTable(reopen_with_empty_catalog(warehouse), SPEC)
    table.upsert(rows((SPRING, "b", 4)))
    table.upsert(rows((OLD, "b", 5)))
    assert values(table.read(), "n") == [1, 2, 4, 5]


def test_rewrite_rejects_rows_outside_declared_dates(warehouse, rows):
    table = DatePartitionedTable(warehouse, SPEC)
    table.upsert(rows((OLD, "a", 1)))
    with pytest.raises(Exception, match="outside the dates"):
        table.rewrite(
            rows((SPRING, "b", 0)).drop("n"), lambda _existing_df: rows((OLD, "b", 2))
        )
    assert values(table.read(), "n") == [1]


def test_recovers_from_failure_while_restoring_unaffected_rows(
    warehouse, rows, monkeypatch
):
    original_move_to = QualifiedPath.move_to
    moved_files = []

    def fail_on_second_parquet_move(file, target):
        if str(file).endswith(".parquet"):
            if moved_files:
                raise OSError("storage went away")
            moved_files.append(file)
        original_move_to(file, target)

    table = DatePartitionedTable(warehouse, SPEC)
    table.upsert(rows((OLD, "a", 1), (OLD, "b", 2), (SPRING, "a", 3), (SPRING, "b", 4)))
    affected_keys_df = rows((OLD, "b", 0), (SPRING, "b", 0)).drop("n")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(QualifiedPath, "move_to", fail_on_second_parquet_move)
        table.rewrite(affected_keys_df, lambda _existing_df: rows((SPRING, "b", 5)))

    table = DatePartitionedTable(reopen_with_empty_catalog(warehouse), SPEC)
    for _ in range(2):
        table.recover()
        assert values(table.read(), "n") == [1, 3, 5]
