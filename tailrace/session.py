"""Session settings, shared scratch space and concurrent job submission."""

import atexit
import shutil
import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailrace.sources.filesystem import QualifiedPath, escape_glob

_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let streams and jobs reuse compiled code from the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SHUFFLE_CLEANUP_LOCK = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    merged = {**_SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("tailrace").config(map=merged).getOrCreate()


def tune_parallelism(spark: SparkSession) -> None:
    """Apply defaults for three task-sizing settings, unless the cluster or caller has set them.

    Prices compress to about three bytes per row, so Spark's default minimum task size of a few
    megabytes would give one core a million rows while others idle. Partition discovery with one
    task per monthly directory is dominated by scheduling overhead. Results are unaffected.
    """
    listing_tasks = max(16, spark.sparkContext.defaultParallelism)
    defaults = {
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks),
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session with the settings of `spark` plus `overrides`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    inherited = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if inherited.get(key) != value:
            # Spark rejects changes to static, application-wide settings.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    return new_session


def with_settings(rows: DataFrame, overrides: Mapping[str, str]) -> DataFrame:
    """Bind `rows` to a cloned session, to apply write settings that are not writer options."""
    new_session = clone_session(rows.sparkSession, overrides)
    # A union uses the session of its left operand.
    return (
        create_local_dataframe(new_session, [], rows.schema.toDDL())
        .limit(0)
        .union(rows)
    )


def with_concurrent_writers(rows: DataFrame, max_writers: int) -> DataFrame:
    """Let a partitioned write keep a file open for each partition instead of sorting its rows.

    A task that reaches `max_writers` partitions falls back to sorting its remaining rows.
    """
    return with_settings(
        rows, {"spark.sql.maxConcurrentOutputFileWriters": str(max_writers)}
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The session's folder for intermediate results, below `spark.checkpoint.dir` if set."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(
            spark.conf.get("spark.checkpoint.dir", None)
            or _create_checkpoint_root(spark)
        )
    return sc.getCheckpointDir()


def _create_checkpoint_root(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse_dir.startswith("file:"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        return f"{warehouse_dir}/tailrace-checkpoints"
    temp_dir = tempfile.mkdtemp(prefix="tailrace-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss.

    Upstream shuffle files are never read again, so they are cleaned up immediately. A multi-step
    job then needs only enough local disk for its largest step, rather than for all steps combined.
    """
    checkpoint_root(rows.sparkSession)
    return _with_shuffle_cleanup(rows).checkpoint()


def _with_shuffle_cleanup(rows: DataFrame) -> DataFrame:
    """Return a copy of `rows` whose shuffle files are deleted after its first action.

    A DataFrame captures the setting at creation, so the session's other DataFrames are unaffected.
    """
    conf = rows.sparkSession.conf
    with _SHUFFLE_CLEANUP_LOCK:
        previous_value = conf.get(_SHUFFLE_CLEANUP)
        conf.set(_SHUFFLE_CLEANUP, "true")
        try:
            return rows.select("*")
        finally:
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def in_scratch(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as temporary Parquet files, which are removed when the application ends.

    Unlike `checkpointed`, this allows predicate pushdown and column pruning on later reads.
    """
    spark = rows.sparkSession
    scratch_dir = QualifiedPath(spark, new_scratch_path(spark, "rows"))
    rows.write.parquet(str(scratch_dir))
    scratch_dir.remove_at_exit()
    return spark.read.schema(rows.schema).parquet(escape_glob(str(scratch_dir)))


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that short jobs don't queue behind long ones."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    Executors then need numpy and Arrow, but do not need this package installed.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
