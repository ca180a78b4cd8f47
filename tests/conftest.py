"""Shared fixtures, including the local SparkSession and the sample extracts."""

import os
import uuid
from pathlib import Path
from types import SimpleNamespace

import pytest

from tailrace.session import build_session
from tailrace.sources.landing import LandingZone
from tailrace.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
        # Retain completed stages so that `work_of` can read their metrics.
        "spark.ui.retainedStages": "100000",
        "spark.ui.retainedTasks": "1",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session(spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample extracts at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"test_{uuid.uuid4().hex}", str(tmp_path / "tables"))


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def zone(spark, landing):
    return LandingZone(spark, str(landing))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def work_of(spark):
    """Return a function that runs a job and reports row counts and write-stage memory in bytes."""
    jvm_context = spark.sparkContext._jsc.sc()

    def run_with_metrics(job, *args):
        tag = uuid.uuid4().hex
        jvm_context.addJobTag(tag)
        try:
            job(*args)
        finally:
            jvm_context.removeJobTag(tag)
        jvm_context.listenerBus().waitUntilEmpty()
        tracker = jvm_context.statusTracker()
        jobs = [
            tracker.getJobInfo(job_id).get() for job_id in tracker.getJobIdsForTag(tag)
        ]
        stage_ids = {stage_id for info in jobs for stage_id in info.stageIds()}
        stages = [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
        ]
        assert stages
        return SimpleNamespace(
            read=sum(stage.inputRecords() for stage in stages),
            shuffled=sum(stage.shuffleWriteRecords() for stage in stages),
            written=sum(stage.outputRecords() for stage in stages),
            held_to_write=sum(
                s.peakExecutionMemory() for s in stages if s.outputRecords()
            ),
        )

    return run_with_metrics
