"""Shared Spark session, warehouse and archive fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from layered_mart.operators.skew import HOT_KEY_SETTING
from layered_mart.plans.warehouse import Warehouse
from layered_mart.session import build_session
from tests.odd_archive import generate_edge_case_tables, write_archive

# The suite runs thousands of tiny jobs, which do not benefit from the optimising JIT compiler, large memory
# pages, or checksum and marker files. On a local file system, Hadoop spawns a process for each such file.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseSerialGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "3g",
    "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
    "spark.buffer.pageSize": "1m",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Return a local session that retries a failed task once, to mimic a cluster."""
    session = build_session("local[*, 2]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark) -> SparkSession:
    """Return a session that simulates large tables: no automatic broadcast joins and a low hot-key threshold.

    Its time zone is far from UTC to check that results do not depend on the session time zone.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(HOT_KEY_SETTING, "20")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_archive(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())
