import pytest
from hypothesis import HealthCheck, settings

from stacktide.operators.joins import HOT_KEY_ROWS_SETTING
from stacktide.operators.layout import SMALL_BYTES_SETTING
from stacktide.schemas import TABLE_SCHEMAS
from stacktide.session import build_session, overridden
from stacktide.sources.warehouse import Warehouse
from tests.awkward import EDGE_CASE_ROWS
from tests.support import read_rows, sample_dir, write_tables

settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark():
    """Create a four-core local SparkSession that retries failed tasks once to mimic a cluster."""
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Directory listing, checksum files and _SUCCESS markers dominate the runtime of small jobs.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(spark, tmp_path_factory):
    """Write the smallest sample tables plus the edge-case rows to a temporary directory."""
    tables = {
        name: read_rows(sample_dir("sf0.001"), name) + EDGE_CASE_ROWS[name]
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Force operators to treat every input as large and every key with more than two rows as a hot key."""
    large_input_conf = {
        SMALL_BYTES_SETTING: "0",
        HOT_KEY_ROWS_SETTING: "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, large_input_conf):
        yield
