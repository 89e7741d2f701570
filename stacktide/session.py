"""Spark session setup and fault-tolerant storage of intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import count

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from stacktide.sources.paths import own_folder

Transform = Callable[[DataFrame], DataFrame]

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ESTIMATED_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"
MEASURED_BROADCAST_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state is retained indefinitely, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Avoid the slower pruning path for JSON documents with duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Iterative and streaming jobs reuse more distinct plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No session adds JARs, so generated code does not need a per-session class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a call site for every column expression doubles the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("stacktide")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in reversed(original_settings.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def measured_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Base automatic broadcast joins only on AQE runtime statistics within the block.

    Spark otherwise estimates from file size, and repetitive data can be 100x larger uncompressed.
    """
    threshold = spark.conf.get(MEASURED_BROADCAST_SETTING, None) or spark.conf.get(
        ESTIMATED_BROADCAST_SETTING
    )
    with overridden(
        spark,
        {ESTIMATED_BROADCAST_SETTING: "-1", MEASURED_BROADCAST_SETTING: threshold},
    ):
        yield


def get_staging_dir(spark: SparkSession) -> str:
    """Return the staging directory shared by all executors, setting the checkpoint directory if unset.

    Only local sessions may omit `spark.checkpoint.dir`; they fall back to a temporary directory.
    """
    sc = spark.sparkContext
    staging_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not staging_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        staging_dir = tempfile.mkdtemp(prefix="stacktide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(staging_dir)
    return staging_dir.rstrip("/")


def make_staging_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the staging directory."""
    return f"{get_staging_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage, preserving partitioning."""
    get_staging_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to a Parquet table in the staging directory and read it back.

    Unlike a checkpoint, this allows column pruning and gives the optimizer accurate size statistics.
    """
    return _written(rows, make_staging_path(rows.sparkSession, purpose))


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Transform]:
    """Yield a function like `materialize` for tables that are only read within the block.

    Tables are written to a new directory that is deleted on exit. Shuffle files are also cleaned
    up after each action, so a multi-step job only needs shuffle disk space for its largest step.
    """
    staging_dir = make_staging_path(spark, purpose)
    table_ids = count()
    with own_folder(spark, staging_dir), overridden(
        spark, {SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        yield lambda rows: _written(rows, f"{staging_dir}/{next(table_ids)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the block and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
