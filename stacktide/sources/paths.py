"""Path utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def list_existing_paths(
    spark: SparkSession, directory: str, names: Iterable[str]
) -> list[str]:
    """Return the paths of the `names` that exist in `directory`."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return [
        f"{directory}/{name}"
        for name in names
        if fs.exists(hadoop_path.suffix(f"/{name}"))
    ]


def list_visible_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Yield the entry names in an existing directory, skipping those Spark treats as hidden."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        name = statuses.next().getPath().getName()
        if not name.startswith(("_", ".")):
            yield name


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of path components from the file system root to `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).depth()


def to_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify `path` with its scheme and host so that executors resolve it as the driver does."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def to_arrow_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified URI of `path` with a PyArrow-compatible scheme."""
    return re.sub("^s3a:", "s3:", to_qualified_uri(spark, path))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Return the contents of the text file at `path`, or None if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file over `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    hadoop = spark._jvm.org.apache.hadoop.fs
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


@contextmanager
def own_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a temporary directory at `path`. It must not already exist, since it is deleted on exit."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    try:
        yield
    finally:
        fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
