"""Read and write snapshot files in the scraper layout: `<root>/<feed id>/<yyyy-MM-dd>.json`.

Each file is one JSON array. The readers return the same columns as the `snapshot_files` table, so
a load can use either source.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager
from datetime import date
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    replace,
    try_validate_utf8,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from stacktide.operators.layout import partition_by
from stacktide.operators.snapshots import FILE_KEY
from stacktide.session import overridden
from stacktide.sources import paths

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.json"}
MAX_FILES_PER_BATCH = 10_000
SAFE_FILE_NAME_PATTERN = r"^[A-Za-z0-9][A-Za-z0-9 ._-]{0,199}\z"


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily configure Spark to list or read many snapshot files per task.

    By default Spark launches one listing task per path and reads 32 small files per task.
    With that many tasks, the task result overhead far exceeds the size of the file names.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": "64k",
    }
    return overridden(spark, settings)


def read_snapshots(
    spark: SparkSession,
    root: str,
    feed_id: int | None = None,
    only_day: date | None = None,
) -> DataFrame:
    """Read one row per JSON file directly under a feed directory. Invalid UTF-8 content becomes null.

    If `feed_id` is set, `root` is that feed's directory. If `only_day` is set, files for other days
    are excluded from the file listing.
    """
    reader = (
        spark.read.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**SCAN_OPTIONS)
    )
    with tune_for_small_files(spark):
        if only_day is None:
            return _to_delivery_rows(reader.load(root), root, feed_id)
        pattern = f"{root}/{'*/' if feed_id is None else ''}{only_day}.json"
        return _to_delivery_rows(
            reader.load([pattern] if paths.glob_exists(spark, pattern) else []),
            root,
            feed_id,
        )


def stream_snapshots(
    spark: SparkSession,
    root: str,
    feed_id: int | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Stream new files with the `read_snapshots` schema, at most `max_files` per micro-batch.

    Files overwritten in place aren't reprocessed. Spark re-lists the files of each batch using the
    current session settings, so stay inside `tune_for_small_files` until the query terminates.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .options(**SCAN_OPTIONS)
    )
    files_df = reader.option(
        "maxFilesPerTrigger", max_files or MAX_FILES_PER_BATCH
    ).load(root)
    return _to_delivery_rows(files_df, root, feed_id)


def write_snapshot_files(
    files_df: DataFrame, root: str, piece_order: Sequence[str] = ()
) -> int:
    """Write each row's `content` to a file in its feed directory and return the file count.

    Rows with the same feed and file name are concatenated in `piece_order`. Rows with null content
    or an unsafe file name are skipped. Tasks write to a hidden temporary file and then rename it,
    so a failed task never exposes a partial file. Spark can't control output file names, so
    `root` must also be accessible to PyArrow.
    """
    uri = paths.to_arrow_uri(files_df.sparkSession, root)
    fs, base_path = FileSystem.from_uri(uri)
    fs.create_dir(base_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base_path = FileSystem.from_uri(uri)
        temp_name = f".{uuid.uuid4().hex}"
        chunks = (row for batch in batches for row in batch.to_pylist())
        file_count = 0
        for (feed_id, file_name), rows in groupby(chunks, itemgetter(*FILE_KEY)):
            feed_dir = f"{base_path}/{feed_id}"
            fs.create_dir(feed_dir)
            with fs.open_output_stream(f"{feed_dir}/{temp_name}") as file:
                file.writelines(row["content"] for row in rows)
            fs.move(f"{feed_dir}/{temp_name}", f"{feed_dir}/{file_name}")
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    valid_df = files_df.filter(
        col("content").isNotNull() & col("file_name").rlike(SAFE_FILE_NAME_PATTERN)
    )
    sorted_df = partition_by(valid_df, *FILE_KEY).sortWithinPartitions(
        *FILE_KEY, *piece_order
    )
    counts_df = sorted_df.select(*FILE_KEY, col("content").cast("binary")).mapInArrow(
        write_partition, "files bigint"
    )
    return counts_df.agg(zeroifnull(F.sum("files"))).first()[0]


def _to_delivery_rows(files_df: DataFrame, root: str, feed_id: int | None) -> DataFrame:
    root_depth = paths.depth(files_df.sparkSession, root)
    relative_path = regexp_extract(
        "path", rf"^\w+:(?://[^/]*)?(?:/[^/]+){{{root_depth}}}/(.*)", 1
    )
    if feed_id is None:
        feed_id_col = regexp_extract(relative_path, r"^(-?[0-9]+)/[^/]+\z", 1).try_cast(
            "bigint"
        )
    else:
        feed_id_col = when(~relative_path.contains("/"), lit(feed_id).cast("bigint"))
    # Filters on `_metadata` let Spark skip files without opening them. Its file name is percent-encoded.
    file_name = url_decode(replace("_metadata.file_name", lit("+"), lit("%2B")))
    return files_df.select(
        xxhash64("path").alias("file_id"),
        feed_id_col.alias("feed_id"),
        file_name.alias("file_name"),
        col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
    ).dropna(subset="feed_id")
