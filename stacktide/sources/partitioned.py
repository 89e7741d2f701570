"""Partitioned file-based tables with partition-level overwrite and upsert.

Overwrites use Spark's dynamic partition overwrite: tasks write to a staging directory, and
a partition is swapped in only once the whole job has succeeded. A lost executor or a failed
job therefore leaves no partially written partition. Concurrent writers are not supported.
"""

import re
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stacktide.functions.dates import is_in_dates
from stacktide.operators.layout import cluster_by
from stacktide.session import cached
from stacktide.sources import paths

BUCKETS = 16
DATED_FOLDER = re.compile(r"=(\d{4}-\d\d-\d\d)$")


class PartitionedTable:
    """A table with a declared schema and one subdirectory per value of the `partition` column."""

    partition: str

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.file_format = file_format

    def exists(self) -> bool:
        return paths.exists(self.spark, self.path)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table or the given partitions. A missing table or partition reads as empty."""
        if partitions is None:
            input_paths = [self.path] if self.exists() else []
        else:
            input_paths = self._folders(partitions)
        if not input_paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        reader = self.spark.read.format(self.file_format).schema(self.schema)
        if partitions is not None:
            reader = reader.option("basePath", self.path)
        return reader.load(input_paths).selectExpr(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> list:
        """Return the distinct non-null partition values of `df`, sorted."""
        values_df = self._with_partition(df).select(self.partition).dropna().distinct()
        return sorted(value for (value,) in values_df.collect())

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save(self.path)

    def overwrite(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite only the partitions present in `df`.

        Set `clustered` to skip repartitioning when each task already holds only a few table partitions.
        """
        writer = self._writer(df, clustered).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").save(self.path)

    def merge(
        self, df: DataFrame, keys: Sequence[str], clustered: bool = False
    ) -> None:
        """Upsert `df`, replacing all existing rows that match on `keys`.

        Only the partitions present in `df` are read and rewritten. The operation is
        idempotent. See `overwrite` for `clustered`.
        """
        if not self.exists():
            self.overwrite(df, clustered)
            return
        with cached(df.selectExpr(*self.schema.names)) as df:
            join_condition = [
                col(f"old.{key}").eqNullSafe(col(f"new.{key}")) for key in keys
            ]
            existing_df = self.read(self.partitions_of(df)).alias("old")
            upsert_keys_df = df.select(*keys).distinct().alias("new")
            unchanged_df = existing_df.join(upsert_keys_df, join_condition, "left_anti")
            if clustered:
                unchanged_df = cluster_by(
                    self._with_partition(unchanged_df), self.partition
                ).select(*df.columns)
            self.overwrite(unchanged_df.unionByName(df), clustered)

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df

    def _folders(self, partitions: Collection) -> list[str]:
        names = [f"{self.partition}={value}" for value in partitions]
        return paths.list_existing_paths(self.spark, self.path, names)

    def _writer(self, df: DataFrame, clustered: bool = False) -> DataFrameWriter:
        typed_df = df.selectExpr(
            *[
                f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
                for c in self.schema
            ]
        )
        output_df = self._with_partition(typed_df)
        if not clustered:
            output_df = cluster_by(output_df, self.partition)
        writer = output_df.write.format(self.file_format).partitionBy(self.partition)
        return writer.option("ignoreNullFields", "false")


class DatePartitionedTable(PartitionedTable):
    """A table with one partition per day."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        day: str = "scraped_date",
        file_format: str = "parquet",
    ):
        super().__init__(spark, path, schema, file_format)
        self.partition = day

    def days(self, among: Collection[date] | None = None) -> list[date]:
        """Return the sorted dates of non-empty partitions, optionally restricted to `among`.

        A directory listing is enough, since no data file is ever written for an empty partition.
        """
        if among is None:
            names = (
                paths.list_visible_names(self.spark, self.path) if self.exists() else []
            )
            partition_dirs = [f"{self.path}/{name}" for name in names]
        else:
            partition_dirs = self._folders(among)
        return sorted(
            date.fromisoformat(date_match[1])
            for path in partition_dirs
            if (date_match := DATED_FOLDER.search(path))
            and any(paths.list_visible_names(self.spark, path))
        )

    def replace_days(self, df: DataFrame, days: Collection[date]) -> dict[date, int]:
        """Overwrite the partitions for `days` with `df` and return the row count per day.

        Partitions in `days` with no new rows are cleared. Rows outside `days` are ignored.
        """
        previous_files = self._first_files(days)
        self.overwrite(df.filter(is_in_dates(days, self.partition)))
        self._clear_unwritten(previous_files)
        counts = dict(self.read(days).groupBy(self.partition).count().collect())
        return {day: counts.get(day, 0) for day in sorted(days)}

    def rebuild(self, df: DataFrame) -> None:
        """Replace all date partitions with `df`. Existing rows remain until the new ones are written."""
        previous_files = self._first_files(None)
        self.overwrite(df)
        self._clear_unwritten(previous_files)

    def clear_days(self, days: Collection[date]) -> None:
        """Truncate the partitions for `days`, which a dynamic partition overwrite can't do."""
        for path in self._folders(self.days(among=days)):
            # Unlike an unpartitioned write, a partitioned write of an empty DataFrame creates no data file.
            empty_writer = (
                self.read([]).write.format(self.file_format).partitionBy(self.partition)
            )
            empty_writer.option("partitionOverwriteMode", "static").mode(
                "overwrite"
            ).save(path)

    def _first_files(self, among: Collection[date] | None) -> dict[date, str]:
        """Return one file path per partition to detect overwrites, as every write uses new file names."""
        dirs = {day: f"{self.path}/{self.partition}={day}" for day in self.days(among)}
        return {
            day: f"{path}/{next(paths.list_visible_names(self.spark, path))}"
            for day, path in dirs.items()
        }

    def _clear_unwritten(self, previous_files: dict[date, str]) -> None:
        self.clear_days(
            [
                day
                for day, file in previous_files.items()
                if paths.exists(self.spark, file)
            ]
        )


class HashPartitionedTable(PartitionedTable):
    """A table with no time dimension, partitioned by a hash of its `key` column.

    The number of buckets determines how much data a small merge rewrites. It doesn't limit
    parallelism, since a large bucket is written and read by many tasks.
    """

    partition = "bucket"

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str):
        super().__init__(spark, path, schema)
        self.key = key

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.partition, pmod(xxhash64(self.key), lit(BUCKETS)))
