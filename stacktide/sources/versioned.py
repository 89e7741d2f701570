"""Tables with atomic commits: data files are staged, then published by updating a small manifest.

A failed job leaves the manifest unchanged, so readers still see the previous version. Directories
are reused in rotation to bound storage. Concurrent writers are not supported, and a reader should
finish before the directories it reads are reused.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank, struct
from pyspark.sql.types import StructType

from stacktide.sources import paths

BATCHES_PER_COMPACTION = 16


class VersionedDirectory:
    """Numbered versions of the `root` directory, each with an optional `label` describing its contents."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def current(self) -> tuple[int, str | None]:
        """Return the latest committed version and its label, or (-1, None) before the first commit."""
        manifest = json.loads(
            paths.read_text_file(self.spark, f"{self.root}/current.json") or "{}"
        )
        return manifest.get("version", -1), manifest.get("label")

    def commit(self, version: int, label: str | None = None) -> None:
        paths.write_text_atomic(
            self.spark,
            f"{self.root}/current.json",
            json.dumps({"version": version, "label": label}),
        )

    def folder(self, version: int | None = None) -> str:
        """Return the directory for `version`, defaulting to the current version."""
        return f"{self.root}/{'odd' if (self.current()[0] if version is None else version) % 2 else 'even'}"

    @contextmanager
    def replacing(self, label: str | None = None) -> Iterator[str]:
        """Yield the directory to overwrite with the next version, and commit it if the block succeeds."""
        next_version = self.current()[0] + 1
        yield self.folder(next_version)
        self.commit(next_version, label)


class MergeOnReadTable:
    """A table where each commit writes a delta containing only the changed keys.

    Reads take each key's rows from the latest version that contains the key. The table is compacted
    every `BATCHES_PER_COMPACTION` versions, which bounds the number of deltas a read must merge.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._versions = VersionedDirectory(spark, path)
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._schema = StructType.fromDDL(
            f"{schema}, _present boolean, _version bigint"
        )

    def exists(self) -> bool:
        return self._versions.current()[0] >= 0

    def label(self) -> str | None:
        """Return the label set by the most recent `replace`."""
        return self._versions.current()[1]

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined to `among` on the key columns it contains."""
        version = self._versions.current()[0]
        active_versions = (
            range(version - version % BATCHES_PER_COMPACTION, version + 1)
            if version >= 0
            else []
        )
        changelog_df = self._spark.read.schema(self._schema).parquet(
            *map(self._folder, active_versions)
        )
        if among is not None:
            key = struct(*[column for column in self._keys if column in among.columns])
            changelog_df = changelog_df.join(
                among.select(key.alias("_key")).distinct(),
                key == col("_key"),
                "left_semi",
            )
        return self._newest(changelog_df)

    def put(self, df: DataFrame, covered: DataFrame | None = None) -> None:
        """Upsert `df`, replacing all rows with matching keys. Keys in `covered` but not in `df` are deleted."""
        version, label = self._versions.current()
        delta_df = self._stamped(df, version + 1)
        if covered is not None:
            tombstones_df = covered.select(
                *self._keys, lit(version + 1).alias("_version")
            )
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        if version >= 0 and (version + 1) % BATCHES_PER_COMPACTION == 0:
            delta_df = self._stamped(
                self._newest(self._stamped(self.read(), version).union(delta_df)),
                version + 1,
            )
        self._write(delta_df, version + 1, label)

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the whole table with `df`."""
        version = (
            self._versions.current()[0] // BATCHES_PER_COMPACTION + 1
        ) * BATCHES_PER_COMPACTION
        self._write(self._stamped(df, version), version, label)

    def _newest(self, changelog_df: DataFrame) -> DataFrame:
        version_rank = rank().over(
            Window.partitionBy(*self._keys).orderBy(desc("_version"))
        )
        return (
            changelog_df.withColumn("_age", version_rank)
            .filter("_age = 1 AND _present")
            .select(*self._columns)
        )

    def _stamped(self, df: DataFrame, version: int) -> DataFrame:
        versioned_df = df.withColumns({"_present": lit(True), "_version": lit(version)})
        return versioned_df.select(
            *[col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _write(self, df: DataFrame, version: int, label: str | None) -> None:
        df.write.parquet(self._folder(version), mode="overwrite")
        self._versions.commit(version, label)

    def _folder(self, version: int) -> str:
        generation, offset = divmod(version, BATCHES_PER_COMPACTION)
        return f"{self._versions.folder(generation)}/{offset}"
