"""Warehouse tables for a single deployment, stored under one root directory."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stacktide.schemas import LISTING_KEY, SIGNALS_SCHEMA
from stacktide.session import make_staging_path
from stacktide.sources.partitioned import DatePartitionedTable
from stacktide.sources.snapshot_archive import SnapshotArchive
from stacktide.sources.tables import save_table
from stacktide.sources.versioned import VersionedDirectory

JOURNAL_SCHEMA = (
    "feed_id bigint, arrived_at timestamp_ntz, file_id bigint, pos int, fault string, "
    f"rejected string, reply string, call_error string, reply_fault string, {SIGNALS_SCHEMA}"
)


class Warehouse:
    """Catalog of the tables under `root`. `store_path` overrides the signal store's location."""

    def __init__(self, spark: SparkSession, root: str, store_path: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store_path = store_path or self.path("signals")

    @classmethod
    def scratch(
        cls, spark: SparkSession, signals_df: DataFrame | None = None
    ) -> "Warehouse":
        """Create a warehouse in the shared staging directory, optionally seeding its store with `signals_df`."""
        warehouse = cls(spark, make_staging_path(spark, "warehouse"))
        if signals_df is not None:
            warehouse.store.append(signals_df)
        return warehouse

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save_report(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as the named report and return a DataFrame that reads the written files.

        The previous report stays readable until the new one is committed.
        """
        with self.versions(name).replacing() as version_dir:
            return save_table(df, version_dir, replace=True)

    def read_report(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.versions(name).folder())

    def versions(self, name: str) -> VersionedDirectory:
        return VersionedDirectory(self.spark, self.path(name))

    @cached_property
    def snapshots(self) -> SnapshotArchive:
        return SnapshotArchive(self.spark, self.path("snapshots"))

    @cached_property
    def store(self) -> DatePartitionedTable:
        """The daily time series of signals."""
        return DatePartitionedTable(self.spark, self.store_path, SIGNALS_SCHEMA)

    @cached_property
    def journal(self) -> DatePartitionedTable:
        """Audit log of the load outcome for every file and record, including the raw model reply."""
        return DatePartitionedTable(self.spark, self.path("journal"), JOURNAL_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the files and records rejected during loads, with their rejection reason and content."""
        rejected_df = self.journal.read().filter(col("fault").isNotNull())
        return rejected_df.select(*LISTING_KEY, "file_id", "pos", "fault", "rejected")
