"""Streaming jobs that load the signal store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from stacktide.jobs.extract import label_snapshots, log_load
from stacktide.models.labelers import Labeler
from stacktide.operators.signals import get_latest_run_signals
from stacktide.operators.snapshots import (
    FILE_VERSION,
    get_latest_snapshots,
    parse_snapshot_dates,
)
from stacktide.schemas import LISTING_KEY, SIGNAL_FIELDS, TABLE_SCHEMAS
from stacktide.sources.partitioned import DatePartitionedTable
from stacktide.sources.tables import save_table
from stacktide.sources.warehouse import Warehouse
from stacktide.streaming.runner import start

PLAN_PARTS = ("journal", "store")


def stream_refresh(
    files: DataFrame, warehouse: Warehouse, labeler: Labeler, every: str | None = None
) -> StreamingQuery:
    """Label snapshot files as they arrive and update the affected signal store partitions.

    The journal tracks the loaded version of each feed's file. Only a newer version is labelled and
    replaces it. Only signals from the superseded version are removed from the store, so imported,
    relabelled and backfilled rows are preserved.

    Each micro-batch stages its output first. If it is replayed after a restart, it rewrites the
    staged output without calling the model again or recomputing from partially updated tables.
    """
    staging = warehouse.versions("progress/refresh/plan")
    journal = warehouse.journal
    store = warehouse.store

    def stage_batch(batch_df: DataFrame, staging_dir: str) -> None:
        version = struct(*FILE_VERSION)
        journal_df = journal.read(journal.partitions_of(batch_df))
        # This side grows with the journal, so use a sort-merge join instead of broadcasting it every batch.
        loaded_versions_df = (
            journal_df.groupBy(*LISTING_KEY)
            .agg(F.max(version).alias("held"))
            .hint("merge")
        )
        new_snapshots_df = (
            get_latest_snapshots(batch_df)
            .join(loaded_versions_df, LISTING_KEY, "left")
            .filter(isnull("held") | (version > col("held")))
        )
        labelled_df = label_snapshots(new_snapshots_df, labeler).select(
            *journal.schema.names
        )
        labelled_df = save_table(labelled_df, f"{staging_dir}/journal", replace=True)
        superseded_df = journal_df.join(
            labelled_df.select(*LISTING_KEY).distinct(), LISTING_KEY, "left_semi"
        )
        unchanged_df = store.read(store.partitions_of(labelled_df)).exceptAll(
            _journal_to_signals(superseded_df)
        )
        save_table(
            unchanged_df.union(_journal_to_signals(labelled_df)),
            f"{staging_dir}/store",
            replace=True,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if staging.current()[1] != str(batch_id):
            with staging.replacing(str(batch_id)) as staging_dir:
                stage_batch(batch_df, staging_dir)
        labelled_df, signals_df = (
            warehouse.spark.read.parquet(f"{staging.folder()}/{part}")
            for part in PLAN_PARTS
        )
        journal.merge(labelled_df, LISTING_KEY)
        store.replace_days(signals_df, log_load(labelled_df))

    return start(
        parse_snapshot_dates(files), process_batch, warehouse, "refresh", every
    )


def stream_batches(
    batches: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply batches of relabelled signals to the store as they arrive.

    Batches are appended to a date-partitioned log, and each affected day is rebuilt from that log.
    The result is therefore independent of arrival order and redelivery.
    """
    batch_log = DatePartitionedTable(
        warehouse.spark,
        warehouse.path("received_batches"),
        TABLE_SCHEMAS["signal_batches"],
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = batch_log.partitions_of(batch_df)
        batch_log.append(batch_df)
        warehouse.store.replace_days(get_latest_run_signals(batch_log.read(days)), days)

    return start(batches, process_batch, warehouse, "batches", every)


def _journal_to_signals(journal_df: DataFrame) -> DataFrame:
    """Convert journal entries to their corresponding signal store rows."""
    valid_df = journal_df.filter(isnull("reply_fault"))
    return valid_df.withColumn("confidence", col("confidence").cast("float")).select(
        *SIGNAL_FIELDS
    )
