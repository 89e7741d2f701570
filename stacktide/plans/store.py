"""Queries that inspect, correct and summarize the signal store."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stacktide.jobs import upkeep
from stacktide.operators import store_checks
from stacktide.operators.joins import salted_join
from stacktide.operators.signals import get_latest_run_signals
from stacktide.plans import REPORT_DAY, flat
from stacktide.schemas import REPO_DAY_KEY, SIGNAL_FIELDS
from stacktide.sources.tables import read_signals, read_table
from stacktide.sources.warehouse import Warehouse


def replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitions of relabelled days and return the updated store."""
    store = Warehouse.scratch(spark, read_signals(spark, data_dir)).store
    upkeep.apply_batches(store, read_table(spark, data_dir, "signal_batches"))
    return flat(store.read())


def conform_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run `replace_days` and return the rows it would write, conformed to the store schema."""
    return flat(get_latest_run_signals(read_table(spark, data_dir, "signal_batches")))


def preview_relabel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repositories that `replace_days` would add, remove or relabel, without writing."""
    batches = read_table(spark, data_dir, "signal_batches")
    return flat(upkeep.preview_relabel(read_signals(spark, data_dir), batches))


def retry_missing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the signals missing from partially failed days and read them back from the store."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    records = read_table(spark, data_dir, "raw_repos")
    replies = read_table(spark, data_dir, "model_replies")
    backfilled = upkeep.fill_gaps(warehouse, records, replies).filter("filled")
    stored_signals = warehouse.store.read(warehouse.store.partitions_of(backfilled))
    return flat(
        salted_join(
            stored_signals, backfilled, REPO_DAY_KEY, SIGNAL_FIELDS, "left_semi"
        )
    )


def signal_store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store's size and date range before it is created and after it is loaded."""
    store = Warehouse.scratch(spark).store
    initial_summary = store_checks.summarize_store(store.read()).select(
        lit("before").alias("stage"), "*"
    )
    store.append(read_signals(spark, data_dir))
    return initial_summary.union(
        store_checks.summarize_store(store.read()).select(lit("after"), "*")
    )


def read_last_week(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Read the signals for the seven days ending on `as_of` without listing other partitions."""
    store = Warehouse.scratch(spark, read_signals(spark, data_dir)).store
    return flat(store.read([as_of - timedelta(days_ago) for days_ago in range(7)]))


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest dates in the store."""
    return store_checks.date_bounds(read_signals(spark, data_dir))


def processed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates that an incremental load skips because they already have stored rows."""
    return store_checks.get_processed_dates(read_signals(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored signals."""
    return store_checks.row_count(read_signals(spark, data_dir))


def audit_signal_store(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count the stored rows that violate each data quality rule."""
    return upkeep.audit(Warehouse.scratch(spark), read_signals(spark, data_dir), as_of)


def compact_signal_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and rewrite the store, keeping the highest-confidence signal per day and repository."""
    return flat(
        upkeep.compact(Warehouse.scratch(spark), read_signals(spark, data_dir)).read()
    )


def maintain_daily_tool_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily tool counts, then recompute only the partitions of relabelled days."""
    warehouse = Warehouse.scratch(spark)
    batches = read_table(spark, data_dir, "signal_batches")
    counts_table = upkeep.count_tools(warehouse, read_signals(spark, data_dir))
    upkeep.count_tools(
        warehouse, get_latest_run_signals(batches), counts_table.partitions_of(batches)
    )
    return counts_table.read()


def reconcile_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days that are missing from the store or only partially loaded."""
    records = read_table(spark, data_dir, "raw_repos")
    return store_checks.compute_daily_coverage(records, read_signals(spark, data_dir))
