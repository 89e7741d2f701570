"""Maintenance jobs that correct the signal store and keep its derived tables in sync."""

import logging
from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stacktide.functions.dates import is_in_dates
from stacktide.operators import store_checks
from stacktide.operators.catalog import upsert_records
from stacktide.operators.changes import diff_signals
from stacktide.operators.history import momentum_history
from stacktide.operators.repos import daily_labels, label_history
from stacktide.operators.series import compute_daily_tool_counts
from stacktide.operators.signals import (
    fill_missing_tools,
    label_missing_records,
    get_latest_run_signals,
)
from stacktide.operators.sketches import REPO_SKETCH_SCHEMA, build_daily_repo_sketches
from stacktide.schemas import SIGNAL_FIELDS, SIGNALS_SCHEMA, TABLE_SCHEMAS
from stacktide.session import run_concurrently, staging
from stacktide.sources import paths
from stacktide.sources.partitioned import DatePartitionedTable, HashPartitionedTable
from stacktide.sources.versioned import MergeOnReadTable
from stacktide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TOOL_COUNTS_SCHEMA = (
    "scraped_date date, tool string, category string, mentions bigint, stars bigint"
)
MOMENTUM_HISTORY_SCHEMA = (
    "as_of date, tool string, category string, last_7d bigint, last_30d bigint, "
    "momentum_score double"
)
DAILY_LABELS_SCHEMA = (
    "scraped_date date, repo_name string, category string, maturity string"
)
LABEL_HISTORY_SCHEMA = "repo_name string, version int, category string, maturity string, valid_from date, valid_to date"
CATALOG_SCHEMA = f"{TABLE_SCHEMAS['repo_catalog']}, action string"


def apply_batches(store: DatePartitionedTable, batches: DataFrame) -> dict[date, int]:
    """Overwrite each date partition in `batches` with its latest run, and return row counts by date."""
    row_counts = store.replace_days(
        get_latest_run_signals(batches), store.partitions_of(batches)
    )
    for day, row_count in row_counts.items():
        log.info("Replaced %s by %d rows", day, row_count)
    return row_counts


def preview_relabel(signals: DataFrame, batches: DataFrame) -> DataFrame:
    """Dry-run `apply_batches`: return the `diff_signals` result and log the partitions it would clear."""
    days = [day for (day,) in store_checks.get_processed_dates(batches).collect()]
    old = signals.filter(is_in_dates(days))
    new = get_latest_run_signals(batches)
    for (day,) in sorted(
        store_checks.get_processed_dates(old)
        .subtract(store_checks.get_processed_dates(new))
        .collect()
    ):
        log.warning("Relabelling would clear %s", day)
    return diff_signals(old, new)


def relabel(warehouse: Warehouse, batches: DataFrame) -> None:
    """Run `apply_batches`, then refresh the affected dates in any existing derived tables."""
    days = apply_batches(warehouse.store, batches)
    refresh_jobs = {
        "tool_counts": count_tools,
        "repo_sketches": sketch_repos,
        "label_history": update_label_history,
    }
    for name, refresh_table in refresh_jobs.items():
        if paths.exists(warehouse.spark, warehouse.path(name)):
            refresh_table(warehouse, warehouse.store.read(days), days)


def fill_gaps(
    warehouse: Warehouse, records: DataFrame, replies: DataFrame
) -> DataFrame:
    """Backfill signals for repositories that failed on dates that are already loaded.

    Incremental loads never reprocess these dates. Existing rows aren't rewritten. Saves and returns
    a report of the gaps found; those not marked `filled` are still missing.
    """
    stored_signals = warehouse.store.read(warehouse.store.partitions_of(records))
    gaps = fill_missing_tools(label_missing_records(stored_signals, records, replies))
    report = gaps.select(
        "record_id", *SIGNAL_FIELDS, col("category").isNotNull().alias("filled")
    )
    report = warehouse.save_report("gaps", report)
    warehouse.store.append(report.filter("filled"))
    return report


def audit(warehouse: Warehouse, signals: DataFrame, as_of: date) -> DataFrame:
    """Save the signals that violate a data quality rule, and return the violation count per rule."""
    violations = warehouse.save_report(
        "violations", store_checks.find_rule_violations(signals, as_of)
    )
    return store_checks.count_violations(signals, violations, as_of)


def compact(warehouse: Warehouse, signals: DataFrame) -> DatePartitionedTable:
    """Write signals deduplicated by date and repository, and save unrankable rows to a separate report."""
    table = DatePartitionedTable(
        warehouse.spark, warehouse.path("compacted"), f"{SIGNALS_SCHEMA}, copies bigint"
    )
    unrankable_signals = signals.filter(~store_checks.is_rankable())
    run_concurrently(
        warehouse.spark,
        [
            partial(table.rebuild, store_checks.deduplicate_by_confidence(signals)),
            partial(warehouse.save_report, "set_aside", unrankable_signals),
        ],
    )
    return table


def upsert_catalog(
    warehouse: Warehouse, records: DataFrame, initial_catalog: DataFrame
) -> HashPartitionedTable:
    """Upsert `records` into the catalog table, seeding it from `initial_catalog` if it doesn't exist."""
    table = HashPartitionedTable(
        warehouse.spark, warehouse.path("catalog"), CATALOG_SCHEMA, key="repo_name"
    )
    table.overwrite(
        upsert_records(table.read() if table.exists() else initial_catalog, records)
    )
    return table


def count_tools(
    warehouse: Warehouse, signals: DataFrame, days: Collection[date] | None = None
) -> DatePartitionedTable:
    """Rebuild the daily tool counts table, or refresh only the partitions for `days`."""
    table = DatePartitionedTable(
        warehouse.spark, warehouse.path("tool_counts"), TOOL_COUNTS_SCHEMA
    )
    return _overwrite_partitions(table, compute_daily_tool_counts(signals), days)


def sketch_repos(
    warehouse: Warehouse, signals: DataFrame, days: Collection[date] | None = None
) -> DatePartitionedTable:
    """Rebuild the daily repository sketches table, or refresh only the partitions for `days`."""
    table = DatePartitionedTable(
        warehouse.spark, warehouse.path("repo_sketches"), REPO_SKETCH_SCHEMA
    )
    return _overwrite_partitions(table, build_daily_repo_sketches(signals), days)


def backfill_momentum(
    warehouse: Warehouse, signals: DataFrame, start_date: date, end_date: date
) -> DatePartitionedTable:
    """Recompute and overwrite the daily momentum partitions from `start_date` to `end_date`, inclusive."""
    table = DatePartitionedTable(
        warehouse.spark,
        warehouse.path("momentum_history"),
        MOMENTUM_HISTORY_SCHEMA,
        "as_of",
    )
    days = [
        date.fromordinal(ordinal)
        for ordinal in range(start_date.toordinal(), end_date.toordinal() + 1)
    ]
    return _overwrite_partitions(
        table, momentum_history(signals, start_date, end_date), days
    )


def update_label_history(
    warehouse: Warehouse, signals: DataFrame, days: Collection[date] | None = None
) -> MergeOnReadTable:
    """Sync the repository label history (SCD Type 2) with `signals`, for all dates or only `days`.

    Daily labels are stored alongside the history. If a repository's label is inserted, updated or
    deleted on any of these dates, however old, all its versions are rebuilt from the daily labels.
    Other repositories are unchanged. The daily labels are overwritten last, so retrying an
    interrupted update detects the same changes.
    """
    labels_table = DatePartitionedTable(
        warehouse.spark, warehouse.path("daily_labels"), DAILY_LABELS_SCHEMA
    )
    history = MergeOnReadTable(
        warehouse.spark,
        warehouse.path("label_history"),
        LABEL_HISTORY_SCHEMA,
        ["repo_name"],
    )
    date_filter = lit(True) if days is None else is_in_dates(days)
    with staging(warehouse.spark, "label-history") as stage:
        new_labels = stage(daily_labels(signals.filter(date_filter)))
        if labels_table.exists():
            changes = (
                labels_table.read(days)
                .union(new_labels)
                .groupBy(*new_labels.columns)
                .count()
                .filter("count = 1")
            )
            changed_repos = stage(changes.select("repo_name").distinct())
            labels = (
                labels_table.read()
                .filter(~date_filter)
                .union(new_labels)
                .join(changed_repos, "repo_name", "left_semi")
            )
            history.put(label_history(labels), covered=changed_repos)
        else:
            # On the initial load every label is new, so there is nothing to compare or delete.
            history.put(label_history(new_labels))
        _overwrite_partitions(labels_table, new_labels, days)
    return history


def _overwrite_partitions(
    table: DatePartitionedTable, df: DataFrame, days: Collection[date] | None
) -> DatePartitionedTable:
    if days is None:
        table.rebuild(df)
    elif table.exists():
        table.replace_days(df, days)
    else:
        table.overwrite(df.filter(is_in_dates(days, table.partition)))
    return table
