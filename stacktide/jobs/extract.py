"""Load job: validate snapshots, label them with a model and store the signals by date.

Every record's outcome is written to the journal first, and the store is loaded from the journal.
As a result, inference runs in one pass, invalid input is quarantined before its date counts as
loaded, and each date is written to the store atomically.
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, isnull

from stacktide.models.labelers import Labeler
from stacktide.operators.replies import validate_signals
from stacktide.operators.signals import fill_missing_tools
from stacktide.operators.snapshots import validate_snapshot_records
from stacktide.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class SnapshotSource(Protocol):
    """A source of snapshots to load, implemented by `SnapshotArchive` and `Deliveries`."""

    def days(self) -> list[date]:
        """Return the sorted dates that have a snapshot."""

    def unchecked(self, dates: Collection[date]) -> DataFrame:
        """Return one row per feed and date, with the file version and unvalidated JSON `content`."""


@dataclass(frozen=True)
class LoadResult:
    """Summary of a single load run."""

    pending: list[date]
    # The `build_load_report` row for each loaded date, including dates that produced no signals.
    loaded: dict[date, Row]
    # The date, feed, file, position and type of the validation error that stopped a strict run.
    stopped_by: Row | None

    @property
    def rows_written(self) -> int:
        return sum(row.rows_written for row in self.loaded.values())

    def outcome(self, day: date) -> str:
        """Return the status of a pending date: `loaded`, `stopped` or `not_reached`."""
        if day in self.loaded:
            return "loaded"
        return (
            "stopped"
            if self.stopped_by and self.stopped_by.scraped_date == day
            else "not_reached"
        )


def extract(
    source: SnapshotSource,
    warehouse: Warehouse,
    labeler: Labeler,
    *,
    force: bool = False,
    only_day: date | None = None,
    strict: bool = False,
    stop_after: date | None = None,
    days_per_commit: int = 31,
) -> LoadResult:
    """Incrementally load the dates in `source` that have no stored rows yet, oldest first.

    `force` also reloads stored dates and clears any that now produce no rows. `only_day` limits the
    run to one date without implying `force`. A `strict` run stops before the first date with an
    invalid file or record; otherwise these are quarantined and the run continues. `stop_after`
    leaves later dates for the next run. Dates are committed in batches of `days_per_commit`, which
    limits the work lost in a crash. The labeler is never called if there is nothing to load.
    """
    pending_dates = [day for day in source.days() if only_day in (None, day)]
    if not force:
        pending_dates = sorted(
            set(pending_dates) - set(warehouse.store.days(among=pending_dates))
        )

    dates_to_load = [
        day for day in pending_dates if stop_after is None or day <= stop_after
    ]
    first_error = (
        _find_first_error(source.unchecked(dates_to_load))
        if strict and dates_to_load
        else None
    )
    if first_error is not None:
        log.error("Stopping at bad input: %s", _format_row(first_error))
        dates_to_load = [day for day in dates_to_load if day < first_error.scraped_date]

    report_by_date = {}
    for start in range(0, len(dates_to_load), days_per_commit):
        batch_dates = dates_to_load[start : start + days_per_commit]
        warehouse.journal.overwrite(
            label_snapshots(source.unchecked(batch_dates), labeler)
        )
        report_by_date |= store_from_journal(warehouse, batch_dates)
    result = LoadResult(pending_dates, report_by_date, first_error)
    log.info(
        "Wrote %d rows for %d of %d pending days",
        result.rows_written,
        len(report_by_date),
        len(pending_dates),
    )
    return result


def label_snapshots(snapshots_df: DataFrame, labeler: Labeler) -> DataFrame:
    """Validate and label snapshots. Every file yields at least one journal row, even if empty or malformed."""
    return fill_missing_tools(
        validate_signals(labeler(validate_snapshot_records(snapshots_df)))
    )


def store_from_journal(
    warehouse: Warehouse, dates: Collection[date]
) -> dict[date, Row]:
    """Overwrite `dates` in the store with the journal's validly labelled records and return the load report."""
    journal_df = warehouse.journal.read(dates)
    report_by_date = log_load(journal_df)
    warehouse.store.overwrite(journal_df.filter(isnull("reply_fault")))
    warehouse.store.clear_days(
        [day for day, counts in report_by_date.items() if not counts.rows_written]
    )
    return report_by_date


def log_load(journal_df: DataFrame) -> dict[date, Row]:
    """Log the rows of `build_load_report` and return them keyed by date."""
    report_rows = sorted(build_load_report(journal_df).collect())
    for row in report_rows:
        log.info("Loading %s", _format_row(row))
    return {row.scraped_date: row for row in report_rows}


def build_load_report(journal_df: DataFrame) -> DataFrame:
    """Count valid records, invalid files and records, labelling failures and rows written per date."""
    is_valid_record = col("repo_name").isNotNull()
    return journal_df.groupBy("scraped_date").agg(
        count_if(is_valid_record).alias("records"),
        count_if(col("fault") == "file").alias("bad_files"),
        count_if(col("fault") != "file").alias("quarantined"),
        count_if(is_valid_record & col("reply_fault").isNotNull()).alias("failures"),
        count_if(isnull("reply_fault")).alias("rows_written"),
    )


def _format_row(row: Row) -> str:
    return " ".join(f"{name}={value}" for name, value in row.asDict().items())


def _find_first_error(snapshots_df: DataFrame) -> Row | None:
    location_cols = ["scraped_date", "feed_id", "file_id", "pos"]
    errors_df = validate_snapshot_records(snapshots_df).filter(col("fault").isNotNull())
    return errors_df.select(*location_cols, "fault").orderBy(*location_cols).first()
