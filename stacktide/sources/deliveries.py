"""Ingestion source for delivered snapshot files."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stacktide.operators.snapshots import get_latest_snapshots, parse_snapshot_dates


class Deliveries:
    """Wraps a DataFrame with the `snapshot_files` schema, from that table or a directory scan."""

    def __init__(self, files: DataFrame):
        self.files = files

    def days(self) -> list[date]:
        """Return the distinct snapshot dates in ascending order. Only file names are read."""
        snapshot_dates = (
            parse_snapshot_dates(self.files).select("scraped_date").distinct()
        )
        return sorted(day for (day,) in snapshot_dates.collect())

    def unchecked(self, days: Collection[date]) -> DataFrame:
        """Return the latest snapshot per feed for each of `days`, without validating it.

        Filtering by file name lets the scan skip other files.
        """
        return get_latest_snapshots(
            self.files.filter(col("file_name").isin([f"{day}.json" for day in days]))
        )
