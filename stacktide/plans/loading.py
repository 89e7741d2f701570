"""Queries that inspect snapshot files and load them into the signal store."""

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, md5, size, when, zeroifnull

from stacktide.defaults import SNIPPET_CHARS
from stacktide.functions import strict_json
from stacktide.jobs.extract import extract, build_load_report
from stacktide.jobs.publish import DashboardView
from stacktide.jobs.refresh import refresh, refresh_momentum
from stacktide.jobs.scrape import Captures
from stacktide.models.labelers import get_labeler
from stacktide.operators import snapshots
from stacktide.operators.joins import join_on_date
from stacktide.plans import REPORT_DAY, flat
from stacktide.schemas import LISTING_KEY, RECORD_FIELDS
from stacktide.sources.deliveries import Deliveries
from stacktide.sources.snapshot_folder import read_snapshots, write_snapshot_files
from stacktide.sources.tables import read_signals, read_table, save_table
from stacktide.sources.warehouse import Warehouse

# (day, force) pairs.
BACKFILLS = (
    (date(2024, 4, 21), False),
    (date(2024, 4, 5), False),
    (date(2024, 4, 20), True),
)


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshot date from each file name, skipping names without a valid date."""
    return snapshots.parse_snapshot_dates(_read_snapshot_files(spark, data_dir)).select(
        "file_id", *LISTING_KEY
    )


def snapshot_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivered file as superseded, misnamed, unreadable or ready to load."""
    return snapshots.build_file_inventory(_read_snapshot_files(spark, data_dir))


def list_snapshot_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the JSON files in the export directories with their MD5 checksums."""
    return _read_exported_snapshots(spark, data_dir).select(
        "feed_id", "file_name", md5("content").alias("md5")
    )


def read_snapshot_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the latest snapshot files to disk and read them back with one row per array element."""
    elements = snapshots.explode_snapshots(
        snapshots.parse_snapshot_dates(_read_exported_snapshots(spark, data_dir))
    )
    string_columns = [
        strict_json.as_string(strict_json.get_member(col("element"), field)).alias(
            field
        )
        for field in ("repo_name", "description", "readme_snippet")
    ]
    return elements.select(*LISTING_KEY, "pos", *string_columns)


def validate_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest snapshots, quarantine invalid records and return each record with any error."""
    validated = snapshots.validate_snapshot_records(
        _read_latest_snapshots(spark, data_dir)
    )
    validation_status = when(isnull("fault"), "accepted").otherwise("quarantined")
    path = Warehouse.scratch(spark).path("records")
    saved = save_table(
        validated.withColumn("verdict", validation_status), path, partition_by="verdict"
    )
    return flat(
        saved.dropna(subset="pos"),
        "file_id",
        "pos",
        "scraped_date",
        "fault",
        *RECORD_FIELDS
    )


def rejected_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records a load would quarantine, by feed and error, with the earliest date."""
    return (
        snapshots.validate_snapshot_records(_read_latest_snapshots(spark, data_dir))
        .dropna(subset="fault")
        .groupBy("feed_id", "fault")
        .agg(count("*").alias("rejected"), F.min("scraped_date").alias("first_day"))
    )


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days that the next incremental load must process."""
    return snapshots.find_pending_days(
        _read_snapshot_files(spark, data_dir), read_signals(spark, data_dir)
    )


def extract_new_days(
    spark: SparkSession, data_dir: str, provider: str = "keywords"
) -> DataFrame:
    """Incrementally load all pending days and return the updated store."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    extract(
        _read_deliveries(spark, data_dir),
        warehouse,
        get_labeler(spark, data_dir, provider),
    )
    return flat(warehouse.store.read())


def extract_with_reply_schema(
    spark: SparkSession,
    data_dir: str,
    provider: str = "keywords",
    chars: int = SNIPPET_CHARS,
) -> DataFrame:
    """Load a new store, using the response schema to restrict the model to the allowed labels."""
    warehouse = Warehouse.scratch(spark)
    labeler = get_labeler(spark, data_dir, provider, chars, bind_schema=True)
    extract(_read_deliveries(spark, data_dir), warehouse, labeler)
    return flat(warehouse.store.read())


def incremental_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental load and return its metrics for each pending day."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    extract(_read_deliveries(spark, data_dir), warehouse, get_labeler(spark, data_dir))
    return build_load_report(warehouse.journal.read())


def extract_force_all_days(
    spark: SparkSession, data_dir: str, provider: str = "cloud_a"
) -> DataFrame:
    """Relabel every snapshot day with `provider` and return the updated store."""
    labeler = get_labeler(spark, data_dir, provider)
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    extract(_read_deliveries(spark, data_dir), warehouse, labeler, force=True)
    return flat(warehouse.store.read())


def extract_one_day(
    spark: SparkSession,
    data_dir: str,
    backfills: tuple[tuple[date, bool], ...] = BACKFILLS,
) -> DataFrame:
    """Run a series of single-day backfills and return the updated store."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    deliveries = _read_deliveries(spark, data_dir)
    labeler = get_labeler(spark, data_dir)
    for day, force in backfills:
        extract(deliveries, warehouse, labeler, only_day=day, force=force)
    return flat(warehouse.store.read())


def extract_until_bad_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a strict (fail-fast) load and return each pending day's outcome and stored row count."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    result = extract(
        _read_deliveries(spark, data_dir),
        warehouse,
        get_labeler(spark, data_dir),
        strict=True,
    )
    columns = {
        "scraped_date": result.pending,
        "outcome": [result.outcome(day) for day in result.pending],
    }
    outcomes = spark.createDataFrame(
        pa.table(columns), "scraped_date date, outcome string"
    )
    stored_counts = warehouse.store.read(result.pending).groupBy("scraped_date").count()
    return join_on_date(outcomes, stored_counts, "left").select(
        "scraped_date", "outcome", zeroifnull("count").alias("stored_rows")
    )


def extract_resume_after_stop(
    spark: SparkSession, data_dir: str, stop_after: date = date(2024, 4, 8)
) -> DataFrame:
    """Interrupt an initial load after `stop_after`, resume it in a new run and return the load report."""
    root = Warehouse.scratch(spark).root
    deliveries = _read_deliveries(spark, data_dir)
    labeler = get_labeler(spark, data_dir)
    extract(deliveries, Warehouse(spark, root), labeler, stop_after=stop_after)
    warehouse = Warehouse(spark, root)
    extract(deliveries, warehouse, labeler)
    stored_counts = (
        warehouse.store.read()
        .groupBy("scraped_date")
        .agg(count("*").alias("stored_rows"), F.sum(size("tools")).alias("mentions"))
    )
    report = build_load_report(warehouse.journal.read()).drop(
        "bad_files", "rows_written"
    )
    return join_on_date(report, stored_counts, "left").fillna(0)


def scrape_and_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the store from the captures and return the newly loaded signals."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    result = refresh(
        Captures.read(spark, data_dir), warehouse, get_labeler(spark, data_dir)
    )
    return flat(warehouse.store.read(result.loaded))


def captures_to_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build the momentum table from the captures alone by running all three pipeline stages."""
    captures = Captures.read(spark, data_dir)
    labeler = get_labeler(spark, data_dir)
    return refresh_momentum(
        captures, Warehouse.scratch(spark), labeler, DashboardView(as_of)
    )


def _read_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "snapshot_files")


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(_read_snapshot_files(spark, data_dir))


def _read_exported_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    root = Warehouse.scratch(spark).path("delivered")
    write_snapshot_files(
        snapshots.get_latest_files(_read_snapshot_files(spark, data_dir)), root
    )
    return read_snapshots(spark, root)


def _read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots.get_latest_snapshots(_read_snapshot_files(spark, data_dir))
