"""Queries that replay stored tables through the streaming jobs in arrival order."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stacktide.models.labelers import get_labeler
from stacktide.operators.snapshots import get_latest_files
from stacktide.plans import REPORT_DAY, flat
from stacktide.schemas import LISTING_KEY
from stacktide.session import overridden
from stacktide.sources.snapshot_folder import (
    MAX_FILES_PER_BATCH,
    tune_for_small_files,
    stream_snapshots,
    write_snapshot_files,
)
from stacktide.sources.tables import read_signals, read_table, save_table, table_path
from stacktide.sources.warehouse import Warehouse
from stacktide.streaming import answers, captures, loads, trends
from stacktide.streaming.runner import (
    replay,
    get_state_partition_settings,
    stream_table,
)

LATE_DAY_AGE = timedelta(13)


def stream_extract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label snapshot files as they arrive and return the stored signals."""
    warehouse = Warehouse.scratch(spark)
    job = partial(loads.stream_refresh, labeler=get_labeler(spark, data_dir))
    replay(data_dir, {"snapshot_files": "arrived_at"}, job, warehouse)
    return flat(warehouse.store.read())


def stream_snapshot_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write snapshots to disk, ingest them as a file stream and return the stored signals."""
    warehouse = Warehouse.scratch(spark)
    input_dir = warehouse.path("delivered")
    file_count = write_snapshot_files(
        get_latest_files(read_table(spark, data_dir, "snapshot_files")), input_dir
    )
    with tune_for_small_files(spark):
        snapshots = stream_snapshots(
            spark, input_dir, max_files=min(file_count // 2 + 1, MAX_FILES_PER_BATCH)
        )
        loads.stream_refresh(
            snapshots, warehouse, get_labeler(spark, data_dir)
        ).awaitTermination()
    return flat(warehouse.store.read())


def stream_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream relabelled batches into the store and return the overwritten date partitions."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    replay(data_dir, {"signal_batches": "arrived_at"}, loads.stream_batches, warehouse)
    partition_dates = warehouse.store.partitions_of(
        read_table(spark, data_dir, "signal_batches")
    )
    return flat(warehouse.store.read(partition_dates))


def stream_scrape_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay trending pages and search results and return the entries of each listing."""
    warehouse = Warehouse.scratch(spark)
    timestamp_cols = {"trending_pages": "fetched_at", "search_results": "fetched_at"}
    replay(data_dir, timestamp_cols, captures.stream_listings, warehouse)
    fields = [
        "repo_name",
        "description",
        "language",
        "stars_today",
        "stars_total",
        "url",
    ]
    return captures.read_listings(warehouse).select(
        *LISTING_KEY, "pos", "source", *fields
    )


def stream_lookup_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count blocked lookups per sliding window and flag bursts as alerts."""
    warehouse = Warehouse.scratch(spark)
    timestamp_cols = {"topic_payloads": "fetched_at", "readme_payloads": "fetched_at"}
    replay(data_dir, timestamp_cols, captures.stream_alerts, warehouse)
    return captures.read_alerts(warehouse)


def stream_tool_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Replay all signals and return the resulting momentum table."""
    warehouse = Warehouse.scratch(spark)
    job = partial(trends.stream_momentum, as_of=as_of)
    replay(data_dir, {"tech_signals": "scraped_date"}, job, warehouse)
    return trends.read_momentum(warehouse, as_of)


def stream_momentum_moving_today(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Union the momentum snapshots from three runs that share state, tagged by `as_of`.

    The first run is dated a week earlier and omits one day to simulate late data. The second
    ingests all remaining signals. The third runs on the following day with no new input.
    """
    warehouse = Warehouse.scratch(spark)
    signals = read_signals(spark, data_dir)
    input_dir = warehouse.path("inbox")
    date_col = col("scraped_date")
    week_before = as_of - timedelta(7)
    in_first_run = (
        (date_col <= lit(week_before)) & (date_col != lit(as_of - LATE_DAY_AGE))
    ).eqNullSafe(True)
    snapshots = []
    for run_date, input_filter in (
        (week_before, in_first_run),
        (as_of, ~in_first_run),
        (as_of + timedelta(1), None),
    ):
        if input_filter is not None:
            signals.filter(input_filter).write.mode("append").parquet(
                table_path(input_dir, "tech_signals")
            )
        with overridden(spark, get_state_partition_settings([signals])):
            query = trends.stream_momentum(
                stream_table(spark, input_dir, "tech_signals"), warehouse, run_date
            )
        query.awaitTermination()
        scores = trends.read_momentum(warehouse, run_date)
        snapshots.append(
            save_table(
                scores.select(lit(run_date).alias("as_of"), "*"),
                warehouse.path(f"seen/{run_date}"),
            )
        )
    return reduce(DataFrame.union, snapshots)


def stream_repo_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all records and return each repository's trending streaks."""
    warehouse = Warehouse.scratch(spark)
    replay(data_dir, {"raw_repos": "arrived_at"}, trends.stream_spells, warehouse)
    return trends.read_streaks(warehouse)


def stream_match_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each record to its model reply received within two days."""
    warehouse = Warehouse.scratch(spark)
    timestamp_cols = {"raw_repos": "arrived_at", "model_replies": "replied_at"}
    replay(data_dir, timestamp_cols, answers.stream_answers, warehouse)
    return answers.read_answers(warehouse).drop("scraped_date")
