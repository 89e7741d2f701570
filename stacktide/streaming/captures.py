"""Streaming jobs that process crawler captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from stacktide.defaults import SITE_URL
from stacktide.operators.captures import (
    ENTRY,
    get_latest_captures,
    explode_listing_entries,
    apply_source_fallback,
)
from stacktide.operators.lookups import count_blocked_calls_by_window
from stacktide.schemas import LISTING_KEY
from stacktide.session import checkpointed
from stacktide.sources.partitioned import DatePartitionedTable
from stacktide.sources.warehouse import Warehouse
from stacktide.streaming.runner import start

CAPTURE_STRUCT = f"struct<fetched_at timestamp_ntz, capture_id bigint, entries array<struct<{ENTRY}>>>"
LISTINGS_SCHEMA = (
    f"feed_id bigint, scraped_date date, page {CAPTURE_STRUCT}, search {CAPTURE_STRUCT}"
)
LOOKUP_WINDOWS_SCHEMA = (
    "endpoint string, window_start timestamp_ntz, calls bigint, blocked bigint, alert boolean, "
    "day date"
)


def stream_listings(
    pages: DataFrame,
    searches: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    limit: int | None = None,
    site_url: str = SITE_URL,
) -> StreamingQuery:
    """Maintain one row per listing with its latest parsed page and search captures.

    Both are stored because a newer page capture may fail, requiring a fallback to the search.
    """
    table = _listings(warehouse)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        source_dfs = batch_df.filter("is_page"), batch_df.filter("NOT is_page")
        updates_df = get_latest_captures(
            *source_dfs, limit, site_url, all_searches=True
        )
        combined_df = table.read(table.partitions_of(batch_df)).unionByName(updates_df)
        latest_exprs = [F.max(source).alias(source) for source in ("page", "search")]
        table.overwrite(combined_df.groupBy(*LISTING_KEY).agg(*latest_exprs))

    captures_df = pages.withColumn("is_page", lit(True)).unionByName(
        searches.withColumn("is_page", lit(False))
    )
    return start(captures_df, process_batch, warehouse, "listings", every)


def read_listings(warehouse: Warehouse) -> DataFrame:
    """Return the current entries of every listing."""
    return explode_listing_entries(apply_source_fallback(_listings(warehouse).read()))


def stream_alerts(
    topic_payloads: DataFrame,
    readme_payloads: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain sliding-window counts of blocked lookups, upserting only the windows that changed."""
    table = _get_lookup_windows_table(warehouse)
    windows_df = count_blocked_calls_by_window(topic_payloads, readme_payloads)
    return start(
        windows_df.withColumn("day", col("window_start").cast("date")),
        lambda batch_df, _batch_id: table.merge(
            checkpointed(batch_df), ["endpoint", "window_start"]
        ),
        warehouse,
        "lookup_alerts",
        every,
    )


def read_alerts(warehouse: Warehouse) -> DataFrame:
    """Return every window with at least one call, whether or not it triggered an alert."""
    return _get_lookup_windows_table(warehouse).read().drop("day")


def _listings(warehouse: Warehouse) -> DatePartitionedTable:
    return DatePartitionedTable(
        warehouse.spark, warehouse.path("listings"), LISTINGS_SCHEMA
    )


def _get_lookup_windows_table(warehouse: Warehouse) -> DatePartitionedTable:
    return DatePartitionedTable(
        warehouse.spark, warehouse.path("lookup_windows"), LOOKUP_WINDOWS_SCHEMA, "day"
    )
