"""Scrape job that parses captured responses and saves one snapshot per feed and day."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stacktide.defaults import SITE_URL, SNIPPET_CHARS
from stacktide.operators.captures import (
    get_latest_captures,
    explode_listing_entries,
    apply_source_fallback,
)
from stacktide.operators.lookups import attach_lookups
from stacktide.schemas import LISTING_KEY
from stacktide.session import Transform, checkpointed, overridden, staging
from stacktide.sources.snapshot_archive import SnapshotArchive
from stacktide.sources.tables import read_table

# Limit the Arrow batch size. By default, Spark sends each Python worker thousands of full pages at once.
PAGE_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


class Captures(NamedTuple):
    """Raw responses recorded by a crawler."""

    trending_pages: DataFrame
    search_results: DataFrame
    topic_payloads: DataFrame
    readme_payloads: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Captures":
        return cls(*[read_table(spark, data_dir, name) for name in cls._fields])

    def since(self, start_date: date) -> "Captures":
        """Return the captures on or after `start_date`, for incremental runs."""
        return Captures(
            *[table.filter(table.scraped_date >= start_date) for table in self]
        )


def build_snapshots(
    captures: Captures,
    limit: int | None = None,
    chars: int = SNIPPET_CHARS,
    site_url: str = SITE_URL,
    stage: Transform = checkpointed,
) -> DataFrame:
    """Return the entries of every captured listing, enriched with topics and README snippets."""
    parsed = get_latest_captures(
        captures.trending_pages, captures.search_results, limit, site_url
    )
    with overridden(parsed.sparkSession, PAGE_BATCH_CONF):
        entries = stage(explode_listing_entries(apply_source_fallback(parsed)))
    return attach_lookups(
        entries, captures.topic_payloads, captures.readme_payloads, chars
    )


def scrape(
    captures: Captures,
    archive: SnapshotArchive,
    limit: int | None = None,
    chars: int = SNIPPET_CHARS,
    site_url: str = SITE_URL,
) -> None:
    """Save a snapshot of at most `limit` entries for every listing in `captures`.

    If a listing's captures yield no rows, its existing snapshot is cleared. Listings that are not
    in `captures` are left unchanged.
    """
    listing_keys = captures.trending_pages.unionByName(captures.search_results).select(
        *LISTING_KEY
    )
    with staging(listing_keys.sparkSession, "entries") as stage:
        archive.save(
            build_snapshots(captures, limit, chars, site_url, stage), listing_keys
        )
