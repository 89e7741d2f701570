"""Queries for the scrape stage, from captured pages, searches and lookups to saved snapshots."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, count, explode, lit

from stacktide.defaults import SITE_URL
from stacktide.functions.text import absolute_url, clean_repo_name, parse_count
from stacktide.jobs import scrape
from stacktide.jobs.scrape import Captures
from stacktide.operators import captures, listings, lookups
from stacktide.operators.snapshots import build_file_inventory
from stacktide.plans import REPORT_DAY, flat
from stacktide.schemas import LISTING_KEY, RECORD_FIELDS, REPO_DAY_KEY
from stacktide.sources.snapshot_folder import read_snapshots
from stacktide.sources.tables import (
    find_hot_repo_keys,
    read_deduplicated_records,
    read_table,
)
from stacktide.sources.warehouse import Warehouse


def scrape_to_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape job and read back the saved snapshots with one row per entry."""
    archive = Warehouse.scratch(spark).snapshots
    scrape.scrape(Captures.read(spark, data_dir), archive)
    return flat(archive.read(), *LISTING_KEY, "pos", "source", *RECORD_FIELDS)


def build_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the scrape job and return the entries it would write."""
    entries = scrape.build_snapshots(Captures.read(spark, data_dir))
    return flat(entries, *LISTING_KEY, "pos", "source", *RECORD_FIELDS)


def parse_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the repository cards from every captured trending page."""
    entries = captures.parse_trending_pages(
        read_table(spark, data_dir, "trending_pages")
    )
    return entries.select(
        "capture_id",
        "pos",
        "repo_name",
        "url",
        "description",
        "language",
        "stars_today",
        "stars_total",
    )


def parse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw star count string with its frequency and parsed value."""
    return (
        captures.extract_raw_cards(read_table(spark, data_dir, "trending_pages"))
        .select(
            explode(array_compact(array("stars_today", "stars_total"))).alias("written")
        )
        .groupBy("written")
        .agg(count("*").alias("uses"))
        .withColumn("stars", parse_count(col("written")))
    )


def normalize_repo_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct card title and link with its normalized repository name and URL."""
    return (
        captures.extract_raw_cards(read_table(spark, data_dir, "trending_pages"))
        .dropna(subset="title")
        .groupBy("title", "href")
        .agg(count("*").alias("cards"))
        .withColumn("repo_name", clean_repo_name(col("title")))
        .withColumn("url", absolute_url(col("href"), SITE_URL))
    )


def parse_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the repositories from every captured search response."""
    return flat(
        captures.parse_search_results(read_table(spark, data_dir, "search_results"))
    )


def source_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's unenriched entries from its trending page, falling back to search results."""
    return flat(captures.explode_listing_entries(_listings(spark, data_dir)))


def fallback_share_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often listings fell back to search results or had no entries, per day."""
    return captures.compute_fallback_share(_listings(spark, data_dir))


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, rate-limited and failed requests per day and endpoint."""
    return captures.summarize_capture_health(*Captures.read(spark, data_dir))


def decode_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each captured README and return its snippet."""
    decoded = lookups.decode_readmes(read_table(spark, data_dir, "readme_payloads"))
    return decoded.select("capture_id", *REPO_DAY_KEY, "readme_snippet").distinct()


def attach_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's topics, falling back to the day's latest lookup if it has none."""
    payloads = read_table(spark, data_dir, "topic_payloads")
    enriched = lookups.attach_topics(
        read_deduplicated_records(spark, data_dir),
        payloads,
        find_hot_repo_keys(spark, data_dir),
    )
    return flat(enriched, "record_id", "topics")


def attach_readmes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's README snippet from the day's latest lookup."""
    payloads = read_table(spark, data_dir, "readme_payloads")
    records = read_deduplicated_records(spark, data_dir)
    enriched = lookups.attach_readmes(
        records, payloads, hot=find_hot_repo_keys(spark, data_dir)
    )
    return enriched.select("record_id", "readme_snippet")


def repair_missed_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing topics and README snippets from the last successful lookup."""
    repaired = lookups.repair_missed_lookups(
        read_deduplicated_records(spark, data_dir),
        read_table(spark, data_dir, "topic_payloads"),
        read_table(spark, data_dir, "readme_payloads"),
    )
    return flat(
        repaired, "record_id", "topics", "topics_from", "readme_snippet", "readme_from"
    )


def listing_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's turnover relative to the previous listing in the same feed."""
    return listings.listing_turnover(read_table(spark, data_dir, "raw_repos"))


def first_n_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first records of each listing, up to the per-listing limit."""
    top_records = listings.limit_per_listing(read_deduplicated_records(spark, data_dir))
    return top_records.select(*LISTING_KEY, "pos", "record_id", "repo_name")


def write_daily_snapshots(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, rerun_limit: int = 5
) -> DataFrame:
    """Write all listings, overwrite the day before `as_of` using `rerun_limit`, and read them back."""
    archive = Warehouse.scratch(spark).snapshots
    records = read_deduplicated_records(spark, data_dir)
    archive.save(listings.limit_per_listing(records))
    rerun_records = records.filter(col("scraped_date") == lit(as_of - timedelta(1)))
    archive.save(listings.limit_per_listing(rerun_records, rerun_limit))
    return flat(archive.read(), *LISTING_KEY, "place", *RECORD_FIELDS)


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export listings as one JSON array file per feed and day, and return each file's element count."""
    warehouse = Warehouse.scratch(spark)
    warehouse.snapshots.save(
        listings.renumber_positions(read_deduplicated_records(spark, data_dir))
    )
    warehouse.snapshots.export(warehouse.path("exported"))
    return build_file_inventory(read_snapshots(spark, warehouse.path("exported"))).drop(
        "file_id"
    )


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = read_table(spark, data_dir, "trending_pages")
    searches = read_table(spark, data_dir, "search_results")
    return captures.apply_source_fallback(captures.get_latest_captures(pages, searches))
