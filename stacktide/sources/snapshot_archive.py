"""Snapshot archive stored as JSON Lines, partitioned by date with one line per feed.

One file per listing would create millions of small files. With JSON Lines, a listing can still be
looked up by date partition and feed filter, and the files stay large and splittable. Very long
listings are split across multiple lines, numbered by `part`, to bound the row size.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lag,
    lead,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    transform,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from stacktide.schemas import LISTING_KEY, RECORD_SCHEMA, RECORD_FIELDS
from stacktide.sources.partitioned import DatePartitionedTable
from stacktide.sources.snapshot_folder import write_snapshot_files

LISTING = "feed_id bigint, scraped_date date, source string, part int"
PART_ENTRIES = 1000
# High-volume days are aggregated and written in shards of about this many listings.
SHARE_LISTINGS = 250


class SnapshotArchive:
    """Snapshot storage written by the scrape job and read by the load job."""

    def __init__(self, spark: SparkSession, path: str):
        typed_schema = f"{LISTING}, entries array<struct<pos int, {RECORD_SCHEMA}>>"
        self._listings = DatePartitionedTable(
            spark, path, typed_schema, file_format="json"
        )
        self._texts = DatePartitionedTable(
            spark, path, f"{LISTING}, entries string", file_format="json"
        )

    def save(self, entries_df: DataFrame, covered: DataFrame | None = None) -> None:
        """Upsert each listing's snapshot, leaving other listings unchanged.

        Listings in `covered` that have no entries are saved as empty. `pos` must be unique within
        a listing. `covered` also provides the listing count per day, which lets a single shuffle
        both aggregate the listings and cluster them for writing.
        """
        if "source" not in entries_df.columns:
            entries_df = entries_df.withColumn("source", lit(None).cast("string"))
        df = entries_df.select(
            *LISTING_KEY, "source", struct("pos", *RECORD_FIELDS).alias("entry")
        )
        df = df.withColumn("part", expr(f"zeroifnull(entry.pos DIV {PART_ENTRIES})"))
        keys = [*LISTING_KEY, "part"]
        grouped = (
            df.groupBy(*keys)
            if covered is None
            else _repartition_by_feed_shard(df, covered).groupBy(*keys, "share")
        )
        listings_df = grouped.agg(
            F.max("source").alias("source"),
            sort_array(collect_list("entry")).alias("entries"),
        )
        self._listings.merge(listings_df, LISTING_KEY, clustered=covered is not None)

    def read(
        self, days: Collection[date] | None = None, feed_id: int | None = None
    ) -> DataFrame:
        """Return one row per archived entry, with its zero-based index in the snapshot as `place`."""
        listings_df = self._listings.read(days)
        if feed_id is not None:
            listings_df = listings_df.filter(col("feed_id") == feed_id)
        entries_df = listings_df.select(
            "*", posexplode("entries").alias("place", "entry")
        )
        entry_index = zeroifnull("part") * PART_ENTRIES + col("place")
        return entries_df.select(
            *LISTING_KEY, "source", entry_index.alias("place"), "entry.*"
        )

    def export(self, root: str, days: Collection[date] | None = None) -> int:
        """Write each listing as a JSON array to `<root>/<feed id>/<day>.json` and return the file count."""
        records = transform("entries", lambda entry: entry.dropFields("pos"))
        json_array = to_json(records, {"ignoreNullFields": "false", "pretty": "true"})
        part_window = Window.partitionBy(*LISTING_KEY).orderBy("part")
        prefix = when(lag("part").over(part_window).isNull(), "[").otherwise(",")
        suffix = when(lead("part").over(part_window).isNull(), "]").otherwise("")
        files_df = self._listings.read(days).select(
            "feed_id",
            concat(col("scraped_date").cast("string"), lit(".json")).alias("file_name"),
            "part",
            concat(prefix, btrim(json_array, lit("[]")), suffix).alias("content"),
        )
        return write_snapshot_files(files_df, root, piece_order=["part"])

    def days(self) -> list[date]:
        """Return the sorted dates that have a snapshot, including empty snapshots."""
        return self._listings.days()

    def unchecked(self, days: Collection[date]) -> DataFrame:
        """Return one row per archived line, with raw JSON entries in `content` for the load to validate."""
        return self._texts.read(days).selectExpr(
            *LISTING_KEY,
            "CAST(NULL AS timestamp_ntz) AS arrived_at",
            "CAST(part AS bigint) AS file_id",
            "entries AS content",
        )


def _repartition_by_feed_shard(df: DataFrame, covered: DataFrame) -> DataFrame:
    """Add a placeholder row per `covered` listing, then repartition by date, feed shard (`share`) and part."""
    placeholders_df = covered.select(*LISTING_KEY).distinct().withColumn("part", lit(0))
    # Use an integer join key: with a date key, the broadcast would allocate a whole memory page.
    epoch_day = unix_date("scraped_date")
    shard_counts_df = placeholders_df.groupBy(epoch_day.alias("day_no")).agg(
        ceil(count("*") / SHARE_LISTINGS).alias("shares")
    )
    feed_hash = xxhash64("feed_id")
    return (
        df.unionByName(placeholders_df, allowMissingColumns=True)
        .join(broadcast(shard_counts_df), epoch_day == col("day_no"), "left")
        .withColumn("share", coalesce(pmod(feed_hash, "shares"), feed_hash))
        .repartition("scraped_date", "share", "part")
    )
