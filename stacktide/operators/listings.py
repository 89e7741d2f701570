"""Operators on whole listings of typed records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lag, lead

from stacktide.defaults import LISTING_LIMIT
from stacktide.operators.joins import salted_join
from stacktide.operators.ranking import with_row_number, get_top_n_per_group
from stacktide.schemas import LISTING_KEY


def limit_per_listing(records: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the first `limit` records of each listing, with `pos` renumbered from 0 without gaps.

    A `limit` of None or 0 falls back to `LISTING_LIMIT`.
    """
    top_records = get_top_n_per_group(
        records, LISTING_KEY, ["pos", "record_id"], limit or LISTING_LIMIT
    )
    return top_records.withColumn("pos", col("place") - 1).drop("place")


def renumber_positions(records: DataFrame) -> DataFrame:
    """Renumber `pos` from 0 without gaps within each listing, keeping all records."""
    numbered = with_row_number(records, LISTING_KEY, ["pos", "record_id"])
    return numbered.withColumn("pos", col("place") - 1).drop("place")


def listing_turnover(records: DataFrame) -> DataFrame:
    """Count repositories that entered, dropped out or stayed since each feed's previous listing.

    A listing is `stale` if it repeats the previous one, star counts included, as a cached page
    would. Each entry is counted in its own listing and in the next one, which avoids collecting
    a whole listing in one task.
    """
    feed_window = Window.partitionBy("feed_id").orderBy("scraped_date")
    adjacent_dates = (
        records.select(*LISTING_KEY)
        .distinct()
        .withColumn("earlier", lag("scraped_date").over(feed_window))
        .withColumn("later", lead("scraped_date").over(feed_window))
    )
    entry_cols = ["repo_name", "stars_today"]
    entries = records.select(*LISTING_KEY, *entry_cols).distinct()
    stacked_entries = salted_join(
        entries, adjacent_dates, LISTING_KEY, entry_cols, "inner"
    ).selectExpr(
        "feed_id",
        *entry_cols,
        "stack(2, scraped_date, earlier, true, later, scraped_date, false)"
        " AS (scraped_date, previous_date, now)",
    )
    comparison_key = [*LISTING_KEY, "previous_date"]
    in_current = col("now")
    in_previous = col("before")
    return (
        stacked_entries.dropna(subset="scraped_date")
        .groupBy(*comparison_key, *entry_cols)
        .agg(bool_or(in_current).alias("now"), bool_or(~in_current).alias("before"))
        .groupBy(*comparison_key, "repo_name")
        .agg(
            bool_or(in_current).alias("now"),
            bool_or(in_previous).alias("before"),
            bool_and(in_current & in_previous).alias("unchanged"),
        )
        .groupBy(*comparison_key)
        .agg(
            count_if(~in_previous).alias("entered"),
            count_if(~in_current).alias("dropped"),
            count_if(in_current & in_previous).alias("stayed"),
            bool_and("unchanged").alias("stale"),
        )
    )
