"""Query the repository catalog for recently created repositories and upsert new records."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    date_add,
    desc_nulls_last,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
)

from stacktide.defaults import LISTING_LIMIT
from stacktide.functions.scores import WEEK_DAYS
from stacktide.functions.text import UNKNOWN_LANGUAGE, default_if_empty
from stacktide.operators.ranking import get_latest_per_key, top, get_top_n_per_group


def get_recent_top_repos(
    catalog_df: DataFrame,
    as_of: date,
    days: int = WEEK_DAYS,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Return the most starred repositories created after `as_of - days`, with no upper date bound."""
    recent_df = catalog_df.filter(col("created") > lit(as_of - timedelta(days)))
    return top(
        recent_df.select("repo_name", "created", "stars_total"),
        _stars_desc_order(),
        limit,
    )


def recent_top_repos_by_day(
    catalog_df: DataFrame,
    start_date: date,
    end_date: date,
    days: int = WEEK_DAYS,
    limit: int = LISTING_LIMIT,
) -> DataFrame:
    """Return the top recent repositories per language as of each day from `start_date` to `end_date`.

    Only the top `limit` per creation date and language can rank, so only those are exploded by day.
    """
    candidates_df = catalog_df.filter(
        col("created").between(lit(start_date - timedelta(days - 1)), lit(end_date))
    ).withColumn("language", default_if_empty(col("language"), UNKNOWN_LANGUAGE))
    daily_candidates_df = (
        get_top_n_per_group(
            candidates_df, ["created", "language"], _stars_desc_order(), limit
        )
        .drop("place")
        .withColumn(
            "as_of", explode(sequence("created", date_add("created", days - 1)))
        )
        .filter(col("as_of").between(lit(start_date), lit(end_date)))
    )
    return get_top_n_per_group(
        daily_candidates_df, ["as_of", "language"], _stars_desc_order(), limit
    ).select("as_of", "language", "place", "repo_name", "stars_total")


def upsert_records(catalog_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Upsert each repository's latest record into the catalog and report the `action` taken.

    A record updates a row only if it is newer than `checked_on`. Null, empty or zero values never
    overwrite existing ones.
    """
    has_value_checks = {
        "stars_total": col("new.stars_total") >= 1,
        "language": col("new.language") != "",
        "description": col("new.description") != "",
        "topics": size("new.topics") > 0,
    }
    latest_df = get_latest_per_key(
        records_df.filter(col("repo_name") != ""),
        ["repo_name"],
        ["scraped_date", "arrived_at", "record_id"],
    ).select("repo_name", struct("scraped_date", *has_value_checks).alias("new"))
    is_insert = col("checked_on").isNull()
    is_update = col("new.scraped_date") > col("checked_on")
    merged_columns = [
        when(is_insert | (is_update & has_value), col(f"new.{name}"))
        .otherwise(col(name))
        .alias(name)
        for name, has_value in has_value_checks.items()
    ]
    return catalog_df.join(latest_df, "repo_name", "full").select(
        "repo_name",
        "created",
        *merged_columns,
        greatest("checked_on", "new.scraped_date").alias("checked_on"),
        when(is_insert, "inserted")
        .when(is_update, "updated")
        .otherwise("kept")
        .alias("action"),
    )


def _stars_desc_order() -> list[Column]:
    return [desc_nulls_last("stars_total"), asc("repo_name")]
