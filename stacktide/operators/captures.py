"""Parse captured trending pages and search responses into listing entries."""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from stacktide.defaults import LISTING_LIMIT, SITE_URL
from stacktide.functions import strict_json
from stacktide.functions.binding import evaluate_once
from stacktide.functions.cards import cards
from stacktide.functions.text import absolute_url, clean_repo_name, parse_count
from stacktide.operators.layout import repartition_if_small, repartition_if_few_files
from stacktide.operators.ranking import get_latest_per_key
from stacktide.schemas import LISTING_KEY

CAPTURE_VERSION = ["fetched_at", "capture_id"]
ENTRY = (
    "pos int, repo_name string, description string, language string, stars_today int, "
    "stars_total bigint, topics array<string>, url string"
)
RATE_LIMIT_STATUSES = (403, 429)


def listing_succeeded() -> Column:
    """Return whether a page or search request has a non-error HTTP status."""
    return col("status") < 400


def lookup_succeeded() -> Column:
    """Return whether a topic or README lookup returned HTTP 200."""
    return col("status") == 200


def page_entries(limit: int | None = None, site_url: str = SITE_URL) -> Column:
    """Parse a captured page into entries. Cards without a link are dropped, leaving a gap in `pos`."""

    def parse_entry(card: Column, pos: Column) -> Column:
        fields = struct(
            pos.alias("pos"),
            clean_repo_name(card["title"]).alias("repo_name"),
            card["description"].alias("description"),
            card["language"].alias("language"),
            parse_count(card["stars_today"], "int").alias("stars_today"),
            parse_count(card["stars_total"], "bigint").alias("stars_total"),
            array().cast("array<string>").alias("topics"),
            absolute_url(card["href"], site_url).alias("url"),
        )
        return when(card["title"].isNotNull(), fields)

    return array_compact(
        transform(
            cards(_successful_response_body(), limit or LISTING_LIMIT), parse_entry
        )
    )


def search_entries(limit: int | None = None) -> Column:
    """Parse a captured search response into entries, or return null if it has no `items` array.

    Items that are not objects or have a field of the wrong type are dropped, leaving a gap in `pos`.
    Search results don't include daily stars, so `stars_today` is 0.
    """
    field_parsers = {
        "full_name": strict_json.as_string,
        "description": strict_json.as_string,
        "language": strict_json.as_string,
        "stargazers_count": partial(strict_json.as_whole_number, sql_type="bigint"),
        "topics": strict_json.as_string_list,
        "html_url": strict_json.as_string,
    }

    def parse_entry(item: Column, pos: Column) -> Column:
        parsed = {key: parser(item[key]) for key, parser in field_parsers.items()}
        type_checks = [
            strict_json.is_absent_or_null(item[key]) | parsed[key].isNotNull()
            for key in parsed
        ]
        stars = when(item["stargazers_count"].isNull(), 0).otherwise(
            parsed["stargazers_count"]
        )
        fields = struct(
            pos.alias("pos"),
            coalesce(parsed["full_name"], lit("")).alias("repo_name"),
            parsed["description"].alias("description"),
            parsed["language"].alias("language"),
            lit(0).alias("stars_today"),
            stars.alias("stars_total"),
            coalesce(parsed["topics"], array()).alias("topics"),
            parsed["html_url"].alias("url"),
        )
        return when(reduce(and_, type_checks, item.isNotNull()), fields)

    items = strict_json.as_array(
        strict_json.parse_member(_successful_response_body(), "items", field_parsers)
    )
    first_items = F.slice(items, 1, limit or LISTING_LIMIT)
    objects = transform(
        first_items, lambda item: strict_json.as_object(item, field_parsers)
    )
    return array_compact(transform(objects, parse_entry))


def extract_raw_cards(pages_df: DataFrame) -> DataFrame:
    """Return one row per card of each successfully fetched page, with its raw text fields."""
    indexed_cards = posexplode(cards(_successful_response_body())).alias("pos", "card")
    successful_df = repartition_if_small(pages_df.filter(listing_succeeded()))
    return successful_df.select("capture_id", indexed_cards).select(
        "capture_id", "pos", "card.*"
    )


def parse_trending_pages(
    pages_df: DataFrame, limit: int | None = None, site_url: str = SITE_URL
) -> DataFrame:
    """Return one row per entry of each successfully fetched page."""
    successful_df = repartition_if_small(pages_df.filter(listing_succeeded()))
    return successful_df.select("capture_id", inline(page_entries(limit, site_url)))


def parse_search_results(searches_df: DataFrame, limit: int | None = None) -> DataFrame:
    """Return one row per entry of each successful search."""
    successful_df = repartition_if_small(searches_df.filter(listing_succeeded()))
    return successful_df.select("capture_id", inline(search_entries(limit)))


def get_latest_captures(
    pages_df: DataFrame,
    searches_df: DataFrame,
    limit: int | None = None,
    site_url: str = SITE_URL,
    all_searches: bool = False,
) -> DataFrame:
    """Return one row per listing with its latest `page` and `search` captures, even if they failed.

    Each is a struct of the version columns and parsed entries. Superseded captures are never parsed.
    A search is also skipped if the listing's page has entries, unless `all_searches` is set.
    """
    page = struct(*CAPTURE_VERSION, page_entries(limit, site_url).alias("entries"))
    search = struct(*CAPTURE_VERSION, search_entries(limit).alias("entries"))
    needs_search = lit(all_searches) | (zeroifnull(array_size("page.entries")) == 0)
    latest_pages_df = get_latest_per_key(
        pages_df, LISTING_KEY, CAPTURE_VERSION
    ).withColumn("has_page", lit(True))
    latest_searches_df = get_latest_per_key(
        searches_df, LISTING_KEY, CAPTURE_VERSION
    ).select(
        *LISTING_KEY, struct(*CAPTURE_VERSION, "status", "body").alias("last_search")
    )
    # Join before parsing, while both sides are still partitioned by listing key, to avoid a shuffle.
    return (
        repartition_if_few_files(
            latest_pages_df.join(latest_searches_df, LISTING_KEY, "full")
        )
        .select(
            *LISTING_KEY, when(col("has_page"), page).alias("page"), "last_search.*"
        )
        .select(
            *LISTING_KEY,
            "page",
            evaluate_once(when(isnotnull("capture_id") & needs_search, search)).alias(
                "search"
            )
        )
    )


def apply_source_fallback(captures_df: DataFrame) -> DataFrame:
    """Return each listing's `entries` and `source`, falling back to search if its page has no entries.

    Both columns are null if neither source has entries. The two sources are never combined.
    """
    source = when(size("page.entries") > 0, "page").when(
        size("search.entries") > 0, "search"
    )
    entries = when(source == "page", col("page.entries")).when(
        source == "search", col("search.entries")
    )
    return captures_df.select(
        *LISTING_KEY, source.alias("source"), entries.alias("entries")
    )


def explode_listing_entries(listings: DataFrame) -> DataFrame:
    """Explode the output of `apply_source_fallback` into one row per entry."""
    return listings.select(*LISTING_KEY, "source", inline("entries"))


def compute_fallback_share(listings: DataFrame) -> DataFrame:
    """Count daily listings by source (page, search or none) and compute the share of entries from search."""
    is_from_search = col("source") == "search"
    entry_count = zeroifnull(F.sum(array_size("entries")))
    search_entry_count = F.sum(when(is_from_search, size("entries")).otherwise(0))
    return listings.groupBy("scraped_date").agg(
        count("*").alias("listings"),
        count_if(col("source") == "page").alias("from_page"),
        count_if(is_from_search).alias("from_search"),
        count_if(isnull("source")).alias("without_rows"),
        entry_count.alias("entries"),
        try_divide(search_entry_count, entry_count).alias("search_share"),
    )


def summarize_capture_health(
    pages_df: DataFrame,
    searches_df: DataFrame,
    topic_payloads: DataFrame,
    readme_payloads: DataFrame,
) -> DataFrame:
    """Count calls by outcome for each endpoint and day, without reading response bodies."""
    endpoints = [
        ("page", pages_df, listing_succeeded()),
        ("search", searches_df, listing_succeeded()),
        ("topics", topic_payloads, lookup_succeeded()),
        ("readme", readme_payloads, lookup_succeeded()),
    ]
    call_dfs = [
        captures_df.select(
            lit(name).alias("endpoint"),
            "capture_id",
            "scraped_date",
            "status",
            is_success.alias("ok"),
        )
        for name, captures_df, is_success in endpoints
    ]
    return (
        reduce(DataFrame.union, call_dfs)
        .distinct()
        .groupBy("endpoint", "scraped_date")
        .agg(
            count("*").alias("calls"),
            count_if("ok").alias("ok"),
            count_if(isnull("status")).alias("no_response"),
            count_if(col("status").isin(*RATE_LIMIT_STATUSES)).alias("rate_limited"),
        )
        .withColumn("other_errors", expr("calls - ok - no_response - rate_limited"))
    )


def _successful_response_body() -> Column:
    return when(listing_succeeded(), col("body"))
