"""Decode topic and README lookups and join them to listed repositories.

Every feed looks up its own entries, so payloads are deduplicated per repository and day before
any join. README bodies are decoded map-side, so only snippets are shuffled. The `hot` argument
is forwarded to `salted_join`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    last,
    lit,
    size,
    struct,
    substring,
    when,
    window,
)

from stacktide.defaults import SNIPPET_CHARS
from stacktide.functions import strict_json
from stacktide.functions.binding import let, evaluate_once
from stacktide.functions.text import decode_base64, decode_utf8
from stacktide.operators.captures import (
    CAPTURE_VERSION,
    RATE_LIMIT_STATUSES,
    lookup_succeeded,
)
from stacktide.operators.joins import salted_join
from stacktide.operators.layout import repartition_if_few_files
from stacktide.operators.ranking import get_latest_per_key
from stacktide.schemas import REPO_DAY_KEY


def decode_topics(payloads: DataFrame) -> DataFrame:
    """Replace `status` and `body` with the parsed `names`, null unless it is a list of strings."""
    return _decode_payloads(
        payloads, "names", let(_parse_body_field("names"), strict_json.as_string_list)
    )


def decode_readmes(payloads: DataFrame, max_chars: int = SNIPPET_CHARS) -> DataFrame:
    """Replace `status` and `body` with `readme_snippet`, empty if the lookup or decoding failed."""
    text = decode_utf8(
        decode_base64(let(_parse_body_field("content"), strict_json.as_string))
    )
    return _decode_payloads(
        payloads, "readme_snippet", coalesce(substring(text, 1, max_chars), lit(""))
    )


def attach_topics(
    entries: DataFrame, payloads: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    """Fill missing topics from the day's latest lookup."""
    return _fill_topics(
        _join_payloads(entries, _get_latest_payloads(decode_topics(payloads)), hot)
    )


def attach_readmes(
    entries: DataFrame,
    payloads: DataFrame,
    max_chars: int = SNIPPET_CHARS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Set each entry's `readme_snippet` from the day's latest lookup, empty if there is none."""
    snippets = _get_latest_payloads(decode_readmes(payloads, max_chars))
    return _join_payloads(entries.drop("readme_snippet"), snippets, hot).fillna(
        {"readme_snippet": ""}
    )


def attach_lookups(
    entries: DataFrame,
    topic_payloads: DataFrame,
    readme_payloads: DataFrame,
    max_chars: int = SNIPPET_CHARS,
) -> DataFrame:
    """Combine `attach_topics` and `attach_readmes`, shuffling the entries only once."""
    topics = _get_latest_payloads(decode_topics(topic_payloads))
    lookups = topics.join(
        _get_latest_payloads(decode_readmes(readme_payloads, max_chars)),
        REPO_DAY_KEY,
        "full",
    )
    return _fill_topics(_join_payloads(entries.drop("readme_snippet"), lookups)).fillna(
        {"readme_snippet": ""}
    )


def repair_missed_lookups(
    records: DataFrame, topic_payloads: DataFrame, readme_payloads: DataFrame
) -> DataFrame:
    """Fill empty topics and snippets from the latest non-empty lookup on or before the record's date.

    `topics_from` and `readme_from` hold the date of the lookup used, or null if nothing was filled.
    """
    no_topics = size("topics") == 0
    no_readme = col("readme_snippet") == ""

    def select_versioned_value(
        payloads: DataFrame, value_col: str, output_col: str
    ) -> DataFrame:
        versioned_value = struct(
            "scraped_date", *CAPTURE_VERSION, col(value_col).alias("value")
        )
        return payloads.select(*REPO_DAY_KEY, versioned_value.alias(output_col))

    topics = decode_topics(topic_payloads).filter(size("names") > 0)
    readmes = decode_readmes(readme_payloads).filter(~no_readme)
    timeline = (
        records.filter(no_topics | no_readme)
        .select(*REPO_DAY_KEY)
        .unionByName(
            select_versioned_value(topics, "names", "good_topics"),
            allowMissingColumns=True,
        )
        .unionByName(
            select_versioned_value(readmes, "readme_snippet", "good_readme"),
            allowMissingColumns=True,
        )
    )
    lookup_cols = ("good_topics", "good_readme")
    running_window = Window.partitionBy("repo_name").orderBy("scraped_date")
    forward_filled = (
        timeline.groupBy(*REPO_DAY_KEY)
        .agg(*[F.max(column).alias(column) for column in lookup_cols])
        .withColumns(
            {
                column: last(column, ignorenulls=True).over(running_window)
                for column in lookup_cols
            }
        )
    )
    topics_fill = when(no_topics, col("good_topics"))
    readme_fill = when(no_readme, col("good_readme"))
    return (
        salted_join(records, forward_filled, REPO_DAY_KEY, ["record_id"])
        .withColumns(
            {
                "topics": coalesce(topics_fill["value"], "topics"),
                "topics_from": topics_fill["scraped_date"],
                "readme_snippet": coalesce(readme_fill["value"], "readme_snippet"),
                "readme_from": readme_fill["scraped_date"],
            }
        )
        .drop(*lookup_cols)
    )


def count_blocked_calls_by_window(
    topic_payloads: DataFrame,
    readme_payloads: DataFrame,
    min_calls: int = 10,
    min_share: float = 0.25,
) -> DataFrame:
    """Count total and blocked calls per endpoint in one-hour windows that slide every 15 minutes.

    `alert` flags windows with at least `min_calls` calls and a blocked share of at least
    `min_share`. Supports streaming input.
    """
    calls = topic_payloads.withColumn("endpoint", lit("topics")).unionByName(
        readme_payloads.withColumn("endpoint", lit("readme"))
    )
    status = col("status")
    is_blocked = status.isNull() | status.isin(*RATE_LIMIT_STATUSES) | (status >= 500)
    should_alert = (col("calls") >= min_calls) & (
        col("blocked") >= col("calls") * min_share
    )
    return (
        calls.select("endpoint", "capture_id", "fetched_at", "status")
        .dropDuplicates(["endpoint", "capture_id"])
        .groupBy("endpoint", window("fetched_at", "1 hour", "15 minutes"))
        .agg(count("*").alias("calls"), count_if(is_blocked).alias("blocked"))
        .selectExpr("endpoint", "window.start AS window_start", "calls", "blocked")
        .withColumn("alert", should_alert)
    )


def _parse_body_field(key: str) -> Column:
    return strict_json.parse_member(when(lookup_succeeded(), col("body")), key)


def _decode_payloads(
    payloads: DataFrame, output_col: str, decode_expr: Column
) -> DataFrame:
    return (
        repartition_if_few_files(payloads)
        .withColumn(output_col, evaluate_once(decode_expr))
        .drop("status", "body")
    )


def _get_latest_payloads(payloads: DataFrame) -> DataFrame:
    return get_latest_per_key(payloads, REPO_DAY_KEY, CAPTURE_VERSION).drop(
        *CAPTURE_VERSION
    )


def _join_payloads(
    entries: DataFrame, payloads: DataFrame, hot: DataFrame | None = None
) -> DataFrame:
    return salted_join(
        entries, payloads, REPO_DAY_KEY, salt_by=["feed_id", "pos"], hot=hot
    )


def _fill_topics(entries: DataFrame) -> DataFrame:
    topics = when(size("topics") > 0, col("topics")).otherwise(
        coalesce("names", array())
    )
    return entries.withColumn("topics", topics).drop("names")
