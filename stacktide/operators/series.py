"""Daily and weekly time series of mentions.

Window functions run over daily aggregates, so partition size is bounded by the number of dates.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    date_add,
    explode,
    isnull,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
    zeroifnull,
)

from stacktide.defaults import WINDOW_DAYS
from stacktide.functions.dates import is_in_date_range, week_start
from stacktide.functions.scores import MONTH_DAYS, WEEK_DAYS, sum_columns
from stacktide.functions.text import UNKNOWN_LANGUAGE, default_if_empty
from stacktide.operators.joins import join_on_date
from stacktide.operators.momentum import explode_tools, filter_trailing_window
from stacktide.operators.store_checks import get_processed_dates


def count_daily_mentions(
    signals: DataFrame, keys: Sequence[str] = ("tool",)
) -> DataFrame:
    """Count mentions per key and day as `appearances`, omitting days with no mentions."""
    mentions = explode_tools(signals.filter(col("scraped_date").isNotNull()))
    return mentions.groupBy(*keys, "scraped_date").agg(count("*").alias("appearances"))


def compute_daily_tool_counts(signals: DataFrame) -> DataFrame:
    """Aggregate mention counts and star gains by day, tool and category."""
    return (
        explode_tools(signals.filter(col("scraped_date").isNotNull()))
        .groupBy("scraped_date", "tool", "category")
        .agg(
            count("*").alias("mentions"),
            F.sum(zeroifnull("stars_today")).alias("stars"),
        )
    )


def count_daily_appearances(
    signals: DataFrame, tool: str | None, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Count a tool's daily mentions across categories, sorted by date. Days with none are omitted."""
    target_tool = lit(tool).cast("string")
    tool_signals = filter_trailing_window(signals, as_of, window).filter(
        array_contains("tools", target_tool)
    )
    return (
        explode_tools(tool_signals)
        .filter(col("tool") == target_tool)
        .groupBy("scraped_date")
        .agg(count("*").alias("appearances"))
        .orderBy("scraped_date")
    )


def tool_sparklines(
    signals: DataFrame, as_of: date, window: int = MONTH_DAYS
) -> DataFrame:
    """Return each tool's mention count and 7-day moving average for every day in the window.

    Loaded days with no mentions are 0. Days never loaded are null and excluded from the average.
    """
    start_date = as_of - timedelta(window)
    signals = signals.filter(is_in_date_range(start_date, as_of))
    mentions_by_day = map_from_entries(
        collect_list(struct("scraped_date", "appearances"))
    )
    date_spine = (
        count_daily_mentions(signals)
        .groupBy("tool")
        .agg(mentions_by_day.alias("by_day"))
        .withColumn("scraped_date", explode(sequence(lit(start_date), lit(as_of))))
    )
    processed_dates = get_processed_dates(signals).withColumn("loaded", lit(True))
    appearances = when(
        col("loaded"), zeroifnull(try_element_at("by_day", "scraped_date"))
    )
    rolling_window = (
        Window.partitionBy("tool").orderBy("scraped_date").rowsBetween(1 - WEEK_DAYS, 0)
    )
    return (
        join_on_date(date_spine, processed_dates, "left")
        .select("tool", "scraped_date", appearances.alias("appearances"))
        .withColumn("avg_7d", avg("appearances").over(rolling_window))
    )


def mention_bursts(
    signals: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    min_mentions: int = 5,
    factor: int = 3,
) -> DataFrame:
    """Find days on which a tool's mentions are at least `factor` times its baseline.

    The baseline is the daily mean over the preceding `lookback_days`, excluding days never loaded.
    """
    day = col("scraped_date")
    following_dates = sequence(date_add(day, 1), date_add(day, lookback_days))
    baseline_day_counts = (
        get_processed_dates(signals)
        .select(explode(following_dates).alias("scraped_date"))
        .groupBy("scraped_date")
        .agg(count("*").alias("base_days"))
        .filter(col("base_days") >= min_baseline_days)
    )
    baseline_window = (
        Window.partitionBy("tool")
        .orderBy(unix_date(day))
        .rangeBetween(-lookback_days, -1)
    )
    daily_counts = count_daily_mentions(signals).withColumn(
        "base_mentions", zeroifnull(F.sum("appearances").over(baseline_window))
    )
    return (
        join_on_date(
            daily_counts.filter(col("appearances") >= min_mentions), baseline_day_counts
        )
        .filter(col("appearances") * col("base_days") >= col("base_mentions") * factor)
        .selectExpr(
            "tool",
            "scraped_date",
            "appearances",
            "base_mentions / base_days AS baseline",
        )
    )


def find_new_tools(signals: DataFrame, as_of: date, days: int = WEEK_DAYS) -> DataFrame:
    """Find tools first seen within the last `days` days, and the first repository to mention each."""
    per_repo = (
        explode_tools(signals.filter(col("scraped_date").isNotNull()))
        .groupBy("tool", "repo_name")
        .agg(F.min("scraped_date").alias("seen"), count("*").alias("appearances"))
    )
    first_mention = F.min(struct("seen", isnull("repo_name"), "repo_name"))
    return (
        per_repo.groupBy("tool")
        .agg(
            first_mention["seen"].alias("first_seen"),
            first_mention["repo_name"].alias("first_repo"),
            *sum_columns("appearances"),
            count("repo_name").alias("repos"),
        )
        .filter(col("first_seen") >= lit(as_of - timedelta(days)))
    )


def compute_language_weekly_share(signals: DataFrame) -> DataFrame:
    """Compute each language's weekly share of a category's signals, and its previous week's share.

    `previous_share` is 0 if only the language was absent that week, and null if the category was.
    """
    counts = (
        signals.dropna(subset=["scraped_date", "category"])
        .groupBy(
            week_start("scraped_date").alias("week_start"),
            "category",
            default_if_empty(col("language"), UNKNOWN_LANGUAGE).alias("language"),
        )
        .agg(count("*").alias("signals"))
    )

    def sum_previous_week(column: str, *keys: str):
        window_spec = Window.partitionBy(*keys).orderBy(unix_date("week_start"))
        return F.sum(column).over(window_spec.rangeBetween(-WEEK_DAYS, -WEEK_DAYS))

    category_totals = (
        counts.groupBy("week_start", "category")
        .agg(F.sum("signals").alias("total"))
        .withColumn("previous_total", sum_previous_week("total", "category"))
    )
    return (
        counts.withColumn(
            "previous", zeroifnull(sum_previous_week("signals", "category", "language"))
        )
        .join(category_totals, ["week_start", "category"])
        .selectExpr(
            *counts.columns,
            "signals / total AS share",
            "previous / previous_total AS previous_share",
        )
    )
