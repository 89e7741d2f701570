"""Momentum scores per tool and per category.

A mention is one non-null element of a signal's `tools`. Every operator here pre-aggregates mentions
map-side, so a tool that appears in most signals sends one row per task to the shuffle.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    sqrt,
    transform,
    try_divide,
    when,
)

from stacktide.defaults import WINDOW_DAYS
from stacktide.functions.binding import evaluate_once
from stacktide.functions.dates import since
from stacktide.functions.scores import (
    MONTH_DAYS,
    WEEK_DAYS,
    mode_from_counts,
    mean_score,
    momentum_score,
    recency_counts,
    round_to_tenths,
    sum_columns,
)
from stacktide.functions.text import spelling_key
from stacktide.operators.layout import partition_by
from stacktide.schemas import REPO_DAY_KEY
from stacktide.session import checkpointed

TOOL_KEY = ["tool", "category"]
DAILY_KEY = [*TOOL_KEY, "maturity", "scraped_date"]
AGGREGATE_COLUMNS = ("appearances", "star_sum", "star_count", "last_7d", "last_30d")


def filter_trailing_window(
    df: DataFrame, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Keep rows dated `window` days before `as_of` or later, including future dates but not nulls."""
    return df.filter(since(as_of, window))


def explode_tools(signals: DataFrame) -> DataFrame:
    """Explode `tools` into one `tool` row per mention, keeping duplicates."""
    mentions = signals.withColumn("tool", explode("tools"))
    return mentions.filter(col("tool").isNotNull()).drop("tools")


def with_momentum_score(counts: DataFrame) -> DataFrame:
    """Add `momentum_score` to rows that have `last_7d` and `last_30d`."""
    return counts.withColumn("momentum_score", momentum_score())


def tool_momentum(
    signals: DataFrame, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Compute the most common maturity, mention count, mean stars and momentum per tool and category."""
    mentions = explode_tools(filter_trailing_window(signals, as_of, window))
    return _compute_momentum(_aggregate_mentions(mentions, TOOL_KEY, as_of), TOOL_KEY)


def daily_tallies(signals: DataFrame) -> DataFrame:
    """Aggregate mentions and stars per tool, category, maturity and day. Supports streaming input."""
    return (
        explode_tools(signals.dropna(subset="scraped_date"))
        .groupBy(*DAILY_KEY)
        .agg(*_activity_aggregates())
    )


def compute_momentum_from_aggregates(
    aggregates: DataFrame, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Compute `tool_momentum` for any date using only the output of `daily_tallies`."""
    recency_exprs = {
        name: when(since(as_of, days), col("appearances")).otherwise(0)
        for name, days in (("last_7d", WEEK_DAYS), ("last_30d", MONTH_DAYS))
    }
    in_window = filter_trailing_window(aggregates, as_of, window).withColumns(
        recency_exprs
    )
    return _compute_momentum(
        in_window.groupBy(*TOOL_KEY, "maturity").agg(*sum_columns(*AGGREGATE_COLUMNS)),
        TOOL_KEY,
    )


def compute_momentum_by_window(
    signals: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Compute `tool_momentum` for several lookback windows in one pass over the signals.

    Each mention is aggregated once, under the smallest window that contains it. Only the
    aggregates are replicated for the larger windows.
    """
    windows = sorted(set(windows))
    smallest_window = coalesce(
        *[when(since(as_of, window), window) for window in windows]
    )
    binned_signals = filter_trailing_window(signals, as_of, windows[-1]).withColumn(
        "narrowest", smallest_window
    )
    keys = ["window_days", *TOOL_KEY]
    aggregates = (
        _aggregate_mentions(
            explode_tools(binned_signals), ["narrowest", *TOOL_KEY], as_of
        )
        .transform(partition_by, *TOOL_KEY)
        .withColumn("window_days", explode(lit(windows)))
        .filter("window_days >= narrowest")
        .groupBy(*keys, "maturity")
        .agg(*sum_columns(*AGGREGATE_COLUMNS))
    )
    return _compute_momentum(aggregates, keys)


def category_momentum(momentum: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute the unweighted mean of tool scores per category and most common maturity."""
    return (
        momentum.dropna(subset=["category", "maturity"])
        .groupBy(*per, "category", "maturity")
        .agg(
            mean_score().alias("momentum_score"),
            count("*").alias("tools"),
            *sum_columns("appearances"),
        )
    )


def compute_calibrated_momentum(
    signals: DataFrame, as_of: date, z: float = 1.96
) -> DataFrame:
    """Compute the last week's share of each tool's monthly repo-days, relative to the all-tool baseline.

    The uncalibrated score rises for every tool when days are missing or feeds are added, and gives
    its maximum to any tool seen once. Here 1 always means matching the baseline, and `lower` and
    `upper` are the Wilson bounds at `z` standard deviations. A repo-day is one repository on one day.
    Repositories stay listed for days, so repo-days aren't independent and the bounds are approximate.
    """
    mentions = explode_tools(
        filter_trailing_window(signals, as_of, MONTH_DAYS).dropna(subset="repo_name")
    )
    counts = checkpointed(
        mentions.select("tool", *REPO_DAY_KEY)
        .distinct()
        .groupBy("tool")
        .agg(*recency_counts(as_of))
    )
    baseline_share = counts.agg(
        try_divide(F.sum("last_7d"), F.sum("last_30d"))
    ).scalar()
    last_7d = col("last_7d")
    last_30d = col("last_30d")
    centre = (last_7d + z * z / 2) / (last_30d + z * z)
    margin = (
        z
        * sqrt(last_7d / last_30d * (last_30d - last_7d) + z * z / 4)
        / (last_30d + z * z)
    )
    lower_bound = when(last_7d > 0, centre - margin).otherwise(0.0)
    shares = {
        "pace": last_7d / last_30d,
        "lower": lower_bound,
        "upper": centre + margin,
    }
    return counts.withColumns(
        {name: try_divide(share, baseline_share) for name, share in shares.items()}
    )


def compute_merged_spelling_momentum(
    signals: DataFrame, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Compute momentum per tool with spelling variants merged. A signal counts once per merged tool."""
    signals = filter_trailing_window(signals, as_of, window)
    canonical_names = (
        explode_tools(signals)
        .groupBy("tool")
        .count()
        .withColumn("tool_key", evaluate_once(spelling_key(col("tool"))))
        .groupBy("tool_key")
        .agg(
            mode_from_counts("tool", "count").alias("tool"),
            count("*").alias("spellings"),
        )
    )
    counts = (
        signals.withColumn(
            "tool_key", explode(array_distinct(transform("tools", spelling_key)))
        )
        .filter(col("tool_key") != "")
        .groupBy("tool_key")
        .agg(count("*").alias("appearances"), *recency_counts(as_of))
    )
    return with_momentum_score(canonical_names.join(counts, "tool_key"))


def compute_confident_repo_momentum(
    signals: DataFrame,
    as_of: date,
    window: int = WINDOW_DAYS,
    min_confidence: float = 0.75,
) -> DataFrame:
    """Compute momentum from high-confidence labels, deduplicated per tool, repository and day."""
    confident_signals = filter_trailing_window(signals, as_of, window).filter(
        col("repo_name").isNotNull() & col("confidence").between(min_confidence, 1)
    )
    distinct_mentions = (
        explode_tools(confident_signals)
        .select("tool", "repo_name", "scraped_date")
        .distinct()
    )
    return _compute_momentum_with_repo_counts(
        distinct_mentions, "tool", "sightings", as_of
    )


def topic_momentum(
    records: DataFrame, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Compute momentum per self-assigned repository topic. Does not require model labels."""
    mentions = filter_trailing_window(records, as_of, window).withColumn(
        "topic", explode("topics")
    )
    return _compute_momentum_with_repo_counts(
        mentions.dropna(subset="topic"), "topic", "appearances", as_of
    )


def compute_language_momentum(
    signals: DataFrame, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Compute momentum per primary repository language, whether or not the model lists it as a tool."""
    signals_with_language = filter_trailing_window(signals, as_of, window).filter(
        col("language") != ""
    )
    return _compute_momentum_with_repo_counts(
        signals_with_language, "language", "appearances", as_of
    )


def _aggregate_mentions(
    mentions: DataFrame, keys: Sequence[str], as_of: date
) -> DataFrame:
    return mentions.groupBy(*keys, "maturity").agg(
        *_activity_aggregates(), *recency_counts(as_of)
    )


def _activity_aggregates() -> list[Column]:
    return [
        count("*").alias("appearances"),
        F.sum("stars_today").alias("star_sum"),
        count("stars_today").alias("star_count"),
    ]


def _compute_momentum(aggregates: DataFrame, keys: Sequence[str]) -> DataFrame:
    mean_stars = try_divide(F.sum("star_sum"), F.sum("star_count"))
    return with_momentum_score(
        aggregates.groupBy(*keys).agg(
            mode_from_counts("maturity", "appearances").alias("maturity"),
            *sum_columns("appearances"),
            round_to_tenths(mean_stars).alias("avg_daily_stars"),
            *sum_columns("last_7d", "last_30d"),
        )
    )


def _compute_momentum_with_repo_counts(
    df: DataFrame, key: str, count_col: str, as_of: date
) -> DataFrame:
    return with_momentum_score(
        df.groupBy(key).agg(
            count("*").alias(count_col),
            count_distinct("repo_name").alias("repos"),
            *recency_counts(as_of),
        )
    )
