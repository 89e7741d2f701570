"""Approximate aggregations using mergeable, bounded-size sketches."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from stacktide.functions.dates import week_start
from stacktide.operators.momentum import explode_tools, filter_trailing_window

REPO_SKETCH_SCHEMA = "scraped_date date, tool string, sketch binary"


def build_daily_repo_sketches(signals: DataFrame, precision: int = 13) -> DataFrame:
    """Build a HyperLogLog sketch of distinct repositories per tool and day.

    At the default precision a sketch takes at most 8 KB and has a standard error of about 1.2%.
    Repository names are hashed first because the sketch ignores empty strings.
    """
    return (
        explode_tools(signals.dropna(subset=["scraped_date", "repo_name"]))
        .groupBy("scraped_date", "tool")
        .agg(hll_sketch_agg(xxhash64("repo_name"), precision).alias("sketch"))
    )


def estimate_repos_per_tool(
    sketches: DataFrame, as_of: date, windows: Sequence[int]
) -> DataFrame:
    """Estimate distinct repository counts per tool and window by merging the daily sketches."""
    return (
        filter_trailing_window(sketches, as_of, max(windows))
        .withColumn("window_days", explode(lit(sorted(set(windows)))))
        .filter(col("scraped_date") >= date_sub(lit(as_of), "window_days"))
        .groupBy("window_days", "tool")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("repos"))
    )


def estimate_star_quantiles(signals: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily star gains per category and week.

    Rows from searches report no gain and are excluded.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "stars_today", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        signals.dropna(subset=["scraped_date", "category"])
        .filter("stars_today > 0")
        .groupBy("category", week_start("scraped_date").alias("week_start"))
        .agg(
            count("*").alias("signals"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def find_heavy_hitter_tools(
    signals: DataFrame, min_share: float = 0.01, max_error: float = 0.002
) -> DataFrame:
    """Find tools with at least `min_share` of their category's mentions via a frequent-items sketch.

    Counts are off by at most `max_error` times the category's mentions, so tools with a share as low
    as `min_share - 2 * max_error` may be included. The long tail is neither counted nor shuffled.
    """
    # A sketch that tracks M items is off by at most 3.5 / M of the total.
    max_items_tracked = math.ceil(3.5 / max_error)
    top_k = math.ceil(1 / (min_share - 2 * max_error))
    return (
        explode_tools(signals.filter(col("category").isNotNull()))
        .groupBy("category")
        .agg(
            expr(f"approx_top_k(tool, {top_k}, {max_items_tracked})").alias("heavy"),
            count("*").alias("category_mentions"),
        )
        .select(
            "category", inline("heavy").alias("tool", "mentions"), "category_mentions"
        )
        .filter(col("mentions") >= col("category_mentions") * (min_share - max_error))
    )
