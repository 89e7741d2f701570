"""Dashboard panel tables derived from a momentum table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    lit,
    posexplode,
)

from stacktide.defaults import MIN_MOMENTUM, TOP_TOOLS
from stacktide.operators.ranking import with_row_number, top, get_top_n_per_group
from stacktide.schemas import MATURITY_TIERS
from stacktide.session import checkpointed


def momentum_order() -> list[Column]:
    """Return the sort order: score then mentions, descending. Tool and category break the frequent ties."""
    return [
        desc_nulls_last("momentum_score"),
        desc("appearances"),
        asc("tool"),
        asc_nulls_last("category"),
    ]


def sort_by_momentum(momentum: DataFrame) -> DataFrame:
    """Sort the whole momentum table by `momentum_order`."""
    return momentum.orderBy(*momentum_order())


def with_momentum_rank(momentum: DataFrame) -> DataFrame:
    """Add each row's global rank by `momentum_order` as `place`, for pagination."""
    return with_row_number(momentum, [], momentum_order())


def filter_by_min_momentum(
    scores: DataFrame, min_momentum: float = MIN_MOMENTUM
) -> DataFrame:
    """Keep rows scoring at least `min_momentum`. Null scores are always dropped."""
    return scores.filter(col("momentum_score") >= min_momentum)


def rising_tools(
    momentum: DataFrame, min_momentum: float = MIN_MOMENTUM, top_n: int = TOP_TOOLS
) -> DataFrame:
    """Return the `top_n` rows scoring at least `min_momentum`. A tool can appear once per category."""
    return top(filter_by_min_momentum(momentum, min_momentum), momentum_order(), top_n)


def get_cooling_tools(momentum: DataFrame, top_n: int = TOP_TOOLS) -> DataFrame:
    """Return each category's `top_n` lowest scores below 1, breaking ties by highest `last_30d`."""
    declining_tools = momentum.filter(
        col("category").isNotNull() & (col("momentum_score") < 1)
    )
    order_by = ["momentum_score", desc("last_30d"), "tool"]
    return get_top_n_per_group(declining_tools, ["category"], order_by, top_n)


def get_active_categories(scores: DataFrame) -> DataFrame:
    """Return the distinct categories with a 1-based `place` in code point order."""
    return with_row_number(
        scores.select("category").dropna().distinct(), [], ["category"]
    )


def in_category(category: str | None) -> Column:
    """Return a predicate matching `category`, or any non-null category if it is None."""
    return (
        col("category").isNotNull() if category is None else col("category") == category
    )


def category_drilldown(momentum: DataFrame, category: str | None = None) -> DataFrame:
    """Rank tools within each category as `place`, optionally filtering to one category."""
    category_tools = momentum.filter(in_category(category))
    return with_row_number(category_tools, ["category"], momentum_order()).select(
        "category",
        "place",
        "tool",
        "maturity",
        "momentum_score",
        "appearances",
        "last_7d",
        "last_30d",
        "avg_daily_stars",
    )


def radar_matrix(
    category_scores: DataFrame, min_momentum: float = MIN_MOMENTUM
) -> DataFrame:
    """Build a dense tier-by-category grid from scores of at least `min_momentum`.

    Each axis includes only values with a qualifying score. Missing cells are filled with 0.
    """
    qualifying_scores = filter_by_min_momentum(category_scores, min_momentum)
    scores = checkpointed(
        qualifying_scores.select("maturity", "category", "momentum_score")
    )
    return (
        get_active_categories(scores)
        .select(
            "*", posexplode(lit(list(MATURITY_TIERS))).alias("tier_index", "maturity")
        )
        .join(scores, "maturity", "left_semi")
        .join(scores, ["maturity", "category"], "left")
        .select(
            "maturity",
            "category",
            (col("tier_index") + 1).alias("tier_no"),
            col("place").alias("category_no"),
            coalesce("momentum_score", lit(0.0)).alias("momentum_score"),
        )
    )
