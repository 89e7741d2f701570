"""Point-in-time momentum history. Scores for a date never use signals from later dates."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from stacktide.functions.dates import is_in_date_range
from stacktide.functions.scores import (
    MONTH_DAYS,
    WEEK_DAYS,
    mode_from_counts,
    momentum_score,
    sum_columns,
)
from stacktide.operators.layout import partition_by
from stacktide.operators.momentum import (
    TOOL_KEY,
    category_momentum,
    explode_tools,
    with_momentum_score,
)
from stacktide.operators.series import count_daily_mentions


def momentum_history(
    signals_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each tool's counts and score for every `as_of` date from `start_date` to `end_date`.

    A day's mentions produce three deltas: when they arrive, when they leave the weekly window and
    when they leave the monthly window. Running sums over the deltas give intervals with constant
    counts, which are exploded into daily rows only at the end.
    """
    signals_df = signals_df.filter(
        is_in_date_range(start_date - timedelta(MONTH_DAYS), end_date)
    )

    def build_delta(offset_days: int, week_sign: int, month_sign: int) -> Column:
        return struct(
            date_add("scraped_date", offset_days).alias("day"),
            (col("appearances") * week_sign).alias("week_change"),
            (col("appearances") * month_sign).alias("month_change"),
        )

    deltas = array(
        build_delta(0, 1, 1),
        build_delta(WEEK_DAYS + 1, -1, 0),
        build_delta(MONTH_DAYS + 1, 0, -1),
    )
    tool_window = Window.partitionBy(*TOOL_KEY).orderBy("day")
    intervals_df = (
        count_daily_mentions(signals_df, TOOL_KEY)
        .transform(partition_by, *TOOL_KEY)
        .select(*TOOL_KEY, inline(deltas))
        .groupBy(*TOOL_KEY, "day")
        .agg(*sum_columns("week_change", "month_change"))
        .select(
            *TOOL_KEY,
            F.sum("week_change").over(tool_window).alias("last_7d"),
            F.sum("month_change").over(tool_window).alias("last_30d"),
            greatest("day", lit(start_date)).alias("start"),
            least(date_sub(lead("day").over(tool_window), 1), lit(end_date)).alias(
                "end"
            ),
        )
        .filter("last_30d > 0 AND start <= end")
    )
    return with_momentum_score(intervals_df).select(
        explode(sequence("start", "end")).alias("as_of"),
        *TOOL_KEY,
        "last_7d",
        "last_30d",
        "momentum_score",
    )


def compute_category_momentum_history(
    signals_df: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute category scores over a 30-day window at weekly intervals from `start_date` to `end_date`."""
    tool_counts_df = (
        _count_weekly_mentions(signals_df, ["maturity"], start_date, end_date)
        .groupBy("as_of", *TOOL_KEY)
        .agg(
            mode_from_counts("maturity", "last_30d").alias("maturity"),
            *sum_columns("last_7d", "last_30d"),
        )
        .withColumn("appearances", col("last_30d"))
    )
    return category_momentum(with_momentum_score(tool_counts_df), per=["as_of"])


def find_momentum_movers(signals_df: DataFrame, as_of: date) -> DataFrame:
    """Find tools that entered, left, or switched between rising and cooling week over week."""
    snapshot_dates = {"old": as_of - timedelta(WEEK_DAYS), "new": as_of}
    counts = [
        count_if(is_in_date_range(day - timedelta(window_days), day)).alias(
            f"{side}_{window_days}"
        )
        for side, day in snapshot_dates.items()
        for window_days in (WEEK_DAYS, MONTH_DAYS)
    ]
    scores = [
        momentum_score(f"{side}_{WEEK_DAYS}", f"{side}_{MONTH_DAYS}").alias(
            f"{side}_score"
        )
        for side in snapshot_dates
    ]
    old_score = col("old_score")
    new_score = col("new_score")
    movement = (
        when(old_score.isNull(), "entered")
        .when(new_score.isNull(), "left")
        .when((old_score <= 1) & (new_score > 1), "turned_rising")
        .when((old_score >= 1) & (new_score < 1), "turned_cooling")
    )
    return (
        explode_tools(
            signals_df.filter(
                is_in_date_range(snapshot_dates["old"] - timedelta(MONTH_DAYS), as_of)
            )
        )
        .groupBy(*TOOL_KEY)
        .agg(*counts)
        .select(*TOOL_KEY, *scores)
        .withColumn("movement", movement)
        .dropna(subset="movement")
    )


def momentum_backtest(
    signals_df: DataFrame, start_date: date, end_date: date, min_mentions: int = 10
) -> DataFrame:
    """Count, per week and verdict, the tools that exceeded their monthly mention rate the following week."""
    counts_df = _count_weekly_mentions(
        signals_df, [], start_date, end_date, ahead=WEEK_DAYS
    )
    score = col("momentum_score")
    verdict = when(score > 1, "rising").when(score < 1, "cooling").otherwise("flat")
    exceeds_baseline = col("ahead") * (MONTH_DAYS + 1) > col("last_30d") * WEEK_DAYS
    return (
        with_momentum_score(counts_df.filter(col("last_30d") >= min_mentions))
        .groupBy("as_of", verdict.alias("verdict"))
        .agg(count("*").alias("tools"), count_if(exceeds_baseline).alias("grew"))
        .withColumn("grew_share", col("grew") / col("tools"))
    )


def _count_weekly_mentions(
    signals_df: DataFrame,
    extra_keys: Sequence[str],
    start_date: date,
    end_date: date,
    ahead: int = 0,
) -> DataFrame:
    """Count mentions in the trailing week, trailing month and next `ahead` days for each weekly `as_of`."""
    keys = [*TOOL_KEY, *extra_keys]
    signals_df = signals_df.filter(
        is_in_date_range(
            start_date - timedelta(MONTH_DAYS), end_date + timedelta(ahead)
        )
    )
    as_of_dates = sequence(
        lit(start_date), lit(end_date), expr(f"INTERVAL {WEEK_DAYS} DAYS")
    )
    age_days = datediff("as_of", "scraped_date")

    def sum_mentions(min_age: int, max_age: int) -> Column:
        return F.sum(
            when(age_days.between(min_age, max_age), col("appearances")).otherwise(0)
        )

    return (
        count_daily_mentions(signals_df, keys)
        .transform(partition_by, *TOOL_KEY)
        .withColumn("as_of", explode(as_of_dates))
        .filter(age_days.between(-ahead, MONTH_DAYS))
        .groupBy("as_of", *keys)
        .agg(
            sum_mentions(0, WEEK_DAYS).alias("last_7d"),
            sum_mentions(0, MONTH_DAYS).alias("last_30d"),
            sum_mentions(-ahead, -1).alias("ahead"),
        )
    )
