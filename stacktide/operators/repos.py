"""Repository metrics over time: streaks, label changes, star growth and owner rankings.

The data may be heavily skewed towards one repository, so each operator first aggregates to one row
per repository and day. This bounds each repository's window partition by the number of days.
"""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    instr,
    lag,
    lead,
    median,
    row_number,
    struct,
    substring_index,
    zeroifnull,
)

from stacktide.functions.dates import week_start
from stacktide.functions.scores import (
    MONTH_DAYS,
    WEEK_DAYS,
    mode_from_counts,
    sum_columns,
)
from stacktide.operators.joins import join_on_date
from stacktide.operators.layout import partition_by
from stacktide.operators.momentum import filter_trailing_window
from stacktide.operators.ranking import top
from stacktide.operators.store_checks import get_processed_dates
from stacktide.schemas import REPO_DAY_KEY, MATURITY_TIERS


def find_trending_streaks(signals: DataFrame) -> DataFrame:
    """Find each repository's streaks of consecutive processed dates, ignoring dates never loaded."""
    day_numbers = get_processed_dates(signals).withColumn(
        "day_no", row_number().over(Window.orderBy("scraped_date"))
    )
    return (
        join_on_date(_aggregate_daily_stars(signals), day_numbers)
        .withColumn("streak", col("day_no") - row_number().over(_repo_date_window()))
        .groupBy("repo_name", "streak")
        .agg(
            F.min("scraped_date").alias("first_day"),
            F.max("scraped_date").alias("last_day"),
            count("*").alias("days"),
            *sum_columns("stars"),
        )
        .drop("streak")
    )


def daily_labels(signals: DataFrame) -> DataFrame:
    """Return the most common pair of non-null `category` and `maturity` per repository and day."""
    return _compute_daily_mode(
        signals.dropna(subset=["category", "maturity"]), "category", "maturity"
    )


def label_history(labels: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history from `daily_labels`. The current version has a null `valid_to`."""
    label = struct("category", "maturity")
    return (
        labels.withColumn(
            "continues", label.eqNullSafe(lag(label).over(_repo_date_window()))
        )
        .filter("NOT continues")
        .select(
            "repo_name",
            row_number().over(_repo_date_window()).alias("version"),
            "category",
            "maturity",
            col("scraped_date").alias("valid_from"),
            lead("scraped_date").over(_repo_date_window()).alias("valid_to"),
        )
    )


def count_maturity_transitions(signals: DataFrame) -> DataFrame:
    """Count transitions between maturity tiers, using each repository's most common tier per day."""
    transitions = (
        _compute_daily_mode(
            signals.filter(col("maturity").isin(*MATURITY_TIERS)), "maturity"
        )
        .select(
            "repo_name",
            lag("maturity").over(_repo_date_window()).alias("from_tier"),
            col("maturity").alias("to_tier"),
        )
        .dropna(subset="from_tier")
    )
    from_tier_total = F.sum("transitions").over(Window.partitionBy("from_tier"))
    return (
        transitions.groupBy("from_tier", "to_tier")
        .agg(
            count("*").alias("transitions"), count_distinct("repo_name").alias("repos")
        )
        .withColumn("share", col("transitions") / from_tier_total)
    )


def compute_star_growth(records: DataFrame) -> DataFrame:
    """Compute stars gained per day between a repository's known totals. A total of 0 means unknown."""
    star_gain = col("stars_total") - lag("stars_total").over(_repo_date_window())
    previous_date = lag("scraped_date").over(_repo_date_window())
    return (
        records.filter("repo_name != '' AND stars_total > 0")
        .groupBy("repo_name", "scraped_date")
        .agg(
            F.max("stars_total").alias("stars_total"),
            F.max("stars_today").alias("stars_today"),
        )
        .select(
            "*",
            previous_date.alias("previous_date"),
            (star_gain / datediff("scraped_date", previous_date)).alias("gain_per_day"),
        )
    )


def build_owner_leaderboard(
    signals: DataFrame, as_of: date, window: int = MONTH_DAYS, top_n: int = 100
) -> DataFrame:
    """Return the `top_n` owners whose repositories gained the most stars while trending."""
    signals_with_owner = filter_trailing_window(signals, as_of, window).filter(
        instr("repo_name", "/") > 1
    )
    owner_totals = (
        _aggregate_daily_stars(signals_with_owner)
        .groupBy(substring_index("repo_name", "/", 1).alias("owner"))
        .agg(
            count_distinct("repo_name").alias("repos"),
            count("*").alias("repo_days"),
            *sum_columns("stars"),
        )
    )
    return top(owner_totals, [desc("stars"), "owner"], top_n)


def compute_time_to_trend(catalog: DataFrame, signals: DataFrame) -> DataFrame:
    """Compute how many repositories trended and their median days to trend, per creation-week cohort."""
    listed_dates = signals.groupBy("repo_name").agg(
        collect_set("scraped_date").alias("days")
    )
    first_listed_date = array_min(F.filter("days", lambda day: day >= col("created")))
    return (
        catalog.filter(col("created").isNotNull())
        .join(listed_dates, "repo_name", "left")
        .withColumn("delay", datediff(first_listed_date, "created"))
        .groupBy(week_start("created").alias("cohort_week"))
        .agg(
            count("*").alias("repos"),
            count("delay").alias("trended"),
            count_if(col("delay") <= WEEK_DAYS).alias("within_7d"),
            # Spark's exact median keeps one counter per distinct delay, not one per repository.
            median("delay").alias("median_days"),
        )
    )


def aggregate_daily_presence(records: DataFrame) -> DataFrame:
    """Compute the record count, highest star gain and best position per non-empty `repo_name` and day."""
    return (
        records.filter(col("repo_name") != "")
        .groupBy("repo_name", "scraped_date")
        .agg(
            count("*").alias("records"),
            F.max("stars_today").alias("peak_stars"),
            F.min("pos").alias("best_pos"),
        )
    )


def sessionize_presence(presence: DataFrame, max_gap_days: int = 2) -> DataFrame:
    """Group each repository's `aggregate_daily_presence` rows into sessions.

    A gap of more than `max_gap_days` starts a new session. `daily` holds each session's rows.
    """
    gap_days = datediff("scraped_date", lag("scraped_date").over(_repo_date_window()))
    return (
        presence.withColumn("after_break", gap_days > max_gap_days)
        .withColumn("spell", count_if("after_break").over(_repo_date_window()))
        .groupBy("repo_name", "spell")
        .agg(
            F.min("scraped_date").alias("first_day"),
            F.max("scraped_date").alias("last_day"),
            count("*").alias("days"),
            *sum_columns("records"),
            F.max("peak_stars").alias("peak_stars"),
            F.min("best_pos").alias("best_pos"),
            collect_list(
                struct("scraped_date", "records", "peak_stars", "best_pos")
            ).alias("daily"),
        )
        .drop("spell")
    )


def _repo_date_window() -> WindowSpec:
    return Window.partitionBy("repo_name").orderBy("scraped_date")


def _aggregate_daily_stars(signals: DataFrame) -> DataFrame:
    return (
        signals.dropna(subset=REPO_DAY_KEY)
        .groupBy(*REPO_DAY_KEY)
        .agg(zeroifnull(F.max("stars_today")).alias("stars"))
    )


def _compute_daily_mode(signals: DataFrame, *columns: str) -> DataFrame:
    """Compute the mode of `columns` per repository and day, partitioned by repository for later windows.

    The columns are packed into a struct only after the shuffles, to avoid widening every shuffled row.
    """
    return (
        signals.dropna(subset=REPO_DAY_KEY)
        .groupBy(*REPO_DAY_KEY, *columns)
        .count()
        .transform(partition_by, "repo_name")
        .withColumn("value", struct(*columns))
        .groupBy("repo_name", "scraped_date")
        .agg(mode_from_counts("value", "count").alias("value"))
        .select(*REPO_DAY_KEY, "value.*")
    )
