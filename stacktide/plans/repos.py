"""Queries on repositories and their owners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stacktide.jobs import upkeep
from stacktide.operators import catalog, repos
from stacktide.plans import REPORT_DAY, flat
from stacktide.sources.tables import read_signals, read_table
from stacktide.sources.warehouse import Warehouse


def recent_top_repos(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the most starred repositories created in the last week."""
    return catalog.get_recent_top_repos(
        read_table(spark, data_dir, "repo_catalog"), as_of
    )


def recent_top_repos_by_day(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the most starred new repositories per language for each day of the year to date."""
    repo_catalog = read_table(spark, data_dir, "repo_catalog")
    return catalog.recent_top_repos_by_day(repo_catalog, date(as_of.year, 1, 1), as_of)


def upsert_repo_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each repository's latest record into a saved copy of the catalog."""
    repo_catalog = read_table(spark, data_dir, "repo_catalog")
    records = read_table(spark, data_dir, "raw_repos")
    return flat(
        upkeep.upsert_catalog(Warehouse.scratch(spark), records, repo_catalog).read()
    )


def repo_trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each repository's streaks of consecutive appearances on the trending lists."""
    return repos.find_trending_streaks(read_signals(spark, data_dir))


def repo_label_history(
    spark: SparkSession, data_dir: str, built_until: date = date(2024, 4, 15)
) -> DataFrame:
    """Build the SCD Type 2 label history through `built_until`, then apply later days incrementally."""
    warehouse = Warehouse.scratch(spark)
    signals = read_signals(spark, data_dir)
    later_days = [
        day for day in warehouse.store.partitions_of(signals) if day > built_until
    ]
    upkeep.update_label_history(
        warehouse, signals.filter(col("scraped_date") <= lit(built_until))
    )
    return upkeep.update_label_history(warehouse, signals, later_days).read()


def correct_label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the saved label history after overwriting stored days with relabelled batches."""
    warehouse = Warehouse.scratch(spark, read_signals(spark, data_dir))
    upkeep.update_label_history(warehouse, warehouse.store.read())
    days = upkeep.apply_batches(
        warehouse.store, read_table(spark, data_dir, "signal_batches")
    )
    return upkeep.update_label_history(
        warehouse, warehouse.store.read(days), days
    ).read()


def maturity_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count maturity tier transitions between consecutive appearances of a repository."""
    return repos.count_maturity_transitions(read_signals(spark, data_dir))


def repo_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily star growth from cumulative star counts."""
    return repos.compute_star_growth(read_table(spark, data_dir, "raw_repos"))


def owner_leaderboard(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the top 100 owners by stars gained while trending in the last month."""
    return repos.build_owner_leaderboard(read_signals(spark, data_dir), as_of)


def time_to_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many repositories in each weekly creation cohort trend, and how quickly."""
    repo_catalog = read_table(spark, data_dir, "repo_catalog")
    return repos.compute_time_to_trend(repo_catalog, read_signals(spark, data_dir))
