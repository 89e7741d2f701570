"""Approximate queries for aggregates whose exact computation needs a row per distinct value."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stacktide.jobs import upkeep
from stacktide.operators import sketches
from stacktide.operators.momentum import filter_trailing_window
from stacktide.plans import REPORT_DAY
from stacktide.sources.tables import read_signals
from stacktide.sources.warehouse import Warehouse


def approx_repos_per_tool(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    windows: tuple[int, ...] = (7, 30, 90),
) -> DataFrame:
    """Estimate distinct repository counts per tool and window from saved daily sketches."""
    signals = filter_trailing_window(read_signals(spark, data_dir), as_of, max(windows))
    sketch_table = upkeep.sketch_repos(Warehouse.scratch(spark), signals)
    return sketches.estimate_repos_per_tool(sketch_table.read(), as_of, windows)


def approx_star_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of daily star gains per category and week."""
    return sketches.estimate_star_quantiles(read_signals(spark, data_dir))


def approx_heavy_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which tools account for at least 1% of their category's mentions."""
    return sketches.find_heavy_hitter_tools(read_signals(spark, data_dir))
