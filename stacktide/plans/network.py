"""Queries on the tool co-occurrence graph."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stacktide.operators import co_use
from stacktide.plans import REPORT_DAY, flat
from stacktide.sources.tables import read_signals


def tool_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tool pairs that co-occur in at least three repositories, with Jaccard similarity and lift."""
    return co_use.tool_pairs(read_signals(spark, data_dir))


def frequent_tool_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tools across repositories."""
    return flat(co_use.find_frequent_stacks(read_signals(spark, data_dir)))


def tool_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's centrality in the co-occurrence graph."""
    return co_use.compute_tool_centrality(tool_pairs(spark, data_dir))


def tool_ecosystems(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find connected components of tools with high co-occurrence and compute their momentum."""
    return co_use.tool_ecosystems(
        read_signals(spark, data_dir), tool_pairs(spark, data_dir), as_of
    )


def tool_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect tool communities in the graph and return them alongside the model-assigned categories."""
    return co_use.detect_tool_communities(
        read_signals(spark, data_dir), tool_pairs(spark, data_dir)
    )
