"""Queries for tool momentum and trends."""

from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stacktide.defaults import DASHBOARD_WINDOW_DAYS, WINDOW_DAYS
from stacktide.jobs import upkeep
from stacktide.jobs.publish import DashboardView, publish_dashboard
from stacktide.operators import history, momentum, panels, series
from stacktide.operators.momentum import TOOL_KEY
from stacktide.plans import REPORT_DAY, flat
from stacktide.session import make_staging_path
from stacktide.sources.tables import read_deduplicated_records, read_signals, table_path
from stacktide.sources.warehouse import Warehouse

SLIDER_WINDOWS = (7, 14, 30, 60, 90)
CLEARLY_RISING = 1.2


def tool_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum (last week vs. last month) per tool and category, highest score first."""
    return panels.sort_by_momentum(_compute_tool_momentum(spark, data_dir, as_of))


def rank_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Rank tools by momentum across all categories."""
    return panels.with_momentum_rank(_compute_tool_momentum(spark, data_dir, as_of))


def category_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute the mean momentum score per category and maturity tier."""
    return momentum.category_momentum(_compute_tool_momentum(spark, data_dir, as_of))


def radar_matrix(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build the radar chart's tier-by-category matrix from scores of at least `CLEARLY_RISING`."""
    tool_scores = _compute_tool_momentum(spark, data_dir, as_of, DASHBOARD_WINDOW_DAYS)
    return panels.radar_matrix(momentum.category_momentum(tool_scores), CLEARLY_RISING)


def rising_tools(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the top 20 tools by momentum over the last month."""
    return panels.rising_tools(
        _compute_tool_momentum(spark, data_dir, as_of, DASHBOARD_WINDOW_DAYS)
    )


def cooling_tools(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the 20 fastest-declining tools in each category."""
    return panels.get_cooling_tools(_compute_tool_momentum(spark, data_dir, as_of))


def category_drilldown(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Rank all tools by momentum within each category."""
    return panels.category_drilldown(_compute_tool_momentum(spark, data_dir, as_of))


def active_categories(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return categories with at least one tool, in dashboard menu order."""
    return panels.get_active_categories(_compute_tool_momentum(spark, data_dir, as_of))


def momentum_at_least(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return all tools with a momentum score of at least `CLEARLY_RISING`."""
    return panels.filter_by_min_momentum(
        _compute_tool_momentum(spark, data_dir, as_of), CLEARLY_RISING
    )


def dominant_maturity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the most frequent maturity tier per tool and category."""
    return _compute_tool_momentum(spark, data_dir, as_of).select(*TOOL_KEY, "maturity")


def tool_activity(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the mention count and mean daily stars per tool and category."""
    return _compute_tool_momentum(spark, data_dir, as_of).select(
        *TOOL_KEY, "appearances", "avg_daily_stars"
    )


def recency_counts(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Count mentions in the last week and the last month per tool and category."""
    return _compute_tool_momentum(spark, data_dir, as_of).select(
        *TOOL_KEY, "last_7d", "last_30d"
    )


def trailing_window(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the signals in the trailing window used to compute momentum."""
    return flat(momentum.filter_trailing_window(read_signals(spark, data_dir), as_of))


def explode_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode signals into one row per tool mention, for consumers without array support."""
    mentions = momentum.explode_tools(read_signals(spark, data_dir))
    return mentions.select(
        "scraped_date", "repo_name", *TOOL_KEY, "maturity", "stars_today"
    )


def daily_appearances(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY, tool: str = "Pyrel"
) -> DataFrame:
    """Count daily mentions of `tool`."""
    return series.count_daily_appearances(read_signals(spark, data_dir), tool, as_of)


def tool_sparklines(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Build each tool's gap-filled daily series and moving average for the last month."""
    return series.tool_sparklines(read_signals(spark, data_dir), as_of)


def momentum_by_window(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum for each dashboard lookback window in `SLIDER_WINDOWS`."""
    return momentum.compute_momentum_by_window(
        read_signals(spark, data_dir), as_of, SLIDER_WINDOWS
    )


def momentum_history(
    spark: SparkSession,
    data_dir: str,
    as_of: date = REPORT_DAY,
    first: date = date(2024, 2, 1),
) -> DataFrame:
    """Backfill daily momentum partitions from `first` through `as_of` and read them back."""
    signals = read_signals(spark, data_dir)
    return upkeep.backfill_momentum(
        Warehouse.scratch(spark), signals, first, as_of
    ).read()


def category_momentum_history(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute point-in-time category momentum for each of the last 13 weeks."""
    signals = read_signals(spark, data_dir)
    return history.compute_category_momentum_history(
        signals, as_of - timedelta(weeks=12), as_of
    )


def momentum_movers(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find tools that entered the ranking, left it or changed trend direction week over week."""
    return history.find_momentum_movers(read_signals(spark, data_dir), as_of)


def momentum_backtest(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Backtest momentum against the following week's growth for the last 12 complete weeks."""
    start_date = as_of - timedelta(weeks=12)
    end_date = as_of - timedelta(weeks=1)
    return history.momentum_backtest(
        read_signals(spark, data_dir), start_date, end_date
    )


def calibrated_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum relative to all tools, with confidence bounds to separate growth from noise."""
    return momentum.compute_calibrated_momentum(read_signals(spark, data_dir), as_of)


def momentum_merged_spellings(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum by normalized tool name, merging the model's spelling variants."""
    return momentum.compute_merged_spelling_momentum(
        read_signals(spark, data_dir), as_of
    )


def confident_repo_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum from high-confidence labels, deduplicating repositories across feeds."""
    return momentum.compute_confident_repo_momentum(
        read_signals(spark, data_dir), as_of
    )


def topic_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum per repository topic."""
    return momentum.topic_momentum(read_deduplicated_records(spark, data_dir), as_of)


def language_momentum(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Compute momentum per programming language."""
    return momentum.compute_language_momentum(read_signals(spark, data_dir), as_of)


def new_tools(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Find tools first mentioned in the last week."""
    return series.find_new_tools(read_signals(spark, data_dir), as_of)


def mention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a tool's mention count spiked above its recent baseline."""
    return series.mention_bursts(read_signals(spark, data_dir))


def language_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each language's share of signals per week and category."""
    return series.compute_language_weekly_share(read_signals(spark, data_dir))


def publish_dashboard_tables(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Publish the default dashboard view's tables and return their union, tagged by `panel`."""
    warehouse = Warehouse(
        spark,
        make_staging_path(spark, "warehouse"),
        table_path(data_dir, "tech_signals"),
    )
    tables = publish_dashboard(warehouse, DashboardView(as_of))
    date_bounds = tables.pop("date_bounds").unpivot([], None, "panel", "scraped_date")
    panel_dfs = [df.withColumn("panel", lit(name)) for name, df in tables.items()]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), panel_dfs, date_bounds
    )
    return combined.select(
        "panel",
        "place",
        *TOOL_KEY,
        "maturity",
        "scraped_date",
        "momentum_score",
        "appearances"
    )


def _compute_tool_momentum(
    spark: SparkSession, data_dir: str, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    return momentum.tool_momentum(read_signals(spark, data_dir), as_of, window)
