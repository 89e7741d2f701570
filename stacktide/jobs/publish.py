"""Reporting job that computes and saves all dashboard tables."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stacktide.defaults import DASHBOARD_WINDOW_DAYS, MIN_MOMENTUM, TOP_TOOLS
from stacktide.functions.dates import is_in_dates
from stacktide.operators import panels
from stacktide.operators.momentum import category_momentum, tool_momentum
from stacktide.operators.series import count_daily_appearances
from stacktide.operators.store_checks import date_bounds
from stacktide.session import run_concurrently
from stacktide.sources.paths import list_visible_names
from stacktide.sources.tables import save_table
from stacktide.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DashboardView:
    """Dashboard filter settings. The selection defaults to the first category and its top-ranked tool."""

    as_of: date
    window: int = DASHBOARD_WINDOW_DAYS
    min_momentum: float = MIN_MOMENTUM
    top_n: int = TOP_TOOLS
    category: str | None = None
    tool: str | None = None


def publish_momentum(
    warehouse: Warehouse, signals: DataFrame, view: DashboardView
) -> DataFrame:
    """Compute momentum from `signals`, overwrite the momentum table, and return the saved table."""
    return warehouse.save_report(
        "momentum", tool_momentum(signals, view.as_of, view.window)
    )


def publish_dashboard(
    warehouse: Warehouse, view: DashboardView
) -> dict[str, DataFrame]:
    """Save the momentum table and all panels, and return the saved panels keyed by name.

    The store's files are listed once, so all panels read a consistent snapshot. The previous
    panels are replaced atomically after the last write completes.
    """
    signals = warehouse.store.read()
    days = warehouse.store.days()
    with warehouse.versions("dashboard").replacing(str(view.as_of)) as version_dir:

        def save(name: str, df: DataFrame) -> DataFrame:
            return save_table(df, f"{version_dir}/{name}", replace=True)

        momentum = save("momentum", tool_momentum(signals, view.as_of, view.window))
        category, tool = _resolve_selection(momentum, view)
        series = count_daily_appearances(signals, tool, view.as_of, view.window)
        boundary_signals = (
            signals.filter(is_in_dates([days[0], days[-1]])) if days else signals
        )
        builders = {
            "radar": lambda: panels.radar_matrix(
                category_momentum(momentum), view.min_momentum
            ),
            "rising": lambda: panels.rising_tools(
                momentum, view.min_momentum, view.top_n
            ),
            "categories": lambda: panels.get_active_categories(momentum),
            "drilldown": lambda: panels.category_drilldown(momentum, category),
            "series": lambda: series.withColumn("tool", lit(tool).cast("string")),
            "date_bounds": lambda: date_bounds(boundary_signals),
        }
        save_tasks = [
            lambda name=name: save(name, builders[name]()) for name in builders
        ]
        return dict(zip(builders, run_concurrently(warehouse.spark, save_tasks)))


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the tables from the last successful `publish_dashboard` run, keyed by name."""
    spark = warehouse.spark
    version_dir = warehouse.versions("dashboard").folder()
    return {
        name: spark.read.parquet(f"{version_dir}/{name}")
        for name in list_visible_names(spark, version_dir)
    }


def _resolve_selection(
    momentum: DataFrame, view: DashboardView
) -> tuple[str | None, str | None]:
    """Return the category and tool to display. Each is None if it is unset and has no candidates."""
    candidates = momentum.filter(panels.in_category(view.category))
    top_row = (
        candidates.orderBy("category", *panels.momentum_order())
        .select("category", "tool")
        .first()
    )
    category, top_tool = top_row or (view.category, None)
    return category, top_tool if view.tool is None else view.tool
