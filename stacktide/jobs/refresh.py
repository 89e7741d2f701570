"""Run several pipeline stages in one call. Stages share data only through warehouse tables."""

from pyspark.sql import DataFrame

from stacktide.defaults import SITE_URL, SNIPPET_CHARS
from stacktide.jobs.extract import LoadResult, extract
from stacktide.jobs.publish import DashboardView, publish_momentum
from stacktide.jobs.scrape import Captures, scrape
from stacktide.models.labelers import Labeler
from stacktide.sources.warehouse import Warehouse


def refresh(
    captures: Captures,
    warehouse: Warehouse,
    labeler: Labeler,
    limit: int | None = None,
    chars: int = SNIPPET_CHARS,
    site_url: str = SITE_URL,
) -> LoadResult:
    """Save a snapshot of every captured listing, then load the days that aren't stored yet."""
    scrape(captures, warehouse.snapshots, limit, chars, site_url)
    return extract(warehouse.snapshots, warehouse, labeler)


def refresh_momentum(
    captures: Captures,
    warehouse: Warehouse,
    labeler: Labeler,
    view: DashboardView,
    **scrape_options
) -> DataFrame:
    """Run `refresh`, then publish the momentum table and return the saved table."""
    refresh(captures, warehouse, labeler, **scrape_options)
    return publish_momentum(warehouse, warehouse.store.read(), view)
