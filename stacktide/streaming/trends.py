"""Streaming queries that incrementally update trend tables from Spark's aggregation state.

The state holds running totals, and each micro-batch emits the totals that it changed. Upserting
totals rather than increments makes batch replays idempotent.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline
from pyspark.sql.streaming import StreamingQuery

from stacktide.defaults import WINDOW_DAYS
from stacktide.operators.momentum import (
    DAILY_KEY,
    TOOL_KEY,
    daily_tallies,
    compute_momentum_from_aggregates,
)
from stacktide.operators.repos import aggregate_daily_presence, sessionize_presence
from stacktide.session import checkpointed
from stacktide.sources.versioned import MergeOnReadTable
from stacktide.sources.warehouse import Warehouse
from stacktide.streaming.runner import start

DAILY_AGGREGATES_SCHEMA = (
    "tool string, category string, maturity string, scraped_date date, appearances bigint, "
    "star_sum bigint, star_count bigint"
)
MOMENTUM_SCHEMA = (
    "tool string, category string, maturity string, appearances bigint, avg_daily_stars double, "
    "last_7d bigint, last_30d bigint, momentum_score double"
)
STREAKS_SCHEMA = (
    "repo_name string, first_day date, last_day date, days bigint, records bigint, "
    "peak_stars int, best_pos int, "
    "daily array<struct<scraped_date date, records bigint, peak_stars int, best_pos int>>"
)


def stream_momentum(
    signals: DataFrame,
    warehouse: Warehouse,
    as_of: date | Callable[[], date] = date.today,
    window: int = WINDOW_DAYS,
    every: str | None = None,
) -> StreamingQuery:
    """Update the momentum table as signals arrive and the date advances, without rereading signals.

    The state holds daily aggregates, which are independent of the as-of date and window. Each
    micro-batch recomputes only the tools it contains. `as_of` is a date, or a callable evaluated at
    startup and for every batch; when the date changes, all tools are recomputed from the stored
    aggregates.
    """
    aggregates_table = _get_daily_aggregates_table(warehouse)
    momentum_table = _get_momentum_table(warehouse)

    def refresh_momentum(updates_df: DataFrame | None) -> None:
        as_of_date = as_of() if callable(as_of) else as_of
        if momentum_table.label() != _format_window_label(as_of_date, window):
            momentum_table.replace(
                compute_momentum_from_aggregates(
                    aggregates_table.read(), as_of_date, window
                ),
                _format_window_label(as_of_date, window),
            )
        elif updates_df is not None:
            momentum_table.put(
                compute_momentum_from_aggregates(
                    aggregates_table.read(updates_df.select(*TOOL_KEY)),
                    as_of_date,
                    window,
                )
            )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = checkpointed(batch_df)
        aggregates_table.put(updates_df)
        refresh_momentum(updates_df)

    if aggregates_table.exists():
        refresh_momentum(None)
    return start(
        daily_tallies(signals), process_batch, warehouse, "live_momentum", every
    )


def read_momentum(
    warehouse: Warehouse, as_of: date, window: int = WINDOW_DAYS
) -> DataFrame:
    """Return the momentum table as of the latest micro-batch.

    If the stored table is for a different date or window (e.g. no batch ran overnight), recompute
    momentum from the daily aggregates.
    """
    momentum_table = _get_momentum_table(warehouse)
    if momentum_table.label() == _format_window_label(as_of, window):
        return momentum_table.read()
    return compute_momentum_from_aggregates(
        _get_daily_aggregates_table(warehouse).read(), as_of, window
    )


def stream_spells(
    records: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally update each repository's streaks on the trending lists.

    Each stored streak includes its daily rows. When a repository gets new records, those rows are
    merged with the updates and sessionized again, so late-arriving data can merge two streaks.
    """
    streaks_table = _get_streaks_table(warehouse)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        updates_df = checkpointed(batch_df)
        existing_df = streaks_table.read(updates_df).select(
            "repo_name", inline("daily")
        )
        unchanged_df = existing_df.join(
            updates_df, ["repo_name", "scraped_date"], "left_anti"
        )
        streaks_table.put(sessionize_presence(unchanged_df.unionByName(updates_df)))

    projected_df = records.select(
        "record_id", "repo_name", "scraped_date", "stars_today", "pos"
    )
    presence_df = aggregate_daily_presence(projected_df.dropDuplicates(["record_id"]))
    return start(presence_df, process_batch, warehouse, "spells", every)


def read_streaks(warehouse: Warehouse) -> DataFrame:
    """Return all streaks, including ongoing ones."""
    return _get_streaks_table(warehouse).read().drop("daily")


def _format_window_label(as_of: date, window: int) -> str:
    return f"{window} days before {as_of}"


def _get_daily_aggregates_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.spark,
        warehouse.path("daily_tallies"),
        DAILY_AGGREGATES_SCHEMA,
        DAILY_KEY,
    )


def _get_momentum_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.spark, warehouse.path("live_momentum"), MOMENTUM_SCHEMA, TOOL_KEY
    )


def _get_streaks_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.spark, warehouse.path("spells"), STREAKS_SCHEMA, ["repo_name"]
    )
