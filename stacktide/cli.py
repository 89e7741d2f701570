"""Turn captured trending lists into signals, and signals into trend tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from stacktide import defaults
from stacktide.jobs import upkeep
from stacktide.jobs.extract import SnapshotSource, extract
from stacktide.jobs.publish import DashboardView, publish_dashboard
from stacktide.jobs.refresh import refresh
from stacktide.jobs.scrape import Captures, scrape
from stacktide.models.labelers import PROVIDERS, Labeler, get_labeler
from stacktide.plans.index import all_queries
from stacktide.session import build_session
from stacktide.sources.deliveries import Deliveries
from stacktide.sources.snapshot_folder import (
    tune_for_small_files,
    read_snapshots,
    stream_snapshots,
)
from stacktide.sources.tables import read_table
from stacktide.sources.warehouse import Warehouse
from stacktide.streaming import answers, captures, loads, trends
from stacktide.streaming.runner import stream_table

# Maps each streaming job name to its function and input tables.
STREAMS = {
    "refresh": (loads.stream_refresh, ["snapshot_files"]),
    "batches": (loads.stream_batches, ["signal_batches"]),
    "listings": (captures.stream_listings, ["trending_pages", "search_results"]),
    "alerts": (captures.stream_alerts, ["topic_payloads", "readme_payloads"]),
    "momentum": (trends.stream_momentum, ["tech_signals"]),
    "spells": (trends.stream_spells, ["raw_repos"]),
    "answers": (answers.stream_answers, ["raw_repos", "model_replies"]),
}

DERIVED_TABLES = {
    "compacted": upkeep.compact,
    "tool_counts": upkeep.count_tools,
    "repo_sketches": upkeep.sketch_repos,
    "label_history": upkeep.update_label_history,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("stacktide").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    return options.run(spark, options) or 0


def build_parser() -> argparse.ArgumentParser:
    data, warehouse, scraping, snippet, model, folder, day, view = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="folder of the tables that jobs keep"
    )
    scraping.add_argument(
        "--limit", type=int, default=defaults.LISTING_LIMIT, help="entries per list"
    )
    scraping.add_argument(
        "--site-url", default=defaults.SITE_URL, help="base of the pages' links"
    )
    scraping.add_argument(
        "--since", type=date.fromisoformat, help="skip captures of earlier days"
    )
    snippet.add_argument(
        "--chars", type=int, default=defaults.SNIPPET_CHARS, help="snippet length"
    )
    model.add_argument(
        "--provider", choices=PROVIDERS, default="keywords", help="who labels"
    )
    model.add_argument(
        "--bind-schema", action="store_true", help="send the reply schema to the model"
    )
    folder.add_argument(
        "--folder", help="take snapshots from FOLDER/<feed id>/<day>.json"
    )
    folder.add_argument(
        "--feed", type=int, help="FOLDER holds just this feed's <day>.json files"
    )
    day.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="report day"
    )
    view.add_argument(
        "--window", type=int, default=defaults.DASHBOARD_WINDOW_DAYS, help="days back"
    )
    view.add_argument(
        "--min-momentum", type=float, default=defaults.MIN_MOMENTUM, help="threshold"
    )
    view.add_argument(
        "--top", type=int, default=defaults.TOP_TOOLS, help="rising tools to list"
    )
    view.add_argument("--category", help="category to drill into")
    view.add_argument("--tool", help="tool whose daily series to show")

    parser = argparse.ArgumentParser(prog="stacktide", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("scrape", run_scrape, data, warehouse, scraping, snippet)
    extract_parser = add_command(
        "extract", run_extract, data, warehouse, snippet, model, folder
    )
    extract_parser.add_argument(
        "--delivered", action="store_true", help="take the table snapshot_files"
    )
    extract_parser.add_argument(
        "--force", action="store_true", help="reload days that are already stored"
    )
    extract_parser.add_argument(
        "--date", type=date.fromisoformat, help="consider only this day"
    )
    extract_parser.add_argument(
        "--strict", action="store_true", help="stop at the first day with bad input"
    )
    extract_parser.add_argument(
        "--stop-after", type=date.fromisoformat, help="leave later days pending"
    )
    refresh_parser = add_command(
        "refresh", run_refresh, data, warehouse, scraping, snippet, model, day, view
    )
    refresh_parser.add_argument(
        "--publish", action="store_true", help="then save the dashboard's tables"
    )
    add_command("publish", run_publish, warehouse, day, view)
    export_parser = add_command("export", run_export, warehouse)
    export_parser.add_argument(
        "--to", required=True, help="folder to write <feed id>/<day>.json into"
    )
    relabel_parser = add_command("relabel", run_relabel, data, warehouse)
    relabel_parser.add_argument(
        "--dry-run", action="store_true", help="only save a report of the changes"
    )
    add_command("fill-gaps", run_fill_gaps, data, warehouse)
    add_command("audit", run_audit, warehouse, day)
    add_command("catalog", run_catalog, data, warehouse)
    add_command("derive", run_derive, warehouse).add_argument(
        "table", choices=DERIVED_TABLES
    )
    stream_parser = add_command(
        "stream", run_stream, data, warehouse, snippet, model, folder
    )
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="fixed report day; else it follows today",
    )
    stream_parser.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream_parser.add_argument("--max-files", type=int, help="input files per batch")
    query_parser = add_command("query", run_query, data)
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of %(choices)s"
    )
    query_parser.add_argument(
        "--as-of", type=date.fromisoformat, help="report day, where a query has one"
    )
    query_parser.add_argument(
        "--out", help="write the result to this new folder instead of showing it"
    )
    return parser


def run_scrape(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save a snapshot of every captured listing."""
    archive = Warehouse(spark, options.warehouse).snapshots
    scrape(
        _load_captures(spark, options),
        archive,
        options.limit,
        options.chars,
        options.site_url,
    )


def run_extract(spark: SparkSession, options: argparse.Namespace) -> int:
    """Label the snapshot days that aren't stored yet, and store their signals."""
    warehouse = Warehouse(spark, options.warehouse)
    result = extract(
        _get_snapshot_source(warehouse, options),
        warehouse,
        _build_labeler(spark, options),
        force=options.force,
        only_day=options.date,
        strict=options.strict,
        stop_after=options.stop_after,
    )
    return 1 if result.stopped_by else 0


def run_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Scrape and extract in one go."""
    raw_captures = _load_captures(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    refresh(
        raw_captures,
        warehouse,
        _build_labeler(spark, options),
        options.limit,
        options.chars,
        options.site_url,
    )
    if options.publish:
        run_publish(spark, options)


def run_publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the tables behind the dashboard."""
    warehouse = Warehouse(spark, options.warehouse)
    view = DashboardView(
        options.as_of,
        options.window,
        options.min_momentum,
        options.top,
        options.category,
        options.tool,
    )
    publish_dashboard(warehouse, view)


def run_export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every saved snapshot as a JSON array file of its own."""
    Warehouse(spark, options.warehouse).snapshots.export(options.to)


def run_relabel(spark: SparkSession, options: argparse.Namespace) -> None:
    """Replace stored days by the batches in the table signal_batches."""
    warehouse = Warehouse(spark, options.warehouse)
    batches_df = read_table(spark, options.data, "signal_batches")
    if options.dry_run:
        changes_df = upkeep.preview_relabel(warehouse.store.read(), batches_df)
        warehouse.save_report("relabel_preview", changes_df).groupBy(
            "change"
        ).count().show()
    else:
        upkeep.relabel(warehouse, batches_df)


def run_fill_gaps(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add the repositories missing from partly failed days, from recorded replies."""
    records_df, replies_df = (
        read_table(spark, options.data, name) for name in ("raw_repos", "model_replies")
    )
    gaps_df = upkeep.fill_gaps(
        Warehouse(spark, options.warehouse), records_df, replies_df
    )
    gaps_df.groupBy("filled").count().show()


def run_audit(spark: SparkSession, options: argparse.Namespace) -> None:
    """Count and save the stored rows that break the signal rules."""
    warehouse = Warehouse(spark, options.warehouse)
    upkeep.audit(warehouse, warehouse.store.read(), options.as_of).show()


def run_catalog(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the newest records into the warehouse's catalog of repositories."""
    records_df, catalog_df = (
        read_table(spark, options.data, name) for name in ("raw_repos", "repo_catalog")
    )
    upkeep.upsert_catalog(Warehouse(spark, options.warehouse), records_df, catalog_df)


def run_derive(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a table that is derived from the whole store up to date."""
    warehouse = Warehouse(spark, options.warehouse)
    DERIVED_TABLES[options.table](warehouse, warehouse.store.read())


def run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over the files that have arrived since its last run."""
    job, table_names = STREAMS[options.job]
    job_kwargs = {"every": options.every}
    if options.job == "momentum":
        job_kwargs["as_of"] = options.as_of or date.today
    if options.job == "refresh":
        job_kwargs["labeler"] = _build_labeler(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    if options.job == "refresh" and options.folder:
        with tune_for_small_files(spark):
            snapshots_df = stream_snapshots(
                spark, options.folder, options.feed, options.max_files
            )
            job(snapshots_df, warehouse, **job_kwargs).awaitTermination()
    else:
        input_streams = [
            stream_table(spark, options.data, name, options.max_files)
            for name in table_names
        ]
        job(*input_streams, warehouse, **job_kwargs).awaitTermination()


def run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made query over the input tables."""
    query = all_queries()[options.name]
    use_as_of = options.as_of and "as_of" in inspect.signature(query).parameters
    result_df = query(
        spark, options.data, **({"as_of": options.as_of} if use_as_of else {})
    )
    if options.out:
        result_df.write.parquet(options.out)
    else:
        result_df.show(truncate=40)


def _load_captures(spark: SparkSession, options: argparse.Namespace) -> Captures:
    raw_captures = Captures.read(spark, options.data)
    return raw_captures.since(options.since) if options.since else raw_captures


def _build_labeler(spark: SparkSession, options: argparse.Namespace) -> Labeler:
    return get_labeler(
        spark, options.data, options.provider, options.chars, options.bind_schema
    )


def _get_snapshot_source(
    warehouse: Warehouse, options: argparse.Namespace
) -> SnapshotSource:
    if options.folder:
        return Deliveries(
            read_snapshots(warehouse.spark, options.folder, options.feed, options.date)
        )
    if options.delivered:
        return Deliveries(read_table(warehouse.spark, options.data, "snapshot_files"))
    return warehouse.snapshots
