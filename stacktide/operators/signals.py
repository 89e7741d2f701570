"""Transform labelled records into signals for the signal store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    substring_index,
    when,
    zeroifnull,
)

from stacktide.functions.scores import sum_columns
from stacktide.operators.joins import join_on_date
from stacktide.operators.ranking import get_latest_per_key, get_top_n_per_group
from stacktide.operators.replies import REPLY_VERSION, get_valid_replies
from stacktide.operators.store_checks import get_processed_dates
from stacktide.schemas import LABEL_FIELDS, REPO_DAY_KEY, SIGNAL_FIELDS


def fill_missing_tools(labelled: DataFrame) -> DataFrame:
    """Ensure every labelled record has at least one tool, and record the source in `tools_from`.

    A signal without tools would be missing from every report, so an empty list falls back to the
    language, then the first three topics, then the repository name. Unlabelled records, whose
    `tools` are null, stay null in both columns.
    """
    topics = F.slice(array_compact("topics"), 1, 3)
    candidates = [
        ("model", size("tools") > 0, col("tools")),
        ("language", col("language") != "", array("language")),
        ("topics", size(topics) > 0, topics),
        ("name", lit(True), array(substring_index("repo_name", "/", -1))),
    ]
    tools = source = when(isnull("tools"), None)
    for name, condition, value in candidates:
        tools = tools.when(condition, value)
        source = source.when(condition, name)
    return labelled.withColumns({"tools": tools, "tools_from": source})


def conform_signals(df: DataFrame) -> DataFrame:
    """Cast columns to the store's types, defaulting null or missing stars, tools and confidence.

    A missing `language` column defaults to null and a missing `use_case` column to an empty string.
    Existing nulls in `use_case` are preserved.
    """
    defaults = {
        "stars_today": None,
        "language": None,
        "tools": None,
        "confidence": None,
        "use_case": "",
    }
    missing_columns = [
        lit(value).alias(name)
        for name, value in defaults.items()
        if name not in df.columns
    ]
    return df.select("*", *missing_columns).withColumns(
        {
            "stars_today": zeroifnull("stars_today").cast("int"),
            "language": col("language").cast("string"),
            "tools": coalesce("tools", array()).cast("array<string>"),
            "confidence": zeroifnull("confidence").cast("float"),
        }
    )


def assemble_signals(labelled: DataFrame) -> DataFrame:
    """Build signals from records with a valid label. Name, stars and language come from the record."""
    return conform_signals(
        fill_missing_tools(labelled.filter(col("category").isNotNull()))
    )


def enrichment_report(labelled: DataFrame) -> DataFrame:
    """Count records, signals, failures and tool fallbacks per day and for the whole run."""
    count_columns = ("days", "records", "signals", "failures", "fallbacks")
    daily_counts = labelled.groupBy("scraped_date").agg(
        lit(1).alias("days"),
        count("*").alias("records"),
        count("category").alias("signals"),
        count_if(isnull("category")).alias("failures"),
        count_if(size("tools") == 0).alias("fallbacks"),
    )
    scope_expr = "stack(2, 'day', scraped_date, 'run', NULL) AS (scope, scraped_date)"
    zero_totals = labelled.sparkSession.range(1).selectExpr(
        "'run'", "NULL", *["0"] * len(count_columns)
    )
    return (
        daily_counts.selectExpr(scope_expr, *count_columns)
        .union(zero_totals)
        .groupBy("scope", "scraped_date")
        .agg(*sum_columns(*count_columns))
    )


def get_latest_run_signals(batches: DataFrame) -> DataFrame:
    """Return the signals from each day's latest relabelling run, deduplicating batches by ID."""
    latest_runs = batches.groupBy("scraped_date").agg(
        F.max("run_no").alias("newest_run")
    )
    exploded_signals = (
        join_on_date(batches, latest_runs)
        .filter("run_no = newest_run")
        .dropDuplicates(["batch_id"])
        .select("scraped_date", explode("signals").alias("signal"))
        .dropna(subset="signal")
    )
    return conform_signals(exploded_signals.select("scraped_date", "signal.*")).select(
        *SIGNAL_FIELDS
    )


def label_missing_records(
    signals: DataFrame, records: DataFrame, replies: DataFrame
) -> DataFrame:
    """Return one record per repository missing from a processed day, with its latest valid label.

    Replies from any provider are accepted. The label columns are null if no reply is valid.
    """
    processed_day_records = join_on_date(
        records, get_processed_dates(signals), "left_semi"
    )
    deduplicated_records = get_top_n_per_group(
        processed_day_records, REPO_DAY_KEY, ["record_id"], 1
    )
    stored_keys = (
        join_on_date(signals, get_processed_dates(records), "left_semi")
        .select(*REPO_DAY_KEY)
        .distinct()
    )
    labels = get_latest_per_key(get_valid_replies(replies), REPO_DAY_KEY, REPLY_VERSION)
    return deduplicated_records.join(stored_keys, REPO_DAY_KEY, "left_anti").join(
        labels.select(*REPO_DAY_KEY, *LABEL_FIELDS), REPO_DAY_KEY, "left"
    )
