"""Deduplicate, parse and validate snapshot files, and find the days pending load."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count_distinct,
    isnull,
    lit,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    when,
)

from stacktide.functions import strict_json
from stacktide.functions.binding import evaluate_once
from stacktide.functions.dates import parse_snapshot_date
from stacktide.operators.joins import find_hot_keys, join_on_date, salted_join
from stacktide.operators.layout import even_out, repartition_if_small
from stacktide.operators.ranking import get_latest_per_key
from stacktide.operators.store_checks import get_processed_dates
from stacktide.schemas import LISTING_KEY, RECORD_FIELDS

FILE_KEY = ["feed_id", "file_name"]
FILE_VERSION = ["arrived_at", "file_id"]
NULLABLE_FIELDS = ("description", "language", "stars_total", "url")


def parse_snapshot_dates(files: DataFrame) -> DataFrame:
    """Parse `scraped_date` from each file name, dropping files whose names don't parse."""
    return files.withColumn("scraped_date", parse_snapshot_date("file_name")).dropna(
        subset="scraped_date"
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each feed and file name."""
    return get_latest_per_key(files, FILE_KEY, FILE_VERSION)


def get_latest_snapshots(files: DataFrame) -> DataFrame:
    """Return the latest snapshot for each feed and day, excluding files with invalid names."""
    return get_latest_per_key(parse_snapshot_dates(files), LISTING_KEY, FILE_VERSION)


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's date and `status`, plus its `elements` count if the status is `ok`."""
    latest_files = get_latest_files(files).selectExpr(
        *FILE_KEY, "file_id AS current_id"
    )
    file_stats = repartition_if_small(files).select(
        "file_id",
        *FILE_KEY,
        parse_snapshot_date("file_name").alias("scraped_date"),
        evaluate_once(array_size(_parse_content_array())).alias("elements"),
    )
    status = (
        when(col("file_id") != col("current_id"), "superseded")
        .when(isnull("scraped_date"), "bad_name")
        .when(isnull("elements"), "bad_content")
        .otherwise("ok")
    )
    return salted_join(
        file_stats,
        latest_files,
        FILE_KEY,
        ["file_id"],
        hot=find_hot_keys(files, FILE_KEY),
    ).select(
        "file_id",
        *LISTING_KEY,
        status.alias("status"),
        when(status == "ok", col("elements")).alias("elements"),
    )


def explode_snapshots(snapshots: DataFrame) -> DataFrame:
    """Explode the JSON array in `content` into `pos` and a variant `element`, without validation."""
    return snapshots.select(
        "*", posexplode(_parse_content_array()).alias("pos", "element")
    ).drop("content")


def validate_snapshot_records(snapshots: DataFrame) -> DataFrame:
    """Validate each snapshot's `content` against the record schema, returning one row per element.

    A valid record has a null `fault` and its eight fields, with defaults for missing keys. Otherwise
    `fault` is `record` for a non-object element, or else the name of the first invalid field, and
    `rejected` holds the element's JSON. A file without elements yields one row with a null `pos`,
    whose `fault` is `file` if the content isn't a JSON array.
    """
    passthrough_columns = [
        column for column in snapshots.columns if column != "content"
    ]
    elements = (
        repartition_if_small(snapshots)
        .withColumn("elements", evaluate_once(_parse_content_array()))
        .select(
            *passthrough_columns,
            isnull("elements").alias("unreadable"),
            when(isnull("elements"), col("content")).alias("bad_content"),
            "elements",
        )
        .select("*", posexplode_outer("elements").alias("pos", "element"))
        .drop("elements")
        .transform(even_out)
        .withColumn(
            "given", evaluate_once(strict_json.as_object(col("element"), RECORD_FIELDS))
        )
        .withColumn("typed", evaluate_once(_cast_record_fields(col("given"))))
    )
    validation_error = (
        when(col("unreadable"), "file")
        .when(isnull("pos"), None)
        .when(isnull("given"), "record")
    )
    for field in RECORD_FIELDS:
        is_invalid_field = isnull(f"typed.{field}")
        if field in NULLABLE_FIELDS:
            is_invalid_field &= ~strict_json.is_absent_or_null(col(f"given.{field}"))
        validation_error = validation_error.when(is_invalid_field, field)
    is_valid = isnull("fault")
    return elements.withColumn("fault", evaluate_once(validation_error)).select(
        *passthrough_columns,
        "pos",
        "fault",
        when(~is_valid, coalesce("bad_content", to_json("element"))).alias("rejected"),
        *[
            when(is_valid, col(f"typed.{field}")).alias(field)
            for field in RECORD_FIELDS
        ],
    )


def find_pending_days(
    files: DataFrame,
    signals: DataFrame,
    force: bool = False,
    only_day: date | None = None,
) -> DataFrame:
    """Return the days that a load would process, with their `feeds` and `waiting_since`.

    Days with any stored rows are skipped unless `force` is set. `only_day` doesn't imply `force`.
    """
    days = (
        parse_snapshot_dates(files)
        .groupBy("scraped_date")
        .agg(
            count_distinct("feed_id").alias("feeds"),
            F.min("arrived_at").alias("waiting_since"),
        )
    )
    if only_day is not None:
        days = days.filter(col("scraped_date") == lit(only_day))
    return (
        days if force else join_on_date(days, get_processed_dates(signals), "left_anti")
    )


def _parse_content_array() -> Column:
    return strict_json.parse_array(col("content"), RECORD_FIELDS)


def _cast_record_fields(raw_record: Column) -> Column:
    """Cast the record's fields to their column types. Fields of the wrong type become null."""

    def default_if_missing(field: str, value: Column, default: Column) -> Column:
        return when(raw_record[field].isNull(), default).otherwise(value).alias(field)

    typed_record = struct(
        strict_json.as_string(raw_record["repo_name"]).alias("repo_name"),
        strict_json.as_string(raw_record["description"]).alias("description"),
        strict_json.as_string(raw_record["language"]).alias("language"),
        default_if_missing(
            "stars_today",
            strict_json.as_whole_number(raw_record["stars_today"], "int"),
            lit(0),
        ),
        strict_json.as_whole_number(raw_record["stars_total"], "bigint").alias(
            "stars_total"
        ),
        default_if_missing(
            "topics", strict_json.as_string_list(raw_record["topics"]), array()
        ),
        strict_json.as_string(raw_record["url"]).alias("url"),
        default_if_missing(
            "readme_snippet",
            strict_json.as_string(raw_record["readme_snippet"]),
            lit(""),
        ),
    )
    return when(raw_record.isNotNull(), typed_record)
