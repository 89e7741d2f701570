"""Validate model replies and join them to records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    desc,
    expr,
    from_json,
    isnull,
    lit,
    make_dt_interval,
    struct,
    when,
)

from stacktide.functions import strict_json
from stacktide.functions.binding import evaluate_once, expand_struct
from stacktide.operators.joins import salted_join
from stacktide.operators.layout import repartition_if_small
from stacktide.operators.ranking import get_latest_per_key, get_top_n_per_group
from stacktide.schemas import CATEGORIES, LABEL_FIELDS, REPO_DAY_KEY, MATURITY_TIERS

REPLY_VERSION = ["replied_at", "reply_id"]
LABEL_SCHEMA = "tools array<string>, category string, maturity string, confidence double, use_case string"


def validate_signals(replies: DataFrame) -> DataFrame:
    """Validate each `reply` against the label schema. Nothing is repaired or clamped.

    A valid reply gets a null `reply_fault` and its five label columns. Otherwise the label columns
    are null, and `reply_fault` is `no_reply`, `not_object` or the name of the first invalid field.
    """
    raw_fields = col("_given")

    def parse_enum(field: str, allowed_values: Sequence[str]) -> Column:
        text = strict_json.as_text(raw_fields[field])
        return when(text.isin(*allowed_values), text).alias(field)

    tools = strict_json.as_string_list(raw_fields["tools"])
    typed_fields = struct(
        when(raw_fields["tools"].isNull(), array()).otherwise(tools).alias("tools"),
        parse_enum("category", CATEGORIES),
        parse_enum("maturity", MATURITY_TIERS),
        strict_json.as_decimal_number(raw_fields["confidence"]).alias("confidence"),
        strict_json.as_string(raw_fields["use_case"]).alias("use_case"),
    )
    error_code = when(isnull("reply"), "no_reply").when(
        raw_fields.isNull(), "not_object"
    )
    for field in LABEL_FIELDS:
        is_invalid = isnull(f"_typed.{field}")
        if field == "confidence":
            is_invalid |= ~col("_typed.confidence").between(0, 1)
        error_code = error_code.when(is_invalid, field)
    is_valid = isnull("reply_fault")
    parsed_reply = strict_json.parse_object(col("reply"), LABEL_FIELDS)
    return (
        replies.withColumn("_given", evaluate_once(parsed_reply))
        .withColumn("_typed", evaluate_once(typed_fields))
        .withColumn("reply_fault", evaluate_once(error_code))
        .withColumns(
            {field: when(is_valid, col(f"_typed.{field}")) for field in LABEL_FIELDS}
        )
        .drop("_given", "_typed")
    )


def get_valid_replies(replies: DataFrame) -> DataFrame:
    """Return the valid replies, with label columns in place of the raw text."""
    validated = validate_signals(
        repartition_if_small(replies.filter(col("reply").isNotNull()))
    )
    return validated.filter(isnull("reply_fault")).drop("reply", "reply_fault")


def parse_unvalidated_labels(replies: DataFrame) -> DataFrame:
    """Add `failed` and the label columns parsed from `reply` without validation."""
    return replies.select(
        "*",
        isnull("reply").alias("failed"),
        expand_struct(from_json("reply", LABEL_SCHEMA)),
    )


def attach_recorded_replies(
    records: DataFrame, replies: DataFrame, provider: str
) -> DataFrame:
    """Add `reply` and `call_error` from the provider's latest call for each record's repository and day."""
    latest_replies = get_latest_per_key(
        replies.filter(col("provider") == provider), REPO_DAY_KEY, REPLY_VERSION
    )
    calls = latest_replies.select(*REPO_DAY_KEY, "reply", "call_error")
    return salted_join(records, calls, REPO_DAY_KEY, ["feed_id", "pos"])


def attach_labels_with_failover(
    records: DataFrame,
    replies: DataFrame,
    providers: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Add to each record the `provider` and label of the first provider whose latest reply is valid.

    Unmatched records get nulls. Each reply is validated once, however many records share it.
    `hot` is forwarded to `salted_join`.
    """
    provider_replies = replies.filter(col("provider").isin(*providers))
    candidates = get_valid_replies(
        get_latest_per_key(provider_replies, [*REPO_DAY_KEY, "provider"], REPLY_VERSION)
    )
    if len(providers) > 1:
        priority = array_position(lit(list(providers)), col("provider"))
        candidates = get_top_n_per_group(candidates, REPO_DAY_KEY, [priority], 1)
    labels = candidates.select(*REPO_DAY_KEY, "provider", *LABEL_FIELDS)
    return salted_join(records, labels, REPO_DAY_KEY, ["record_id"], hot=hot)


def attach_earliest_replies(
    records: DataFrame, replies: DataFrame, max_wait_hours: int = 48
) -> DataFrame:
    """As-of join each record to the earliest reply within `max_wait_hours` after its arrival.

    Adds `reply_id`, `category` and `wait_seconds`, null if there is no match. A range join would
    pair all records of a popular repository with all its replies. Instead, distinct timestamps are
    binned by minute: the next reply at or after a timestamp is either in the same minute or is the
    earliest reply across all later minutes.
    """
    reply_struct = struct(*REPLY_VERSION, "category").alias("answer")
    minute_key = [*REPO_DAY_KEY, "minute"]
    timeline = (
        replies.select(
            *REPO_DAY_KEY, col("replied_at").alias("arrived_at"), reply_struct
        )
        .unionByName(
            records.select(*REPO_DAY_KEY, "arrived_at"), allowMissingColumns=True
        )
        .groupBy(*REPO_DAY_KEY, "arrived_at")
        .agg(F.min("answer").alias("answer"))
        .withColumn(
            "minute",
            expr("CAST(arrived_at - TIMESTAMP_NTZ'1970-01-01' AS bigint) DIV 60"),
        )
    )
    repo_day_window = Window.partitionBy(*REPO_DAY_KEY).orderBy(desc("minute"))
    later_minutes_window = repo_day_window.rowsBetween(Window.unboundedPreceding, -1)
    next_reply_after_minute = (
        timeline.groupBy(*minute_key)
        .agg(F.min("answer").alias("answer"))
        .select(*minute_key, F.min("answer").over(later_minutes_window).alias("beyond"))
    )
    rest_of_minute_window = Window.partitionBy(*minute_key).orderBy(desc("arrived_at"))
    next_replies = (
        timeline.withColumn("within", F.min("answer").over(rest_of_minute_window))
        .join(next_reply_after_minute, minute_key)
        .withColumn("answer", coalesce("within", "beyond"))
        .withColumn("wait", col("answer.replied_at") - col("arrived_at"))
        .filter(col("wait") <= make_dt_interval(hours=lit(max_wait_hours)))
        .select(
            *REPO_DAY_KEY,
            "arrived_at",
            "answer.reply_id",
            "answer.category",
            col("wait").cast("bigint").alias("wait_seconds"),
        )
    )
    return salted_join(
        records, next_replies, [*REPO_DAY_KEY, "arrived_at"], ["record_id"]
    )
