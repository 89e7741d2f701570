"""Model provider quality metrics: failures, latency, agreement and hallucinated tools."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    exists,
    explode,
    expr,
    isnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from stacktide.functions.binding import evaluate_once
from stacktide.functions.scores import sum_columns
from stacktide.functions.text import ascii_lower
from stacktide.operators.layout import repartition_if_small
from stacktide.operators.ranking import get_latest_per_key
from stacktide.operators.replies import (
    REPLY_VERSION,
    get_valid_replies,
    validate_signals,
)
from stacktide.schemas import REPO_DAY_KEY


def build_provider_scorecard(replies: DataFrame) -> DataFrame:
    """Compute call counts by outcome, mean confidence and exact p95 latency per provider and day.

    The percentile is derived from counts per distinct latency, which avoids sorting a day's calls.
    """
    keys = ["provider", "scraped_date"]
    latency_histogram = (
        validate_signals(repartition_if_small(replies.dropDuplicates(["reply_id"])))
        .groupBy(*keys, "latency_ms")
        .agg(
            count("*").alias("calls"),
            count_if(isnull("reply")).alias("failed"),
            count_if(col("reply_fault") != "no_reply").alias("invalid"),
            count_if(isnull("reply_fault")).alias("valid"),
            count_if(size("tools") == 0).alias("no_tools"),
            F.sum("confidence").alias("confidence"),
            count("latency_ms").alias("timed"),
        )
    )
    day_window = Window.partitionBy(*keys)
    reaches_p95 = (
        F.sum("timed").over(day_window.orderBy("latency_ms")) * 100
        >= F.sum("timed").over(day_window) * 95
    )
    return (
        latency_histogram.withColumn("covers", reaches_p95)
        .groupBy(*keys)
        .agg(
            *sum_columns("calls", "failed", "invalid", "valid", "no_tools"),
            try_divide(F.sum("confidence"), F.sum("valid")).alias("mean_confidence"),
            F.min(when(col("covers"), col("latency_ms"))).alias("p95_latency_ms"),
        )
    )


def provider_agreement(replies: DataFrame) -> DataFrame:
    """Compute pairwise agreement between providers' latest valid labels for the same repositories.

    Replies are first deduplicated to one label per repository, day and provider.
    """
    label = struct("provider", "category", "maturity", "tools")
    label_pairs = (
        get_latest_per_key(
            get_valid_replies(replies), [*REPO_DAY_KEY, "provider"], REPLY_VERSION
        )
        .groupBy(*REPO_DAY_KEY)
        .agg(collect_list(label).alias("labels"))
        .withColumn("a", explode("labels"))
        .withColumn("b", explode("labels"))
        .filter("a.provider < b.provider")
    )
    jaccard_similarity = try_divide(
        size(array_intersect("a.tools", "b.tools")),
        size(array_union("a.tools", "b.tools")),
    )
    return label_pairs.groupBy(
        col("a.provider").alias("provider_a"), col("b.provider").alias("provider_b")
    ).agg(
        count("*").alias("compared"),
        expr("count_if(a.category = b.category) / count(*)").alias("same_category"),
        expr("count_if(a.maturity = b.maturity) / count(*)").alias("same_maturity"),
        avg(coalesce(jaccard_similarity, lit(1.0))).alias("tool_overlap"),
    )


def find_ungrounded_tools(labelled_records: DataFrame) -> DataFrame:
    """Find tools the model lists that are absent from the record's text, a sign of hallucination."""
    source_texts = concat(
        array("repo_name", "description", "language", "readme_snippet"), "topics"
    )
    mentions = (
        labelled_records.filter(size("tools") > 0)
        .withColumn(
            "texts",
            evaluate_once(
                transform(array_compact(source_texts), lambda text: ascii_lower(text))
            ),
        )
        .withColumn("tool", explode(array_distinct("tools")))
    )
    is_grounded = exists("texts", lambda text: text.contains(ascii_lower(col("tool"))))
    return (
        mentions.withColumn(
            "ungrounded_id", evaluate_once(when(~is_grounded, col("record_id")))
        )
        .groupBy("tool")
        .agg(
            count("*").alias("records"),
            count("ungrounded_id").alias("ungrounded"),
            F.min("ungrounded_id").alias("example_record_id"),
        )
        .filter("ungrounded > 0")
    )
