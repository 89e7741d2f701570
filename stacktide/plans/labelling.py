"""Queries on prompts, model replies and the signals derived from them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, size

from stacktide.jobs.labelling import PromptCache, label_records
from stacktide.models.keywords import make_keyword_model_factory
from stacktide.models.labelers import RECORDED_PROVIDERS, get_labeler
from stacktide.operators import prompts, providers, replies, signals
from stacktide.operators.layout import repartition_if_small
from stacktide.plans import flat
from stacktide.schemas import LABEL_FIELDS, SIGNAL_FIELDS
from stacktide.session import make_staging_path
from stacktide.sources.tables import (
    find_hot_repo_keys,
    read_deduplicated_records,
    read_table,
)


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the system instruction and prompt for each record."""
    record_prompts = prompts.build_prompts(read_deduplicated_records(spark, data_dir))
    return record_prompts.select(
        "record_id", lit(prompts.SYSTEM_PROMPT).alias("instruction"), "prompt"
    )


def label_with_model(
    spark: SparkSession, data_dir: str, provider: str = "keywords"
) -> DataFrame:
    """Return the model's unvalidated label for each record."""
    labels = replies.parse_unvalidated_labels(_ask(spark, data_dir, provider))
    return flat(labels, "record_id", "failed", *LABEL_FIELDS)


def call_outcomes(
    spark: SparkSession, data_dir: str, provider: str = "keywords"
) -> DataFrame:
    """Return the raw model reply for each record, or the error if the call failed."""
    return _ask(spark, data_dir, provider)


def label_with_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's validated label from the chat model set in the session config."""
    labels = replies.validate_signals(_ask(spark, data_dir, "chat"))
    return flat(labels, "record_id", "call_error", "reply_fault", *LABEL_FIELDS)


def label_with_prompt_cache(
    spark: SparkSession, data_dir: str, second_run_from: date = date(2024, 4, 15)
) -> DataFrame:
    """Label all records in two runs that share a cache, calling the model once per distinct prompt."""
    records = read_deduplicated_records(spark, data_dir)
    model_factory = make_keyword_model_factory(
        read_table(spark, data_dir, "keyword_rules")
    )
    cache = PromptCache(spark, make_staging_path(spark, "prompt-cache"))
    in_first_run = col("scraped_date") < lit(second_run_from)
    cache.fill(records.filter(in_first_run), model_factory)
    cache.fill(records.filter(~in_first_run), model_factory)
    labels = replies.parse_unvalidated_labels(cache.answer(records))
    return flat(labels, "record_id", "asked_for", "reused", "failed", *LABEL_FIELDS)


def validate_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recorded reply's label, or its validation error if it is invalid."""
    validated = replies.validate_signals(
        repartition_if_small(
            _read_replies(spark, data_dir).dropDuplicates(["reply_id"])
        )
    )
    return flat(
        validated.withColumnRenamed("reply_fault", "fault"),
        "reply_id",
        "fault",
        *LABEL_FIELDS
    )


def reply_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count replies by provider and validation error, to guide prompt tuning."""
    validated = replies.validate_signals(
        repartition_if_small(
            _read_replies(spark, data_dir).dropDuplicates(["reply_id"])
        )
    )
    return validated.groupBy("provider", col("reply_fault").alias("fault")).agg(
        count("*").alias("replies")
    )


def assemble_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a signal for each record with a valid label from the local model."""
    assembled = signals.assemble_signals(_label_records(spark, data_dir))
    return flat(assembled, "record_id", *SIGNAL_FIELDS, "tools_from")


def fallback_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fallback tools for records where the local model returned an empty tool list."""
    without_tools = _label_records(spark, data_dir).filter(size("tools") == 0)
    return flat(
        signals.fill_missing_tools(without_tools), "record_id", "tools", "tools_from"
    )


def enrichment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the local model's records, failures and signals, per day and in total."""
    return signals.enrichment_report(_label_records(spark, data_dir))


def provider_failover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's label from the local model, failing over to the hosted providers."""
    labelled = _label_records(spark, data_dir, RECORDED_PROVIDERS)
    return flat(labelled, "record_id", "provider", *LABEL_FIELDS)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, invalid replies and latency per provider and day."""
    return providers.build_provider_scorecard(_read_replies(spark, data_dir))


def provider_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise label agreement between providers on the same repositories."""
    return providers.provider_agreement(_read_replies(spark, data_dir))


def ungrounded_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tools returned by the local model that don't appear in the repository's text."""
    return providers.find_ungrounded_tools(_label_records(spark, data_dir))


def _ask(spark: SparkSession, data_dir: str, provider: str) -> DataFrame:
    labeler = get_labeler(spark, data_dir, provider)
    return label_records(
        read_deduplicated_records(spark, data_dir),
        labeler,
        make_staging_path(spark, "replies"),
    )


def _read_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_replies")


def _label_records(
    spark: SparkSession, data_dir: str, in_turn: tuple[str, ...] = ("local",)
) -> DataFrame:
    records = read_deduplicated_records(spark, data_dir)
    hot_keys = find_hot_repo_keys(spark, data_dir)
    return replies.attach_labels_with_failover(
        records, _read_replies(spark, data_dir), in_turn, hot_keys
    )
