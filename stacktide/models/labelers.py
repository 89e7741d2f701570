"""Labelers: the pluggable load step that gets a model reply for each record."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stacktide.defaults import SNIPPET_CHARS
from stacktide.models.chat import ChatModel
from stacktide.models.keywords import make_keyword_model_factory
from stacktide.operators.inference import ModelFactory, run_inference
from stacktide.operators.joins import salted_join
from stacktide.operators.layout import repartition_if_small
from stacktide.operators.prompts import build_prompts, prompt_key
from stacktide.operators.replies import attach_recorded_replies
from stacktide.schemas import LISTING_KEY, REPLY_SCHEMA
from stacktide.session import checkpointed
from stacktide.sources.tables import read_table

# Adds `reply` and `call_error` to records, without adding or dropping rows. Labelers read the
# records more than once, so they checkpoint them to avoid recomputing the expensive validation.
Labeler = Callable[[DataFrame], DataFrame]

RECORDED_PROVIDERS = ("local", "cloud_a", "cloud_b")
PROVIDERS = ("keywords", "chat", *RECORDED_PROVIDERS)

CHAT_SETTINGS = "spark.stacktide.chat"


def make_model_labeler(
    model_factory: ModelFactory,
    max_concurrency: int = 1,
    chars: int = SNIPPET_CHARS,
    schema: dict | None = None,
) -> Labeler:
    """Return a labeler that runs inference once per distinct prompt and joins the results back to the records."""

    def label_records(records: DataFrame) -> DataFrame:
        with_prompts = build_prompts(checkpointed(records), chars=chars).withColumn(
            "prompt_key", prompt_key()
        )
        distinct_prompts = repartition_if_small(
            with_prompts.select("prompt_key", "prompt").dropna().distinct()
        )
        replies = run_inference(
            distinct_prompts, model_factory, max_concurrency, schema
        ).drop("prompt")
        # Force a sort-merge join: Spark can't estimate the size of the replies and could wrongly broadcast them.
        with_replies = salted_join(
            with_prompts.drop("prompt"),
            replies,
            ["prompt_key"],
            [*LISTING_KEY, "pos"],
            strategy="merge",
        )
        return with_replies.drop("prompt_key")

    return label_records


def make_replay_labeler(replies: DataFrame, provider: str) -> Labeler:
    """Return a labeler that replays a provider's recorded replies instead of calling it again."""
    return lambda records: attach_recorded_replies(
        checkpointed(records), replies, provider
    )


def get_labeler(
    spark: SparkSession,
    data_dir: str,
    provider: str = "keywords",
    chars: int = SNIPPET_CHARS,
    bind_schema: bool = False,
) -> Labeler:
    """Return the labeler for `provider`.

    `keywords` uses the `keyword_rules` table. `chat` calls the language model configured by
    `spark.stacktide.chat.url`, `.model` and, optionally, `.keyVariable` and `.callsInFlight`.
    Recorded providers are replayed from the `model_replies` table. `bind_schema` sends the reply
    schema with every call, which the chat model always does.
    """
    provider = provider.strip().lower()
    schema = REPLY_SCHEMA if bind_schema else None
    if provider == "keywords":
        factory = make_keyword_model_factory(
            read_table(spark, data_dir, "keyword_rules")
        )
        return make_model_labeler(factory, chars=chars, schema=schema)
    if provider == "chat":
        url, model_name, api_key_env_var, max_concurrency = (
            spark.conf.get(f"{CHAT_SETTINGS}.{setting}", None)
            for setting in ("url", "model", "keyVariable", "callsInFlight")
        )
        if not (url and model_name):
            raise ValueError(
                f"Set {CHAT_SETTINGS}.url and {CHAT_SETTINGS}.model to use a chat model"
            )
        factory = partial(ChatModel, url, model_name, api_key_env_var)
        return make_model_labeler(factory, int(max_concurrency or 1), chars, schema)
    if provider in RECORDED_PROVIDERS:
        return make_replay_labeler(
            read_table(spark, data_dir, "model_replies"), provider
        )
    raise ValueError(
        f"There is no provider {provider!r}; choose from {', '.join(PROVIDERS)}"
    )
