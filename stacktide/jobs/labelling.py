"""Jobs that label typed records and persist the model's raw replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stacktide.models.labelers import Labeler
from stacktide.operators.inference import ModelFactory, run_inference
from stacktide.operators.joins import salted_join
from stacktide.operators.layout import repartition_if_small
from stacktide.operators.prompts import build_prompts, prompt_key
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.sources.partitioned import HashPartitionedTable
from stacktide.sources.tables import save_table

PROMPT_CACHE_SCHEMA = (
    "prompt_key binary, asked_for bigint, reply string, call_error string"
)


def label_records(records_df: DataFrame, labeler: Labeler, path: str) -> DataFrame:
    """Label records, write each `reply` or `call_error` to `path`, and return the saved table."""
    return save_table(
        labeler(records_df).select("record_id", "reply", "call_error"), path
    )


class PromptCache:
    """Cache of one model's inference results, including failures, keyed by prompt.

    A repository's prompt rarely changes across feeds and dates, so most records are cache hits.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = HashPartitionedTable(
            spark, path, PROMPT_CACHE_SCHEMA, key="prompt_key"
        )

    def fill(
        self,
        records_df: DataFrame,
        model_factory: ModelFactory,
        max_concurrency: int = 1,
    ) -> None:
        """Run inference once per distinct uncached prompt in `records_df` and cache the results."""
        earliest_df = get_top_n_per_group(
            _with_prompt_key(records_df),
            ["prompt_key"],
            ["scraped_date", "record_id"],
            1,
        )
        uncached_df = earliest_df.join(self._table.read(), "prompt_key", "left_anti")
        prompts_df = repartition_if_small(
            uncached_df.selectExpr("prompt_key", "record_id AS asked_for", "prompt")
        )
        self._table.append(run_inference(prompts_df, model_factory, max_concurrency))

    def answer(self, records_df: DataFrame) -> DataFrame:
        """Join records to cached results, adding the originating record id (`asked_for`) and a `reused` flag."""
        joined_df = salted_join(
            _with_prompt_key(records_df).drop("prompt"),
            self._table.read(),
            ["prompt_key"],
            ["record_id"],
        )
        return joined_df.withColumn(
            "reused", col("asked_for") != col("record_id")
        ).drop("prompt_key")


def _with_prompt_key(records_df: DataFrame) -> DataFrame:
    return build_prompts(records_df).withColumn("prompt_key", prompt_key())
