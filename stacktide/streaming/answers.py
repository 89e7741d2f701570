"""Join streaming records to their subsequent model replies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from stacktide.operators.joins import salted_join
from stacktide.operators.replies import (
    REPLY_VERSION,
    attach_earliest_replies,
    get_valid_replies,
)
from stacktide.schemas import REPO_DAY_KEY
from stacktide.session import checkpointed
from stacktide.sources.partitioned import DatePartitionedTable
from stacktide.sources.versioned import MergeOnReadTable
from stacktide.sources.warehouse import Warehouse
from stacktide.streaming.runner import start

RECORD_COLUMNS = [*REPO_DAY_KEY, "record_id", "arrived_at"]
ANSWER_COLUMNS = [*REPO_DAY_KEY, "reply_id", "replied_at", "category"]
EVENTS_SCHEMA = (
    "scraped_date date, repo_name string, record_id bigint, arrived_at timestamp_ntz, "
    "reply_id bigint, replied_at timestamp_ntz, category string"
)
ANSWERS_SCHEMA = "scraped_date date, record_id bigint, reply_id bigint, category string, wait_seconds bigint"


def stream_answers(
    records: DataFrame,
    replies: DataFrame,
    warehouse: Warehouse,
    provider: str = "local",
    max_wait_hours: int = 48,
    every: str | None = None,
) -> StreamingQuery:
    """Match each record to the provider's earliest valid reply within `max_wait_hours`, if any.

    A stream-stream outer join requires a watermark and can't retract a match when an earlier reply
    arrives late. Instead, both sides are appended to a date-partitioned event log, and each
    micro-batch recomputes matches only for the (repository, day) keys it contains.
    """
    events_table = DatePartitionedTable(
        warehouse.spark, warehouse.path("answer_events"), EVENTS_SCHEMA
    )
    answers_table = _get_answers_table(warehouse)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        days = events_table.partitions_of(batch_df)
        new_records_df = batch_df.dropna(subset="record_id").select(*RECORD_COLUMNS)
        new_answers_df = get_valid_replies(batch_df).select(*ANSWER_COLUMNS)
        events_table.append(
            new_records_df.unionByName(new_answers_df, allowMissingColumns=True)
        )
        batch_keys_df = batch_df.select(*REPO_DAY_KEY).distinct()
        events_df = salted_join(
            events_table.read(days),
            batch_keys_df,
            REPO_DAY_KEY,
            ["record_id", "reply_id"],
            "left_semi",
        )
        events_df = checkpointed(events_df)
        affected_records_df = (
            events_df.dropna(subset="record_id").select(*RECORD_COLUMNS).distinct()
        )
        answers_table.put(
            attach_earliest_replies(
                affected_records_df, events_df.dropna(subset="reply_id"), max_wait_hours
            )
        )

    provider_replies_df = replies.filter(col("provider") == provider).select(
        *REPO_DAY_KEY, *REPLY_VERSION, "reply"
    )
    combined_df = records.select(*RECORD_COLUMNS).unionByName(
        provider_replies_df, allowMissingColumns=True
    )
    return start(combined_df, process_batch, warehouse, "answers", every)


def read_answers(warehouse: Warehouse) -> DataFrame:
    """Return every record processed so far with its answer, or nulls if it is unmatched."""
    return _get_answers_table(warehouse).read()


def _get_answers_table(warehouse: Warehouse) -> MergeOnReadTable:
    return MergeOnReadTable(
        warehouse.spark, warehouse.path("answers"), ANSWERS_SCHEMA, ["record_id"]
    )
