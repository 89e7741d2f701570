"""Helpers for starting streaming queries and replaying stored tables through them."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from stacktide.operators.layout import tasks_for
from stacktide.schemas import TABLE_SCHEMAS
from stacktide.session import overridden, run_concurrently, make_staging_path
from stacktide.sources.tables import read_table, table_path
from stacktide.sources.warehouse import Warehouse


def stream_table(
    spark: SparkSession, input_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Stream new files from an input table's directory, at most `max_files` per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(input_dir, name))


def start(
    rows: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    warehouse: Warehouse,
    name: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that calls `apply_batch` with each micro-batch and its batch ID.

    The checkpoint is stored in the warehouse under `name`. The query stops once it has caught up,
    unless `every` sets a trigger interval such as `5 minutes`. Checkpoint a batch produced by a
    stateful operator before reusing it, or the stateful computation runs again.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.path(f"progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(apply_batch)
        .start()
    )


def get_state_partition_settings(tables: Iterable[DataFrame]) -> dict[str, str]:
    """Return shuffle partition settings sized for `tables`. Spark can't coalesce state partitions later."""
    return {"spark.sql.shuffle.partitions": str(max(map(tasks_for, tables)))}


def replay(
    data_dir: str,
    arrival_columns: Mapping[str, str],
    job: Callable[..., StreamingQuery],
    warehouse: Warehouse,
    num_chunks: int = 3,
) -> None:
    """Replay stored tables through a streaming `job`, simulating live arrival.

    `arrival_columns` maps each input table, in the job's argument order, to its arrival time
    column. All rows are delivered in `num_chunks` chunks of roughly equal size. The job stops
    after each chunk and resumes from its checkpoint for the next.
    """
    spark = warehouse.spark
    input_dir = make_staging_path(spark, "inbox")
    tables = {name: read_table(spark, data_dir, name) for name in arrival_columns}

    def make_chunk_writer(
        name: str, lower_bound: date | None, upper_bound: date | None
    ) -> Callable[[], None]:
        arrival_time, chunk_df = col(arrival_columns[name]), tables[name]
        if lower_bound is not None:
            chunk_df = chunk_df.filter(arrival_time > str(lower_bound))
        if upper_bound is not None:
            chunk_df = chunk_df.filter(
                arrival_time.isNull() | (arrival_time <= str(upper_bound))
            )
        return lambda: chunk_df.write.mode("append").parquet(
            table_path(input_dir, name)
        )

    first_table = next(iter(arrival_columns))
    quantiles = [i / num_chunks for i in range(1, num_chunks + 1)]
    boundaries = (
        tables[first_table]
        .agg(percentile_approx(arrival_columns[first_table], quantiles, 100))
        .first()[0]
        or []
    )
    partition_settings = get_state_partition_settings(tables.values())
    for lower_bound, upper_bound in pairwise([None, *boundaries[:-1], None]):
        run_concurrently(
            spark,
            [
                make_chunk_writer(name, lower_bound, upper_bound)
                for name in arrival_columns
            ],
        )
        streams = [stream_table(spark, input_dir, name) for name in arrival_columns]
        with overridden(spark, partition_settings):
            query = job(*streams, warehouse)
        query.awaitTermination()
