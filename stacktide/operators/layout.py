"""Partitioning helpers based on estimated input size."""

from pyspark.sql import DataFrame

SMALL_BYTES_SETTING = "spark.stacktide.smallFrameBytes"
DEFAULT_SMALL_BYTES = 16 << 20
BYTES_PER_TASK = 128 << 20


def is_small_input(rows: DataFrame, num_tasks: int = 1) -> bool:
    """Return whether the estimated input size of `rows` is below the per-task threshold times `num_tasks`.

    This only affects partitioning, never which algorithm runs.
    """
    return (
        _estimate_input_bytes(rows)
        < int(rows.sparkSession.conf.get(SMALL_BYTES_SETTING, str(DEFAULT_SMALL_BYTES)))
        * num_tasks
    )


def tasks_for(rows: DataFrame) -> int:
    """Return a partition count proportional to the input size, with at least one partition per core."""
    return max(
        _get_default_parallelism(rows), _estimate_input_bytes(rows) // BYTES_PER_TASK
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A small, well-compressed file is read by one task. Large inputs have enough splits already and
    aren't shuffled.
    """
    parallelism = _get_default_parallelism(rows)
    return rows.repartition(parallelism) if is_small_input(rows, parallelism) else rows


def repartition_if_few_files(rows: DataFrame) -> DataFrame:
    """Apply `repartition_if_small` only if there are fewer input files than cores.

    Intended for large rows, which aren't worth shuffling once there is a file per core.
    """
    return (
        repartition_if_small(rows)
        if len(rows.inputFiles()) < _get_default_parallelism(rows)
        else rows
    )


def even_out(rows: DataFrame) -> DataFrame:
    """Rebalance a large input after a step that may have skewed it, such as exploding a very large row."""
    return rows if is_small_input(rows) else rows.hint("rebalance")


def partition_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys` once for several downstream steps. The row count per key must be bounded.

    Small inputs keep one partition per core, since Spark would otherwise run those steps in one task.
    """
    return (
        rows.repartition(_get_default_parallelism(rows), *keys)
        if is_small_input(rows)
        else rows.repartition(*keys)
    )


def cluster_by(rows: DataFrame, column: str) -> DataFrame:
    """Cluster rows by `column` so a partitioned write produces few files.

    Rebalancing splits skewed values across several tasks.
    """
    if is_small_input(rows):
        return rows.repartition(_get_default_parallelism(rows), column)
    return rows.hint("rebalance", column)


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Sum the sizes of the plan's leaf nodes, since Spark's own estimate for a join multiplies them."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
