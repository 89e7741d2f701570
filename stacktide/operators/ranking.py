"""Skew-resistant ranking that stays distributed when one group holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from stacktide.session import checkpointed

SortOrder = Sequence[Column | str]

# The largest window group limit that Spark pushes down before the shuffle by default.
MAP_SIDE_LIMIT = 1000


def top(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top `n` rows with a 1-based rank in `place`.

    Each task emits only its local top rows, so the unpartitioned window sees just `n` rows.
    """
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top `n` rows of each group with a 1-based rank in `place`.

    Each task limits its groups to `n` rows before the shuffle, which keeps skewed groups small.
    """
    if n > MAP_SIDE_LIMIT:
        return with_row_number(df, group_cols, order_by).filter(col("place") <= n)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.select(row_number.alias("place"), "*").filter(col("place") <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `version_cols`."""
    return get_top_n_per_group(
        df, keys, [desc(column) for column in version_cols], 1
    ).drop("place")


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a 1-based row number within each group as `place`. `order_by` must leave no ties.

    A window would pull each group into one task. Instead the rows are range-partitioned, and each
    segment (one group's rows in one partition) is offset by the sizes of the group's earlier segments.
    """
    segment_key = struct(*group_cols, spark_partition_id().alias("range_no"))
    sorted_rows = df.orderBy(*group_cols, *order_by).select(
        "*", segment_key.alias("_piece"), monotonically_increasing_id().alias("_serial")
    )
    # Range bounds are sampled, so checkpoint to give both uses below the same partitioning.
    sorted_rows = checkpointed(sorted_rows)
    running_window = Window.partitionBy(
        *[f"_piece.{column}" for column in group_cols]
    ).orderBy("_piece.range_no")
    offsets = (
        sorted_rows.groupBy("_piece")
        .agg(count("*").alias("size"), F.max("_serial").alias("last"))
        .select(
            "_piece", (F.sum("size").over(running_window) - col("last")).alias("_shift")
        )
    )
    row_number = (col("_serial") + col("_shift")).cast("int")
    return sorted_rows.join(offsets, "_piece").select(
        row_number.alias("place"), *df.columns
    )
