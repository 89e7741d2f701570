"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

HOT_KEY_ROWS_SETTING = "spark.stacktide.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 500_000
# Caps the broadcast size. Any key outside the top 10,000 accounts for under 0.01% of the rows.
MAX_HOT_KEYS = 10_000


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], count_column: str | None = None
) -> DataFrame:
    """Find keys with too many rows for one task, and the number of salt buckets (`_slices`) each needs.

    If `df` is pre-aggregated, `count_column` names the column that holds the row counts.
    """
    rows_per_bucket = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    return (
        df.groupBy(*keys)
        .agg(ceil(F.sum(count_column or lit(1)) / rows_per_bucket).alias("_slices"))
        .filter("_slices > 1")
        .orderBy(desc("_slices"), *keys)
        .limit(MAX_HOT_KEYS)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "left",
    hot: DataFrame | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `df` to a `lookup_df` with few rows per key, using a salted left, inner, semi or anti join.

    Rows with a hot key are assigned to salt buckets by a hash of the `salt_by` columns, and the lookup
    rows for that key are replicated to each bucket. Rows with a null in their join key never match
    and are distributed across all tasks. Other keys are not salted.

    Finding hot keys takes an extra pass over `df`. If `df` is expensive to compute or joined many
    times, set `hot` to the `find_hot_keys` output for a DataFrame with a similar key distribution;
    this only affects performance. `strategy` is a join hint for `lookup_df`; without one, Spark
    chooses a strategy based on its size.
    """
    keys = list(keys)
    hot = broadcast(find_hot_keys(df, keys) if hot is None else hot)
    num_buckets = coalesce("_slices", lit(1))
    salt = xxhash64(*salt_by)
    salt_bucket = when(reduce(or_, map(isnull, keys)), salt).otherwise(
        pmod(salt, num_buckets)
    )
    salted_df = df.join(hot, keys, "left").select(
        *df.columns, salt_bucket.alias("_slice")
    )
    replicated_df = lookup_df.join(hot, keys, "left").select(
        *lookup_df.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_slice")
    )
    return salted_df.join(
        replicated_df.hint(strategy) if strategy else replicated_df,
        [*keys, "_slice"],
        how,
    ).drop("_slice")


def join_on_date(df: DataFrame, dates_df: DataFrame, how: str = "inner") -> DataFrame:
    """Join `df` to `dates_df`, which has one row per `scraped_date` and so is small enough to broadcast."""
    return df.join(broadcast(dates_df), "scraped_date", how)
