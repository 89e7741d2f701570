"""Compare two sets of signals that cover the same days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from stacktide.schemas import REPO_DAY_KEY

DIFF_SIDES = ("old", "new")
LABEL_COLUMNS = ("category", "maturity")


def diff_signals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per repository and day that is `added`, `lost` or `relabelled` in `new_df`.

    Each side is reduced to its most frequent category and maturity and the union of its tools. Null
    names compare as equal. Values are first counted for both sides in one aggregation, which avoids
    a join and lets a skewed repository-day key shuffle partial counts instead of rows.
    """
    combined_df = old_df.withColumn("side", lit("old")).unionByName(
        new_df.withColumn("side", lit("new"))
    )
    values = posexplode(
        concat(array(*LABEL_COLUMNS), coalesce("tools", array()))
    ).alias("place", "value")
    field = coalesce(get(lit(list(LABEL_COLUMNS)), "place"), lit("tool")).alias("field")
    counts_df = (
        combined_df.select(*REPO_DAY_KEY, "side", values)
        .groupBy(*REPO_DAY_KEY, field, "value")
        .agg(*[count_if(col("side") == side).alias(side) for side in DIFF_SIDES])
    )
    diff_df = counts_df.groupBy(*REPO_DAY_KEY).agg(
        when(F.max("old") == 0, "added")
        .when(F.max("new") == 0, "lost")
        .otherwise("relabelled")
        .alias("change"),
        *[
            _label_mode(side, label).alias(f"{side}_{label}")
            for label in LABEL_COLUMNS
            for side in DIFF_SIDES
        ],
        _tools_missing_from("old").alias("tools_added"),
        _tools_missing_from("new").alias("tools_lost"),
    )
    return diff_df.filter(
        "change != 'relabelled' OR size(tools_added) + size(tools_lost) > 0 "
        "OR NOT (old_category <=> new_category AND old_maturity <=> new_maturity)"
    )


def _label_mode(side: str, label: str) -> Column:
    is_candidate = (col("field") == label) & isnotnull("value") & (col(side) > 0)
    return F.min(when(is_candidate, struct((-col(side)).alias("rank"), "value")))[
        "value"
    ]


def _tools_missing_from(side: str) -> Column:
    return sort_array(
        collect_list(when((col("field") == "tool") & (col(side) == 0), col("value")))
    )
