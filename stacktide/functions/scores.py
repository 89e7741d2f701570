"""The momentum score and related aggregate expressions.

Scores are published and ranked at two decimal places, so the order of operations and the rounding
mode are part of each definition.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, rint, struct, try_divide, when

from stacktide.functions.dates import since

WEEK_DAYS = 7
MONTH_DAYS = 30


def momentum_score(last_7d: str = "last_7d", last_30d: str = "last_30d") -> Column:
    """Divide weekly mentions, scaled to a 4.3-week month, by monthly mentions. Above 1 means rising.

    Returns null if the month has no mentions. Multiplying by 43 and then dividing by 10 keeps the
    product exact, unlike multiplying by the double 4.3.
    """
    ratio = try_divide(col(last_7d) * 43 / 10, last_30d)
    return F.round(ratio * 100) / 100


def recency_counts(as_of: date) -> list[Column]:
    """Return the `last_7d` and `last_30d` count aggregates. Both windows include their start date."""
    return [
        count_if(since(as_of, WEEK_DAYS)).alias("last_7d"),
        count_if(since(as_of, MONTH_DAYS)).alias("last_30d"),
    ]


def round_to_tenths(value: Column) -> Column:
    """Round to one decimal place, with ties away from zero."""
    return F.round(value * 10) / 10


def mean_score(score_col: str = "momentum_score") -> Column:
    """Average two-decimal scores, rounding half to even.

    Summing integer hundredths makes the result independent of row order.
    """
    hundredths = F.round(col(score_col) * 100).cast("bigint")
    return rint(try_divide(F.sum(hundredths), count(score_col))) / 100


def mode_from_counts(value_col: str, count_col: str) -> Column:
    """Return the most frequent non-null value from pre-aggregated counts. Ties go to the lowest value.

    Pre-aggregating lets the pass over the raw rows use a plain hash aggregation, which Spark's
    `mode` does not.
    """
    sort_key = when(
        col(value_col).isNotNull(), struct((-col(count_col)).alias("rank"), value_col)
    )
    return F.min(sort_key)[value_col]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(column).alias(column) for column in columns]
