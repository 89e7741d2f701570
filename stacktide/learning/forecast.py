"""Forecast each tool's mentions from an exponentially weighted mean of its daily series."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    lead,
    lit,
    row_number,
    when,
    zeroifnull,
)

from stacktide.functions.scores import WEEK_DAYS
from stacktide.operators.series import count_daily_mentions
from stacktide.operators.store_checks import get_processed_dates
from stacktide.session import checkpointed

HALF_LIVES = (1, 2, 4, 8, 16, 64)
SPIKE_FACTOR = 5


def forecast_mentions(
    signals: DataFrame,
    start_date: date,
    horizon: int = WEEK_DAYS,
    min_mentions: int = 20,
    num_backtests: int = 3,
) -> DataFrame:
    """Return each tool's `past_mentions` and its `forecast` for `horizon` days from `start_date`.

    Only earlier signals are used, and tools with fewer than `min_mentions` are excluded. The
    half-life is chosen to minimize absolute error over the last `num_backtests` periods. Dates that
    were never loaded are treated as missing data rather than zero mentions.
    """
    history = signals.filter(col("scraped_date") < lit(start_date))
    loaded_dates = sorted(day for (day,) in get_processed_dates(history).collect())
    origins = [
        start_date - timedelta(horizon * lag) for lag in range(1, num_backtests + 1)
    ]
    agg_exprs = []
    for half_life in HALF_LIVES:
        errors = [
            _forecast_error(loaded_dates, origin, horizon, half_life)
            for origin in origins
        ]
        agg_exprs.append(sum(errors, lit(0.0)).alias(f"miss_{half_life}"))
        agg_exprs.append(
            (_weighted_daily_rate(loaded_dates, start_date, half_life) * horizon).alias(
                f"next_{half_life}"
            )
        )
    forecasts = checkpointed(
        _with_capped_spike(count_daily_mentions(history))
        .groupBy("tool")
        .agg(F.sum("appearances").alias("past_mentions"), *agg_exprs)
        .filter(col("past_mentions") >= min_mentions)
    )
    errors = forecasts.agg(
        *[zeroifnull(F.sum(f"miss_{half_life}")) for half_life in HALF_LIVES]
    ).first()
    _, best_half_life = min(zip(errors, HALF_LIVES))
    return forecasts.select(
        "tool", "past_mentions", col(f"next_{best_half_life}").alias("forecast")
    )


def _with_capped_spike(daily_counts: DataFrame) -> DataFrame:
    """Add a `trimmed` column that caps a spike at the tool's second-highest daily count.

    A spike is a peak count above `SPIKE_FACTOR` times the second highest, such as duplicate rows
    can cause. Left uncapped, it would be mistaken for a trend. All other counts are unchanged.
    """
    window = Window.partitionBy("tool").orderBy(desc("appearances"))
    next_highest = lead("appearances", default=1).over(window)
    is_spike = (row_number().over(window) == 1) & (
        col("appearances") > SPIKE_FACTOR * next_highest
    )
    return daily_counts.withColumn(
        "trimmed", when(is_spike, next_highest).otherwise(col("appearances"))
    )


def _weighted_daily_rate(
    loaded_dates: Sequence[date], origin: date, half_life: int
) -> Column:
    """Return an aggregate expression for a tool's weighted mean mentions per loaded date before `origin`."""
    total_weight = sum(
        0.5 ** ((origin - day).days / half_life) for day in loaded_dates if day < origin
    )
    age_sql = f"datediff(DATE '{origin}', scraped_date)"
    weighted_sum = expr(
        f"sum(IF({age_sql} > 0, trimmed * pow(0.5, {age_sql} / {half_life}), 0))"
    )
    return weighted_sum / (total_weight or 1.0)


def _forecast_error(
    loaded_dates: Sequence[date], origin: date, horizon: int, half_life: int
) -> Column:
    """Return an aggregate expression for the absolute error of a forecast made at `origin`.

    Only loaded dates within the horizon are evaluated.
    """
    end_date = origin + timedelta(horizon - 1)
    actual = expr(
        f"sum(IF(scraped_date BETWEEN DATE '{origin}' AND DATE '{end_date}', appearances, 0))"
    )
    num_days = sum(origin <= day <= end_date for day in loaded_dates)
    return F.abs(
        _weighted_daily_rate(loaded_dates, origin, half_life) * num_days - actual
    )
