"""Mix sources to target weights by entropy balancing, using only native Spark expressions.

Sampling rates are chosen to meet each source's target size while minimising relative entropy to
sampling every document once. The solution tilts the odds by `exp(tilt * size)`, with one tilt per
source:

    rate / (max_copies - rate) = exp(tilt * size) / (max_copies - 1)

The tilts minimise the convex dual and are found by Newton's method (Hainmueller, "Entropy
balancing for causal effects", 2012). Rates for long documents deviate most from 1, since that meets
a target by changing the fewest documents.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    nullifzero,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    signum,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from stacktide.operators.joins import find_hot_keys, salted_join
from stacktide.operators.ranking import with_row_number
from stacktide.session import Transform, materialize, staging

TOLERANCE = 1e-6
MAX_STEPS = 100
# The priority cutoff for an extra copy is found by radix selection, this many bits per pass.
DIGIT_BITS = 10
PRIORITY_BITS = 3 * DIGIT_BITS
ADDED_COLUMNS = ("source_size", "target", "rate", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_ratio: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Add per-source `source_size` and `target`, and per-document `rate` and integer `copies`, to `docs`.

    `docs` must have `doc_id`, `source` and `size`. `weights` must have `source` and `weight`, with
    one row per source. A budget of `total_ratio` times the total size is split among sources by
    weight. Each target is capped at `max_copies` times its source's size, and the excess is
    redistributed to other sources up to their own caps.

    Rates are rounded up or down to give `copies`, keeping each source within half a document of its
    target. The result depends only on the rows and `seed`. Null is treated as a regular source.
    Sources without a weight and documents with a null or non-positive size get zero copies. Rows
    with the same id, source and size are rounded together, as if they were one long document.
    """
    if max_copies < 1 or total_ratio < 0:
        raise ValueError("max_copies must be at least 1, and total_ratio at least 0")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    sampling_cols = [
        _source_join_key(),
        size,
        xxhash64(lit(seed), "doc_id", size).alias("draw"),
    ]
    with staging(docs.sparkSession, "mixing") as stage:
        doc_sizes = stage(docs.select(*sampling_cols))
        hot_keys = materialize(find_hot_keys(doc_sizes, ["origin"]), "hot-sources")
        histogram = stage(
            doc_sizes.groupBy("origin", "size").agg(F.sum("size").alias("mass"))
        )
        sources = _with_targets(
            stage(_join_source_weights(histogram, weights)), total_ratio, max_copies
        )
        tilts = _with_tilts(sources, histogram, max_copies, hot_keys, stage)
        plan = materialize(
            _with_cutoffs(tilts, doc_sizes, max_copies, hot_keys, stage), "mixing-plan"
        )
    rows = docs.drop(*ADDED_COLUMNS).select(struct("*").alias("row"), *sampling_cols)
    rates = salted_join(rows, plan, ["origin"], ["draw"], hot=hot_keys).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    copies = floor("rate") + (_sampling_priority() < col("cutoff")).cast("int")
    return rates.select(
        "row.*", "source_size", "target", "rate", copies.cast("int").alias("copies")
    )


def build_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights by cycling `pattern` over the distinct sources, sorted by code point with nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in pattern])[
        (col("place") - 1) % len(pattern)
    ]
    return sources.select("source", weight.alias("weight"))


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a 1-based `copy` index."""
    return mixed_docs.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )


def _source_join_key() -> Column:
    """Build a null-safe join key by wrapping `source` in a struct, where nulls compare equal."""
    return struct(col("source").cast("string").alias("source")).alias("origin")


def _join_source_weights(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    sources = histogram.groupBy("origin").agg(
        F.sum("mass").alias("source_size"),
        F.min(nullifzero("size")).alias("shortest"),
        F.max("size").alias("longest"),
        try_divide(
            F.sum(col("mass").cast("double") * col("size")), F.sum("mass")
        ).alias("typical"),
    )
    source_weights = weights.groupBy(_source_join_key()).agg(
        F.max("weight").alias("weight")
    )
    return sources.join(source_weights, "origin", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )


def _with_targets(sources: DataFrame, total_ratio: float, max_copies: int) -> DataFrame:
    """Add each source's `target` by water-filling: redistribute the excess of capped sources by weight."""
    capacity = col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= capacity
        remaining = F.sum("source_size") * float(total_ratio) - zeroifnull(
            F.sum(when(is_capped, capacity))
        )
        next_level = sources.agg(
            try_divide(remaining, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(col("weight") * level, capacity))
        level = next_level


def _with_tilts(
    sources: DataFrame,
    histogram: DataFrame,
    max_copies: int,
    hot_keys: DataFrame,
    stage: Transform,
) -> DataFrame:
    """Solve for each source's `tilt`, which is null if its target is zero or its full capacity.

    Each Newton step aggregates the dual's gradient and curvature over the size histogram. It works
    on the log-odds of the expected sample size, which are almost linear in the tilt. A step that
    would leave the bracketing interval falls back to geometric bisection.
    """
    target_log_odds = log(
        try_divide("target", col("source_size") * max_copies - col("target"))
    )
    log_odds_shift = target_log_odds - _base_log_odds(max_copies)
    bounds = [
        try_divide(log_odds_shift, "longest"),
        try_divide(log_odds_shift, "shortest"),
    ]
    state = sources.select(
        "origin",
        "source_size",
        "target",
        try_divide(log_odds_shift, "typical").alias("tilt"),
        least(*bounds).alias("low"),
        greatest(*bounds).alias("high"),
    )
    log_odds = _log_odds(max_copies)
    sampled_mass = col("mass") * _logistic(log_odds)
    unsampled_mass = col("mass") * _logistic(-log_odds)
    curvature = F.sum(sampled_mass * _logistic(-log_odds) * col("size"))
    error = (
        log(try_divide(F.sum(sampled_mass), F.sum(unsampled_mass))) - target_log_odds
    )
    slope = try_divide(
        curvature * col("source_size"), F.sum(sampled_mass) * F.sum(unsampled_mass)
    )
    low = expr("IF(error < 0, tilt, low)")
    high = expr("IF(error > 0, tilt, high)")
    newton_tilt = col("tilt") - try_divide("error", "slope")
    tilt = when(newton_tilt.between(low, high), newton_tilt).otherwise(
        signum("tilt") * sqrt(low * high)
    )
    for _ in range(MAX_STEPS):
        joined = salted_join(histogram, state, ["origin"], ["size"], hot=hot_keys)
        residuals = joined.groupBy(*state.columns).agg(
            error.alias("error"), slope.alias("slope")
        )
        next_state = stage(
            residuals.withColumns({"tilt": tilt, "low": low, "high": high})
        )
        if next_state.filter(F.abs("error") > TOLERANCE).isEmpty():
            return next_state.select("origin", "source_size", "target", "tilt")
        state = next_state.drop("error", "slope")
    raise ArithmeticError(f"Entropy balancing didn't converge in {MAX_STEPS} steps")


def _with_cutoffs(
    tilts: DataFrame,
    doc_sizes: DataFrame,
    max_copies: int,
    hot_keys: DataFrame,
    stage: Transform,
) -> DataFrame:
    """Add the priority `cutoff` below which documents are rounded up to best match each source's target.

    Uses radix selection: each pass determines one digit of the cutoff from a histogram of that
    digit, so a source's documents are never sorted or collected.
    """
    plan = tilts.withColumn("cutoff", lit(0).cast("long"))
    for shift in range(PRIORITY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        rates = salted_join(
            doc_sizes, plan, ["origin"], ["draw"], hot=hot_keys
        ).withColumn("rate", _sampling_rate(max_copies))
        bin_index = shiftright(_sampling_priority() - col("cutoff"), shift)
        is_candidate = bin_index.between(0, (1 << DIGIT_BITS) - 1) & (
            col("rate") > floor("rate")
        )
        allocated_size = (floor("rate") + (bin_index < 0).cast("int")) * col("size")
        bins = collect_list(when(isnotnull("digit"), struct("digit", "mass")))
        digit = _first_bin_over_budget(
            sort_array(bins), col("target") - F.sum("settled"), 1.0 if shift else 0.5
        )
        plan = stage(
            rates.groupBy(*plan.columns, when(is_candidate, bin_index).alias("digit"))
            .agg(F.sum("size").alias("mass"), F.sum(allocated_size).alias("settled"))
            .groupBy(*plan.columns)
            .agg(
                least(
                    col("cutoff") + shiftleft(digit, shift), lit(1 << PRIORITY_BITS)
                ).alias("next")
            )
            .select(*tilts.columns, col("next").alias("cutoff"))
        )
    return plan


def _first_bin_over_budget(bins: Column, budget: Column, min_fraction: float) -> Column:
    """Return the digit of the first bin where the remaining budget is below `min_fraction` of its mass."""

    def consume_bin(acc: Column, bin_: Column) -> Column:
        is_over_budget = acc["left"] < bin_["mass"] * min_fraction
        stop_digit = coalesce(acc["stop"], when(is_over_budget, bin_["digit"]))
        return struct(
            (acc["left"] - bin_["mass"]).alias("left"), stop_digit.alias("stop")
        )

    initial = struct(budget.alias("left"), lit(None).cast("long").alias("stop"))
    return coalesce(aggregate(bins, initial, consume_bin)["stop"], lit(1 << DIGIT_BITS))


def _sampling_priority() -> Column:
    """Return a document's Pareto sampling priority for an extra copy; lower values are selected first.

    Selecting in this order rounds each document up with probability close to the fractional part of
    its rate (Rosén, "On sampling with probability proportional to size", 1997). A document with an
    integer rate is never below the cutoff.
    """
    fraction = col("rate") - floor("rate")
    uniform = (shiftrightunsigned("draw", 12) + 0.5) / float(1 << 52)
    numerator = uniform * (1 - fraction)
    return floor(
        numerator / (numerator + fraction * (1 - uniform)) * (1 << PRIORITY_BITS)
    )


def _sampling_rate(max_copies: int) -> Column:
    boundary_rate = F.round(try_divide("target", "source_size"))
    rate = coalesce(max_copies * _logistic(_log_odds(max_copies)), boundary_rate)
    return when(col("size") > 0, rate).otherwise(0.0)


def _log_odds(max_copies: int) -> Column:
    return _base_log_odds(max_copies) + col("tilt") * col("size")


def _base_log_odds(max_copies: int) -> float:
    """Return the log-odds for a sampling rate of 1, or of 0.5 when `max_copies` is 1."""
    return -math.log(max(max_copies - 1, 1))


def _logistic(value: Column) -> Column:
    return 1 / (1 + exp(-value))
