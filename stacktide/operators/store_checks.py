"""Signal store statistics and data quality checks for constraints the store doesn't enforce."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    forall,
    isnotnull,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from stacktide.schemas import CATEGORIES, REPO_DAY_KEY, SIGNAL_FIELDS, MATURITY_TIERS


def get_processed_dates(signals: DataFrame) -> DataFrame:
    """Return the distinct non-null `scraped_date` values."""
    return (
        signals.select("scraped_date")
        .filter(col("scraped_date").isNotNull())
        .distinct()
    )


def date_bounds(signals: DataFrame) -> DataFrame:
    """Return one row with `first_day` and `last_day`, both null if there are no dates."""
    return signals.agg(
        F.min("scraped_date").alias("first_day"),
        F.max("scraped_date").alias("last_day"),
    )


def row_count(signals: DataFrame) -> DataFrame:
    """Return one row with the signal count, including duplicates and rows with a null date."""
    return signals.agg(count("*").alias("row_count"))


def summarize_store(signals: DataFrame) -> DataFrame:
    """Return one row with the row count, date range, and stored and missing day counts in that range."""
    span_days = datediff("last_day", "first_day") + 1
    return (
        signals.groupBy("scraped_date")
        .count()
        .agg(
            zeroifnull(F.sum("count")).alias("row_count"),
            count("scraped_date").alias("stored_days"),
            F.min("scraped_date").alias("first_day"),
            F.max("scraped_date").alias("last_day"),
        )
        .withColumn("missing_days", zeroifnull(span_days - col("stored_days")))
    )


def build_row_rules(as_of: date) -> dict[str, Column]:
    """Map each row-level rule name to a condition that is true when a row violates it."""
    constraints = {
        "no_date": col("scraped_date").isNotNull(),
        "future_date": col("scraped_date").isNull()
        | (col("scraped_date") <= lit(as_of)),
        "no_name": col("repo_name") != "",
        "bad_category": col("category").isin(*CATEGORIES),
        "bad_maturity": col("maturity").isin(*MATURITY_TIERS),
        "bad_confidence": col("confidence").between(0, 1),
        "bad_tools": (size("tools") > 0) & forall("tools", isnotnull),
        "no_use_case": col("use_case").isNotNull(),
    }
    return {rule: ~is_valid.eqNullSafe(True) for rule, is_valid in constraints.items()}


def find_rule_violations(signals: DataFrame, as_of: date) -> DataFrame:
    """Return the signals that violate any row-level rule, listing the violated rules in `rules`."""
    violated_rules = [
        when(is_violated, rule) for rule, is_violated in build_row_rules(as_of).items()
    ]
    invalid_signals = signals.filter(coalesce(*violated_rules).isNotNull())
    return invalid_signals.withColumn("rules", array_compact(array(*violated_rules)))


def count_violations(
    signals: DataFrame, violations: DataFrame, as_of: date
) -> DataFrame:
    """Count `violations` per rule and duplicate keys in `signals`, reporting 0 for passing rules."""
    rules = [*build_row_rules(as_of), "repeated_key"]
    duplicate_counts = (
        signals.dropna(subset=REPO_DAY_KEY)
        .groupBy(*REPO_DAY_KEY)
        .count()
        .selectExpr("'repeated_key' AS rule", "count - 1 AS rows")
    )
    zero_counts = signals.sparkSession.range(1).select(explode(lit(rules)), lit(0))
    return (
        duplicate_counts.union(violations.select(explode("rules"), lit(1)))
        .union(zero_counts)
        .groupBy("rule")
        .agg(F.sum("rows").alias("violations"))
    )


def is_rankable() -> Column:
    """Check that a signal has the date, repository name and valid confidence needed for ranking."""
    return (
        col("scraped_date").isNotNull()
        & col("repo_name").isNotNull()
        & col("confidence").between(0, 1).eqNullSafe(True)
    )


def deduplicate_by_confidence(signals: DataFrame) -> DataFrame:
    """Keep the highest-confidence signal per day and repository, with the group size in `copies`.

    The remaining columns break ties, so the result is deterministic across task retries.
    """
    tiebreakers = [
        field for field in SIGNAL_FIELDS if field not in (*REPO_DAY_KEY, "confidence")
    ]
    return (
        signals.filter(is_rankable())
        .groupBy(*REPO_DAY_KEY)
        .agg(
            F.max(struct("confidence", *tiebreakers)).alias("best"),
            count("*").alias("copies"),
        )
        .select(*REPO_DAY_KEY, "best.*", "copies")
        .select(*SIGNAL_FIELDS, "copies")
    )


def compute_daily_coverage(records: DataFrame, signals: DataFrame) -> DataFrame:
    """Reconcile the repositories in the snapshots with those in the store for each day."""
    tagged_keys = records.select(*REPO_DAY_KEY, lit(True).alias("raw")).union(
        signals.filter(col("scraped_date").isNotNull()).select(
            *REPO_DAY_KEY, lit(False)
        )
    )
    in_raw = col("raw")
    in_store = col("stored")
    has_name = col("repo_name").isNotNull()
    only_raw_count = count_if(has_name & ~in_store)
    state = (
        when(~bool_or(in_raw), "no_snapshot")
        .when(~bool_or(in_store), "pending")
        .when(only_raw_count > 0, "partial")
        .otherwise("complete")
    )
    return (
        tagged_keys.groupBy(*REPO_DAY_KEY)
        .agg(bool_or(in_raw).alias("raw"), bool_or(~in_raw).alias("stored"))
        .groupBy("scraped_date")
        .agg(
            count_if(has_name & in_raw & in_store).alias("in_both"),
            only_raw_count.alias("only_raw"),
            count_if(has_name & ~in_raw).alias("only_stored"),
            state.alias("state"),
        )
    )
