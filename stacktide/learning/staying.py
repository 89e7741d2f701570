"""Predict retention: whether a trending repository will still be listed the next day."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    unix_date,
    zeroifnull,
)

from stacktide.functions.dates import is_in_date_range
from stacktide.functions.scores import WEEK_DAYS
from stacktide.learning.classifier import Classifier
from stacktide.operators.joins import join_on_date
from stacktide.operators.store_checks import get_processed_dates
from stacktide.schemas import REPO_DAY_KEY

FEATURE_COLUMNS = (
    "stars",
    "listings",
    "previous_stars",
    "peak_stars",
    "days_listed",
    "days_this_week",
)


def build_daily_features(signals: DataFrame) -> DataFrame:
    """Return one row per repository and date, with point-in-time `FEATURE_COLUMNS` and the `stayed` label."""
    repo_window = Window.partitionBy("repo_name").orderBy("day_no")
    return (
        signals.dropna(subset=REPO_DAY_KEY)
        .groupBy(*REPO_DAY_KEY)
        .agg(F.max("stars_today").alias("stars"), count("*").alias("listings"))
        .withColumn("day_no", unix_date("scraped_date"))
        .withColumns(
            {
                "previous_stars": lag("stars").over(repo_window),
                "peak_stars": F.max("stars").over(repo_window),
                "days_listed": count("*").over(repo_window),
                "days_this_week": count("*").over(
                    repo_window.rangeBetween(-WEEK_DAYS, -1)
                ),
                "stayed": lead("day_no")
                .over(repo_window)
                .eqNullSafe(col("day_no") + 1),
            }
        )
    )


def build_retention_classifier() -> Classifier:
    """Build a logistic regression over log-transformed features and indicators for positive star counts."""
    inputs = {f"log_{name}": log1p(greatest(name, lit(0))) for name in FEATURE_COLUMNS}
    inputs |= {
        f"has_{name}": zeroifnull(name) > 0 for name in ("stars", "previous_stars")
    }
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    return Classifier(
        (False, True), inputs, [assembler, LogisticRegression(regParam=1e-3, tol=1e-4)]
    )


def predict_retention(
    signals: DataFrame, start_date: date, end_date: date, model_path: str
) -> DataFrame:
    """Return the retention `probability` and actual outcome (`stayed`) per repository and listing date.

    The model is trained on signals through `start_date`, saved to `model_path`, and applied from
    `start_date` to `end_date`. Dates whose next day was never loaded have no known outcome and are
    excluded from training.
    """
    classifier = build_retention_classifier()
    training_signals = signals.filter(col("scraped_date") <= lit(start_date))
    training_dates = get_processed_dates(training_signals).select(
        date_sub("scraped_date", 1).alias("scraped_date")
    )
    classifier.fit(
        join_on_date(build_daily_features(training_signals), training_dates),
        "stayed",
        model_path,
    )
    history = signals.filter(col("scraped_date") <= lit(end_date + timedelta(1)))
    scored = classifier.predict(
        build_daily_features(history).filter(is_in_date_range(start_date, end_date)),
        model_path,
    )
    return scored.select(
        "repo_name", "scraped_date", "stayed", col("chances")[1].alias("probability")
    )
