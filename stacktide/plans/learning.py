"""Queries that train prediction and clustering models on historical signals."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stacktide.functions.scores import WEEK_DAYS
from stacktide.learning import forecast, labels, shapes, staying, tagger, themes
from stacktide.operators.co_use import tool_sets
from stacktide.plans import REPORT_DAY, flat
from stacktide.session import make_staging_path
from stacktide.sources.tables import read_signals, read_table, save_table

# Labellers train on signals before this date. The rest are held out for testing.
TRAINING_END = date(2024, 4, 1)


def learn_category_labeler(
    spark: SparkSession, data_dir: str, before: date = TRAINING_END
) -> DataFrame:
    """Predict a category, with its probability, for each repository without a training label."""
    catalog, train_signals = _read_training_tables(spark, data_dir, before)
    path = make_staging_path(spark, "category-model")
    predictions = labels.predict_missing_labels(
        labels.build_category_classifier(), catalog, train_signals, "category", path
    )
    return predictions.selectExpr(
        "repo_name", "predicted AS category", "array_max(chances) AS probability"
    )


def learn_maturity_labeler(
    spark: SparkSession, data_dir: str, before: date = TRAINING_END
) -> DataFrame:
    """Predict a maturity tier for each repository without a training label."""
    catalog, train_signals = _read_training_tables(spark, data_dir, before)
    path = make_staging_path(spark, "maturity-model")
    predictions = labels.predict_missing_labels(
        labels.build_maturity_classifier(), catalog, train_signals, "maturity", path
    )
    return predictions.selectExpr("repo_name", "predicted AS maturity")


def learn_tool_tagger(
    spark: SparkSession, data_dir: str, before: date = TRAINING_END
) -> DataFrame:
    """Suggest three tools for each repository with no tool mentions in the training data."""
    catalog, train_signals = _read_training_tables(spark, data_dir, before)
    repo_tools = tool_sets(train_signals)
    rules = save_table(
        tagger.fit_tagger(catalog, repo_tools), make_staging_path(spark, "tagger-model")
    )
    untagged = catalog.join(
        repo_tools.select("repo_name").distinct(), "repo_name", "left_anti"
    )
    return tagger.suggest_tools(untagged, rules)


def forecast_tool_mentions(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Forecast each established tool's mentions for the week ending on `as_of`, as of its start."""
    return forecast.forecast_mentions(
        read_signals(spark, data_dir), as_of - timedelta(WEEK_DAYS - 1)
    )


def predict_still_trending(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Predict each listed repository's next-day retention probability for the week before `as_of`."""
    start_date = as_of - timedelta(WEEK_DAYS)
    end_date = as_of - timedelta(1)
    path = make_staging_path(spark, "staying-model")
    return staying.predict_retention(
        read_signals(spark, data_dir), start_date, end_date, path
    )


def cluster_trend_shapes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Group tools into five clusters by their trend shape over the last twelve weeks."""
    return shapes.cluster_shapes(
        shapes.compute_trend_shapes(read_signals(spark, data_dir), as_of)
    ).drop("shape")


def discover_use_case_themes(
    spark: SparkSession, data_dir: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Extract themes from repository text and identify which are trending up."""
    records = read_table(spark, data_dir, "raw_repos")
    return flat(themes.discover_themes(read_signals(spark, data_dir), records, as_of))


def _read_training_tables(
    spark: SparkSession, data_dir: str, before: date
) -> tuple[DataFrame, DataFrame]:
    train_signals = read_signals(spark, data_dir).filter(
        col("scraped_date") < lit(before)
    )
    return read_table(spark, data_dir, "repo_catalog"), train_signals
