"""Lightweight surrogate classifiers trained on the language model's existing labels."""

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    concat_ws,
    datediff,
    greatest,
    lit,
    when,
)

from stacktide.functions.scores import mode_from_counts
from stacktide.functions.text import words
from stacktide.learning.classifier import Classifier
from stacktide.schemas import CATEGORIES, MATURITY_TIERS
from stacktide.session import materialize

# Sentinel below every valid age and count, so a decision tree can split on missing values.
UNKNOWN_LABEL = -1.0


def catalog_terms() -> Column:
    """Return the distinct words in a catalog row's text, plus its language as a single term."""
    text = concat_ws(" ", "repo_name", "description", "topics")
    return array_append(words(text), concat_ws("=", lit("language"), "language"))


def build_category_classifier() -> Classifier:
    """Build a logistic regression over hashed terms, so model size doesn't grow with the vocabulary."""
    hashing_tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14)
    regression = LogisticRegression(
        regParam=5e-4, standardization=False, maxIter=30, tol=1e-3
    )
    return Classifier(CATEGORIES, {"terms": catalog_terms()}, [hashing_tf, regression])


def build_maturity_classifier() -> Classifier:
    """Build a decision tree over a repository's age and stars as of its last catalog check."""
    age = when(
        col("created").isNotNull(), greatest(datediff("checked_on", "created"), lit(0))
    )
    features = {
        "age": age,
        "stars": col("stars_total"),
        "pace": col("stars_total") / (age + 1),
    }
    inputs = {
        name: coalesce(expr, lit(UNKNOWN_LABEL)) for name, expr in features.items()
    }
    tree = DecisionTreeClassifier(maxDepth=5, maxBins=64, minInstancesPerNode=5, seed=0)
    return Classifier(
        MATURITY_TIERS,
        inputs,
        [VectorAssembler(inputCols=list(inputs), outputCol="features"), tree],
    )


def predict_missing_labels(
    classifier: Classifier,
    catalog: DataFrame,
    signals: DataFrame,
    label_col: str,
    model_path: str,
) -> DataFrame:
    """Train on the repositories labelled in `signals`, and predict labels for the rest of the catalog.

    A repository's training label is its most frequent label among the classifier's classes. The
    model is saved to `model_path` and reloaded for prediction.
    """
    known_labels = materialize(
        signals.filter(col(label_col).isin(*classifier.classes))
        .groupBy("repo_name", label_col)
        .count()
        .groupBy("repo_name")
        .agg(mode_from_counts(label_col, "count").alias(label_col)),
        "known-labels",
    )
    classifier.fit(catalog.join(known_labels, "repo_name"), label_col, model_path)
    return classifier.predict(
        catalog.join(known_labels, "repo_name", "left_anti"), model_path
    )
