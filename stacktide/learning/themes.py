"""Discover themes in repository text that are finer-grained than the categories."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    sort_array,
    struct,
    when,
)

from stacktide.functions.scores import mode_from_counts, recency_counts, sum_columns
from stacktide.functions.text import words
from stacktide.operators.co_use import compute_cooccurrence_pairs
from stacktide.operators.graph import find_connected_components
from stacktide.operators.joins import salted_join
from stacktide.operators.layout import repartition_if_small
from stacktide.operators.momentum import with_momentum_score
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.schemas import CATEGORIES
from stacktide.session import checkpointed


def discover_themes(
    signals: DataFrame,
    records: DataFrame,
    as_of: date,
    min_jaccard: float = 0.1,
    max_related: int = 8,
) -> DataFrame:
    """Return each theme's term count (`words`), most frequent category, repository count and momentum.

    A theme is a cluster of topical terms from use cases, descriptions and README snippets. Two terms
    are linked if the Jaccard similarity of their repository sets is at least `min_jaccard`. A theme
    is named after its most frequent term, and the next most frequent are listed in `related`. Each
    repository is assigned to the theme with the highest TF-IDF weight in its texts. Repositories
    without a topical term are grouped under a null `theme`. Momentum is computed from the signals
    of a theme's repositories.
    """
    repos = checkpointed(_aggregate_repo_activity(signals, records, as_of))
    terms = checkpointed(_count_repo_terms(signals, records))
    terms_with_idf = salted_join(
        terms, _select_topical_terms(terms, repos), ["term"], ["repo_name"], "inner"
    )
    # Use integer weights so that sums are order-independent and tie-breaking is deterministic.
    term_weights = checkpointed(
        terms_with_idf.selectExpr(
            "repo_name", "term", "ceil(texts * rarity * 1000) AS weight"
        )
    )
    vocabulary = checkpointed(_cluster_terms(term_weights, min_jaccard))
    assignments = (
        salted_join(term_weights, vocabulary, ["term"], ["repo_name"], "inner")
        .groupBy("repo_name", "group")
        .agg(*sum_columns("weight"))
        .groupBy("repo_name")
        .agg(mode_from_counts("group", "weight").alias("group"))
    )
    top_terms = get_top_n_per_group(
        vocabulary, ["group"], [desc("holders"), "term"], max_related + 1
    )
    sorted_terms = sort_array(collect_list(struct("place", "term")))["term"]
    themes = (
        top_terms.groupBy("group")
        .agg(
            sorted_terms[0].alias("theme"),
            F.slice(sorted_terms, 2, max_related).alias("related"),
        )
        .join(vocabulary.groupBy("group").agg(count("*").alias("words")), "group")
    )
    activity = (
        repos.join(assignments, "repo_name", "left")
        .groupBy("group", "category")
        .agg(count("*").alias("repos"), *sum_columns("last_7d", "last_30d"))
        .groupBy("group")
        .agg(
            mode_from_counts("category", "repos").alias("category"),
            *sum_columns("repos", "last_7d", "last_30d")
        )
    )
    scored = with_momentum_score(themes.join(activity, "group", "right").drop("group"))
    return scored.withColumn("rising", col("momentum_score") > 1)


def _cluster_terms(repo_terms: DataFrame, min_jaccard: float) -> DataFrame:
    """Return each term's repository count (`holders`) and connected component (`group`) in the similarity graph."""
    pairs = compute_cooccurrence_pairs(
        repo_terms.selectExpr("repo_name", "term AS tool")
    ).filter(col("jaccard") >= min_jaccard)
    components = find_connected_components(
        pairs.selectExpr("tool_a AS node", "tool_b AS other", "repos AS weight")
    )
    doc_frequencies = repo_terms.groupBy("term").agg(count("*").alias("holders"))
    return doc_frequencies.join(
        components.toDF("term", "group"), "term", "left"
    ).withColumn("group", coalesce("group", "term"))


def _aggregate_repo_activity(
    signals: DataFrame, records: DataFrame, as_of: date
) -> DataFrame:
    """Return each named repository's most frequent category and recent signal counts, even if it has no signals."""
    valid_category = when(col("category").isin(*CATEGORIES), col("category"))
    return (
        signals.unionByName(records.select("repo_name"), allowMissingColumns=True)
        .filter(col("repo_name") != "")
        .groupBy("repo_name", valid_category.alias("category"))
        .agg(count("*").alias("signals"), *recency_counts(as_of))
        .groupBy("repo_name")
        .agg(
            mode_from_counts("category", "signals").alias("category"),
            *sum_columns("last_7d", "last_30d")
        )
    )


def _count_repo_terms(signals: DataFrame, records: DataFrame) -> DataFrame:
    """Count the distinct `texts` that contain each term, per repository."""
    texts = signals.selectExpr("repo_name", "use_case AS text").union(
        records.select("repo_name", explode(array("description", "readme_snippet")))
    )
    return (
        repartition_if_small(texts.filter(col("repo_name") != "").distinct())
        .select("repo_name", explode(words(col("text"))).alias("term"))
        .groupBy("repo_name", "term")
        .agg(count("*").alias("texts"))
    )


def _select_topical_terms(
    terms: DataFrame,
    repos: DataFrame,
    min_repos: int = 3,
    min_excess_share: float = 0.25,
) -> DataFrame:
    """Return the terms that are overrepresented in a category, with their IDF (`rarity`).

    A term qualifies if a category's share of the repositories containing it exceeds that category's
    overall share by at least `min_excess_share`. Stop words don't qualify, so no language-specific
    stop word list is needed.
    """
    labelled_repos = repos.select("repo_name", "category").dropna()
    # One row per known category.
    category_sizes = (
        labelled_repos.groupBy("category")
        .count()
        .selectExpr(
            "category", "count AS category_repos", "sum(count) OVER () AS all_repos"
        )
    )
    excess_share = expr("count / holders - category_repos / all_repos")
    return (
        salted_join(terms, labelled_repos, ["repo_name"], ["term"], "inner")
        .groupBy("term", "category")
        .count()
        .withColumn("holders", F.sum("count").over(Window.partitionBy("term")))
        .join(broadcast(category_sizes), "category")
        .filter(
            (col("count") >= min_repos)
            & (excess_share >= min_excess_share)
            & col("term").rlike(r"\p{L}")
        )
        .selectExpr("term", "ln(1 + all_repos / holders) AS rarity")
        .distinct()
    )
