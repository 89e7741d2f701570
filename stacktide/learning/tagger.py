"""Suggest tools for a repository based on the terms in its catalog entry.

There are too many tools to use one class per tool, so the model is a table of association rules.
Each rule estimates the probability that a repository with a given term uses a given tool.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_append, col, count, desc, explode

from stacktide.learning.labels import catalog_terms
from stacktide.operators.joins import salted_join
from stacktide.operators.layout import repartition_if_small
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.session import checkpointed

# Added to every repository, so suggestions fall back to the most common tools if no other term matches.
WILDCARD_TERM = ""
# Pseudocount added to each term's repository count, so one example can't produce a high-confidence rule.
SMOOTHING_COUNT = 3


def fit_tagger(catalog: DataFrame, tool_sets: DataFrame, top_n: int = 3) -> DataFrame:
    """Learn `(term, tool, chance)` association rules from the catalog repositories that have a tool set.

    A tool is scored by its highest-confidence rule, so only the `top_n` rules per term can affect
    the suggestions. The rest are pruned.
    """
    tagged_repos = repartition_if_small(catalog).join(
        tool_sets.select("repo_name").distinct(), "repo_name", "left_semi"
    )
    repo_terms = checkpointed(tagged_repos.select("repo_name", _terms().alias("terms")))
    term = explode("terms").alias("term")
    doc_frequencies = (
        repo_terms.select(term).groupBy("term").agg(count("*").alias("holders"))
    )
    tool_terms = salted_join(
        repartition_if_small(tool_sets), repo_terms, ["repo_name"], ["tool"], "inner"
    )
    cooccurrences = tool_terms.select(term, "tool").groupBy("term", "tool").count()
    return (
        get_top_n_per_group(cooccurrences, ["term"], [desc("count"), "tool"], top_n)
        .join(doc_frequencies, "term")
        .select(
            "term",
            "tool",
            (col("count") / (col("holders") + SMOOTHING_COUNT)).alias("chance"),
        )
    )


def suggest_tools(catalog: DataFrame, rules: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` highest-scoring tools per repository, with a 1-based rank in `place`."""
    terms = repartition_if_small(catalog).select(
        "repo_name", explode(_terms()).alias("term")
    )
    tool_scores = (
        salted_join(terms, rules, ["term"], ["repo_name"], "inner")
        .groupBy("repo_name", "tool")
        .agg(F.max("chance").alias("chance"))
    )
    top_tools = get_top_n_per_group(
        tool_scores, ["repo_name"], [desc("chance"), "tool"], top_n
    )
    return top_tools.select("repo_name", "place", "tool")


def _terms() -> Column:
    return array_append(catalog_terms(), WILDCARD_TERM)
