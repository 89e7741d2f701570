"""Tool co-occurrence analysis. A repository's tool set contains every tool in any of its signals."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from stacktide.functions.scores import (
    MONTH_DAYS,
    mode_from_counts,
    recency_counts,
    sum_columns,
)
from stacktide.operators import graph
from stacktide.operators.joins import salted_join
from stacktide.operators.momentum import (
    explode_tools,
    filter_trailing_window,
    with_momentum_score,
)
from stacktide.operators.ranking import get_top_n_per_group
from stacktide.session import materialize


def tool_sets(signals: DataFrame) -> DataFrame:
    """Materialize one row per distinct repository and tool."""
    repo_tools_df = explode_tools(signals.filter(col("repo_name").isNotNull()))
    return materialize(
        repo_tools_df.select("repo_name", "tool").distinct(), "tool-sets"
    )


def tool_pairs(
    signals: DataFrame, min_repos: int = 3, block_size: int = 128
) -> DataFrame:
    """Return tool pairs found in at least `min_repos` sets, with exact counts, Jaccard index and lift."""
    return compute_cooccurrence_pairs(tool_sets(signals), min_repos, block_size)


def compute_cooccurrence_pairs(
    repo_tools_df: DataFrame, min_repos: int = 3, block_size: int = 128
) -> DataFrame:
    """Compute `tool_pairs` from any materialized, distinct `(repo_name, tool)` rows.

    Enumerating all pairs is quadratic in set size, and frequently listed repositories have very
    large sets. Three optimizations avoid that cost while keeping the result exact:

    - Tools in fewer than `min_repos` sets can't qualify and are pruned.
    - Each tool is skipped in its `min_repos - 1` largest sets, if they exceed one block. A qualifying
      pair is still generated from its smallest set, and the skipped sets are checked with a lookup.
    - Sets are split into blocks of about `block_size` tools, and each pair of blocks is processed
      independently, so no task holds a large set.
    """
    sizes_df = repo_tools_df.groupBy("repo_name").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    sizes_df = materialize(
        sizes_df.withColumn("set_id", monotonically_increasing_id()), "set-sizes"
    )
    sized = materialize(
        salted_join(repo_tools_df, sizes_df, ["repo_name"], ["tool"]).drop("repo_name"),
        "sized-sets",
    )
    candidates_df = listed_pairs(sized, min_repos).groupBy("a", "b").count()
    skipped_sql = "concat(transform(a.skipped, id -> (id, b.tool AS tool)), transform(only_b, id -> (id, a.tool AS tool)))"
    lookups_df = (
        candidates_df.withColumn("only_b", array_except("b.skipped", "a.skipped"))
        .filter(col("count") + size("a.skipped") + size("only_b") >= min_repos)
        .selectExpr(
            "a.tool AS tool_a",
            "b.tool AS tool_b",
            "a.sets AS sets_a",
            "b.sets AS sets_b",
            "count",
            f"inline_outer({skipped_sql}) AS (set_id, tool)",
        )
    )
    return (
        salted_join(
            materialize(lookups_df, "pairs"),
            sized.filter("blocks > 1"),
            ["set_id", "tool"],
            ["tool_a", "tool_b"],
        )
        .groupBy("tool_a", "tool_b", "sets_a", "sets_b")
        .agg((F.max("count") + count("blocks")).alias("repos"))
        .filter(col("repos") >= min_repos)
        .select(
            "tool_a",
            "tool_b",
            "repos",
            expr("repos / (sets_a + sets_b - repos)").alias("jaccard"),
            (
                expr("double(repos)")
                * sizes_df.count()
                / expr("double(sets_a) * sets_b")
            ).alias("lift"),
        )
    )


def listed_pairs(sized: DataFrame, min_repos: int) -> DataFrame:
    """Generate candidate pairs for `compute_cooccurrence_pairs`, one row per set and pair.

    `sized` has one row per `set_id` and `tool`, with the set's number of `blocks`. The output structs
    `a` and `b` each hold a tool, its number of `sets`, and the IDs of its `skipped` sets.
    """
    largest_df = get_top_n_per_group(
        sized.filter("blocks > 1"), ["tool"], [desc("blocks"), "set_id"], min_repos - 1
    )
    tools_df = (
        sized.groupBy("tool")
        .agg(count("*").alias("sets"))
        .filter(col("sets") >= min_repos)
        .join(
            largest_df.groupBy("tool").agg(
                sort_array(collect_list("set_id")).alias("skipped")
            ),
            "tool",
            "left",
        )
        .withColumn("skipped", coalesce("skipped", array()))
    )
    pruned_df = salted_join(sized, tools_df, ["tool"], ["set_id"], "inner").filter(
        "NOT array_contains(skipped, set_id)"
    )
    return _generate_pairs_by_block(pruned_df).select(
        *[col(side).dropFields("block").alias(side) for side in "ab"]
    )


def find_frequent_stacks(
    signals: DataFrame, min_repos: int = 3, one_in: int = 500, max_size: int = 4
) -> DataFrame:
    """Find itemsets of 2 to `max_size` tools in at least `min_repos` sets, with support >= `1 / one_in`.

    As in Apriori, only frequent stacks are extended, one tool at a time. At most `one_in` times the
    mean set size tools can be frequent, which bounds every intermediate array regardless of any
    single set's size. Sets with the same frequent tools are deduplicated and weighted by count.
    """
    repo_tools_df = tool_sets(signals)
    set_count = repo_tools_df.select("repo_name").distinct().count()
    is_frequent = (col("repos") >= min_repos) & (col("repos") * one_in >= set_count)
    items = sort_array(collect_list("tool")).alias("items")

    frequent_tools_df = (
        repo_tools_df.groupBy("tool").agg(count("*").alias("repos")).filter(is_frequent)
    )
    projected_df = (
        salted_join(
            repo_tools_df, frequent_tools_df, ["tool"], ["repo_name"], "left_semi"
        )
        .groupBy("repo_name")
        .agg(items)
        .groupBy("items")
        .agg(F.min("repo_name").alias("repo_name"), count("*").alias("copies"))
        .withColumn("prefix", array().cast("array<string>"))
    )
    itemset_dfs = []
    for _ in range(2, max_size + 1):
        candidates_df = _explode_ordered_pairs(
            materialize(projected_df.filter("size(items) > 1"), "stacks")
        ).selectExpr(
            "repo_name", "copies", "array_append(prefix, a) AS prefix", "b AS tool"
        )
        counts_df = candidates_df.groupBy("prefix", "tool").agg(
            F.sum("copies").alias("repos")
        )
        itemset_dfs.append(counts_df.filter(is_frequent))
        frequent_df = salted_join(
            candidates_df,
            itemset_dfs[-1],
            ["prefix", "tool"],
            ["repo_name"],
            "left_semi",
        )
        projected_df = frequent_df.groupBy("repo_name", "copies", "prefix").agg(items)
    stack = array_append("prefix", col("tool"))
    return reduce(DataFrame.union, itemset_dfs).select(
        stack.alias("stack"),
        size(stack).alias("size"),
        "repos",
        (col("repos") / set_count).alias("support"),
    )


def compute_tool_centrality(pairs_df: DataFrame) -> DataFrame:
    """Return each tool's degree (`neighbours`) and PageRank in the co-occurrence graph."""
    return graph.pagerank(_pairs_to_edges(pairs_df)).toDF(
        "tool", "neighbours", "centrality"
    )


def tool_ecosystems(
    signals: DataFrame, pairs_df: DataFrame, as_of: date, min_jaccard: float = 0.1
) -> DataFrame:
    """Group tools into ecosystems and compute each ecosystem's size and momentum.

    An ecosystem is a connected component of the pairs with a Jaccard index of at least `min_jaccard`.
    """
    strong_pairs_df = pairs_df.filter(col("jaccard") >= min_jaccard)
    components_df = graph.find_connected_components(
        _pairs_to_edges(strong_pairs_df)
    ).toDF("tool", "group")
    counts_df = (
        explode_tools(filter_trailing_window(signals, as_of, MONTH_DAYS))
        .groupBy("tool")
        .agg(*recency_counts(as_of))
    )
    ecosystems_df = (
        components_df.join(counts_df, "tool", "left")
        .fillna(0)
        .groupBy("group")
        .agg(
            F.min("tool").alias("ecosystem"),
            count("*").alias("members"),
            *sum_columns("last_7d", "last_30d"),
        )
    )
    return salted_join(
        components_df, with_momentum_score(ecosystems_df), ["group"], ["tool"]
    ).drop("group")


def detect_tool_communities(signals: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return each paired tool's most frequent `category` and its `community` in the co-occurrence graph."""
    communities_df = graph.communities(_pairs_to_edges(pairs_df)).toDF("tool", "group")
    labels_df = communities_df.groupBy("group").agg(F.min("tool").alias("community"))
    categories_df = (
        explode_tools(signals)
        .groupBy("tool", "category")
        .count()
        .groupBy("tool")
        .agg(mode_from_counts("category", "count").alias("category"))
    )
    labelled_df = salted_join(communities_df, labels_df, ["group"], ["tool"])
    return labelled_df.join(categories_df, "tool").select(
        "tool", "category", "community"
    )


def _pairs_to_edges(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr("tool_a AS node", "tool_b AS other", "repos AS weight")


def _generate_pairs_by_block(members_df: DataFrame) -> DataFrame:
    """Generate each pair `(a, b)` of a set's members exactly once, one pair of blocks at a time."""
    num_blocks = col("blocks")
    member = struct("tool", "sets", "skipped", "block")
    return (
        members_df.withColumn("block", pmod(xxhash64("tool"), num_blocks))
        .withColumn("partner", explode(sequence(lit(0), num_blocks - 1)))
        .groupBy(
            "set_id",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
        )
        .agg(sort_array(collect_list(member)).alias("items"))
        .transform(_explode_ordered_pairs)
        .filter("low = high OR a.block != b.block")
    )


def _explode_ordered_pairs(groups: DataFrame) -> DataFrame:
    """Explode a small `items` array into all pairs `(a, b)` where `a` precedes `b`."""
    return (
        groups.select("*", posexplode("items").alias("index", "a"))
        .withColumn("b", explode(F.slice("items", col("index") + 2, size("items"))))
        .drop("items", "index")
    )
