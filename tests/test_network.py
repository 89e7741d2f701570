"""Compare co-occurrence counts and graph algorithms with brute-force results."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stacktide.operators import co_use, graph
from stacktide.plans import network
from stacktide.plans.network_sql import TOOL_PAIRS
from stacktide.plans.shared_sql import MENTIONS
from tests.awkward import signal
from tests.support import (
    collect_dicts,
    make_df,
    run_sql,
    sample_dir,
    collect_sorted_tuples,
)


def make_edges_df(spark, edges):
    rows = [{"node": a, "other": b, "weight": weight} for a, b, weight in edges]
    return make_df(spark, "node string, other string, weight bigint", rows)


def make_signals_df(spark, tool_sets):
    rows = [
        signal(tools=[*tools, *tools[:1], None], repo_name=str(n))
        for n, tools in enumerate(tool_sets)
    ]
    return make_df(
        spark,
        "tech_signals",
        rows + rows[:2] + [signal(tools=tool_sets[0], repo_name=None)],
    )


def modularity(edges, community_by_node) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community_by_node[a]] += weight
        volumes[community_by_node[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community_by_node[a] == community_by_node[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("large_sets", [4, 200])
def test_pair_counts_are_exact_with_large_tool_sets(spark, large_sets):
    rng = random.Random(1)
    tool_names = [f"t{n}" for n in range(60)]
    tool_sets = [
        rng.sample(tool_names, 30 if large_sets < 10 else 9) for _ in range(large_sets)
    ]
    tool_sets += [rng.sample(tool_names, 4) for _ in range(150)]
    counts = Counter(
        pair for tools in tool_sets for pair in combinations(sorted(tools), 2)
    )
    pairs_df = co_use.tool_pairs(make_signals_df(spark, tool_sets), block_size=4)
    assert collect_sorted_tuples(pairs_df, "tool_a", "tool_b", "repos") == sorted(
        (*p, n) for p, n in counts.items() if n >= 3
    )


def test_pairs_in_many_large_sets_are_counted_without_enumeration(spark, monkeypatch):
    large_sets = [[f"t{family}.{n}" for n in range(20)] for family in range(100)] * 2
    captured_dfs = []
    original_listed_pairs = co_use.listed_pairs
    monkeypatch.setattr(
        co_use,
        "listed_pairs",
        lambda *args: captured_dfs.append(original_listed_pairs(*args))
        or captured_dfs[0],
    )
    pairs_df = co_use.tool_pairs(
        make_signals_df(spark, large_sets + [tools[:2] for tools in large_sets[:100]]),
        block_size=4,
    )
    assert collect_sorted_tuples(pairs_df, "tool_a", "tool_b", "repos") == sorted(
        (*tools[:2], 3) for tools in large_sets[:100]
    )
    assert captured_dfs[0].count() == 100


def test_frequent_stacks_meet_minimum_support(spark):
    rng = random.Random(2)
    tool_sets = [rng.sample("abcdefgh", rng.randint(1, 7)) for _ in range(60)]
    counts = Counter(
        c
        for tools in tool_sets
        for size in (2, 3, 4)
        for c in combinations(sorted(tools), size)
    )
    stacks_df = co_use.find_frequent_stacks(make_signals_df(spark, tool_sets), one_in=6)
    expected = sorted(
        (list(stack), len(stack), n, n / 60) for stack, n in counts.items() if n >= 10
    )
    assert collect_sorted_tuples(stacks_df) == expected
    assert {size for _, size, _, _ in expected} == {2, 3, 4}


def test_pagerank_matches_exact_solution_with_sharded_hub(spark):
    edges = [("hub", f"leaf{n}", n + 1) for n in range(12)] + [
        ("leaf0", "tail", 50),
        ("x", "y", 3),
    ]
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for a, b, weight in edges:
        weights[nodes.index(a), nodes.index(b)] = weights[
            nodes.index(b), nodes.index(a)
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    exact_ranks = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    ranks = collect_sorted_tuples(
        graph.pagerank(make_edges_df(spark, edges), slice_links=1)
    )
    assert [(node, degree) for node, degree, _ in ranks] == list(
        zip(nodes, (weights > 0).sum(axis=0))
    )
    assert [rank for _, _, rank in ranks] == pytest.approx(exact_ranks, rel=1e-3)
    assert sum(rank for _, _, rank in ranks) == pytest.approx(1, abs=1e-9)


def test_connected_components_converge_on_long_chains(spark):
    edges = [(f"a{n:03}", f"a{n + 1:03}", 1) for n in range(60)] + [("b0", "b1", 1)]
    components = {}
    for node, component in graph.find_connected_components(
        make_edges_df(spark, edges)
    ).collect():
        components.setdefault(component, []).append(node[0])
    assert sorted(components.values()) == [["a"] * 61, ["b"] * 2]


def test_communities_have_higher_modularity_than_categories(spark):
    input_dir = sample_dir("sf0.01")
    edges = [
        (row["tool_a"], row["tool_b"], row["repos"])
        for row in run_sql(TOOL_PAIRS, input_dir)
    ]
    tools = collect_dicts(network.tool_communities(spark, input_dir))
    assert sorted(row["tool"] for row in tools) == sorted(
        {node for edge in edges for node in edge[:2]}
    )

    community_by_tool = {row["tool"]: row["community"] for row in tools}
    assert all(
        community <= tool and community_by_tool[community] == community
        for tool, community in community_by_tool.items()
    )
    categories_sql = f"""SELECT tool, category FROM {MENTIONS} WHERE category IS NOT NULL
                GROUP BY ALL ORDER BY count(*), category DESC"""
    category_by_tool = {
        row["tool"]: row["category"] for row in run_sql(categories_sql, input_dir)
    }
    assert all(row["category"] == category_by_tool[row["tool"]] for row in tools)
    assert (
        modularity(edges, community_by_tool) > modularity(edges, category_by_tool) + 0.1
    )


@pytest.mark.parametrize("algorithm", [graph.pagerank, graph.communities])
def test_graph_without_edges(spark, algorithm):
    assert algorithm(make_edges_df(spark, [])).count() == 0
