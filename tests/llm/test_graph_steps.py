"""Tests for individual neighbour graph build and search steps against reference implementations."""

import math
from collections import defaultdict

import numpy as np
import pytest

from stacktide.llm import graph_search, neighbour_graph
from stacktide.llm.neighbour_graph import Hyperplanes, NeighbourGraph
from stacktide.session import overridden
from tests.support import collect_dicts, make_df, collect_sorted_tuples

CANDIDATES_SCHEMA = (
    "node bigint, others array<bigint>, squares array<float>, before array<bigint>"
)
NODES_SCHEMA = "node bigint, vector array<double>, links array<bigint>"
SEARCH_STATE_SCHEMA = "query_id bigint, wanted array<double>, pending array<bigint>, beam array<struct<distance double, node bigint>>"


def distance(left: list[float], right: list[float]) -> float:
    total = 0.0
    for a, b in zip(left, right):
        total += (a - b) * (a - b)
    return math.sqrt(total)


def test_merges_candidates_across_batches_with_ties_and_duplicates(spark):
    rng = np.random.default_rng(0)
    candidates = [
        {
            "node": node,
            "others": rng.integers(-5, 9, 3).tolist(),
            "squares": (rng.integers(0, 4, 3) / 2).tolist(),
        }
        for node in range(-3, 9)
        for _ in range(node + 4)
    ]
    candidates += [
        {"node": node, "others": [1, 2], "squares": [0.0, 1.0], "before": [1, 2]}
        for node in range(9)
    ]
    expected = defaultdict(dict)
    for squared_distance, neighbour, node in sorted(
        (*pair, c["node"])
        for c in candidates
        for pair in zip(c["squares"], c["others"])
    ):
        expected[node].setdefault(
            neighbour, {"square": squared_distance, "node": neighbour}
        )

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        merged = collect_dicts(
            neighbour_graph._merge_candidates(
                make_df(spark, CANDIDATES_SCHEMA, candidates), 5
            )
        )
    assert sorted(row["node"] for row in merged) == sorted(expected)
    for row in merged:
        assert row["near"] == list(expected[row["node"]].values())[:5]
        assert row["gained"] == sum(
            row["node"] < 0 or entry["node"] not in (1, 2) for entry in row["near"]
        )


@pytest.mark.parametrize("few_visits", [0, 1000])
def test_tiled_visits_compute_exact_query_node_distances(
    spark, monkeypatch, few_visits
):
    for name, value in {
        "PARTY_QUERIES": 4,
        "TILE_NUMBERS": 100,
        "SPLIT_VISITS": 20,
        "FEW_VISITS": few_visits,
    }.items():
        monkeypatch.setattr(graph_search, name, value)
    rng = np.random.default_rng(1)
    links = [None, [], [1, 2]] * 10
    nodes = [
        {"node": n, "vector": rng.normal(size=20).tolist(), "links": links[n]}
        for n in range(30)
    ]
    # Every query except the last visits node 0, and some pending node IDs don't exist.
    pending_lists = [
        [0, *(1 + rng.permutation(40)[:12]).tolist()] for _ in range(9)
    ] + [[]]
    search_states = [
        {
            "query_id": n,
            "wanted": rng.normal(size=20).tolist(),
            "pending": pending_lists[n],
        }
        for n in range(10)
    ]
    expected = []
    for query in search_states:
        max_distance = (
            distance(query["wanted"], nodes[0]["vector"])
            if query["query_id"] % 2
            else math.inf
        )
        query["beam"] = (
            [{"distance": max_distance, "node": 99}] if max_distance < math.inf else []
        )
        for node in nodes:
            if (
                node["node"] in query["pending"]
                and (node_distance := distance(query["wanted"], node["vector"]))
                <= max_distance
            ):
                expected.append(
                    (query["query_id"], node_distance, node["node"], node["links"])
                )

    graph = NeighbourGraph(
        None,
        make_df(spark, NODES_SCHEMA, nodes),
        None,
        Hyperplanes(np.zeros((1, 0, 20)), np.zeros((1, 0))),
    )
    visited_df = graph_search._visit_pending_nodes(
        graph,
        make_df(spark, SEARCH_STATE_SCHEMA, search_states),
        1,
        len(pending_lists),
        sum(map(len, pending_lists)),
    )
    assert sorted(tuple(row.values()) for row in collect_dicts(visited_df)) == sorted(
        expected
    )


def test_equal_vectors_map_to_same_node_ignoring_sign_of_zero(spark):
    vectors = [[-0.0, 1.0], [0.0, 1.0], [-0.0, 1.0], [2.0, 1.0]]
    vectors_df = make_df(
        spark,
        "vec_id bigint, vector array<double>",
        [{"vec_id": n, "vector": vectors[n]} for n in range(4)],
    )
    nodes_df = make_df(
        spark,
        NODES_SCHEMA,
        [{"node": 0, "vector": vectors[1]}, {"node": 3, "vector": vectors[3]}],
    )
    assert collect_sorted_tuples(
        graph_search._get_node_vector_ids(
            NeighbourGraph(vectors_df, nodes_df, None, None), 1
        )
    ) == [(0, 0), (0, 1), (3, 3)]
