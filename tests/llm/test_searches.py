"""Tests comparing Hamming search and graph search with brute-force k-NN."""

import math
import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from stacktide.llm import graph_search, queries
from stacktide.llm.graph_search import measure_recall, search
from stacktide.llm.hamming_search import nearest_codes
from stacktide.llm.neighbour_graph import DEGREE, build_graph
from tests.llm.samples import embeddings, with_conflicting_columns
from tests.support import make_df, read_rows, sample_dir, collect_sorted_tuples


def brute_force_knn(
    vectors: dict, query_vectors: dict, distance_fn, k: int = 10
) -> list[tuple]:
    return [
        (query_id, rank, vec_id, distance)
        for query_id, query in sorted(query_vectors.items())
        for candidates in [
            sorted(
                (distance_fn(query, vector), n)
                for n, vector in vectors.items()
                if n != query_id
            )
        ]
        for rank, (distance, vec_id) in enumerate(candidates[:k], 1)
    ]


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


def differing_bits(one: list[int], other: list[int]) -> int:
    return sum(((a ^ b) % 2**64).bit_count() for a, b in zip(one, other))


def make_codes_df(spark, rows):
    code_rows = [{"vec_id": vec_id, "code": code} for vec_id, code in rows]
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, code array<bigint>", code_rows)
    )


def load_sample_vectors(data_dir: str) -> tuple[dict, dict]:
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(data_dir, "embeddings")
    }
    return vectors, {
        vec_id: vector for vec_id, vector in vectors.items() if vec_id % 100 == 0
    }


def normalize_vectors(points: np.ndarray) -> dict:
    return dict(
        enumerate(
            (points / np.linalg.norm(points, axis=1, keepdims=True))
            .astype("f4")
            .tolist()
        )
    )


def test_hamming_search_is_exact_with_ties_duplicates_and_edge_cases(
    spark, as_if_large
):
    rng = random.Random(1)
    codes = {n: [rng.getrandbits(64) - 2**63, rng.getrandbits(16)] for n in range(300)}
    codes |= {n: codes[0] for n in range(300, 450)} | {
        n: [codes[1][0], n] for n in range(450, 500)
    }
    edge_cases = [
        (None, [1, 2]),
        (900, None),
        (901, [1]),
        (902, [1, None]),
        (5, codes[5]),
        (6, [2**63 - 1, 0]),
    ]
    query_codes = {n: codes[n] for n in (0, 1, 2, 440)} | {1000: [0, 0]}
    result = nearest_codes(
        make_codes_df(spark, [*codes.items(), *edge_cases]),
        make_codes_df(spark, [*query_codes.items(), *edge_cases[:4]]),
        80,
    )
    assert collect_sorted_tuples(result) == brute_force_knn(
        codes, query_codes, differing_bits
    )


def test_hamming_search_returns_all_candidates_when_fewer_than_k(spark):
    codes_df = make_codes_df(spark, [(1, [0b0000]), (2, [0b1111])])
    empty_df = make_codes_df(spark, [])
    assert collect_sorted_tuples(nearest_codes(codes_df, codes_df, 4)) == [
        (1, 1, 2, 4),
        (2, 1, 1, 4),
    ]
    assert (
        collect_sorted_tuples(nearest_codes(empty_df, codes_df, 1))
        == collect_sorted_tuples(nearest_codes(codes_df, empty_df, 4))
        == []
    )


def test_hamming_query_compares_signs(spark):
    data_dir = sample_dir("sf0.001")
    expected = brute_force_knn(
        *load_sample_vectors(data_dir),
        lambda one, other: sum((a > 0) != (b > 0) for a, b in zip(one, other))
    )
    assert (
        collect_sorted_tuples(queries.hamming_neighbours(spark, data_dir)) == expected
    )


def test_graph_search_in_tight_clusters_with_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(2)
    centres = 100 * rng.normal(size=(4, 12))
    vectors = {
        n: (centres[n % 4] + rng.normal(size=12) * 0.1 ** (n % 4)).tolist()
        for n in range(1200)
    }
    vectors |= {n: vectors[0] for n in range(1200, 1800)}
    invalid_vectors = [
        None,
        [],
        [0.0] * 12,
        [1.0],
        *[[value] + [1.0] * 11 for value in (None, math.nan, -math.inf)],
    ]
    edge_cases = [*enumerate(invalid_vectors, 5000), (None, vectors[1])]
    query_vectors = {n: vectors[n] for n in (*range(20), 1700)} | {
        9000 + n: centres[n].tolist() for n in range(4)
    }
    graph = build_graph(
        embeddings(spark, [*vectors.items(), *edge_cases, (3, vectors[3])]), degree=12
    )
    assert graph.nodes.agg(F.count("*"), F.max(size("links")) <= 36).first() == (
        1200,
        True,
    )

    queries_df = embeddings(spark, [*query_vectors.items(), *edge_cases])
    # Disable beam widening and the full-scan fallback for low recall so they cannot mask a poor graph.
    result = search(graph, queries_df, beam_width=40, min_recall=0)
    actual = collect_sorted_tuples(result)
    expected = brute_force_knn(vectors, query_vectors, math.dist)
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.95
    assert [row for row in actual if row[0] == 1700] == [
        row for row in expected if row[0] == 1700
    ]
    top_five = [row for row in actual if row[1] <= 5]
    assert measure_recall(graph, queries_df, result.filter("rank <= 5")) == recall(
        top_five, expected
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_graph_search_returns_all_candidates_when_fewer_than_k(spark, count):
    vectors = {n: [1.0, float(n)] for n in range(count)}
    vectors_df = embeddings(spark, vectors.items())
    assert collect_sorted_tuples(
        search(build_graph(vectors_df), vectors_df)
    ) == brute_force_knn(vectors, vectors, math.dist)


def test_graph_search_widens_beam_when_recall_is_low(spark):
    vectors = normalize_vectors(np.random.default_rng(3).normal(size=(4700, 64)))
    query_vectors = {n: vectors.pop(n) for n in range(4000, 4700)}
    graph = build_graph(embeddings(spark, vectors.items()), degree=16, max_steps=0)
    actual = collect_sorted_tuples(
        search(graph, embeddings(spark, query_vectors.items()), beam_width=22)
    )
    expected = brute_force_knn(vectors, query_vectors, math.dist)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    # Recall below 1 shows that the search did not fall back to a full scan.
    assert 0.9 < recall(actual, expected) < 1


def test_graph_search_falls_back_to_full_scan_when_recall_stays_low(spark, monkeypatch):
    monkeypatch.setattr(graph_search, "SCAN_QUERIES", 40)
    vectors = {n: [1.0, float(n // 2)] for n in range(600)}
    vectors_df = embeddings(spark, vectors.items())
    graph = build_graph(vectors_df, max_steps=0)
    edgeless_graph = replace(
        graph, nodes=graph.nodes.withColumn("links", F.slice("links", 1, 0))
    )
    assert collect_sorted_tuples(search(edgeless_graph, vectors_df)) == brute_force_knn(
        vectors, vectors, math.dist
    )


def test_near_duplicate_clusters_are_linked_to_other_clusters(spark):
    rng = np.random.default_rng(4)
    centres = np.repeat(rng.normal(size=(150, 64)), [6, 7, 8, 9, 10] * 30, axis=0)
    vectors = normalize_vectors(centres + 1e-5 * rng.normal(size=centres.shape))
    query_vectors = {n: vectors[n] for n in range(0, len(vectors), 7)}
    graph = build_graph(embeddings(spark, vectors.items()))
    actual = collect_sorted_tuples(
        search(graph, embeddings(spark, query_vectors.items()))
    )
    expected = brute_force_knn(vectors, query_vectors, math.dist)
    assert recall(actual, expected) >= 0.95 and [row[:2] for row in actual] == [
        row[:2] for row in expected
    ]
    assert graph.nodes.agg(F.min(size("links"))).first()[0] >= DEGREE


def test_graph_search_fills_in_missing_neighbours(spark):
    rng = np.random.default_rng(5)
    isolated_cluster = -10 + 1e-3 * rng.normal(size=(9, 4))
    vectors = normalize_vectors(
        np.concatenate([isolated_cluster, 10 + rng.normal(size=(200, 4))])
    )
    # Only one query is in the isolated cluster, so overall recall is high even without its last two neighbours.
    query_vectors = {n: vectors[n] for n in range(8, 100)}
    graph = build_graph(embeddings(spark, vectors.items()), degree=8)
    actual = collect_sorted_tuples(
        search(graph, embeddings(spark, query_vectors.items()))
    )
    expected = brute_force_knn(vectors, query_vectors, math.dist)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert np.array(actual[:10]) == pytest.approx(np.array(expected[:10]), 1e-14)


def test_graph_query_has_high_recall_and_exact_distances(spark):
    data_dir = sample_dir("sf0.1")
    vectors, query_vectors = load_sample_vectors(data_dir)
    actual = collect_sorted_tuples(queries.graph_neighbours(spark, data_dir))
    assert (
        len(actual) == 10 * len(query_vectors)
        and recall(actual, brute_force_knn(vectors, query_vectors, math.dist)) >= 0.95
    )
    assert actual == sorted(actual, key=lambda row: (row[0], row[3], row[2]))
    assert [row[3] for row in actual] == pytest.approx(
        [math.dist(*map(vectors.get, row[::2])) for row in actual], 1e-14
    )
