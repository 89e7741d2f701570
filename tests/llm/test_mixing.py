"""Tests for source mixing: targets against a reference implementation, plus rate and copy count invariants."""

import math
import random
from collections import Counter

import pytest

from stacktide.llm import queries
from stacktide.llm.mixing import mix_sources, explode_copies
from tests.llm.samples import with_conflicting_columns
from tests.support import (
    collect_dicts,
    make_df,
    read_rows,
    sample_dir,
    collect_sorted_tuples,
)


def reference_targets(
    sizes: Counter, weights: dict, total_ratio: float, max_copies: int
) -> dict:
    capped = {}
    while True:
        uncapped = {
            source: weights.get(source, 0) for source in sizes if source not in capped
        }
        scale = (total_ratio * sizes.total() - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        over_cap = [
            source
            for source, weight in uncapped.items()
            if weight * scale > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= {source: max_copies * sizes[source] for source in over_cap}


def run_mix_sources(spark, rows, weights, *options):
    docs = [dict(zip(("doc_id", "source", "size"), row)) for row in rows]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, source string, size bigint", docs)
    )
    weight_rows = [
        {"source": source, "weight": weight} for source, weight in weights.items()
    ]
    return mix_sources(
        docs, make_df(spark, "source string, weight double", weight_rows), *options
    )


def assert_balanced(
    rows: list[dict], weights: dict, total_ratio: float, max_copies: int
) -> None:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += row["size"] or 0
    for source, target in reference_targets(
        sizes, weights, total_ratio, max_copies
    ).items():
        source_rows = [
            row | {"size": row["size"] or 0} for row in rows if row["source"] == source
        ]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and 0 <= row["rate"] <= max_copies
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target
        )
        sampled_size = sum(row["copies"] * row["size"] for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )


def test_balances_skewed_edge_case_and_nearly_capped_sources(spark, as_if_large):
    rng = random.Random(1)
    sources = rng.choices(
        ["hot", "small", "unweighed", None, ""], [10, 1, 1, 2, 2], k=1500
    )
    rows = [
        (n, source, int(rng.lognormvariate(4, 1.2))) for n, source in enumerate(sources)
    ]
    rows += [
        rows[0],
        (None, "hot", 7),
        (-1, "hot", None),
        (-2, "blank", 0),
        (-3, "giant", 10**5),
        (-4, "giant", 1),
    ]
    weights = {
        "hot": 1,
        "small": 9,
        None: 1,
        "": 0.8,
        "blank": 5,
        "giant": 0.001,
        "absent": 3,
    }
    result = collect_dicts(run_mix_sources(spark, rows, weights, 0.75, 3))
    assert len(result) == len(rows) and all(row["origin"] == "extra" for row in result)
    assert_balanced(result, weights, 0.75, 3)
    hot_rows = [row for row in result if row["source"] == "hot" and row["size"]]
    logit_slopes = [
        math.log(2 * row["rate"] / (3 - row["rate"])) / row["size"] for row in hot_rows
    ]
    assert logit_slopes == pytest.approx([logit_slopes[0]] * len(hot_rows))


def test_copies_are_capped_when_target_exceeds_capacity(spark):
    result = run_mix_sources(
        spark, [(1, "a", 5), (2, "b", 9), (3, "b", 0)], {"a": 1, "b": 2}, 5.0
    )
    assert collect_sorted_tuples(explode_copies(result), "doc_id", "copy") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


def test_empty_table(spark):
    assert run_mix_sources(spark, [], {}).collect() == []


def test_query_uses_no_python_udfs_and_is_deterministic(spark):
    data_dir = sample_dir("sf0.001")
    docs = read_rows(data_dir, "documents")
    result = queries.source_mix(spark, data_dir)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
    rows = [
        (doc["doc_id"], doc["source"], len(doc["text"].encode().split()))
        for doc in docs
    ]
    assert collect_sorted_tuples(result, "doc_id", "source", "size") == sorted(rows)
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted({doc["source"] for doc in docs}))
    }
    assert_balanced(collect_dicts(result), weights, 1.5, 2)
    rerun = run_mix_sources(spark, rows[::-1], weights, 1.5)
    assert collect_sorted_tuples(
        rerun.selectExpr("doc_id", "copies * size")
    ) == collect_sorted_tuples(result, "doc_id", "taken")
