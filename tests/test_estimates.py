"""Compare sketch-based estimates with exact counts."""

import random
from collections import Counter

import pytest

from stacktide.jobs import upkeep
from stacktide.operators import sketches
from stacktide.plans import estimates
from stacktide.plans.shared_sql import MENTIONS
from tests.awkward import signal
from tests.support import (
    TODAY,
    collect_dicts,
    make_df,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)


def test_approx_repos_per_tool_handles_edge_cases(spark, data_dir):
    exact_sql = f"""
    SELECT window_days, tool, count(DISTINCT repo_name) AS repos
    FROM (SELECT *, unnest([7, 30, 90]) AS window_days FROM {MENTIONS})
    WHERE repo_name IS NOT NULL AND scraped_date >= DATE '{TODAY}' - window_days GROUP BY ALL"""

    def index_by_key(rows):
        return {(row["window_days"], row["tool"]): row["repos"] for row in rows}

    estimated = index_by_key(
        collect_dicts(estimates.approx_repos_per_tool(spark, data_dir))
    )
    assert estimated == pytest.approx(
        index_by_key(run_sql(exact_sql, data_dir)), rel=0.05
    )


def test_saved_sketches_stay_small_and_merge_across_days(spark, warehouse):
    signals_df = spark.range(200_000).selectExpr(
        f"date_sub(DATE '{TODAY}', int(id DIV 100000) * 20) AS scraped_date",
        "string(id - id DIV 100000 * 50000) AS repo_name",
        "array('a') AS tools",
    )
    sketches_df = upkeep.sketch_repos(warehouse, signals_df).read()
    assert max(len(row.sketch) for row in sketches_df.collect()) < 9000
    counts = collect_sorted_tuples(
        sketches.estimate_repos_per_tool(sketches_df, TODAY, [7, 30]),
        "window_days",
        "repos",
    )
    assert dict(counts) == pytest.approx({7: 100_000, 30: 150_000}, rel=0.05)


def test_approx_star_quantiles_are_within_rank_tolerance(spark, tmp_path):
    rng = random.Random(3)
    stars = [int(rng.paretovariate(0.7) * 20) % 10**9 + 1 for _ in range(20_000)]
    ignored_rows = [
        signal(stars_today=0),
        signal(stars_today=None),
        signal(None),
        signal(category=None),
    ]
    input_dir = write_tables(
        tmp_path, tech_signals=[signal(stars_today=n) for n in stars] + ignored_rows
    )
    (row,) = estimates.approx_star_quantiles(spark, input_dir).collect()
    assert (row.week_start, row.signals) == (TODAY, len(stars))
    for quantile, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert value in stars
        assert sum(n < value for n in stars) <= (quantile + 0.005) * len(stars)
        assert sum(n <= value for n in stars) >= (quantile - 0.005) * len(stars)


def test_finds_heavy_hitters_in_long_tailed_data(spark):
    mentions = (
        ["hot"] * 20_000
        + [""] * 600
        + ["light"] * 299
        + [f"rare{n}" for n in range(39_101)]
    )
    random.Random(4).shuffle(mentions)
    rows = [
        signal(None, [*mentions[start : start + 10], None])
        for start in range(0, len(mentions), 10)
    ]
    signals_df = make_df(
        spark, "tech_signals", [*rows, signal(category=None)]
    ).repartition(5)
    heavy_hitters = collect_sorted_tuples(
        sketches.find_heavy_hitter_tools(signals_df),
        "tool",
        "mentions",
        "category_mentions",
    )
    assert [(tool, total) for tool, _, total in heavy_hitters] == [
        ("", 60_000),
        ("hot", 60_000),
    ]
    exact_counts = Counter(mentions)
    assert all(
        abs(count - exact_counts[tool]) <= 0.0025 * total
        for tool, count, total in heavy_hitters
    )
