"""Compare the momentum tables with hand-calculated results for a small time series."""

import math
from datetime import date
from pathlib import Path

import pytest

from stacktide.jobs.publish import DashboardView, publish_dashboard
from stacktide.operators import panels
from stacktide.operators.momentum import (
    category_momentum,
    daily_tallies,
    compute_momentum_from_aggregates,
    tool_momentum,
    with_momentum_score,
)
from stacktide.operators.series import count_daily_appearances
from tests.awkward import signal
from tests.support import collect_dicts, make_df, collect_sorted_tuples

AS_OF = date(2024, 3, 31)
SERIES = [
    ("2024-03-31", 10, "Data", ["spark", "sql"], "growing"),
    ("2024-03-24", 20, "Data", ["spark"], "growing"),
    ("2024-03-23", 31, "Data", ["spark"], "mainstream"),
    ("2024-03-31", 4, "Data", ["spark"], "emerging"),
    ("2024-03-01", 5, "Data", ["sql"], "growing"),
    ("2024-02-29", 6, "Data", ["sql"], "declining"),
    ("2024-03-30", 7, "Web", ["spark", "spark"], "emerging"),
    ("2024-01-01", 1, "Web", ["perl"], "declining"),
    ("2023-12-31", 9, "Web", ["perl"], "declining"),
    ("2024-03-10", 2, "DevOps", ["go"], "mainstream"),
    ("2024-03-11", 3, "DevOps", ["go"], "emerging"),
    ("2024-04-01", 8, "Web", ["Spark"], "emerging"),
    ("2024-03-31", 99, "Other", [], "growing"),
]
EXPECTED_RANKING = [
    ("spark", "Web", "emerging", 2, 7.0, 2, 2, 4.3),
    ("Spark", "Web", "emerging", 1, 8.0, 1, 1, 4.3),
    ("spark", "Data", "growing", 4, 16.3, 3, 4, 3.23),
    ("sql", "Data", "growing", 3, 7.0, 1, 2, 2.15),
    ("go", "DevOps", "emerging", 2, 2.5, 0, 2, 0.0),
    ("perl", "Web", "declining", 1, 1.0, 0, 0, None),
]


@pytest.fixture(scope="module")
def signals(spark):
    rows = [
        signal(
            date.fromisoformat(day),
            tools,
            stars_today=stars,
            category=category,
            maturity=maturity,
        )
        for day, stars, category, tools, maturity in SERIES
    ]
    return make_df(spark, "tech_signals", rows)


def by_way_of_tallies(signals, as_of):
    return compute_momentum_from_aggregates(daily_tallies(signals), as_of)


@pytest.mark.parametrize("compute", [tool_momentum, by_way_of_tallies])
@pytest.mark.parametrize("partitions", [1, 7])
def test_ranking(signals, compute, partitions):
    ranked_df = panels.sort_by_momentum(compute(signals.repartition(partitions), AS_OF))
    assert [tuple(row) for row in ranked_df.collect()] == EXPECTED_RANKING


def test_7_day_window_truncates_30_day_count(signals):
    assert (
        collect_sorted_tuples(tool_momentum(signals, AS_OF, window=7), "momentum_score")
        == [(4.3,)] * 4
    )


def test_score_for_every_pair_of_counts(spark):
    counts_df = spark.range(1, 301).selectExpr(
        "explode(sequence(0, id)) AS last_7d", "id AS last_30d"
    )
    for row in collect_dicts(with_momentum_score(counts_df)):
        scaled_score = row["last_7d"] * 43 / 10 / row["last_30d"] * 100
        assert (
            row["momentum_score"]
            == (math.floor(scaled_score) + (scaled_score % 1 >= 0.5)) / 100
        )


def test_category_means_round_half_to_even(spark):
    scores = {
        "down": [1.0, 1.01],
        "up": [1.01, 1.02],
        "partly": [None, 2.0],
        "never": [None],
    }
    rows = [
        {
            "category": name,
            "maturity": "growing",
            "momentum_score": score,
            "appearances": 1,
        }
        for name, values in scores.items()
        for score in values
    ]
    tools_df = make_df(
        spark,
        "category string, maturity string, momentum_score double, appearances bigint",
        rows,
    )
    assert collect_sorted_tuples(
        category_momentum(tools_df), "category", "momentum_score", "tools"
    ) == [
        ("down", 1.0, 2),
        ("never", None, 1),
        ("partly", 2.0, 2),
        ("up", 1.02, 2),
    ]


def test_radar_excludes_axes_below_threshold(signals):
    assert collect_sorted_tuples(
        panels.radar_matrix(category_momentum(tool_momentum(signals, AS_OF)), 1.0)
    ) == [
        ("emerging", "Data", 1, 1, 0.0),
        ("emerging", "Web", 1, 2, 4.3),
        ("growing", "Data", 2, 1, 2.69),
        ("growing", "Web", 2, 2, 0.0),
    ]


def test_daily_series_is_in_date_order(signals):
    series = count_daily_appearances(signals, "spark", AS_OF).collect()
    assert [(day.day, count) for day, count in series] == [
        (23, 1),
        (24, 1),
        (30, 2),
        (31, 2),
    ]


def test_publishing_overwrites_every_panel(signals, warehouse):
    empty_tables = publish_dashboard(warehouse, DashboardView(AS_OF))
    assert {name: df.count() for name, df in empty_tables.items() if df.count()} == {
        "date_bounds": 1
    }
    assert not Path(warehouse.store.path).exists()

    warehouse.store.append(signals)
    tables = publish_dashboard(
        warehouse, DashboardView(AS_OF, 90, 3.0, 2, "Web", "sql")
    )
    assert collect_sorted_tuples(tables["rising"], "place", "tool") == [
        (1, "spark"),
        (2, "Spark"),
    ]
    assert collect_sorted_tuples(tables["drilldown"], "place", "tool") == [
        (1, "spark"),
        (2, "Spark"),
        (3, "perl"),
    ]
    assert (
        collect_sorted_tuples(tables["series"], "tool", "appearances")
        == [("sql", 1)] * 3
    )
    assert collect_sorted_tuples(tables["date_bounds"]) == [
        (date(2023, 12, 31), date(2024, 4, 1))
    ]
