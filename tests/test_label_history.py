"""Tests for the stored rows and shuffle plan of the label history build."""

import re

import pyarrow.parquet as pq

from stacktide.jobs.upkeep import update_label_history
from stacktide.operators.repos import daily_labels
from tests.awkward import signal, twice
from tests.support import TODAY, days_ago, make_df, collect_sorted_tuples


def test_initial_build_writes_only_version_rows_and_supports_corrections(
    spark, warehouse
):
    signals = [
        *twice(signal(days_ago(1), category="Web", maturity="growing")),
        signal(days_ago(1), category="Data", maturity="growing"),
        signal(category="Web", maturity="emerging"),
        signal(category="Data", maturity="growing"),
        signal(repo_name="", category="", maturity=""),
        *[
            signal(**{column: None})
            for column in ("scraped_date", "repo_name", "category", "maturity")
        ]
        * 2,
    ]
    expected_versions = [
        ("", 1, "", "", TODAY, None),
        ("ada/kiln", 1, "Web", "growing", days_ago(1), TODAY),
        ("ada/kiln", 2, "Data", "growing", TODAY, None),
    ]
    assert (
        collect_sorted_tuples(
            update_label_history(
                warehouse, make_df(spark, "tech_signals", signals)
            ).read()
        )
        == expected_versions
    )
    assert pq.read_table(warehouse.versions("label_history").folder()).num_rows == len(
        expected_versions
    )

    corrected_history = update_label_history(
        warehouse, make_df(spark, "tech_signals", []), [TODAY]
    )
    assert collect_sorted_tuples(corrected_history.read()) == [
        ("ada/kiln", 1, "Web", "growing", days_ago(1), None)
    ]


def test_daily_labels_shuffle_on_scalar_columns(spark):
    plan = (
        daily_labels(make_df(spark, "tech_signals", [signal()]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(
        r"Exchange hashpartitioning\(scraped_date#\d+, repo_name#\d+, category#\d+, maturity#",
        plan,
    )
