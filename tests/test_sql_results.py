"""Check that each query with a reference SQL implementation returns the same rows as that SQL."""

import importlib
import importlib.util

import pytest

from stacktide.plans.index import all_queries
from tests.support import assert_same_rows, run_sql

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


def assert_query_matches_sql(spark, name: str, data_dir: str) -> list[dict]:
    expected = run_sql(get_reference_sql(name), data_dir)
    assert_same_rows(QUERIES[name](spark, data_dir), expected)
    return expected


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(spark, data_dir, name):
    assert assert_query_matches_sql(
        spark, name, data_dir
    ), "the tables give this query nothing to return"


@pytest.mark.parametrize(
    "name",
    [
        "category_drilldown",
        "radar_matrix",
        "listing_turnover",
        "snapshot_file_inventory",
        "extract_force_all_days",
        "provider_failover",
        "label_with_prompt_cache",
        "tool_pairs",
    ],
)
def test_large_input_optimizations_preserve_results(spark, data_dir, as_if_large, name):
    assert_query_matches_sql(spark, name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "category_momentum",
        "publish_dashboard_tables",
        "enrichment_report",
        "signal_store_summary",
        "audit_signal_store",
        "extract_until_bad_day",
        "read_snapshot_folder",
        "replace_days",
        "stream_repo_spells",
        "tool_ecosystems",
    ],
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_query_matches_sql(spark, name, empty_dir)
