"""Tests for query plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql.functions import col, desc, expr, lit, spark_partition_id

from stacktide.models.labelers import get_labeler
from stacktide.operators.joins import HOT_KEY_ROWS_SETTING, salted_join
from stacktide.operators.listings import limit_per_listing
from stacktide.operators.momentum import tool_momentum
from stacktide.operators.prompts import build_prompts
from stacktide.operators.ranking import (
    get_latest_per_key,
    with_row_number,
    get_top_n_per_group,
)
from stacktide.operators.snapshots import validate_snapshot_records
from stacktide.plans.index import all_queries
from stacktide.plans.streams import stream_snapshot_folder
from stacktide.session import overridden
from stacktide.sources.deliveries import Deliveries
from stacktide.sources.snapshot_folder import read_snapshots
from stacktide.sources.tables import read_deduplicated_records, read_table
from stacktide.streaming import loads
from tests.awkward import RULES, make_delivery, signal
from tests.support import TODAY, days_ago, make_df, collect_sorted_tuples, write_tables


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_fraction(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where two thirds of the rows have key 0 and a few have a null key."""
    return spark.range(6000).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 5990 THEN id END AS key"
    )


def test_momentum_prunes_partitions_and_columns(spark, warehouse):
    warehouse.store.append(make_df(spark, "tech_signals", [signal()]))
    plan = get_physical_plan(tool_momentum(warehouse.store.read(), TODAY))
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2024-01-30", plan)
    assert "use_case" not in plan and "repo_name" not in plan


def test_date_filters_push_down_through_deduplication(spark, data_dir):
    records_df = read_deduplicated_records(spark, data_dir)
    date_col = col("scraped_date")
    filtered_dfs = {
        "GreaterThanOrEqual": all_queries()["topic_momentum"](spark, data_dir),
        "EqualTo": limit_per_listing(records_df.filter(date_col == lit(TODAY))),
        "LessThan": build_prompts(records_df.filter(date_col < lit(TODAY))),
    }
    for comparison, df in filtered_dfs.items():
        assert re.search(
            rf"PushedFilters: \[[^\]]*{comparison}\(scraped_date", get_physical_plan(df)
        )


def test_single_day_read_lists_only_matching_files(spark, tmp_path):
    (tmp_path / "7").mkdir()
    for days in range(3):
        (tmp_path / f"7/{days_ago(days)}.json").write_text("[]")
    files_df = read_snapshots(spark, str(tmp_path), only_day=TODAY)
    assert len(files_df.inputFiles()) == 1
    assert collect_sorted_tuples(files_df, "feed_id", "file_name") == [
        (7, f"{TODAY}.json")
    ]
    assert read_snapshots(spark, str(tmp_path / "7"), 7, days_ago(9)).isEmpty()


def test_folder_stream_avoids_one_task_per_file(spark, tmp_path, monkeypatch):
    files = [
        make_delivery([{"repo_name": "ada/kiln"}], feed_id=feed_id)
        for feed_id in range(400)
    ]
    data_dir = write_tables(tmp_path, snapshot_files=files, keyword_rules=RULES)
    original_start, started_queries = loads.start, []

    def start_and_record_query(*args):
        started_queries.append(original_start(*args))
        return started_queries[-1]

    monkeypatch.setattr(loads, "start", start_and_record_query)
    with overridden(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "32"}
    ):
        assert stream_snapshot_folder(spark, data_dir).count() == len(files)
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(started_queries[0].runId))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage)
        <= 4 * spark.sparkContext.defaultParallelism
    )


def test_replies_are_not_broadcast(spark, data_dir):
    records_df = validate_snapshot_records(
        Deliveries(read_table(spark, data_dir, "snapshot_files")).unchecked([TODAY])
    )
    assert re.search(
        r"SortMergeJoin \[prompt_key#\d+, _slice",
        get_physical_plan(get_labeler(spark, data_dir)(records_df)),
    )


def test_load_prunes_files_for_other_days(spark, data_dir, tmp_path):
    table_df = Deliveries(read_table(spark, data_dir, "snapshot_files")).unchecked(
        [TODAY]
    )
    assert f"EqualTo(file_name,{TODAY}.json)" in get_physical_plan(table_df)

    for days in range(3):
        (tmp_path / f"{days_ago(days)}.json").write_text("[]")
    folder_df = Deliveries(read_snapshots(spark, str(tmp_path), feed_id=1)).unchecked(
        [TODAY]
    )
    scan = folder_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    assert scan.selectedPartitions().totalNumberOfFiles() == 1


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "-id AS value")
    assert collect_sorted_tuples(
        salted_join(skewed, lookup_df, ["key"], ["id"], how)
    ) == collect_sorted_tuples(skewed.join(lookup_df, "key", how))


@pytest.mark.parametrize("key", ["key", "nullif(key, 0)"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, skewed, as_if_large, key
):
    skewed = skewed.withColumn("key", expr(key))
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS value")
    with overridden(spark, {HOT_KEY_ROWS_SETTING: "50"}):
        assert (
            get_max_partition_fraction(salted_join(skewed, lookup_df, ["key"], ["id"]))
            < 0.4
        )
    assert get_max_partition_fraction(skewed.join(lookup_df, "key", "left")) > 0.66


def test_row_numbering_handles_skewed_groups(skewed, as_if_large):
    numbered_df = with_row_number(skewed, ["key"], [desc("id")])
    expected_df = skewed.selectExpr(
        "row_number() OVER (PARTITION BY key ORDER BY id DESC)", "*"
    )
    assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(expected_df)
    assert (
        get_top_n_per_group(skewed, ["key"], ["id"], 1500).filter("key = 0").count()
        == 1500
    )


def test_large_file_records_are_distributed_across_partitions(spark, as_if_large):
    files_df = make_df(
        spark,
        "snapshot_files",
        [make_delivery([{"repo_name": str(n)} for n in range(2000)])],
    )
    assert get_max_partition_fraction(validate_snapshot_records(files_df)) < 0.4


def test_latest_per_key_applies_group_limit_before_shuffle(skewed):
    plan = get_physical_plan(get_latest_per_key(skewed, ["key"], ["id"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "tool_momentum",
        "radar_matrix",
        "tool_sparklines",
        "mention_bursts",
        "momentum_backtest",
        "recent_top_repos_by_day",
        "parse_search_results",
        "decode_readmes",
        "repair_missed_lookups",
        "assemble_signals",
        "provider_agreement",
    ],
)
def test_query_avoids_python_udfs_and_uses_equi_joins(spark, data_dir, name):
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        get_physical_plan(all_queries()[name](spark, data_dir)),
    )


@pytest.mark.parametrize(
    "name", ["validate_model_replies", "assemble_signals", "decode_readmes"]
)
def test_each_document_is_parsed_once(spark, data_dir, name):
    assert (
        get_physical_plan(all_queries()[name](spark, data_dir)).count("parseJson") == 1
    )
