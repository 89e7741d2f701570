"""Tests for shuffle behavior in the scrape job. All markup and payloads are synthetic."""

import re

import pyarrow.parquet as pq

from stacktide.operators.captures import get_latest_captures
from stacktide.operators.lookups import decode_readmes
from stacktide.sources import partitioned, snapshot_archive
from stacktide.sources.tables import read_table
from tests.awkward import make_capture, card, make_payload, readme, record, twice
from tests.support import (
    TODAY,
    make_arrow_table,
    at,
    days_ago,
    collect_dicts,
    make_df,
    collect_sorted_tuples,
)


def find_shuffle_exchanges(df) -> list[str]:
    return re.findall(
        r"\bExchange (\w+)", df._jdf.queryExecution().executedPlan().toString()
    )


def write_and_read_table(spark, base_dir, table_name, rows, num_files):
    (base_dir / f"{table_name}.parquet").mkdir(parents=True)
    for i in range(num_files):
        pq.write_table(
            make_arrow_table(table_name, rows[i::num_files]),
            base_dir / f"{table_name}.parquet/{i}.parquet",
        )
    return read_table(spark, str(base_dir), table_name)


def test_readme_payloads_are_repartitioned_only_with_few_input_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    payloads = [make_payload(readme(b"text"))] * parallelism
    assert (
        find_shuffle_exchanges(
            decode_readmes(
                write_and_read_table(
                    spark, tmp_path / "many", "readme_payloads", payloads, parallelism
                )
            )
        )
        == []
    )
    assert (
        len(
            find_shuffle_exchanges(
                decode_readmes(
                    write_and_read_table(
                        spark, tmp_path / "one", "readme_payloads", payloads, 1
                    )
                )
            )
        )
        == 1
    )


def test_pages_and_searches_are_each_shuffled_once(spark, tmp_path):
    search_body = '{"items": [{"full_name": "by/search"}]}'
    parallelism = spark.sparkContext.defaultParallelism
    pages = [
        *twice(make_capture(card())),
        make_capture(card("old/page"), fetched_at=at(0)),
        make_capture(None, 2),
    ]
    pages += [
        make_capture(card("no/id"), 4, capture_id=None),
        make_capture(card("no/feed"), None),
    ]
    searches = [make_capture(search_body, feed_id) for feed_id in (1, 2, 3, None)]
    latest_df = get_latest_captures(
        write_and_read_table(spark, tmp_path, "trending_pages", pages, parallelism),
        write_and_read_table(spark, tmp_path, "search_results", searches, parallelism),
    )
    assert find_shuffle_exchanges(latest_df) == ["hashpartitioning"] * 2

    def get_repo_names(parsed):
        return parsed and [entry["repo_name"] for entry in parsed["entries"] or []]

    assert sorted(
        (
            (row["feed_id"], get_repo_names(row["page"]), get_repo_names(row["search"]))
            for row in collect_dicts(latest_df)
        ),
        key=str,
    ) == [
        (1, ["ada/kiln"], None),
        (2, [], ["by/search"]),
        (3, None, ["by/search"]),
        (4, ["no/id"], None),
        (None, None, ["by/search"]),
        (None, ["no/feed"], None),
    ]


def test_large_partition_is_split_across_files_without_extra_shuffle(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(snapshot_archive, "SHARE_LISTINGS", 5)
    archive = snapshot_archive.SnapshotArchive(spark, str(tmp_path / "saved"))
    large_day_rows = [
        record(feed_id=feed_id, pos=pos)
        for feed_id in (None, *range(60))
        for pos in (1, 0)
    ]
    small_day_rows = [record(day=days_ago(1), feed_id=feed_id) for feed_id in range(5)]
    uncovered_rows = [record(day=days_ago(2))]

    with monkeypatch.context() as patch:
        patch.delattr(partitioned, "cluster_by")
        archive.save(
            make_df(
                spark, "raw_repos", large_day_rows + small_day_rows + uncovered_rows
            ),
            make_df(spark, "raw_repos", large_day_rows + small_day_rows),
        )
    file_counts = [
        len(list(tmp_path.glob(f"saved/scraped_date={day}/part-*")))
        for day in (TODAY, days_ago(1))
    ]
    assert file_counts[0] > 1 and file_counts[1] == 1

    rerun_rows = [record("new/name", feed_id=None)]
    archive.save(
        make_df(spark, "raw_repos", rerun_rows),
        make_df(spark, "raw_repos", [*rerun_rows, record(feed_id=7)]),
    )
    expected_rows = (
        [row for row in large_day_rows if row["feed_id"] not in (None, 7)]
        + small_day_rows
        + uncovered_rows
        + rerun_rows
    )
    columns = ("feed_id", "scraped_date", "repo_name")
    assert collect_sorted_tuples(
        archive.read(), *columns, "place"
    ) == collect_sorted_tuples(
        make_df(spark, "raw_repos", expected_rows), *columns, "pos"
    )
