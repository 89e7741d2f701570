"""Tests for streaming jobs with out-of-order input and micro-batch replay after a failure."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from stacktide.models.keywords import make_keyword_model_factory
from stacktide.models.labelers import make_model_labeler
from stacktide.operators.momentum import TOOL_KEY
from stacktide.sources.snapshot_folder import stream_snapshots
from stacktide.sources.tables import table_path
from stacktide.sources.versioned import MergeOnReadTable
from stacktide.streaming import answers, captures, loads, trends
from stacktide.streaming.runner import start, stream_table
from tests.awkward import (
    RULES,
    make_batch,
    make_capture,
    card,
    make_delivery,
    label,
    make_payload,
    record,
    reply,
    signal,
)
from tests.support import TODAY, at, days_ago, make_df, collect_sorted_tuples


@pytest.fixture
def run(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that runs a job on early and late inputs, each mapping table names to rows.

    The first attempt at the late micro-batch fails after all its writes but before Spark commits it
    to the checkpoint, so the restarted query replays the same batch.
    """
    input_dir = str(tmp_path / "inbox")
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, apply_batch):
        def apply_then_fail(batch_df, batch_id):
            apply_batch(batch_df, batch_id)
            raise OSError("power cut")

        return original_foreach_batch(writer, apply_then_fail)

    def run_job(job, early: dict, late: dict):
        def process_available():
            job(
                *[stream_table(spark, input_dir, name) for name in early], warehouse
            ).awaitTermination()

        def append_inputs(tables):
            for name, rows in tables.items():
                make_df(spark, name, rows).coalesce(1).write.mode("append").parquet(
                    table_path(input_dir, name)
                )

        append_inputs(early)
        process_available()
        append_inputs(late)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            process_available()
        process_available()
        (checkpoint_dir,) = Path(warehouse.path("progress")).iterdir()
        assert sorted(file.name for file in checkpoint_dir.glob("commits/[0-9]")) == [
            "0",
            "1",
        ]

    return run_job


def test_stream_refresh_keeps_latest_version_of_each_file(spark, run, warehouse):
    def make_snapshot_file(feed_id, hours, *owners):
        return make_delivery(
            [{"repo_name": f"{owner}/kiln"} for owner in owners],
            feed_id=feed_id,
            arrived_at=at(hours),
        )

    corrupted_file_name = f"{days_ago(1)}.json"
    early = [
        make_snapshot_file(1, 1, "old", "old"),
        make_snapshot_file(2, 5, "newer"),
        make_snapshot_file(3, 1, "kept"),
    ]
    early.append(make_delivery([{"repo_name": "kiln"}], corrupted_file_name))
    late = [
        make_snapshot_file(1, 2, "rewritten"),
        make_snapshot_file(2, 4, "overtaken"),
        make_delivery("[cut", corrupted_file_name, arrived_at=at(2)),
    ]
    labeler = make_model_labeler(
        make_keyword_model_factory(make_df(spark, "keyword_rules", RULES))
    )
    run(
        partial(loads.stream_refresh, labeler=labeler),
        {"snapshot_files": early},
        {"snapshot_files": late},
    )
    stored = collect_sorted_tuples(warehouse.store.read(), "repo_name")
    assert stored == [("kept/kiln",), ("newer/kiln",), ("rewritten/kiln",)]
    assert collect_sorted_tuples(warehouse.quarantine(), "scraped_date", "fault") == [
        (days_ago(1), "file")
    ]


def test_stream_refresh_preserves_rows_from_other_writers(spark, run, warehouse):
    imported = [
        signal(day, repo_name="imported") for day in (TODAY, TODAY, days_ago(1))
    ]
    warehouse.store.append(make_df(spark, "tech_signals", imported))
    early = [
        make_delivery([{"repo_name": "withdrawn/kiln"}], arrived_at=at(1)),
        make_delivery([], f"{days_ago(1)}.json"),
    ]
    late = [
        make_delivery([], arrived_at=at(2)),
        make_delivery([{"repo_name": "new/kiln"}], feed_id=2),
    ]
    labeler = make_model_labeler(
        make_keyword_model_factory(make_df(spark, "keyword_rules", RULES))
    )
    run(
        partial(loads.stream_refresh, labeler=labeler),
        {"snapshot_files": early},
        {"snapshot_files": late},
    )
    assert collect_sorted_tuples(warehouse.store.read(), "repo_name") == [
        ("imported",)
    ] * 3 + [("new/kiln",)]


def test_snapshot_stream_respects_max_files_per_trigger(spark, warehouse, tmp_path):
    (tmp_path / "raw").mkdir()
    for days in range(5):
        (tmp_path / f"raw/{days_ago(days)}.json").write_text("[]")
    files_df = stream_snapshots(spark, str(tmp_path / "raw"), feed_id=1, max_files=2)
    batch_sizes = []
    start(
        files_df,
        lambda batch_df, _batch_id: batch_sizes.append(batch_df.count()),
        warehouse,
        "sizes",
    ).awaitTermination()
    assert batch_sizes == [2, 2, 1]


def test_stream_batches_keeps_highest_run_number_per_day(spark, run, warehouse):
    warehouse.store.append(
        make_df(spark, "tech_signals", [signal(days_ago(days)) for days in range(3)])
    )
    redelivered = make_batch([signal(repo_name="first")], run_no=2)
    early = [redelivered, make_batch([signal(repo_name="withdrawn")], days_ago(1))]
    late = [
        redelivered,
        make_batch([signal(repo_name="second")], run_no=2),
        make_batch([signal(repo_name="overtaken")], run_no=1),
        make_batch(None, days_ago(1), run_no=2),
    ]
    run(loads.stream_batches, {"signal_batches": early}, {"signal_batches": late})
    assert collect_sorted_tuples(
        warehouse.store.read(), "scraped_date", "repo_name"
    ) == [
        (days_ago(2), "ada/kiln"),
        (TODAY, "first"),
        (TODAY, "second"),
    ]


def test_listings_fall_back_to_search_only_when_page_has_no_entries(run, warehouse):
    search_body = json.dumps({"items": [{"full_name": "from/search"}]})
    early = {
        "trending_pages": [
            make_capture(card() * 2, 1),
            make_capture(card("newer/page"), 3, fetched_at=at(9)),
        ],
        "search_results": [make_capture(search_body, 1), make_capture(search_body, 2)],
    }
    late = [
        make_capture(card(), 1, status=500),
        make_capture(card("late/page"), 2),
        make_capture(card() * 2, 3),
    ]
    run(captures.stream_listings, early, {"trending_pages": late})
    assert collect_sorted_tuples(
        captures.read_listings(warehouse), "feed_id", "source", "repo_name"
    ) == [
        (1, "search", "from/search"),
        (2, "page", "late/page"),
        (3, "page", "newer/page"),
    ]


def test_late_calls_trigger_alert_and_duplicates_are_ignored(run, warehouse):
    early = [make_payload(None, status=status) for status in [200] * 8 + [403]]
    late = [
        early[-1],
        make_payload(None, status=None),
        make_payload(None, status=502),
        make_payload(None, status=404),
    ]
    early_tables = {"topic_payloads": early, "readme_payloads": early[:1]}
    run(captures.stream_alerts, early_tables, {"topic_payloads": late})
    assert collect_sorted_tuples(captures.read_alerts(warehouse)) == [
        (endpoint, at(hours), *counts)
        for endpoint, counts in (("readme", (1, 0, False)), ("topics", (12, 3, True)))
        for hours in (0.25, 0.5, 0.75, 1)
    ]


def test_momentum_aggregates_across_micro_batches(run, warehouse):
    early = [
        signal(
            tools=["a", "a", "b"], category=None, maturity="mainstream", stars_today=1
        )
    ]
    late = [
        signal(days_ago(20), ["a"], category=None, maturity="emerging", stars_today=5)
    ]
    late.append(signal(days_ago(91), ["too old"]))
    run(
        partial(trends.stream_momentum, as_of=TODAY),
        {"tech_signals": early},
        {"tech_signals": late},
    )
    assert collect_sorted_tuples(trends.read_momentum(warehouse, TODAY)) == [
        ("a", None, "mainstream", 3, 2.3, 2, 3, 2.87),
        ("b", None, "mainstream", 1, 1.0, 1, 1, 4.3),
    ]


def test_momentum_windows_advance_with_as_of_date(spark, warehouse, tmp_path):
    def read_stored_momentum():
        columns = ["tool", "appearances", "last_7d"]
        return collect_sorted_tuples(
            MergeOnReadTable(
                spark, warehouse.path("live_momentum"), trends.MOMENTUM_SCHEMA, TOOL_KEY
            ).read(),
            *columns,
        )

    input_path = table_path(tmp_path, "tech_signals")
    for rows in (
        [signal(days_ago(90), ["old"]), signal(days_ago(7), ["a"])],
        [signal(TODAY, ["b"])],
    ):
        make_df(spark, "tech_signals", rows).coalesce(1).write.mode("append").parquet(
            input_path
        )
    signals_df = stream_table(spark, tmp_path, "tech_signals", max_files=1)
    as_of_dates = iter([TODAY, days_ago(-1)])
    trends.stream_momentum(
        signals_df, warehouse, as_of_dates.__next__
    ).awaitTermination()
    assert read_stored_momentum() == [("a", 1, 0), ("b", 1, 1)]
    assert collect_sorted_tuples(
        trends.read_momentum(warehouse, days_ago(-88)), "tool", "last_30d"
    ) == [("b", 0)]
    restarted_query = trends.stream_momentum(signals_df, warehouse, days_ago(-85))
    restarted_query.awaitTermination()
    assert read_stored_momentum() == [("b", 1, 0)]
    assert not any(
        progress["numInputRows"] for progress in restarted_query.recentProgress
    )


def test_late_arriving_day_merges_two_streaks(run, warehouse):
    early = [record(day=days_ago(days), pos=3) for days in (0, 4, 7)] + [
        record("other"),
        record(""),
    ]
    late = [
        early[0],
        record(day=days_ago(2), pos=1, stars_today=9),
        record(day=days_ago(4), pos=2),
    ]
    run(trends.stream_spells, {"raw_repos": early}, {"raw_repos": late})
    assert collect_sorted_tuples(trends.read_streaks(warehouse)) == [
        ("ada/kiln", days_ago(7), days_ago(7), 1, 1, 1, 3),
        ("ada/kiln", days_ago(4), TODAY, 3, 4, 9, 1),
        ("other", TODAY, TODAY, 1, 1, 1, 0),
    ]


def test_late_arriving_reply_with_earlier_timestamp_replaces_match(run, warehouse):
    redelivered = record("a", record_id=1)
    early = {
        "raw_repos": [redelivered, record("never", record_id=3)],
        "model_replies": [
            reply(label(), "a", reply_id=1, replied_at=at(9)),
            reply(label(), "b", reply_id=2),
        ],
    }
    late = {
        "raw_repos": [redelivered, record("b", record_id=2)],
        "model_replies": [
            reply(label(), "a", reply_id=3, replied_at=at(1)),
            reply(label(), "never", replied_at=at(50)),
        ],
    }
    run(answers.stream_answers, early, late)
    matches = collect_sorted_tuples(
        answers.read_answers(warehouse), "record_id", "reply_id", "wait_seconds"
    )
    assert matches == [(1, 3, 0), (2, 2, 3600), (3, None, None)]
