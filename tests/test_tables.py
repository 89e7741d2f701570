"""Tests for reading and writing the tables maintained by jobs."""

import json
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from stacktide.jobs import publish, upkeep
from stacktide.operators.listings import limit_per_listing, renumber_positions
from stacktide.operators.repos import daily_labels, label_history
from stacktide.plans import store as store_queries
from stacktide.schemas import SIGNAL_FIELDS
from stacktide.sources import versioned
from stacktide.sources.partitioned import HashPartitionedTable
from stacktide.sources.snapshot_folder import read_snapshots, write_snapshot_files
from tests import plain
from tests.awkward import (
    CATALOG,
    RECORDS,
    make_batch,
    make_delivery,
    label,
    record,
    reply,
    signal,
)
from tests.support import (
    TODAY,
    days_ago,
    collect_dicts,
    list_partition_files,
    make_df,
    read_rows,
    collect_sorted_tuples,
)


def make_signals_df(spark, *days, **fields):
    return make_df(spark, "tech_signals", [signal(day, **fields) for day in days])


def test_missing_store_returns_empty_dataframe_with_schema(spark, warehouse):
    assert warehouse.store.read().dtypes == make_signals_df(spark).dtypes
    assert warehouse.store.read().count() == warehouse.store.read([TODAY]).count() == 0


def test_partition_overwrite_preserves_files_in_other_partitions(spark, warehouse):
    store = warehouse.store
    store.append(make_signals_df(spark, None, days_ago(2), days_ago(1), TODAY))
    original_files = list_partition_files(store, days_ago(2))
    batches = [
        make_batch([signal(repo_name="new")] * 2),
        make_batch([], days_ago(1)),
        make_batch(None, days_ago(9)),
    ]
    for _ in range(2):
        row_counts = upkeep.apply_batches(
            store, make_df(spark, "signal_batches", batches)
        )
        assert row_counts == {days_ago(9): 0, days_ago(1): 0, TODAY: 2}
        assert collect_sorted_tuples(store.read(), "scraped_date", "repo_name") == [
            (None, "ada/kiln"),
            (days_ago(2), "ada/kiln"),
            (TODAY, "new"),
            (TODAY, "new"),
        ]
    assert list_partition_files(store, days_ago(2)) == original_files
    assert store.days() == [days_ago(2), TODAY]
    assert store.days(among=[days_ago(1), TODAY]) == [TODAY]


def test_rebuild_drops_partitions_missing_from_input(spark, warehouse):
    warehouse.store.rebuild(make_signals_df(spark, days_ago(2), days_ago(1)))
    warehouse.store.rebuild(make_signals_df(spark, days_ago(1), TODAY, repo_name="new"))
    stored = collect_sorted_tuples(warehouse.store.read(), "scraped_date", "repo_name")
    assert stored == [(days_ago(1), "new"), (TODAY, "new")]


def test_failed_overwrite_leaves_store_unchanged(spark, warehouse):
    warehouse.store.append(make_signals_df(spark, TODAY))
    failing_expr = when(
        col("scraped_date") == lit(TODAY), raise_error("disk on fire")
    ).otherwise("new")
    with pytest.raises(Exception, match="disk on fire"):
        warehouse.store.overwrite(
            make_signals_df(spark, days_ago(1), TODAY).withColumn(
                "repo_name", failing_expr
            )
        )
    assert collect_sorted_tuples(
        warehouse.store.read(), "scraped_date", "repo_name"
    ) == [(TODAY, "ada/kiln")]


def test_merge_matches_null_keys(spark, tmp_path):
    schema = "tool string, category string, n int"
    table = HashPartitionedTable(spark, str(tmp_path / "table"), schema, key="tool")
    for rows in (
        [
            {"tool": "a", "n": 1},
            {"tool": "a", "category": "x", "n": 1},
            {"tool": "b", "n": 1},
        ],
        [{"tool": "a", "n": 2}, {"tool": "c", "n": 2}],
    ):
        table.merge(make_df(spark, schema, rows), ["tool", "category"])
    assert collect_sorted_tuples(table.read()) == [
        ("a", None, 2),
        ("a", "x", 1),
        ("b", None, 1),
        ("c", None, 2),
    ]


def test_failed_publish_preserves_previous_panels(spark, warehouse, monkeypatch):
    def read_published_panels():
        return {
            name: collect_sorted_tuples(df)
            for name, df in publish.read_dashboard(warehouse).items()
        }

    warehouse.store.append(
        make_signals_df(spark, days_ago(3), days_ago(2), days_ago(1))
    )
    publish.publish_dashboard(warehouse, publish.DashboardView(TODAY))
    original_panels = read_published_panels()
    assert len(original_panels) == 7 and original_panels["date_bounds"] == [
        (days_ago(3), days_ago(1))
    ]
    warehouse.store.append(make_signals_df(spark, TODAY, tools=["Loom"]))
    monkeypatch.setattr(
        publish, "date_bounds", lambda df: df.select(raise_error("full").cast("int"))
    )
    with pytest.raises(Exception, match="full"):
        publish.publish_dashboard(warehouse, publish.DashboardView(TODAY))
    assert read_published_panels() == original_panels


def test_merge_on_read_table_appends_changes_and_compacts(spark, tmp_path, monkeypatch):
    def make_tools_df(*pairs):
        return make_df(
            spark, "tool string, n int", [{"tool": tool, "n": n} for tool, n in pairs]
        )

    monkeypatch.setattr(versioned, "BATCHES_PER_COMPACTION", 3)
    table = versioned.MergeOnReadTable(
        spark, str(tmp_path), "tool string, n int", ["tool"]
    )
    assert not table.exists() and collect_sorted_tuples(table.read()) == []
    table.put(make_tools_df(("a", 1), ("a", 2), ("gone", 1), ("kept", 1), (None, 1)))
    original_files = set(tmp_path.rglob("part-*"))
    table.put(make_tools_df(("a", 3)), covered=make_tools_df(("a", 0), ("gone", 0)))
    assert original_files < set(tmp_path.rglob("part-*"))
    for n in range(2, 8):
        table.put(make_tools_df((None, n)))
        assert collect_sorted_tuples(table.read()) == [(None, n), ("a", 3), ("kept", 1)]
    assert collect_sorted_tuples(table.read(make_tools_df((None, 0), ("gone", 0)))) == [
        (None, 7)
    ]
    assert len({file.parent for file in tmp_path.rglob("part-*")}) == 6


def test_snapshots_serialize_null_fields_and_zero_limit_uses_default(spark, warehouse):
    records_df = make_df(
        spark, "raw_repos", [record(f"é/{n}", pos=n) for n in range(30)]
    )
    warehouse.snapshots.save(limit_per_listing(records_df, limit=0))
    (file,) = Path(warehouse.path("snapshots"), f"scraped_date={TODAY}").glob("*.json")
    entries = json.loads(file.read_text(encoding="utf-8"))["entries"]
    assert [entry["repo_name"] for entry in entries] == [f"é/{n}" for n in range(25)]
    assert entries[0]["description"] is None


def test_large_listing_is_saved_in_chunks_and_exported_as_one_file(
    spark, warehouse, tmp_path
):
    names = [f"a/{n}" for n in range(2500)]
    records_df = make_df(
        spark, "raw_repos", [record(name, pos=n // 2) for n, name in enumerate(names)]
    )
    empty_listing_df = make_df(spark, "raw_repos", [record(day=days_ago(1))])
    warehouse.snapshots.save(renumber_positions(records_df), empty_listing_df)
    assert warehouse.snapshots.unchecked([TODAY]).count() == 3
    assert collect_sorted_tuples(
        warehouse.snapshots.read(), "place", "repo_name"
    ) == list(enumerate(names))
    assert warehouse.snapshots.export(str(tmp_path / "out")) == 2
    exported = [
        json.loads(file.read_text()) for file in sorted(tmp_path.glob("out/*/*"))
    ]
    assert [[entry["repo_name"] for entry in entries] for entries in exported] == [
        [],
        names,
    ]


def test_read_snapshots_skips_files_outside_expected_layout(spark, tmp_path):
    root = tmp_path / "with space"
    files = [
        make_delivery(["é"], feed_id=7),
        make_delivery([], "../escape.json"),
        make_delivery(None, "null.json"),
    ]
    assert write_snapshot_files(make_df(spark, "snapshot_files", files), str(root)) == 1
    for ignored_path in (
        "2024-01-01.json",
        "notes/2024-01-01.json",
        "7/8/2024-01-01.json",
        "7/2024-01-01.txt",
    ):
        (root / ignored_path).parent.mkdir(exist_ok=True)
        (root / ignored_path).write_text("[1]")
    # Deliberately invalid UTF-8.
    (root / "7/2024-01-02.json").write_bytes(b'["\xff"]')
    expected = [(7, "2024-01-02.json", None), (7, f"{TODAY}.json", files[0]["content"])]
    assert (
        collect_sorted_tuples(
            read_snapshots(spark, str(root)), "feed_id", "file_name", "content"
        )
        == expected
    )
    assert (
        collect_sorted_tuples(
            read_snapshots(spark, str(root / "7"), 7), "feed_id", "file_name", "content"
        )
        == expected
    )


def test_fill_gaps_is_idempotent_and_reports_unfilled_gaps(spark, warehouse):
    warehouse.store.append(make_signals_df(spark, TODAY))
    original_files = list_partition_files(warehouse.store, TODAY)
    records = [
        record(),
        record("gap/filled"),
        record("gap/open"),
        record("gap/filled", days_ago(1)),
    ]
    replies = [reply(label(), "gap/filled", day) for day in (TODAY, days_ago(1))]
    replies.append(reply(None, "gap/filled"))
    inputs = make_df(spark, "raw_repos", records), make_df(
        spark, "model_replies", replies
    )
    gaps_df = upkeep.fill_gaps(warehouse, *inputs)
    assert collect_sorted_tuples(gaps_df, "repo_name", "filled") == [
        ("gap/filled", True),
        ("gap/open", False),
    ]
    assert collect_sorted_tuples(
        upkeep.fill_gaps(warehouse, *inputs), "repo_name", "filled"
    ) == [("gap/open", False)]
    assert collect_sorted_tuples(warehouse.store.read(), "repo_name") == [
        ("ada/kiln",),
        ("gap/filled",),
    ]
    assert original_files < list_partition_files(warehouse.store, TODAY)


def test_audit_saves_invalid_rows_with_violated_rules(spark, warehouse):
    signals_df = make_df(
        spark, "tech_signals", [signal(), signal(None, [None], repo_name="bad")]
    )
    upkeep.audit(warehouse, signals_df, TODAY)
    violations_df = warehouse.read_report("violations")
    assert collect_sorted_tuples(violations_df, "repo_name", "rules") == [
        ("bad", ["no_date", "bad_tools"])
    ]


def test_compaction_keeps_highest_confidence_row_intact(spark, data_dir):
    rows_by_key = {}
    for row in plain.flat(read_rows(data_dir, "tech_signals")):
        key = row["scraped_date"], row["repo_name"]
        if None not in (*key, row["confidence"]) and 0 <= row["confidence"] <= 1:
            rows_by_key.setdefault(key, []).append(row)
    for row in collect_dicts(store_queries.compact_signal_store(spark, data_dir)):
        group = rows_by_key.pop((row["scraped_date"], row["repo_name"]))
        assert row.pop("copies") == len(group)
        assert row in group and row["confidence"] == max(
            other["confidence"] for other in group
        )
    assert not rows_by_key


def test_compaction_saves_rejected_rows(spark, warehouse):
    invalid_rows = [
        signal(None),
        signal(repo_name=None),
        signal(confidence=None),
        signal(confidence=2.0),
    ]
    upkeep.compact(warehouse, make_df(spark, "tech_signals", [signal(), *invalid_rows]))
    rejected_df = warehouse.read_report("set_aside")
    assert collect_sorted_tuples(rejected_df, *SIGNAL_FIELDS) == collect_sorted_tuples(
        make_df(spark, "tech_signals", invalid_rows)
    )


def test_catalog_upsert_is_idempotent(spark, warehouse):
    inputs = make_df(spark, "raw_repos", RECORDS), make_df(
        spark, "repo_catalog", CATALOG
    )
    first_result = collect_sorted_tuples(
        upkeep.upsert_catalog(warehouse, *inputs).read().drop("action")
    )
    assert (
        collect_sorted_tuples(
            upkeep.upsert_catalog(warehouse, *inputs).read().drop("action")
        )
        == first_result
    )


def test_label_history_handles_appended_backfilled_relabelled_and_cleared_days(
    spark, warehouse
):
    maturity_by_age = {9: "emerging", 8: "growing", 6: "growing", 5: "emerging"}
    signals_by_day = {
        days_ago(age): [signal(days_ago(age), maturity=maturity)]
        for age, maturity in maturity_by_age.items()
    }
    signals_by_day[days_ago(9)].append(signal(days_ago(9), repo_name="only/early"))
    upkeep.update_label_history(
        warehouse, make_df(spark, "tech_signals", sum(signals_by_day.values(), []))
    )
    corrections = [
        (4, "emerging", 4),
        (7, "declining", 6),
        (7, "declining", 6),
        (7, "growing", 4),
        (9, None, 2),
    ]
    for age, maturity, expected_versions in corrections:
        signals_by_day[days_ago(age)] = rows = (
            [signal(days_ago(age), maturity=maturity)] if maturity else []
        )
        table = upkeep.update_label_history(
            warehouse, make_df(spark, "tech_signals", rows), [days_ago(age)]
        )
        recomputed = collect_sorted_tuples(
            label_history(
                daily_labels(
                    make_df(spark, "tech_signals", sum(signals_by_day.values(), []))
                )
            )
        )
        assert (
            collect_sorted_tuples(table.read()) == recomputed
            and len(recomputed) == expected_versions
        )


def test_relabel_preview_reports_changes_and_days_that_would_be_cleared(spark, caplog):
    stored = [
        signal(repo_name=name, tools=["a", "b"]) for name in ("same", "retooled", None)
    ]
    relabelled = [
        signal(repo_name="same", tools=["b", "a", None]),
        signal(repo_name="retooled", tools=["c", "a"]),
    ]
    relabelled += [
        signal(repo_name=None, tools=["a", "b"], category=None),
        signal(repo_name="new", tools=None),
    ]
    batches_df = make_df(
        spark, "signal_batches", [make_batch(relabelled), make_batch([], days_ago(1))]
    )
    signals_df = make_df(
        spark,
        "tech_signals",
        [*stored, signal(days_ago(1), ["z"]), signal(days_ago(2))],
    )
    assert collect_sorted_tuples(
        upkeep.preview_relabel(signals_df, batches_df),
        "repo_name",
        "change",
        "tools_added",
        "tools_lost",
    ) == [
        (None, "relabelled", [], []),
        ("ada/kiln", "lost", [], ["z"]),
        ("new", "added", [], []),
        ("retooled", "relabelled", ["c"], ["b"]),
    ]
    assert caplog.messages == [f"Relabelling would clear {days_ago(1)}"]
