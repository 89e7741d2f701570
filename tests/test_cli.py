"""End-to-end CLI tests, from raw captures to published tables."""

import json

import pytest

from stacktide.cli import main
from stacktide.jobs.publish import read_dashboard
from stacktide.schemas import RECORD_FIELDS
from tests.awkward import (
    RULES,
    make_batch,
    make_capture,
    card,
    make_delivery,
    label,
    make_payload,
    readme,
    record,
    reply,
    signal,
)
from tests.support import TODAY, days_ago, make_df, collect_sorted_tuples, write_tables


@pytest.fixture
def tables(spark, tmp_path):
    return write_tables(
        tmp_path,
        trending_pages=[
            make_capture(card() + card("second/kiln")),
            make_capture(None, day=days_ago(1)),
        ],
        readme_payloads=[make_payload(readme(b"abcdef"))],
        snapshot_files=[make_delivery([None])],
        tech_signals=[signal(days_ago(100))],
        keyword_rules=RULES,
        signal_batches=[make_batch([signal(tools=["Loom"])])],
        raw_repos=[record("gap/kiln")],
        model_replies=[reply(label(), "gap/kiln")],
    )


@pytest.fixture
def run(tables, warehouse):
    return lambda *args: main([*args, "--data", tables, "--warehouse", warehouse.root])


def test_refresh_and_publish_are_idempotent(spark, run, warehouse):
    for _ in range(2):
        assert (
            run(
                "refresh",
                "--limit",
                "1",
                "--chars",
                "3",
                "--publish",
                "--as-of",
                str(TODAY),
            )
            == 0
        )
        assert collect_sorted_tuples(
            warehouse.snapshots.read(), "repo_name", "readme_snippet"
        ) == [("ada/kiln", "abc")]
        rising_df = read_dashboard(warehouse)["rising"]
        assert collect_sorted_tuples(
            rising_df, "tool", "appearances", "momentum_score"
        ) == [("Kiln", 1, 4.3)]


@pytest.mark.parametrize("command", [["extract"], ["stream", "refresh"]])
def test_loads_daily_files_from_directory(run, warehouse, tmp_path, command):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    (raw_dir / f"{TODAY}.json").write_text(
        json.dumps([{"repo_name": "ada/kiln"}], indent=2)
    )
    (raw_dir / "notes.json").write_text("[]")
    assert run(*command, "--folder", str(raw_dir), "--feed", "1") == 0
    assert collect_sorted_tuples(warehouse.store.read(), "scraped_date", "tools") == [
        (TODAY, ["Kiln"])
    ]


def test_strict_load_exits_with_an_error(run):
    assert run("extract", "--delivered", "--strict") == 1


def test_maintenance_commands(spark, run, warehouse):
    def read_saved_rows(table, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(warehouse.path(table)), *columns
        )

    warehouse.store.append(
        make_df(spark, "tech_signals", [signal(), signal(days_ago(1), use_case=None)])
    )
    main(["derive", "tool_counts", "--warehouse", warehouse.root])
    run("relabel")
    assert read_saved_rows("tool_counts", "scraped_date", "tool") == [
        (days_ago(1), "Kiln"),
        (TODAY, "Loom"),
    ]
    run("fill-gaps")
    assert collect_sorted_tuples(warehouse.store.read([TODAY]), "repo_name") == [
        ("ada/kiln",),
        ("gap/kiln",),
    ]
    run("catalog")
    assert read_saved_rows("catalog", "repo_name", "action") == [
        ("gap/kiln", "inserted")
    ]
    main(["audit", "--warehouse", warehouse.root])
    assert collect_sorted_tuples(warehouse.read_report("violations"), "rules") == [
        (["no_use_case"],)
    ]


def test_exported_snapshots_are_plain_json_arrays(run, warehouse, tmp_path):
    run("scrape", "--limit", "1", "--since", str(TODAY))
    main(["export", "--warehouse", warehouse.root, "--to", str(tmp_path / "out")])
    (file,) = tmp_path.glob("out/*/*")
    assert file == tmp_path / f"out/1/{TODAY}.json"
    (entry,) = json.loads(file.read_text())
    assert tuple(entry) == RECORD_FIELDS
    assert (entry["repo_name"], entry["language"], entry["readme_snippet"]) == (
        "ada/kiln",
        None,
        "abcdef",
    )


def test_query_uses_as_of_date(spark, tables, tmp_path):
    output_path = str(tmp_path / "out")
    assert (
        main(
            [
                "query",
                "rising_tools",
                "--data",
                tables,
                "--as-of",
                str(days_ago(99)),
                "--out",
                output_path,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(output_path), "tool") == [("Kiln",)]
