"""Tests for record and reply validation. All malformed documents are synthetic."""

import json
from datetime import date

from stacktide.operators.replies import validate_signals
from stacktide.operators.signals import conform_signals, fill_missing_tools
from stacktide.operators.snapshots import (
    find_pending_days,
    parse_snapshot_dates,
    validate_snapshot_records,
)
from stacktide.schemas import RECORD_SCHEMA, RECORD_FIELDS
from stacktide.session import overridden
from tests.awkward import BASE_LABEL, make_delivery, label, reply, signal
from tests.support import TODAY, days_ago, make_df, collect_sorted_tuples


def test_snapshot_date_requires_exact_iso_date_file_name(spark):
    stems = [
        "notes",
        "2024-02-30",
        "2024",
        "20240229",
        "2024-2-9",
        "0000-01-01",
        " 2024-02-29",
    ]
    file_names = [f"{stem}.json" for stem in stems]
    file_names += [
        "2024-02-29.JSON",
        "2024-02-29.json\n",
        "a/2024-02-29.json",
        "2024-02-29.json",
    ]
    files_df = make_df(
        spark, "snapshot_files", [make_delivery([], name) for name in file_names]
    )
    assert collect_sorted_tuples(
        parse_snapshot_dates(files_df), "file_name", "scraped_date"
    ) == [(file_names[-1], date(2024, 2, 29))]


def test_record_validation_errors(spark):
    cases = [
        ({}, None),
        ({"stars_today": "12", "stars_total": 12.0, "unknown": [1]}, None),
        (
            {"description": None, "language": None, "stars_total": None, "url": None},
            None,
        ),
        ({"stars_today": -(2**31), "stars_total": 2**63 - 1}, None),
        ({"stars_total": 1e17}, None),
        ({"repo_name": 5, "url": 5}, "repo_name"),
        ({"repo_name": None}, "repo_name"),
        ({"description": 5}, "description"),
        ({"language": ["a"]}, "language"),
        *[
            ({"stars_today": invalid}, "stars_today")
            for invalid in (None, 1.5, 1e-9, "1,234", "", True, 2**31, [1])
        ],
        *[({"stars_total": invalid}, "stars_total") for invalid in (2**63, 1e30)],
        *[
            ({"topics": invalid}, "topics")
            for invalid in (None, "a", ["a", 1], [None], [["a"]], {})
        ],
        ({"url": False}, "url"),
        ({"readme_snippet": None}, "readme_snippet"),
    ]
    elements = [{"repo_name": "a/b"} | fields for fields, _ in cases] + [
        {"Repo_Name": "a/b"},
        None,
        "{}",
        [],
    ]
    validated_rows = (
        validate_snapshot_records(
            make_df(spark, "snapshot_files", [make_delivery(elements)])
        )
        .orderBy("pos")
        .collect()
    )
    assert [row.fault for row in validated_rows] == [fault for _, fault in cases] + [
        "repo_name"
    ] + ["record"] * 3
    assert [validated_rows[0][field] for field in RECORD_FIELDS] == [
        "a/b",
        None,
        None,
        0,
        None,
        [],
        None,
        "",
    ]
    assert (validated_rows[1].stars_today, validated_rows[1].stars_total) == (12, 12)
    for row, element in zip(validated_rows, elements):
        if row.fault:
            assert json.loads(row.rejected) == element
            assert {row[field] for field in RECORD_FIELDS} == {None}


def test_empty_and_malformed_files_produce_one_row_each(spark):
    malformed = [
        None,
        "",
        "[",
        "{}",
        '"[]"',
        "[] []",
        "[]]",
        "[],[]",
        "[1,]",
        "[NaN]",
        "['a']",
        "\ufeff[]",
    ]
    files_df = make_df(
        spark,
        "snapshot_files",
        [make_delivery(text) for text in [" [\n] ", *malformed]],
    )
    validated_rows = [
        row[1:]
        for row in collect_sorted_tuples(
            validate_snapshot_records(files_df), "file_id", "pos", "fault", "rejected"
        )
    ]
    assert validated_rows == [(None, None, None)] + [
        (None, "file", text) for text in malformed
    ]


def test_reply_validation_errors(spark):
    def make_label_without(key):
        return json.dumps(
            {name: value for name, value in BASE_LABEL.items() if name != key}
        )

    cases = [
        *[
            (text, None)
            for text in (
                make_label_without("tools"),
                label(use_case=""),
                f" {label(other=1)}\n",
            )
        ],
        *[(label(confidence=valid), None) for valid in (0, 1, "0.5", ".5", 1e-9)],
        (None, "no_reply"),
        *[
            (text, "not_object")
            for text in ("", "null", f"[{label()}]", f"```{label()}```", label()[:-1])
        ],
        *[(label() + suffix, "not_object") for suffix in (" Done.", "}", "]", label())],
        *[(label(tools=invalid), "tools") for invalid in (None, [1], ["a", None], "a")],
        (label(category="data", maturity="old"), "category"),
        (label(category=["Data"]), "category"),
        (make_label_without("maturity"), "maturity"),
        *[
            (label(confidence=invalid), "confidence")
            for invalid in (1.01, -0.1, "high", "0.5f", "NaN", True, None)
        ],
        *[
            (text, "use_case")
            for text in (make_label_without("use_case"), label(use_case=3))
        ],
    ]
    validated_df = validate_signals(
        make_df(spark, "model_replies", [reply(text) for text, _ in cases])
    )
    assert [
        (row.reply, row.reply_fault)
        for row in validated_df.orderBy("reply_id").collect()
    ] == cases


def test_deeply_nested_value_invalidates_only_its_field(spark):
    brackets = [("[", "]"), ('{"a":', "}")]
    nested_values = [
        start * depth + "1" + end * depth
        for start, end in brackets
        for depth in (98, 101, 990, 20_000)
    ]
    replies = [
        reply(label(tools="?", use_case="?").replace('"?"', text))
        for text in nested_values
    ]
    validated_df = validate_signals(make_df(spark, "model_replies", replies))
    assert collect_sorted_tuples(validated_df, "reply_fault") == [("tools",)] * 8
    files = [
        make_delivery(f'[{{"repo_name": "a/b", "stars_today": {text}}}]')
        for text in nested_values
    ]
    assert (
        collect_sorted_tuples(
            validate_snapshot_records(make_df(spark, "snapshot_files", files)), "fault"
        )
        == [("stars_today",)] * 8
    )


def test_oversized_unknown_fields_and_duplicate_keys_do_not_invalidate_documents(spark):
    extra_fields = [
        f'"x": {value}'
        for value in ("[" * 150 + "]" * 150, "[" * 5000 + "]" * 5000, "9" * 1001)
    ]
    extra_fields += ['"x": 1, "x": 2', '"repo_name": 5, "use_case": null']
    valid_fields = (
        '"repo_name": "[a\\"/é]", "stars_today": 12.0, "topics": ["s", ""], "url": null'
    )
    files = [
        make_delivery(f'[{{{extra}, {valid_fields}}}, {{"repo_name": 7}}, null, "[]"]')
        for extra in extra_fields
    ]
    malformed = [
        f"[{{{extra_fields[0]}, {valid_fields},}}]",
        f"[{{{extra_fields[0]}}}] []",
        f"[{{{extra_fields[3]}, 'a': NaN}}]",
        '"[]"',
    ]
    replies = [reply(label().replace("{", f"{{{extra}, ", 1)) for extra in extra_fields]
    replies.append(reply(label(confidence="?").replace('"?"', "0." + "1" * 1500)))
    with overridden(spark, {"spark.sql.variant.allowDuplicateKeys": "false"}):
        validated_df = validate_snapshot_records(
            make_df(
                spark,
                "snapshot_files",
                files + [make_delivery(text) for text in malformed],
            )
        )
        assert collect_sorted_tuples(
            validated_df, "pos", "fault", "repo_name", "stars_today", "topics"
        ) == (
            [(None, "file", None, None, None)] * 4
            + [(0, None, '[a"/é]', 12, ["s", ""])] * 5
            + [(1, "repo_name", None, None, None)] * 5
            + [(2, "record", None, None, None)] * 5
            + [(3, "record", None, None, None)] * 5
        )
        assert (
            collect_sorted_tuples(
                validate_signals(make_df(spark, "model_replies", replies)),
                "reply_fault",
            )
            == [(None,)] * 6
        )


def test_empty_tools_fall_back_to_language_then_topics_then_name(spark):
    rows = [
        {"repo_name": "1", "tools": ["x", "x"], "language": "Go"},
        {"repo_name": "2", "tools": [], "language": "Go", "topics": ["a"]},
        {
            "repo_name": "3",
            "tools": [],
            "language": "",
            "topics": [None, "a", "b", "c", "d"],
        },
        {"repo_name": "4/a/widget", "tools": [], "topics": [None]},
        {"repo_name": "5/", "tools": [], "topics": []},
        {"repo_name": "6", "language": "Go"},
    ]
    filled_df = fill_missing_tools(
        make_df(spark, f"{RECORD_SCHEMA}, tools array<string>", rows)
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(filled_df, "repo_name", "tools", "tools_from")
    ] == [
        (["x", "x"], "model"),
        (["Go"], "language"),
        (["a", "b", "c"], "topics"),
        (["widget"], "name"),
        ([""], "name"),
        (None, None),
    ]


def test_missing_signal_columns_get_defaults(spark):
    conformed_df = conform_signals(
        make_df(spark, "repo_name string", [{"repo_name": "a/b"}])
    )
    assert collect_sorted_tuples(conformed_df) == [("a/b", 0, None, [], 0.0, "")]
    assert set(conformed_df.dtypes) < set(make_df(spark, "tech_signals", []).dtypes)


def test_only_day_does_not_reprocess_without_force(spark):
    files_df = make_df(
        spark,
        "snapshot_files",
        [make_delivery([]), make_delivery(None, f"{days_ago(400)}.json")],
    )
    signals_df = make_df(spark, "tech_signals", [signal(TODAY), signal(None)])

    def collect_pending_days(**options):
        return [
            day
            for (day,) in collect_sorted_tuples(
                find_pending_days(files_df, signals_df, **options), "scraped_date"
            )
        ]

    assert collect_pending_days() == [days_ago(400)]
    assert collect_pending_days(only_day=TODAY) == []
    assert collect_pending_days(only_day=TODAY, force=True) == [TODAY]
