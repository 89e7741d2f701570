"""Tests for repeated incremental loads into the same warehouse."""

import pytest
from pyspark import TaskContext

from stacktide.jobs.extract import extract
from stacktide.models.chat import ChatModel
from stacktide.models.keywords import make_keyword_model_factory
from stacktide.models.labelers import make_model_labeler
from stacktide.sources.deliveries import Deliveries
from tests.awkward import RULES, make_delivery, label
from tests.support import (
    TODAY,
    days_ago,
    list_partition_files,
    make_df,
    collect_sorted_tuples,
)

VALID_RECORD = {"repo_name": "ada/kiln", "stars_today": 3}
UNLABELLED_RECORD = {"repo_name": "no/match"}
INVALID_RECORD = {"repo_name": "bad/kiln", "topics": None}


def never_used(records):
    raise AssertionError("the labeler must not be used")


@pytest.fixture
def load(spark, warehouse):
    keyword_labeler = make_model_labeler(
        make_keyword_model_factory(make_df(spark, "keyword_rules", RULES))
    )

    def run_extract(contents: dict, labeler=keyword_labeler, **options):
        files = [
            make_delivery(content, f"{day}.json") for day, content in contents.items()
        ]
        snapshots = Deliveries(make_df(spark, "snapshot_files", files))
        return extract(snapshots, warehouse, labeler, **options)

    return run_extract


def stored(warehouse):
    return collect_sorted_tuples(warehouse.store.read(), "scraped_date", "repo_name")


def test_partially_failed_day_is_reported_and_not_retried(load, warehouse):
    contents = {
        TODAY: [
            VALID_RECORD,
            UNLABELLED_RECORD,
            INVALID_RECORD,
            {"repo_name": "zed/anvil"},
        ]
    }
    first_result = load(contents)
    assert tuple(first_result.loaded[TODAY]) == (TODAY, 3, 0, 1, 2, 1)
    assert first_result.rows_written == 1
    assert collect_sorted_tuples(
        warehouse.quarantine(), "pos", "fault", "rejected"
    ) == [(2, "topics", '{"repo_name":"bad/kiln","topics":null}')]
    assert load(contents, never_used).pending == []
    assert load(contents, never_used, only_day=TODAY).pending == []
    assert stored(warehouse) == [(TODAY, "ada/kiln")]


def test_late_arriving_day_is_loaded_and_empty_days_stay_pending(load, warehouse):
    contents = {
        TODAY: [VALID_RECORD],
        days_ago(1): [],
        days_ago(2): [UNLABELLED_RECORD],
        days_ago(3): "[cut",
    }
    assert load(contents).loaded[days_ago(3)].bad_files == 1
    files_before = list_partition_files(warehouse.store, TODAY)
    assert load(contents | {days_ago(400): [VALID_RECORD]}).pending == [
        days_ago(n) for n in (400, 3, 2, 1)
    ]
    assert stored(warehouse) == [(days_ago(400), "ada/kiln"), (TODAY, "ada/kiln")]
    assert list_partition_files(warehouse.store, TODAY) == files_before
    assert collect_sorted_tuples(warehouse.quarantine(), "fault", "rejected") == [
        ("file", "[cut")
    ]


def test_forced_reload_with_no_rows_clears_partition_and_leaves_day_pending(
    load, warehouse
):
    load({TODAY: [VALID_RECORD], days_ago(1): [VALID_RECORD]})
    failing_contents = {TODAY: [UNLABELLED_RECORD], days_ago(1): [UNLABELLED_RECORD]}
    load(failing_contents, only_day=TODAY, force=True)
    assert stored(warehouse) == [(days_ago(1), "ada/kiln")]
    assert load(failing_contents).pending == [TODAY]


def test_strict_mode_commits_days_before_first_invalid_day(load, warehouse):
    result = load(
        {
            days_ago(2): [VALID_RECORD, UNLABELLED_RECORD],
            days_ago(1): [VALID_RECORD, INVALID_RECORD],
            TODAY: [VALID_RECORD],
        },
        strict=True,
    )
    assert [result.outcome(day) for day in result.pending] == [
        "loaded",
        "stopped",
        "not_reached",
    ]
    assert (
        result.stopped_by.feed_id,
        result.stopped_by.pos,
        result.stopped_by.fault,
    ) == (1, 1, "topics")
    assert stored(warehouse) == [(days_ago(2), "ada/kiln")]


def test_restart_after_crash_does_not_relabel_committed_days(
    load, warehouse, monkeypatch
):
    contents = {days_ago(1): [VALID_RECORD], TODAY: [VALID_RECORD, VALID_RECORD]}
    original_overwrite = warehouse.store.overwrite

    def crash_on_second_day(df):
        if df.first().scraped_date == TODAY:
            raise OSError("power cut")
        original_overwrite(df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse.store, "overwrite", crash_on_second_day)
        load(contents, days_per_commit=1)
    committed_files = list_partition_files(warehouse.journal, days_ago(1))
    assert list(load(contents).loaded) == [TODAY]
    assert stored(warehouse) == [
        (days_ago(1), "ada/kiln"),
        (TODAY, "ada/kiln"),
        (TODAY, "ada/kiln"),
    ]
    assert list_partition_files(warehouse.journal, days_ago(1)) == committed_files


def test_task_retry_does_not_duplicate_rows(load, warehouse):
    reply = label()

    def flaky_factory():
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return lambda prompt: reply

    load(
        {TODAY: [VALID_RECORD], days_ago(1): [VALID_RECORD]},
        make_model_labeler(flaky_factory),
    )
    assert stored(warehouse) == [(days_ago(1), "ada/kiln"), (TODAY, "ada/kiln")]


def test_model_init_failure_preserves_existing_rows(load, warehouse):
    def broken_factory():
        raise ConnectionError("no model here")

    load({TODAY: [VALID_RECORD]})
    with pytest.raises(Exception, match="no model here"):
        load({TODAY: [VALID_RECORD]}, make_model_labeler(broken_factory), force=True)
    assert stored(warehouse) == [(TODAY, "ada/kiln")]


def test_chat_endpoint_outage_preserves_existing_rows(load, warehouse):
    class FailAfterInitModel(ChatModel):
        is_up = True

        def _ask(self, prompt, schema):
            if not self.is_up:
                raise ConnectionRefusedError("nobody listens")
            self.is_up = False

    load({TODAY: [VALID_RECORD]})
    labeler = make_model_labeler(
        lambda: FailAfterInitModel("https://chat.example", "small", pauses=())
    )
    with pytest.raises(Exception, match="doesn't answer"):
        load({TODAY: [VALID_RECORD]}, labeler, force=True)
    assert stored(warehouse) == [(TODAY, "ada/kiln")]


def test_duplicate_prompts_share_one_model_call(load, warehouse, tmp_path):
    reply, call_log_path = label(), tmp_path / "calls"

    def counting_model(prompt):
        with call_log_path.open("a") as log:
            log.write("call\n")
        return reply

    contents = {
        TODAY: [VALID_RECORD, VALID_RECORD, UNLABELLED_RECORD, INVALID_RECORD],
        days_ago(1): [VALID_RECORD | {"stars_today": 9}],
    }
    assert load(contents, make_model_labeler(lambda: counting_model)).rows_written == 4
    assert len(call_log_path.read_text().splitlines()) == 2
