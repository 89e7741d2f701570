"""Tests for model inference. The chat replies and API key are fake test data."""

import io
import json
import urllib.error
import urllib.request
import uuid
from types import SimpleNamespace

import pytest

from stacktide.jobs.labelling import PromptCache
from stacktide.models import labelers
from stacktide.models.chat import ChatModel
from stacktide.models.keywords import KeywordModel
from stacktide.operators.inference import ModelUnavailableError, run_inference
from stacktide.operators.prompts import SYSTEM_PROMPT, build_prompts
from stacktide.plans.labelling import call_outcomes, label_with_language_model
from stacktide.schemas import CATEGORIES, LABEL_FIELDS, REPLY_SCHEMA, MATURITY_TIERS
from stacktide.session import overridden
from tests.awkward import RULES, label, record
from tests.support import days_ago, make_df, collect_sorted_tuples, write_tables


def make_prompts_df(spark, *texts):
    return make_df(
        spark, "prompt string", [{"prompt": text} for text in texts]
    ).coalesce(1)


def test_prompt_layout(spark):
    records_df = make_df(
        spark, "raw_repos", [record("a/{b}", description="", readme_snippet="100%s")]
    )
    assert build_prompts(records_df).first().prompt.split("\n") == [
        "Name: a/{b}",
        "Description: (none)",
        "Language: (unknown)",
        "Topics: (none)",
        "README (first 800 chars):",
        "100%s",
    ]
    assert all(field in SYSTEM_PROMPT for field in LABEL_FIELDS)


@pytest.mark.parametrize("calls_in_flight", [1, 3])
def test_inference_errors_are_isolated_per_row(spark, calls_in_flight):
    replies = {"fine": "yes", "mistyped": 7}
    prompts_df = make_prompts_df(spark, "fine", "mistyped", "unknown", None)
    assert collect_sorted_tuples(
        run_inference(prompts_df, lambda: replies.__getitem__, calls_in_flight)
    ) == [
        (None, None, None),
        ("fine", "yes", None),
        ("mistyped", None, "AttributeError: 'int' object has no attribute 'encode'"),
        ("unknown", None, "KeyError: 'unknown'"),
    ]


def test_model_is_initialized_once_across_batches(spark):
    def factory():
        instance_id = uuid.uuid4().hex
        return lambda prompt: instance_id

    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert (
            len(
                {
                    row.reply
                    for row in run_inference(
                        make_prompts_df(spark, *"abcdefg"), factory
                    ).collect()
                }
            )
            == 1
        )


def test_keyword_model_matches_whole_ascii_words():
    rules = [
        (2, "a1", "T", "Web", None),
        (1, "c", None, "Data", "x"),
        (1, "k", "S", "Web", None),
    ]
    model = KeywordModel(rules)
    assert json.loads(model("A1_éC c \u212a kk")) == {
        "tools": ["T"],
        "category": "Data",
        "maturity": "x",
        "confidence": 0.25,
        "use_case": "c",
    }
    with pytest.raises(LookupError):
        model("a1c")


def test_raw_replies_and_errors_are_preserved(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, raw_repos=[record(), record("no/match")], keyword_rules=RULES
    )
    failed_call, successful_call = collect_sorted_tuples(
        call_outcomes(spark, input_dir), "reply", "call_error"
    )
    assert failed_call == (None, "LookupError: no keyword matches the prompt")
    assert (json.loads(successful_call[0])["tools"], successful_call[1]) == (
        ["Kiln"],
        None,
    )


def test_cache_reuses_replies_for_duplicate_prompts(spark, tmp_path):
    def factory():
        return lambda prompt: uuid.uuid4().hex

    cache = PromptCache(spark, str(tmp_path / "cache"))
    rows = [record(), record(day=days_ago(1)), record(), record("other")]
    rows = [row | {"record_id": record_id} for record_id, row in enumerate(rows, 1)]
    cache.fill(make_df(spark, "raw_repos", rows[:2]), factory)
    first_reply = cache.answer(make_df(spark, "raw_repos", rows[:1])).first().reply
    cache.fill(make_df(spark, "raw_repos", rows[2:]), factory)
    results_df = cache.answer(make_df(spark, "raw_repos", rows))
    results = collect_sorted_tuples(
        results_df, "record_id", "asked_for", "reused", "reply"
    )
    assert [result[:3] for result in results] == [
        (1, 2, True),
        (2, 2, False),
        (3, 2, True),
        (4, 4, False),
    ]
    assert [result[3] == first_reply for result in results] == [True, True, True, False]


@pytest.fixture
def endpoint(monkeypatch):
    """Mock `urlopen`. Each request consumes the next HTTP status or exception in `outcomes`."""
    mock_endpoint = SimpleNamespace(outcomes=[], requests=[])

    def fake_urlopen(request, timeout):
        mock_endpoint.requests.append(request)
        outcome = mock_endpoint.outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        if outcome != 200:
            raise urllib.error.HTTPError(request.full_url, outcome, "refused", {}, None)
        return io.StringIO(json.dumps({"choices": [{"message": {"content": label()}}]}))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return mock_endpoint


def test_chat_request_constrains_reply_to_allowed_labels(endpoint, monkeypatch):
    endpoint.outcomes += [200, 200]
    monkeypatch.setenv("CHAT_KEY", "not-a-real-key")
    assert (
        ChatModel("https://chat.example/v1/", "small", "CHAT_KEY")("Name: a/b")
        == label()
    )
    request = endpoint.requests[-1]
    assert request.full_url == "https://chat.example/v1/chat/completions"
    assert request.get_header("Authorization") == "Bearer not-a-real-key"
    body = json.loads(request.data)
    assert (body["model"], body["temperature"]) == ("small", 0)
    assert [message["content"] for message in body["messages"]] == [
        SYSTEM_PROMPT,
        "Name: a/b",
    ]
    fields = body["response_format"]["json_schema"]["schema"]["properties"]
    assert (fields["category"]["enum"], fields["maturity"]["enum"]) == (
        [*CATEGORIES],
        [*MATURITY_TIERS],
    )


def test_chat_model_retries_only_transient_errors(endpoint):
    endpoint.outcomes += [
        200,
        429,
        503,
        TimeoutError(),
        ConnectionRefusedError(),
        200,
        400,
        200,
    ]
    model = ChatModel("https://chat.example", "small", pauses=(0, 0, 0, 0))
    assert model("Name: a/b") == label()
    with pytest.raises(urllib.error.HTTPError):
        model("Name: a/b")
    assert not endpoint.outcomes


def test_endpoint_failure_raises_model_unavailable(endpoint):
    endpoint.outcomes += [200, 401, 401, ConnectionRefusedError()]
    model = ChatModel("https://chat.example", "small", pauses=())
    with pytest.raises(ModelUnavailableError):
        model("Name: a/b")
    with pytest.raises(ModelUnavailableError):
        ChatModel("https://chat.example", "small", pauses=())


def test_keyword_model_respects_reply_schema():
    model = KeywordModel(
        [(1, "a", "A", "web", "growing"), (2, "b", "B", "Web", "growing")]
    )
    reply = json.loads(model("a b", REPLY_SCHEMA))
    assert (reply["category"], reply["use_case"], reply["tools"]) == (
        "Web",
        "b",
        ["A", "B"],
    )
    custom_schema = {
        "properties": {"category": {"enum": ["web"]}, "maturity": {"enum": ["growing"]}}
    }
    assert json.loads(model("a b", custom_schema))["category"] == "web"
    with pytest.raises(LookupError):
        model("a", REPLY_SCHEMA)


def test_spark_config_selects_chat_model(spark, tmp_path, monkeypatch):
    reply_template = label(use_case="%s at %s")
    monkeypatch.setattr(
        labelers,
        "ChatModel",
        lambda url, name, key: lambda prompt: reply_template % (name, url),
    )
    with overridden(
        spark,
        {"spark.stacktide.chat.url": "host", "spark.stacktide.chat.model": "small"},
    ):
        labels_df = label_with_language_model(
            spark, write_tables(tmp_path, raw_repos=[record()])
        )
    assert collect_sorted_tuples(labels_df, "reply_fault", "use_case") == [
        (None, "small at host")
    ]


@pytest.mark.parametrize(
    "provider, message", [("cloud_z", "no provider"), ("chat", "chat.url")]
)
def test_unknown_or_unconfigured_provider_is_rejected(
    spark, empty_dir, provider, message
):
    with pytest.raises(ValueError, match=message):
        labelers.get_labeler(spark, empty_dir, provider)
