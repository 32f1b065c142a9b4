"""Tests for model clients and backends. All replies, URLs and keys are synthetic, and no network calls are made."""

import io
import json
import urllib.error
import urllib.request

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, expr, lit

from tests.support import frame, session_settings, table, collect_sorted_tuples
from ticketloom.model.backends import (
    SETTINGS_PREFIX,
    LiveBackend,
    RecordedBackend,
    configured_backend,
)
from ticketloom.model.clients import ChatCompletionsClient, GenerateContentClient
from ticketloom.operators import taxonomy
from ticketloom.settings import CallPolicy
from ticketloom.sources.tables import read_table

NO_WAIT_POLICY = CallPolicy(
    pause_seconds=0, retry_wait_seconds=0, concurrency=6, threads_per_task=3
)


def playback_client():
    """Build a fake client that parses its prompt as a JSON list of responses and returns one per attempt."""

    class PlaybackClient:
        provider = identity = "playback"

        def __init__(self):
            self.remaining = {}

        def connect(self):
            pass

        def complete(self, prompt):
            response = self.remaining.setdefault(prompt, json.loads(prompt)).pop(0)
            return response["http_status"], response.get("reply")

    return PlaybackClient()


def script(*responses) -> str:
    return json.dumps(
        [
            {"http_status": status, "reply": reply} if status else {}
            for status, reply in responses
        ]
    )


def test_live_backend_makes_same_attempts_as_recorded_backend(spark, data_dir):
    call_log = read_table(spark, data_dir, "model_calls")
    script_expr = "to_json(sort_array(collect_set(struct(call_id, http_status, reply)))) AS script"
    requests = (
        call_log.filter("stage = 'extract'").groupBy("ticket_id").agg(expr(script_expr))
    )
    replies_expr = "transform(filter(calls, call -> call.http_status IS NOT NULL), call -> call.reply) AS replies"

    live = LiveBackend(playback_client(), NO_WAIT_POLICY).ask(
        requests, col("script"), "extract"
    )
    replayed = RecordedBackend(call_log).ask(requests, col("script"), "extract")
    assert live.dtypes == replayed.dtypes
    assert collect_sorted_tuples(
        live.selectExpr("ticket_id", replies_expr)
    ) == collect_sorted_tuples(replayed.selectExpr("ticket_id", replies_expr))


def test_missing_api_key_fails_before_first_attempt(spark):
    client = ChatCompletionsClient(
        "https://model.example/chat", "small", key_variable="NO_SUCH_VARIABLE"
    )
    with pytest.raises(PythonException, match="NO_SUCH_VARIABLE"):
        LiveBackend(client, NO_WAIT_POLICY).ask(
            frame(spark, "ticket_id", [(1,)]), lit("Hello"), "extract"
        ).collect()


@pytest.fixture
def transport(monkeypatch):
    """Replace ``urlopen`` with a fake that records the request and returns or raises the configured response."""

    class FakeTransport:
        def __call__(self, request, timeout):
            self.request, self.body, self.timeout = (
                request,
                json.loads(request.data),
                timeout,
            )
            if isinstance(self.response, Exception):
                raise self.response
            stream = io.BytesIO(json.dumps(self.response).encode())
            stream.status = 200
            return stream

    monkeypatch.setattr(urllib.request, "urlopen", FakeTransport())
    monkeypatch.setenv("MODEL_KEY", "made-up-key")
    return urllib.request.urlopen


def test_chat_completions_client_builds_request_and_parses_response(transport):
    transport.response = {"choices": [{"message": {"content": "{}"}}]}
    client = ChatCompletionsClient(
        "https://model.example/chat", "small", "MODEL_KEY", "Be brief.", 0.7
    )
    assert client.complete("Hello") == (200, "{}")
    assert transport.request.get_header("Authorization") == "Bearer made-up-key"
    assert transport.body == {
        "model": "small",
        "messages": [
            {"role": "system", "content": "Be brief."},
            {"role": "user", "content": "Hello"},
        ],
        "temperature": 0.7,
    }
    assert transport.timeout > 0
    assert "made-up-key" not in repr(client)


def test_generate_content_client_builds_request_and_parses_response(transport):
    transport.response = {
        "candidates": [{"content": {"parts": [{"text": "{"}, {"text": "}"}]}}]
    }
    client = GenerateContentClient(
        "https://model.example/small",
        "small",
        "MODEL_KEY",
        options={"safetySettings": []},
    )
    assert client.complete("Hello") == (200, "{}")
    assert transport.body == {
        "contents": [{"parts": [{"text": "Hello"}]}],
        "safetySettings": [],
    }


def test_http_error_returns_status_and_body(transport):
    transport.response = urllib.error.HTTPError(
        "", 429, "Too Many Requests", {}, io.BytesIO(b"slow down")
    )
    assert ChatCompletionsClient("https://model.example/chat", "small").complete(
        "Hello"
    ) == (429, "slow down")


def test_session_settings_configure_backend_per_stage(spark):
    config = {
        "tag.url": "https://model.example",
        "name": "small",
        "tag.api": "generate-content",
        "concurrency": "3",
    }
    with session_settings(
        spark, {f"{SETTINGS_PREFIX}.{key}": value for key, value in config.items()}
    ):
        backend = configured_backend(spark, "tag")
        with pytest.raises(ValueError, match="needs a url"):
            configured_backend(spark, "extract")
    assert backend == LiveBackend(
        GenerateContentClient("https://model.example", "small"),
        CallPolicy(concurrency=3),
    )


def test_client_identity_depends_only_on_settings_that_affect_replies():
    def get_identity(**settings):
        return ChatCompletionsClient(
            **{"url": "https://model.example", "model": "small", **settings}
        ).identity

    overrides = [
        {"model": "large"},
        {"url": "https://other.example"},
        {"temperature": 1},
        {"system_message": "Be brief."},
    ]
    assert (
        len({get_identity(), *(get_identity(**settings) for settings in overrides)})
        == 5
    )
    assert get_identity(timeout_seconds=1, key_variable="MODEL_KEY") == get_identity()
