"""Model clients for two common hosted text-generation API styles, arbitrary Python functions and call log replay."""

import hashlib
import json
import os
import urllib.error
import urllib.request
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from typing import Any


class FunctionClient:
    """Wraps a prompt-to-reply function. ``make_function`` runs once per task, so it can create an SDK client.

    Cached replies are keyed by ``provider``, so use a different name for each model or configuration.
    """

    def __init__(
        self, provider: str, make_function: Callable[[], Callable[[str], str]]
    ):
        self.provider = self.identity = provider
        self._make_function = make_function
        self._function: Callable[[str], str] | None = None

    def connect(self) -> None:
        self._function = self._make_function()

    def complete(self, prompt: str) -> tuple[int, str]:
        return 200, self._function(prompt)


class PlaybackClient:
    """Replays logged responses in order, ignoring the prompt. Returns ``(None, None)`` once they are exhausted."""

    provider = identity = "playback"

    def __init__(self, calls: Iterable[Mapping[str, Any]]):
        self._responses = ((call["http_status"], call["reply"]) for call in calls)

    def connect(self) -> None:
        """No-op: playback needs no connection."""

    def complete(self, prompt: str) -> tuple[int | None, str | None]:
        return next(self._responses, (None, None))


@dataclass(frozen=True)
class HttpClient(ABC):
    """Base class for clients that send one JSON request per prompt.

    The API key is read on the executors from the environment variable named by ``key_variable``, so it never
    appears in a query plan or log. ``options`` holds extra top-level request fields, such as safety settings.
    """

    url: str
    model: str
    key_variable: str | None = None
    system_message: str | None = None
    temperature: float | None = None
    timeout_seconds: float = 120
    options: Mapping[str, Any] = field(default_factory=dict)

    @property
    def provider(self) -> str:
        return self.model

    @property
    def identity(self) -> str:
        request = json.dumps(
            [self.url, self._body(""), dict(self.options)], sort_keys=True
        )
        return f"{self.model}-{hashlib.sha256(request.encode()).hexdigest()[:16]}"

    def connect(self) -> None:
        """Fail fast if the API key is missing, so the run does not exhaust every ticket's retries."""
        if self.key_variable and not os.environ.get(self.key_variable):
            raise RuntimeError(
                f"the environment variable {self.key_variable} holds no API key"
            )

    def complete(self, prompt: str) -> tuple[int, str]:
        headers = {"Content-Type": "application/json"}
        if self.key_variable:
            headers.update(self._key_header(os.environ[self.key_variable].strip()))
        body = json.dumps({**self._body(prompt), **self.options}).encode()
        try:
            with urllib.request.urlopen(
                urllib.request.Request(self.url, body, headers),
                timeout=self.timeout_seconds,
            ) as response:
                return response.status, self._text(json.load(response))
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")

    @abstractmethod
    def _key_header(self, key: str) -> dict[str, str]: ...

    @abstractmethod
    def _body(self, prompt: str) -> dict[str, Any]: ...

    @abstractmethod
    def _text(self, response: dict[str, Any]) -> str: ...


class ChatCompletionsClient(HttpClient):
    """Client for endpoints that take ``messages`` and return ``choices``."""

    def _key_header(self, key: str) -> dict[str, str]:
        return {"Authorization": f"Bearer {key}"}

    def _body(self, prompt: str) -> dict[str, Any]:
        turns = [("system", self.system_message), ("user", prompt)]
        messages = [
            {"role": role, "content": text} for role, text in turns if text is not None
        ]
        sampling_params = (
            {} if self.temperature is None else {"temperature": self.temperature}
        )
        return {"model": self.model, "messages": messages, **sampling_params}

    def _text(self, response: dict[str, Any]) -> str:
        return response["choices"][0]["message"]["content"]


class GenerateContentClient(HttpClient):
    """Client for endpoints that take ``contents`` and return ``candidates``. The model is specified in the URL."""

    def _key_header(self, key: str) -> dict[str, str]:
        return {"x-goog-api-key": key}

    def _body(self, prompt: str) -> dict[str, Any]:
        body: dict[str, Any] = {"contents": [{"parts": [{"text": prompt}]}]}
        if self.system_message is not None:
            body["systemInstruction"] = {"parts": [{"text": self.system_message}]}
        if self.temperature is not None:
            body["generationConfig"] = {"temperature": self.temperature}
        return body

    def _text(self, response: dict[str, Any]) -> str:
        return "".join(
            part.get("text", "")
            for part in response["candidates"][0]["content"]["parts"]
        )


CLIENTS_BY_API = {
    "chat-completions": ChatCompletionsClient,
    "generate-content": GenerateContentClient,
}
