"""Client for local or hosted language models that implement the chat completions API."""

import json
import os
import time
import urllib.request
from http.client import HTTPException
from urllib.error import HTTPError

from stacktide.operators.inference import ModelUnavailableError
from stacktide.operators.prompts import SYSTEM_PROMPT
from stacktide.schemas import REPLY_SCHEMA

RETRYABLE_STATUSES = (408, 429, 500, 502, 503, 504)
PROBE_PROMPT = "Name: example/example"


class ChatModel:
    """Requests one object matching the reply schema per prompt from model `name` at `base_url`, at temperature 0.

    The API key is read on the executor from the environment variable named by `api_key_env_var`, so it
    never appears in a query plan or log. Transient HTTP errors, timeouts and connection failures are
    retried with backoff. A health check, at initialization and after a failed call, distinguishes an
    outage from a bad prompt, so an outage fails the load instead of leaving its days empty.
    """

    def __init__(
        self,
        base_url: str,
        name: str,
        api_key_env_var: str | None = None,
        timeout: float = 60,
        pauses: tuple[float, ...] = (1, 4, 16),
    ):
        self.url = f"{base_url.rstrip('/')}/chat/completions"
        self.name = name
        self.timeout = timeout
        self.pauses = pauses
        self.headers = {"Content-Type": "application/json"}
        if api_key_env_var:
            self.headers["Authorization"] = f"Bearer {os.environ[api_key_env_var]}"
        self._check_endpoint()

    def __call__(self, prompt: str, schema: dict = REPLY_SCHEMA) -> str:
        try:
            return self._ask_patiently(prompt, schema)
        except (OSError, HTTPException):
            self._check_endpoint()
            raise

    def _check_endpoint(self) -> None:
        try:
            self._ask_patiently(PROBE_PROMPT, REPLY_SCHEMA)
        except (OSError, HTTPException) as error:
            raise ModelUnavailableError(
                f"{self.name} at {self.url} doesn't answer: {error}"
            ) from error

    def _ask_patiently(self, prompt: str, schema: dict) -> str:
        for retry_delay in self.pauses:
            try:
                return self._ask(prompt, schema)
            except (OSError, HTTPException) as error:
                if (
                    isinstance(error, HTTPError)
                    and error.code not in RETRYABLE_STATUSES
                ):
                    raise
                time.sleep(retry_delay)
        return self._ask(prompt, schema)

    def _ask(self, prompt: str, schema: dict) -> str:
        body = {
            "model": self.name,
            "temperature": 0,
            "response_format": {
                "type": "json_schema",
                "json_schema": {"name": "label", "schema": schema},
            },
            "messages": [
                {"role": "system", "content": SYSTEM_PROMPT},
                {"role": "user", "content": prompt},
            ],
        }
        request = urllib.request.Request(
            self.url, json.dumps(body).encode(), self.headers
        )
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]
