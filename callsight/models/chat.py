"""Client for a language model hosted behind a chat completions HTTP endpoint."""

import json
import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from pathlib import Path

from callsight.functions.answers import ANSWER_KEYS, SENTIMENT_FIELDS, SENTIMENTS
from callsight.models.loading import ModelUnavailable

# HTTP status codes that reject a single prompt, and the 4xx codes that should be retried.
_REJECTED_STATUS_CODES = (400, 413, 422)
_RETRYABLE_STATUS_CODES = (408, 429)

# JSON Schema for the response. The prompt describes the fields but not the keys the parser expects.
ANSWER_SCHEMA = {
    "type": "object",
    "properties": {
        **{
            key: {"type": "string", "enum": list(SENTIMENTS)}
            for key in SENTIMENT_FIELDS
        },
        "call_topic": {
            "type": "string",
            "description": "The topic in one or two keywords",
            "pattern": r"^\S+( \S+)?$",
        },
        "issue_resolved": {"type": "string", "enum": ["true", "false", "unknown"]},
        "billing": {"type": "string", "enum": ["true", "false"]},
    },
    "required": list(ANSWER_KEYS.values()),
    "additionalProperties": False,
}


def build_request_body(
    model_name: str, prompt: object, *, structured_output: bool = True
) -> dict:
    """Build a request body with ``ANSWER_SCHEMA`` in ``response_format`` or a system message."""
    messages = [{"role": "user", "content": prompt}]
    body = {"model": model_name, "messages": messages, "temperature": 0}
    if structured_output:
        json_schema = {"name": "call_insight", "strict": True, "schema": ANSWER_SCHEMA}
        return body | {
            "response_format": {"type": "json_schema", "json_schema": json_schema}
        }
    system_message = {
        "role": "system",
        "content": f"Answer by this JSON Schema: {json.dumps(ANSWER_SCHEMA)}",
    }
    return body | {"messages": [system_message, *messages]}


@dataclass(frozen=True)
class ChatEndpointModel:
    """Text model that sends each prompt as a single user message and returns the first choice.

    ``headers`` is called on the executor, so credentials need not be serialized with the job.
    Requests to a busy or unreachable endpoint are retried with exponential backoff. A rejected
    prompt fails only that row; a bad URL, bad credentials or exhausted retries fail the job.
    Disable ``structured_output`` for endpoints that do not support ``response_format``.
    """

    url: str
    model_name: str
    headers: Callable[[], Mapping[str, str]] = field(default=dict, repr=False)
    timeout_sec: float = 120.0
    attempts: int = 5
    first_pause_sec: float = 1.0
    structured_output: bool = True

    def __call__(self, prompt: str) -> str:
        body = build_request_body(
            self.model_name, prompt, structured_output=self.structured_output
        )
        request = urllib.request.Request(self.url, json.dumps(body).encode())
        for name, value in {
            "Content-Type": "application/json",
            **self.headers(),
        }.items():
            # Avoid leaking credentials to another host on a redirect.
            request.add_unredirected_header(name, value)
        last_error = None
        for attempt in range(self.attempts):
            time.sleep(
                self.first_pause_sec * (2**attempt - 1) * random.uniform(0.5, 1.5)
            )
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_sec
                ) as response:
                    return json.load(response)["choices"][0]["message"]["content"]
            except urllib.error.HTTPError as error:
                if error.code in _REJECTED_STATUS_CODES:
                    raise
                last_error = error
                if error.code < 500 and error.code not in _RETRYABLE_STATUS_CODES:
                    break
            except OSError as error:
                last_error = error
        raise ModelUnavailable(
            f"{self.url} does not answer: {last_error}"
        ) from last_error


def bearer_token_auth(path: str) -> Callable[[], Mapping[str, str]]:
    """Return a ``headers`` callable that reads a bearer token file, such as a mounted secret."""
    return lambda: {"Authorization": f"Bearer {_read_secret(path)}"}


def _read_secret(path: str) -> str:
    try:
        return Path(path).read_text().strip()
    except OSError as error:
        raise ModelUnavailable(f"cannot read the token in {path}") from error
