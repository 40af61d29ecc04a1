"""Executor-side fetch logic: request retries and token-based pagination."""

from __future__ import annotations

import itertools
import json
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from time import sleep
from typing import Any, NamedTuple, Protocol

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HTTP_OK = 200
PAGES_PER_ARROW_BATCH = 256


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum attempts per request, with capped exponential backoff in seconds."""

    attempts: int = 5
    first_wait: float = 2
    longest_wait: float = 10

    def wait_after(self, attempt: int) -> float:
        return min(self.first_wait * 2 ** (attempt - 1), self.longest_wait)


class PageRequest(NamedTuple):
    """A request for one page. `published_after` filters searches and is None for other endpoints."""

    endpoint: str
    request_key: str
    page_token: str | None
    published_after: str | None


class PageResponse(NamedTuple):
    """The result of one attempt. Replayed calls set `call_id`; live calls set the timestamp, status and body."""

    ok: bool
    next_page_token: str | None = None
    call_id: int | None = None
    called_at: datetime | None = None
    http_status: int | None = None
    response_body: str | None = None


# Sends one request and returns the HTTP status and the body.
Transport = Callable[[PageRequest], tuple[int, str]]
Cursor = dict[str, Any]


class Client(Protocol):
    """Interface for fetching the pages of one listing."""

    def can_ask(self, page_token: str) -> bool:
        """Return True if this task can fetch the page, or False if it must be deferred to the next pass."""

    def replies(self, page_token: str | None) -> Iterator[PageResponse]:
        """Return a lazy iterator of responses for one page. Each iteration makes one attempt."""


@dataclass(frozen=True)
class LiveClient:
    """Client that calls the live API."""

    transport: Transport
    cursor: Cursor

    def can_ask(self, page_token: str) -> bool:
        return True

    def replies(self, page_token: str | None) -> Iterator[PageResponse]:
        cursor = self.cursor
        request = PageRequest(
            cursor["endpoint"],
            cursor["request_key"],
            page_token,
            cursor["published_after"],
        )
        return (self._attempt(request) for _ in itertools.count())

    def _attempt(self, request: PageRequest) -> PageResponse:
        called_at = datetime.now(timezone.utc)
        status = body = response = None
        with suppress(OSError, HTTPException, json.JSONDecodeError, UnicodeDecodeError):
            status, body = self.transport(request)
            response = json.loads(body)
        ok = status == HTTP_OK and isinstance(response, dict)
        next_token = (
            str(response["nextPageToken"])
            if ok and response.get("nextPageToken")
            else None
        )
        return PageResponse(
            ok, next_token, called_at=called_at, http_status=status, response_body=body
        )


class ReplayClient:
    """Client that replays responses from the cursor's `recordings`."""

    def __init__(self, cursor: Cursor):
        self._calls = {
            request["page_token"]: request["calls"]
            for request in cursor["recordings"] or []
        }
        self._more_elsewhere = cursor["more_elsewhere"]
        self._spent = {cursor["page_token"]: cursor.get("spent_attempts")}

    def can_ask(self, page_token: str) -> bool:
        return page_token in self._calls or not self._more_elsewhere

    def replies(self, page_token: str | None) -> Iterator[PageResponse]:
        calls = self._calls.get(page_token, [])[self._spent.get(page_token) :]
        return (
            PageResponse(call["ok"], call["next_page_token"], call["call_id"])
            for call in calls
        )


def retry_until_success(
    responses: Iterable[PageResponse], policy: RetryPolicy
) -> Iterator[PageResponse]:
    """Yield responses, backing off between attempts, until one succeeds or the attempts are exhausted."""
    for attempt, response in enumerate(responses, start=1):
        yield response
        if response.ok or attempt == policy.attempts:
            return
        sleep(policy.wait_after(attempt))


@dataclass(frozen=True)
class Paginator:
    """A `mapInArrow` function that paginates from each cursor and emits one row per requested page.

    A listing is marked `paused` after `pages_per_pass` pages and resumes in the next pass. This bounds
    the number of requests per listing that must be repeated if an executor is lost.
    """

    connect: Callable[[Cursor], Client]
    policy: RetryPolicy
    pages_per_pass: int
    schema: pa.Schema

    def __call__(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (
            page
            for batch in batches
            for cursor in batch.to_pylist()
            for page in self.follow(cursor)
        )
        while chunk := list(itertools.islice(pages, PAGES_PER_ARROW_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, self.schema)

    def follow(self, cursor: Cursor) -> Iterator[dict[str, Any]]:
        client = self.connect(cursor)
        token = cursor["page_token"]
        seen_tokens = set(cursor.get("asked_tokens") or ())
        last_page = cursor["page_no"] + self.pages_per_pass - 1
        for page_no in itertools.count(cursor["page_no"]):
            seen_tokens.add(token)
            attempts = list(retry_until_success(client.replies(token), self.policy))
            response = next(
                (attempt for attempt in attempts if attempt.ok), PageResponse(ok=False)
            )
            next_token = response.next_page_token
            state = _get_pagination_state(response, seen_tokens)
            should_continue = (
                state == "more" and page_no < last_page and client.can_ask(next_token)
            )
            yield {
                **cursor,
                "page_no": page_no,
                "page_token": token,
                "attempts": len(attempts),
                "live_calls": [
                    _build_log_entry(attempt)
                    for attempt in attempts
                    if attempt.called_at
                ],
                "answer_call_id": response.call_id,
                "response_body": response.response_body,
                "next_page_token": next_token,
                "state": state,
                "paused": state == "more" and not should_continue,
            }
            if not should_continue:
                return
            token = next_token


def _build_log_entry(attempt: PageResponse) -> dict[str, Any]:
    """Build a call log entry for a live attempt. A successful body is omitted because the page row stores it."""
    failed_body = None if attempt.ok else attempt.response_body
    return {
        "called_at": attempt.called_at,
        "http_status": attempt.http_status,
        "failed_body": failed_body,
    }


def _get_pagination_state(response: PageResponse, seen_tokens: set[str | None]) -> str:
    if not response.ok:
        return "failed"
    if response.next_page_token is None:
        return "end"
    return "loop" if response.next_page_token in seen_tokens else "more"
