"""HTTP client for the source API, with retries. :mod:`caskbook.sources.pull` runs it on the executors."""

from __future__ import annotations

import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, timedelta
from http import HTTPStatus
from http.client import HTTPException
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from caskbook.defaults import PAGE_SIZE
from caskbook.schema import RAW_KEY

# The API's application token header, and the sort order that keeps pagination stable.
_TOKEN_HEADER = "X-App-Token"
_PAGE_ORDER = f"date ASC, {RAW_KEY} ASC"

_TIMEOUT_SECONDS = 60


class SourceError(RuntimeError):
    """Raised when the source rejects a request or all retries are exhausted."""


class FetchResult(NamedTuple):
    """The result of a fetch: the number of ``requests`` made, and either the full ``body`` or the last ``error``."""

    requests: int
    body: str | None = None
    error: str | None = None


def _send(request: Request) -> str:
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return response.read().decode()


@dataclass(frozen=True)
class PagedApi:
    """Client for a JSON array endpoint that supports ``$select``, ``$where``, ``$order``, ``$limit`` and ``$offset``.

    Attributes:
        url: Dataset URL, without a query string.
        token: Application token, which grants a higher rate limit.
        page_size: Number of records requested per page.
        connections: Maximum number of concurrent requests.
        days_per_query: Days per paginated query, or ``None`` for the whole window. Fewer days keep offsets small.
        attempts: Maximum number of attempts for a request that fails with a retryable error.
        first_wait: Initial backoff in seconds, doubled after each retry.
        send: Function that sends a request and returns the response body.
    """

    url: str
    token: str | None = field(default=None, repr=False)
    page_size: int = PAGE_SIZE
    connections: int = 8
    days_per_query: int | None = 1
    attempts: int = 3
    first_wait: float = 5
    send: Callable[[Request], str] = _send

    def count(self, since: date, until: date) -> int:
        """Return the number of records with a sale date in the inclusive range."""
        result = self._ask(since, until, 1, select="count(*) AS records")
        if result.error:
            raise SourceError(result.error)
        return int(json.loads(result.body)[0]["records"])

    def page(self, since: date, until: date, offset: int, records: int) -> FetchResult:
        """Fetch the page at ``offset`` within the date range. ``records`` is the expected record count."""
        return self._ask(
            since,
            until,
            records,
            order=_PAGE_ORDER,
            limit=self.page_size,
            offset=offset,
        )

    def _ask(
        self, since: date, until: date, expected_count: int, **clauses: str | int
    ) -> FetchResult:
        """Fetch a JSON array of ``expected_count`` objects, retrying with exponential backoff.

        A truncated body is retried. A count mismatch is not: it means the data has changed since it was counted,
        so the planned offsets would skip or duplicate records.
        """
        clauses["where"] = f"date >= '{since}' AND date < '{until + timedelta(days=1)}'"
        query = urlencode({f"${name}": value for name, value in clauses.items()})
        request = Request(
            f"{self.url}?{query}",
            headers={_TOKEN_HEADER: self.token} if self.token else {},
        )
        attempt = 0
        while True:
            attempt += 1
            try:
                body = self.send(request)
                if (actual_count := _count_objects(body)) == expected_count:
                    return FetchResult(attempt, body)
                return FetchResult(
                    attempt,
                    error=f"{request.full_url}: {actual_count} records instead of {expected_count}; pull anew",
                )
            except (OSError, HTTPException, ValueError) as error:
                if attempt >= self.attempts or not _is_retryable(error):
                    return FetchResult(
                        attempt,
                        error=f"{request.full_url}: {type(error).__name__}: {error}",
                    )
            time.sleep(self.first_wait * 2 ** (attempt - 1))


def _count_objects(body: str) -> int:
    values = json.loads(body, object_pairs_hook=lambda _pairs: {})
    if not isinstance(values, list) or any(value != {} for value in values):
        raise ValueError("the answer is not an array of records")
    return len(values)


def _is_retryable(error: Exception) -> bool:
    """Return whether the error is transient: a network failure, malformed body, server error or rate limit."""
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code == HTTPStatus.TOO_MANY_REQUESTS
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )
