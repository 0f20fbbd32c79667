"""Tests for source API ingestion. The URL, token and responses are synthetic; no network requests are made."""

from __future__ import annotations

import json
import re
from dataclasses import replace
from datetime import date, datetime
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlparse

import pyarrow.parquet as pq
import pytest

from caskbook import DateWindow, LoadRequest, PagedApi, load_from_api, load_history
from caskbook.sources.api import SourceError
from caskbook.sources.pull import Pull
from tests.support import make_line, collect_rows

URL = "https://source.invalid/sales.json"
RUN_AT = datetime(2019, 1, 10, 6)
WEEK = DateWindow(date(2019, 1, 1), date(2019, 1, 7))


def make_stub_api(lines: list[dict], miscount: int = 0) -> PagedApi:
    """Build a stub API that serves three records per page."""

    def send(request) -> str:
        query = dict(parse_qsl(urlparse(request.full_url).query))
        since, before = re.fullmatch(
            r"date >= '(.+)' AND date < '(.+)'", query["$where"]
        ).groups()
        matching_rows = [row for row in lines if since <= row["date"] < before]
        if "$select" in query:
            return json.dumps(
                [{"records": str(len(matching_rows) and len(matching_rows) + miscount)}]
            )
        matching_rows.sort(
            key=lambda row: [
                row[clause.split()[0]] for clause in query["$order"].split(",")
            ]
        )
        return json.dumps(
            matching_rows[int(query["$offset"]) :][: int(query["$limit"])]
        )

    return PagedApi(URL, page_size=3, connections=2, send=send)


def make_failing_api(*errors: Exception) -> tuple[PagedApi, list]:
    """Return a stub API that raises each error in order before succeeding, and a list that captures its requests."""
    requests = []

    def send(request) -> str:
        requests.append(request)
        if len(requests) <= len(errors):
            raise errors[len(requests) - 1]
        return "[]"

    return PagedApi(URL, token="made-up-token", send=send), requests


def make_http_error(status: int) -> HTTPError:
    return HTTPError(URL, status, "refused", None, None)


@pytest.fixture
def waits(monkeypatch) -> list[float]:
    sleep_durations = []
    monkeypatch.setattr("caskbook.sources.api.time.sleep", sleep_durations.append)
    return sleep_durations


@pytest.mark.parametrize("days_per_query", [1, 3, None])
def test_fetches_each_record_in_window_once_in_order(spark, tmp_path, days_per_query):
    daily_counts = {
        "2018-12-31": 2,
        "2019-01-01": 6,
        "2019-01-03": 1,
        "2019-01-07": 8,
        "2019-01-08": 2,
    }
    lines = [
        make_line(f"K{n}", f"{day}T00:00:00.000")
        for day, count in daily_counts.items()
        for n in range(count)
    ]
    pull = Pull(
        spark,
        replace(make_stub_api(lines[::-1]), days_per_query=days_per_query),
        WEEK,
        str(tmp_path),
    )
    pull.fetch()
    fetched = collect_rows(pull.records(RUN_AT), "record_id", "date", "invoice_line_no")
    assert [row[1:] for row in fetched] == [
        (row["date"], row["invoice_line_no"]) for row in lines[2:-2]
    ]


@pytest.mark.parametrize("miscount", [-1, 1])
def test_load_fails_when_record_count_changes_during_pull(warehouse, miscount):
    api = make_stub_api([make_line(key) for key in "ABCD"], miscount)
    with pytest.raises(SourceError, match="page 2 .* records instead of"):
        load_from_api(warehouse, api, LoadRequest(RUN_AT, *WEEK))
    assert (warehouse.mark(), collect_rows(load_history(warehouse), "status")) == (
        None,
        [("failed",)],
    )


def test_resumed_pull_fetches_only_missing_pages(spark, tmp_path):
    healthy_api = replace(
        make_stub_api([make_line(key) for key in "ABCDEFGH"]), first_wait=0
    )

    def truncate_last_page(request) -> str:
        return healthy_api.send(request)[
            : -1 if "offset=6" in request.full_url else None
        ]

    def serve_only_last_page(request) -> str:
        return healthy_api.send(request) if "offset=6" in request.full_url else "gone"

    with pytest.raises(SourceError, match="page 3"):
        Pull(
            spark, replace(healthy_api, send=truncate_last_page), WEEK, str(tmp_path)
        ).fetch()
    resumed = Pull(
        spark, replace(healthy_api, send=serve_only_last_page), WEEK, str(tmp_path)
    )
    resumed.fetch()

    assert collect_rows(resumed.report()) == [
        (1, 1, 1, 3, "A", "C", "30.00"),
        (2, 1, 1, 3, "D", "F", "30.00"),
        (3, 2, 4, 2, "G", "H", "20.00"),
    ]


def test_limits_responses_per_row_group_to_bound_task_memory(spark, tmp_path):
    pull = Pull(
        spark,
        make_stub_api([make_line(f"K{index:02d}") for index in range(59)]),
        WEEK,
        str(tmp_path),
    )
    pull.fetch()
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("*/answers/*/*.parquet")
    ]
    row_counts = [
        footer.row_group(index).num_rows
        for footer in footers
        for index in range(footer.num_row_groups)
    ]
    assert (sum(row_counts), max(row_counts)) == (20, 4)


def test_incremental_load_requests_days_after_watermark(warehouse):
    api = make_stub_api(
        [
            make_line("A"),
            make_line("B"),
            make_line("A", "2019-01-09", "1.00"),
            make_line("today", "2019-01-10"),
        ]
    )
    requests = [LoadRequest(RUN_AT, *WEEK), LoadRequest(RUN_AT), LoadRequest(RUN_AT)]
    summaries = [load_from_api(warehouse, api, request) for request in requests]
    assert [(run.status, run.records_loaded) for run in summaries] == [
        ("success", 2),
        ("success", 1),
        ("skipped", 0),
    ]
    assert collect_rows(warehouse.facts(), "invoice_item_number", "sale_dollars") == [
        ("A", "1.00"),
        ("B", "10.00"),
    ]


@pytest.mark.parametrize(
    "error",
    [make_http_error(429), make_http_error(503), URLError("no route"), TimeoutError()],
)
def test_transient_error_is_retried_with_backoff(waits, error):
    api, requests = make_failing_api(error, error)
    assert (api.page(*WEEK, 0, 0), waits) == ((3, "[]", None), [5, 10])
    assert requests[-1].get_header("X-app-token") == "made-up-token"


def test_response_is_decoded_as_utf_8(tmp_path):
    file = tmp_path / "answer.json"
    body = '[{"city":"Z\u00fcrich"}]'
    file.write_text(body, encoding="utf-8")
    assert PagedApi(f"{file.as_uri()}#").page(*WEEK, 0, 1).body == body


def test_raises_after_three_failed_attempts(waits):
    api, requests = make_failing_api(*[make_http_error(500)] * 3)
    with pytest.raises(SourceError, match="500"):
        api.count(*WEEK)
    assert len(requests) == 3


def test_client_error_is_not_retried(waits):
    api, _ = make_failing_api(make_http_error(403))
    with pytest.raises(SourceError, match="403") as exc_info:
        api.count(*WEEK)
    assert waits == []
    assert "made-up-token" not in f"{exc_info.value} {api}"
