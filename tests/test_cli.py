"""Tests for the CLI. The webhook URL is synthetic and no requests are sent to it."""

from __future__ import annotations

import io
import json
from urllib.error import URLError

import pytest

from caskbook import Warehouse
from caskbook.cli import main
from tests.support import make_line, create_records_df, collect_rows

RUN_AT_ARGS = ["--run-at", "2019-01-20T06:00"]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args) -> tuple[int, str]:
        return main([str(arg) for arg in args], spark), capsys.readouterr().out

    return run_command


@pytest.fixture
def alerts(monkeypatch) -> list[str]:
    messages = []

    def fake_urlopen(request, timeout):
        messages.append(json.loads(request.data)["text"])
        return io.BytesIO()

    monkeypatch.setenv("CASKBOOK_ALERT_URL", "https://chat.invalid/hook")
    monkeypatch.setattr("caskbook.alerts.urlopen", fake_urlopen)
    return messages


def write_page_folder(tmp_path, *lines: dict):
    pages_dir = tmp_path / "pages"
    pages_dir.mkdir()
    (pages_dir / "page-1.json").write_text(json.dumps(lines))
    return pages_dir


def test_load_is_reflected_in_status_history_and_sql(run, tmp_path, alerts):
    warehouse_dir = tmp_path / "warehouse"
    pages_dir = write_page_folder(
        tmp_path, make_line("A"), make_line("B", dollars="2.50")
    )

    exit_code, stdout = run(
        "load",
        warehouse_dir,
        "--pages",
        pages_dir,
        "--until",
        "2019-01-07",
        *RUN_AT_ARGS,
    )

    summary = json.loads(stdout)
    assert (
        exit_code,
        summary["status"],
        summary["since_date"],
        summary["inserted"],
    ) == (0, "success", "2012-01-01", 2)
    assert "2019-01-08" in run("status", warehouse_dir, "--today", "2019-01-20")[1]
    assert "success" in run("history", warehouse_dir)[1]
    assert (
        "12.50" in run("sql", warehouse_dir, "SELECT * FROM v_daily_sales LIMIT 30")[1]
    )
    assert alerts == []


def test_rejected_load_sends_alert_and_exits_with_code_1(run, tmp_path, alerts):
    assert run(
        "load",
        tmp_path / "warehouse",
        "--pages",
        write_page_folder(tmp_path, make_line("")),
        *RUN_AT_ARGS,
    ) == (1, "")
    assert alerts == [
        "caskbook load failed: 1 of 1 records are invalid; 1 of them lack invoice_line_no"
    ]


def test_alert_delivery_failure_does_not_mask_original_error(
    run, tmp_path, alerts, monkeypatch, caplog
):
    def failing_urlopen(request, timeout):
        raise URLError("no route")

    monkeypatch.setattr("caskbook.alerts.urlopen", failing_urlopen)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        run("load", tmp_path / "warehouse", "--records", tmp_path / "absent")
    assert "the alert was not delivered" in caplog.text


def test_wrong_input_schema_does_not_advance_watermark(spark, run, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="does not hold raw records"):
        run("load", tmp_path, "--records", f"{odd_dir}/invoice_facts.parquet")
    assert Warehouse(spark, tmp_path).mark() is None


def test_repair_backfills_missing_records_after_watch(spark, run, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    history_dir = tmp_path / "history"
    create_records_df(spark, make_line("A")).write.parquet(str(landing_dir))
    create_records_df(
        spark, make_line("A"), make_line("B", dollars="2.50")
    ).write.parquet(str(history_dir))

    run("watch", warehouse_dir, landing_dir, tmp_path / "checkpoint")
    run("load", warehouse_dir, "--records", landing_dir, *RUN_AT_ARGS)

    assert "2.50" in run("repair", warehouse_dir, history_dir, *RUN_AT_ARGS)[1]
    assert collect_rows(
        Warehouse(spark, warehouse_dir).facts(), "invoice_item_number"
    ) == [("A",), ("B",)]


def test_job_writes_full_result(spark, run, odd_dir, tmp_path):
    assert run(
        "job",
        "value_range_check",
        odd_dir,
        "--output",
        tmp_path / "out",
        "--format",
        "csv",
    ) == (0, "")
    assert spark.read.csv(str(tmp_path / "out"), header=True).count() == 8


def test_jobs_read_warehouse_without_modifying_it(spark, run, tmp_path):
    records_path = tmp_path / "source_records.parquet"
    create_records_df(
        spark, make_line("A"), make_line("A", "2019-03-01", "2.50")
    ).write.parquet(str(records_path))
    run("load", tmp_path, "--records", records_path, *RUN_AT_ARGS)

    assert "2.50" in run("job", "incremental_load", tmp_path)[1]
    assert "10.00" in run("job", "daily_sales", tmp_path)[1]


def test_rejects_invalid_date_argument(run, tmp_path):
    with pytest.raises(SystemExit):
        run("load", tmp_path, "--records", tmp_path, "--since", "2019-02-30")
