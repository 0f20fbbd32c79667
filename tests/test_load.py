"""Tests for the incremental load: date windows, watermarks and state after a failure."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest

from caskbook import (
    DateWindow,
    LoadError,
    LoadRequest,
    RunSummary,
    backfill,
    load_history,
    repair,
    run_load,
    warehouse_status,
)
from caskbook.operators.window import filter_to_window, get_next_window
from caskbook.plans.jobs import audited_load
from caskbook.plans.warehouse import QUARANTINE
from caskbook.quality.reconcile import find_stale_windows
from tests.support import (
    make_fact,
    make_line,
    make_source_records,
    create_records_df,
    collect_rows,
    write_tables,
)

RUN_AT = datetime(2019, 1, 20, 6)
AMOUNT_COLUMNS = ("invoice_item_number", "sale_dollars")


def january(day: int) -> date:
    return date(2019, 1, day)


@pytest.mark.parametrize(
    ("mark", "options", "since", "until"),
    [
        (None, {}, date(2012, 1, 1), january(19)),
        (january(7), {}, january(8), january(19)),
        (january(19), {}, january(20), january(19)),
        (
            january(7),
            {"since": january(2), "until": january(3)},
            january(2),
            january(3),
        ),
        (january(7), {"overlap_days": 7}, january(1), january(19)),
        (date(2012, 1, 2), {"overlap_days": 7}, date(2012, 1, 1), january(19)),
        (None, {"overlap_days": 7}, date(2012, 1, 1), january(19)),
        (date.max, {}, date.max, january(19)),
    ],
)
def test_get_next_window(mark, options, since, until):
    assert get_next_window(mark, january(20), **options) == (since, until)


@pytest.mark.parametrize(
    "since",
    [date(2017, 9, 30), date(2018, 12, 31), date(2019, 1, 2), date(2019, 10, 1)],
)
@pytest.mark.parametrize(
    "until", [date(2019, 1, 10), date(2019, 9, 3), date(2019, 11, 30)]
)
def test_window_filter_accepts_timestamps_and_unpadded_dates(spark, since, until):
    days = [date(2017, 1, 1) + timedelta(days=offset) for offset in range(1_200)]
    date_by_text = {
        text: day
        for day in days
        for text in (f"{day}T23:59:59.999", f"{day.year}-{day.month}-{day.day}")
    }
    raw_df = create_records_df(
        spark,
        *(make_line("K", text) for text in [*date_by_text, "2019-01-00", "soon", None]),
    )
    expected = [(text,) for text, day in date_by_text.items() if since <= day <= until]
    assert collect_rows(
        filter_to_window(raw_df, DateWindow(since, until)), "date"
    ) == sorted(expected)


def test_initial_incremental_skipped_and_replayed_loads(spark, warehouse):
    lines = [
        make_line("A", "2019-01-02"),
        make_line("B"),
        make_line("A", "2019-01-09", "7.00"),
        make_line("today", "2019-01-20"),
    ]
    raw_df = create_records_df(spark, *lines)
    first_week_request = LoadRequest(RUN_AT, january(1), january(7))

    def make_success_summary(
        start_day: int, end_day: int, inserted: int, updated: int
    ) -> RunSummary:
        counts = dict.fromkeys(["window_records", "records_loaded"], inserted + updated)
        return RunSummary(
            "success",
            january(start_day),
            january(end_day),
            inserted=inserted,
            updated=updated,
            **counts,
        )

    assert run_load(warehouse, raw_df, first_week_request) == make_success_summary(
        1, 7, inserted=2, updated=0
    )
    assert run_load(warehouse, raw_df, LoadRequest(RUN_AT)) == make_success_summary(
        8, 19, inserted=0, updated=1
    )
    assert collect_rows(
        spark.table("v_daily_sales"), "sale_date", "total_sale_dollars"
    ) == [
        ("2019-01-07", "10.00"),
        ("2019-01-09", "7.00"),
    ]
    assert run_load(warehouse, raw_df, LoadRequest(RUN_AT)) == RunSummary(
        "skipped", january(20), january(19)
    )
    assert run_load(warehouse, raw_df, first_week_request) == make_success_summary(
        1, 7, inserted=0, updated=2
    )

    assert collect_rows(warehouse.facts(), *AMOUNT_COLUMNS) == [
        ("A", "10.00"),
        ("B", "10.00"),
    ]
    assert collect_rows(warehouse.marks()) == [
        ("wholesale_daily", "2019-01-07", RUN_AT, "2")
    ]
    assert collect_rows(
        load_history(warehouse), "version", "status", "run_at", "until_date", "inserted"
    ) == [
        (2, "success", RUN_AT, "2019-01-07", 2),
        (3, "skipped", RUN_AT, "2019-01-19", 0),
        (3, "success", RUN_AT, "2019-01-19", 0),
        (4, "success", RUN_AT, "2019-01-07", 0),
    ]


def test_watermarks_advance_per_feed_on_empty_loads(spark, warehouse):
    empty_df = create_records_df(spark)
    backfill(warehouse, empty_df, january(1), january(5), RUN_AT)
    backfill(
        warehouse, empty_df, january(1), january(2), RUN_AT, feed="Wholesale_Daily"
    )
    assert backfill(warehouse, empty_df, january(9), january(10), RUN_AT).gap_days == 3
    backfill(warehouse, empty_df, january(6), january(8), RUN_AT, forward_only=True)
    assert collect_rows(
        warehouse.marks(), "feed_name", "last_loaded_date", "records_loaded"
    ) == [
        ("Wholesale_Daily", "2019-01-02", "0"),
        ("wholesale_daily", "2019-01-10", "0"),
    ]


def test_run_timestamp_is_converted_to_utc(spark, warehouse):
    local_run_at = datetime(2019, 1, 19, 22, tzinfo=timezone(timedelta(hours=-8)))
    summary = run_load(
        warehouse, create_records_df(spark, make_line("A")), LoadRequest(local_run_at)
    )
    assert (summary.until_date, collect_rows(warehouse.facts(), "_loaded_at")) == (
        january(19),
        [(RUN_AT,)],
    )


def test_invalid_record_fails_load_without_committing(spark, warehouse):
    initial_df = create_records_df(
        spark, make_line("A"), make_line("outside", "2019-01-08", "x")
    )
    backfill(warehouse, initial_df, january(1), january(7), RUN_AT)
    version = warehouse.version()
    raw_df = create_records_df(
        spark,
        make_line("A", "2019-01-08", "1.00"),
        make_line("B", "2019-01-08", "x"),
        make_line(None, "2019-01-09"),
    )

    with pytest.raises(
        LoadError, match="2 of 3 records are invalid; 1 of them lack invoice_line_no"
    ):
        run_load(warehouse, raw_df, LoadRequest(RUN_AT))

    assert (warehouse.version(), warehouse.mark()) == (version, january(7))
    assert collect_rows(warehouse.facts(), *AMOUNT_COLUMNS) == [("A", "10.00")]


def test_load_failure_is_recorded_and_raised_even_if_alert_fails(spark, warehouse):
    alerts = []

    def failing_alert_callback(error: str, elapsed_seconds: float) -> None:
        alerts.append((error, elapsed_seconds >= 0))
        raise OSError("the chat is down")

    backfill(
        warehouse,
        create_records_df(spark, make_line("A")),
        january(1),
        january(7),
        RUN_AT,
    )
    with pytest.raises(LoadError) as exc_info:
        run_load(
            warehouse,
            create_records_df(spark, make_line("", "2019-01-08")),
            LoadRequest(RUN_AT, on_failure=failing_alert_callback),
        )

    assert alerts == [(str(exc_info.value), True)]
    assert collect_rows(
        load_history(warehouse),
        "status",
        "mark_after",
        "fact_rows",
        "alert_count",
        "error_text",
    ) == [
        ("failed", "2019-01-07", 1, 1, str(exc_info.value)),
        ("success", "2019-01-07", 1, 0, None),
    ]


def test_quarantine_is_idempotent_and_preserves_raw_records(spark, warehouse):
    raw_df = create_records_df(
        spark,
        make_line("A"),
        make_line("A", dollars="NaN", city="Eastport"),
        make_line(None),
        make_line(None),
    )
    for _ in range(2):
        summary = backfill(
            warehouse, raw_df, january(1), january(7), RUN_AT, quarantine=True
        )

    quarantined_df = warehouse.read(QUARANTINE)
    assert (summary.records_loaded, summary.invalid_records) == (1, 3)
    assert collect_rows(warehouse.facts(), *AMOUNT_COLUMNS) == [("A", "10.00")]
    assert collect_rows(quarantined_df.drop("faults")) == collect_rows(raw_df)[1:]
    assert collect_rows(quarantined_df, "faults.reason") == [
        (["bad_number"],),
        (["missing_key"],),
        (["missing_key"],),
    ]


def test_prefiltered_load_keeps_out_of_window_records_and_warns(
    spark, warehouse, caplog
):
    raw_df = create_records_df(
        spark, make_line("A"), make_line("B", "2019-03-01"), make_line("C", None)
    )
    summary = run_load(warehouse, raw_df, LoadRequest(RUN_AT, prefiltered=True))
    assert (summary.records_loaded, summary.out_of_window) == (3, 2)
    assert "2 loaded records are not dated" in caplog.text


@pytest.mark.parametrize(
    ("second_day", "finding"),
    [
        ([make_line(key, "2019-01-08") for key in "BCDE"], "volume"),
        ([make_line("B", "2019-01-08", None)], "null_rate"),
    ],
)
def test_audit_rejects_anomalous_day(spark, warehouse, tmp_path, second_day, finding):
    with pytest.raises(
        LoadError,
        match=f"1 of 2 days fail the audit, such as for {finding} on 2019-01-08",
    ):
        run_load(
            warehouse,
            create_records_df(spark, make_line("A"), *second_day),
            LoadRequest(RUN_AT, audit=True),
        )
    assert (warehouse.mark(), list(tmp_path.rglob("*.parquet"))) == (None, [])


def test_audit_accepts_exactly_three_times_the_average_volume(spark, warehouse):
    raw_df = create_records_df(
        spark, make_line("A"), *(make_line(key, "2019-01-08") for key in "BCD")
    )
    assert (
        run_load(warehouse, raw_df, LoadRequest(RUN_AT, audit=True)).status == "success"
    )


def test_audited_load_fails_on_invalid_record(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        source_records=make_source_records(
            [make_line("A"), make_line("B", dollars="x")]
        ),
    )
    assert collect_rows(
        audited_load(spark, data_dir), "sale_date", "status", "mark_after"
    ) == [(None, "failed", None)]


def test_audited_load_ignores_anomalous_day_outside_the_batch(spark, tmp_path):
    anomalous_facts = [make_fact("old", "2019-01-02", None)]
    data_dir = write_tables(
        tmp_path,
        invoice_facts=anomalous_facts,
        source_records=make_source_records([make_line("A")]),
    )
    assert collect_rows(audited_load(spark, data_dir)) == [
        ("2019-01-07", 1, 0, 1.0, None, "success", "2019-12-31")
    ]


def test_status_works_on_uninitialized_warehouse_without_writing(warehouse, tmp_path):
    status = collect_rows(
        warehouse_status(warehouse, date(2012, 1, 4)),
        "feed_name",
        "next_since",
        "state",
        "pending_days",
    )
    assert (status, list(tmp_path.iterdir())) == (
        [("wholesale_daily", "2012-01-01", "no_mark", 3)],
        [],
    )


def test_published_views_expose_current_rows_to_other_sessions(spark, warehouse):
    warehouse.publish("published")
    assert spark.table("published.v_daily_sales").count() == 0
    for lines in (
        [make_line("A", "2018-12-01"), make_line("B"), make_line("C", "2018-11-01")],
        [make_line("B", dollars="1.00")],
    ):
        backfill(
            warehouse,
            create_records_df(spark, *lines),
            date(2018, 1, 1),
            january(7),
            RUN_AT,
        )

    other_session = spark.newSession()
    assert collect_rows(other_session.table("published.invoice_facts")) == collect_rows(
        warehouse.facts()
    )
    assert collect_rows(other_session.table("published.load_marks")) == collect_rows(
        warehouse.marks()
    )
    assert collect_rows(other_session.table("published.v_top_categories")) == [
        (None, "21.00", None)
    ]


def test_repair_merges_only_stale_rows_and_preserves_watermark(spark, warehouse):
    initial_lines = [
        make_line("same"),
        make_line("moved", city="Eastport"),
        make_line("deleted"),
    ]
    backfill(
        warehouse,
        create_records_df(spark, *initial_lines),
        january(1),
        january(10),
        RUN_AT,
    )
    later_lines = [
        make_line("moved", "2019-01-03", "4.00", city="Westport"),
        make_line("missed"),
        make_line("ahead", "2019-01-11"),
    ]
    raw_df = create_records_df(spark, *initial_lines[:2], *later_lines)
    repaired_at = RUN_AT + timedelta(days=1)

    restated_df = repair(warehouse, raw_df, repaired_at)

    assert collect_rows(
        restated_df, "sale_date", "lines_out", "lines_in", "dollar_change"
    ) == [
        ("2019-01-03", 0, 1, "4.00"),
        ("2019-01-07", 1, 1, "0.00"),
    ]
    assert collect_rows(
        warehouse.facts(), "invoice_item_number", "city", "_loaded_at"
    ) == [
        ("deleted", None, RUN_AT),
        ("missed", None, repaired_at),
        ("moved", "Eastport", repaired_at),
        ("same", None, RUN_AT),
    ]
    assert warehouse.mark() == january(10)
    assert find_stale_windows(raw_df, warehouse.facts(), warehouse.mark()).count() == 0


def test_repair_applies_corrections_with_null_or_future_dates(spark, warehouse):
    backfill(
        warehouse,
        create_records_df(spark, make_line("A"), make_line("B")),
        january(1),
        january(10),
        RUN_AT,
    )
    repair(
        warehouse,
        create_records_df(
            spark,
            make_line("A", None),
            make_line("B", "2099-01-01"),
            make_line("unknown", None),
        ),
        RUN_AT,
    )
    assert collect_rows(warehouse.facts(), "invoice_item_number", "sale_date") == [
        ("A", None),
        ("B", "2099-01-01"),
    ]
