"""Streaming tests for out-of-order data, crash recovery and redelivery."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pytest
from caskbook.sources.pages import land_pages
from caskbook.streaming import loads, monitors
from caskbook.streaming.runner import (
    run_available_now,
    read_page_stream,
    read_record_stream,
)
from tests.support import (
    make_fact,
    create_facts_df,
    make_line,
    make_incompressible_text,
    page,
    create_pages_df,
    create_records_df,
    collect_rows,
    get_shuffle_write_bytes,
)


class LandingZone:
    """A landing directory and the checkpoint of the streaming query that reads it."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.folder = str(root / "landing")
        self.checkpoint = str(root / "checkpoint")
        Path(self.folder).mkdir()
        self.records = read_record_stream(spark, self.folder)

    def deliver(self, writer, *lines: dict, first_id: int) -> None:
        create_records_df(self.spark, *lines, first_id=first_id).coalesce(1).write.mode(
            "append"
        ).parquet(self.folder)
        run_available_now(self.spark, writer)

    def forget_last_batch(self) -> None:
        """Delete the last checkpoint commit to simulate a crash between writing and committing a micro-batch."""
        last_commit = max(Path(self.checkpoint).glob("commits/[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path)


def test_out_of_order_records_merge_in_record_id_order(warehouse, landing):
    writer = loads.merge_records(landing.records, warehouse, landing.checkpoint)
    landing.deliver(
        writer, make_line("A", "2019-03-01", None, city="Second"), first_id=20
    )
    landing.deliver(
        writer, make_line("A", "2019-01-01", "1.00", city="First"), first_id=10
    )

    columns = ("sale_date", "sale_dollars", "city", "first_record_id", "last_record_id")
    assert collect_rows(warehouse.facts(), *columns) == [
        ("2019-03-01", None, "First", 10, 20)
    ]


@pytest.mark.parametrize("any_size", ["large"], indirect=True)
def test_large_late_batch_updates_columns_without_shuffling_unaffected_rows(
    spark, warehouse, landing, any_size
):
    writer = loads.merge_records(landing.records, warehouse, landing.checkpoint)
    unaffected_lines = [
        make_line(f"K{i:03d}", address=make_incompressible_text(i))
        for i in range(1_000)
    ]
    landing.deliver(
        writer,
        *(make_line(key, city="Second") for key in "ABC"),
        *unaffected_lines,
        first_id=20,
    )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)

    landing.deliver(
        writer,
        *(make_line(key, dollars="1.00", city="First") for key in "ABC"),
        first_id=10,
    )

    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < 100_000
    updated_rows = collect_rows(
        warehouse.facts().filter("address IS NULL"),
        "sale_dollars",
        "city",
        "first_record_id",
    )
    assert (updated_rows, warehouse.facts().count()) == (
        [("10.00", "First", record_id) for record_id in (10, 11, 12)],
        1_003,
    )


def test_no_op_update_does_not_rewrite_files(warehouse, landing):
    writer = loads.merge_records(landing.records, warehouse, landing.checkpoint)
    landing.deliver(writer, make_line("A"), make_line("A", record_id=30), first_id=10)
    files_before = warehouse.facts().inputFiles()
    landing.deliver(writer, make_line("A", dollars="1.00", city="Between"), first_id=20)
    assert warehouse.facts().inputFiles() == files_before


def test_correction_retracts_previous_amounts(warehouse, landing):
    writer = loads.maintain_daily_sales(landing.records, warehouse, landing.checkpoint)
    landing.deliver(
        writer, make_line("A", "2019-01-01"), make_line("B", "2019-01-02"), first_id=10
    )
    landing.forget_last_batch()
    landing.deliver(
        writer,
        make_line("A", None, "3.00"),
        make_line("B", "2019-01-02", None),
        first_id=20,
    )
    landing.deliver(writer, make_line("A", "2019-01-05", "9.00"), first_id=15)

    totals = collect_rows(
        warehouse.read(loads.LIVE_DAILY_SALES),
        "sale_date",
        "total_sale_dollars",
        "transaction_count",
    )
    assert totals == [(None, "3.00", 1), ("2019-01-02", None, 1)]


def test_hourly_counts_are_idempotent_and_include_late_records(warehouse, landing):
    earlier_time = datetime(2015, 1, 1, 6, 59, 59, 999_999)
    later_time = datetime(2019, 1, 1, 7)
    writer = monitors.track_hourly_quality(
        landing.records, warehouse, landing.checkpoint
    )
    landing.deliver(
        writer,
        make_line("A", landed_at=earlier_time),
        make_line("B", landed_at=later_time),
        first_id=1,
    )
    landing.forget_last_batch()
    landing.deliver(writer, make_line("", landed_at=earlier_time), first_id=3)

    assert collect_rows(
        warehouse.read(monitors.HOURLY_QUALITY), "window_start", "record_count", "alert"
    ) == [
        (datetime(2015, 1, 1, 6), 2, True),
        (later_time, 1, False),
    ]


def test_deduplicates_record_versions_across_formats_and_redeliveries(
    warehouse, landing
):
    writer = monitors.drop_redeliveries(landing.records, warehouse, landing.checkpoint)
    landing.deliver(
        writer,
        make_line("A", dollars="12.5"),
        make_line("A", dollars="12.50", city="Eastport"),
        first_id=1,
    )
    landing.deliver(
        writer, make_line("A", dollars=None), make_line("B", dollars="x"), first_id=3
    )
    landing.forget_last_batch()
    landing.deliver(
        writer,
        make_line("A", dollars="1.25e1"),
        make_line("A", dollars=""),
        make_line("a"),
        first_id=5,
    )

    deduplicated_rows = collect_rows(
        warehouse.read(monitors.FIRST_DELIVERIES), "invoice_item_number", "sale_dollars"
    )
    assert deduplicated_rows == [("A", None), ("A", "12.50"), ("a", "10.00")]


def test_alerts_only_on_corrections_to_existing_lines(spark, warehouse, landing):
    writer = monitors.alert_on_corrections(
        landing.records,
        create_facts_df(spark, make_fact("A")),
        warehouse,
        landing.checkpoint,
    )
    landing.deliver(writer, make_line("A", dollars="x"), first_id=1)
    landing.deliver(
        writer,
        make_line("A", dollars="1e1"),
        make_line("A", dollars=None),
        make_line("B", dollars=None),
        first_id=2,
    )
    assert collect_rows(
        warehouse.read(monitors.CORRECTION_ALERTS), "record_id", "dollar_change"
    ) == [(3, "-10.00")]


def test_page_is_appended_or_rejected_exactly_once(spark, warehouse, landing):
    writer = loads.ingest_pages(
        read_page_stream(spark, landing.folder), warehouse, landing.checkpoint
    )
    bodies = [
        [make_line("A"), make_line("A")],
        [make_line("B"), make_line("")],
        "[{",
        [],
    ]
    land_pages(
        create_pages_df(spark, *(page(*item) for item in enumerate(bodies))),
        landing.folder,
    )
    run_available_now(spark, writer)
    landing.forget_last_batch()
    run_available_now(spark, writer)

    assert collect_rows(warehouse.read(loads.PAGE_RECORDS), "page_id", "row_no") == [
        (0, 1),
        (0, 2),
    ]
    assert collect_rows(
        warehouse.read(loads.REJECTED_PAGES), "page_id", "reason", "first_invalid_row"
    ) == [
        (1, "invalid_record", 2),
        (2, "unreadable", None),
    ]
