"""Streaming loads that keep stored tables up to date regardless of micro-batch boundaries or arrival order.

Each function returns a stream writer. Start it with any trigger, or pass it to
:func:`caskbook.streaming.runner.run_available_now`.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField

from caskbook.functions.common import struct_sql
from caskbook.operators.joins import with_join_hint
from caskbook.operators.key_ranges import build_key_range_filter
from caskbook.operators.merge import get_latest_records
from caskbook.operators.normalize import convert_or_reject, valid_records
from caskbook.operators.summary import DAILY_SALES
from caskbook.plans.load import quarantine_records
from caskbook.plans.page_load import PAGE_ERROR_SQL, convert_page_records
from caskbook.plans.upsert import stage_batch, upsert
from caskbook.plans.warehouse import FACTS, Warehouse
from caskbook.schema import (
    UPDATABLE_COLUMNS,
    FACT_NAMES,
    FACT_SCHEMA,
    INSERT_ONLY_COLUMNS,
    KEY,
    LOADED_AT,
)
from caskbook.sources.scratch import Scratch
from caskbook.sources.store import Store, Transaction, no_rows
from caskbook.streaming.runner import build_store_writer

PAGE_RECORDS = "page_records"
REJECTED_PAGES = "rejected_pages"
LINE_VERSIONS = "line_versions"
LIVE_DAILY_SALES = "live_daily_sales"

_ARRIVAL_COLUMNS = {
    "first_arrival": "first_record_id",
    "last_arrival": "last_record_id",
}

# Each row tracks its source record IDs, so a late-arriving older record only supplies the insert-only columns.
# Rows not inserted by a stream have a null first_record_id, so their insert-only columns are never overwritten.
_MERGE_BY_RECORD_ID = {
    **dict.fromkeys(
        (*INSERT_ONLY_COLUMNS, "first_record_id"),
        "batch.first_record_id < stored.first_record_id",
    ),
    **dict.fromkeys(
        (*UPDATABLE_COLUMNS, LOADED_AT, "last_record_id"),
        "stored.last_record_id IS NULL OR batch.last_record_id > stored.last_record_id",
    ),
}


def merge_records(
    raw_df: DataFrame, warehouse: Warehouse, checkpoint_dir: str
) -> DataStreamWriter:
    """Upsert a stream of raw records into the fact table, sequenced by ``record_id``. Quarantine invalid records."""
    with warehouse.begin() as setup:
        setup.add_columns(
            FACTS, [StructField(name, LongType()) for name in _ARRIVAL_COLUMNS.values()]
        )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        staged = stage_batch(
            convert_or_reject(batch_df, "record_id", f"landed_at AS {LOADED_AT}"),
            scratch,
        )
        if staged.invalid_records:
            quarantine_records(transaction, staged.rejected)
        staged_with_ids = replace(
            staged, rows=staged.rows.withColumnsRenamed(_ARRIVAL_COLUMNS)
        )
        upsert(transaction, staged_with_ids, scratch, updates=_MERGE_BY_RECORD_ID)

    return build_store_writer(raw_df, warehouse, checkpoint_dir, process_batch)


def ingest_pages(
    pages_df: DataFrame, store: Store, checkpoint_dir: str
) -> DataStreamWriter:
    """Append typed records from valid pages to ``page_records``, and log invalid pages in ``rejected_pages``."""
    columns = ["page_id", "row_no", *FACT_NAMES]
    with store.begin() as setup:
        setup.create(
            PAGE_RECORDS, convert_page_records(pages_df).selectExpr(*columns).schema
        )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        typed = scratch.save(
            convert_page_records(batch_df), faults=F.count_if(~F.col("is_valid"))
        )
        accepted_df = typed.rows
        if typed.metrics["faults"]:
            invalid_by_page = typed.rows.filter("NOT is_valid").groupBy(
                "page_id", "pull_id", F.expr(PAGE_ERROR_SQL).alias("reason")
            )
            rejected_df = invalid_by_page.agg(
                F.count("row_no").alias("invalid_records"),
                F.min("row_no").alias("first_invalid_row"),
            )
            transaction.append(REJECTED_PAGES, rejected_df)
            accepted_df = accepted_df.join(
                with_join_hint(rejected_df.select("page_id"), typed.metrics["faults"]),
                "page_id",
                "left_anti",
            )
        transaction.append(PAGE_RECORDS, accepted_df.selectExpr(*columns))

    return build_store_writer(pages_df, store, checkpoint_dir, process_batch)


def maintain_daily_sales(
    raw_df: DataFrame, store: Store, checkpoint_dir: str
) -> DataStreamWriter:
    """Incrementally maintain the ``live_daily_sales`` summary, counting only the latest record per invoice line.

    ``line_versions`` logs every record that became its line's latest version. Each micro-batch looks up its keys there,
    retracts the superseded amounts from the summary and adds the new ones. Log files are sorted by key to enable data
    skipping on lookups, and small files are compacted, dropping their superseded versions.
    """
    version_columns = ["record_id", *DAILY_SALES.inputs]
    with store.begin() as setup:
        setup.create(
            LINE_VERSIONS,
            valid_records(raw_df, "record_id").select(KEY, *version_columns).schema,
        )
        setup.create(
            LIVE_DAILY_SALES,
            DAILY_SALES.build(no_rows(store.spark, FACT_SCHEMA)).schema,
        )

    def process_batch(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        latest_df = get_latest_records(
            valid_records(batch_df, "record_id"), DAILY_SALES.inputs
        )
        incoming = scratch.save(latest_df)
        in_range_df = transaction.read(LINE_VERSIONS).filter(
            build_key_range_filter(incoming.rows, incoming.size)
        )
        history_df = in_range_df.join(
            with_join_hint(incoming.rows.select(KEY), incoming.size), KEY, "left_semi"
        )
        current_df = get_latest_records(history_df, DAILY_SALES.inputs).selectExpr(
            KEY, f"{struct_sql(version_columns)} AS counted"
        )
        changes_df = incoming.rows.join(current_df, KEY, "left").filter(
            "counted IS NULL OR record_id > counted.record_id"
        )
        changes_df = scratch.save(changes_df).rows

        superseded_df = changes_df.filter("counted IS NOT NULL").select("counted.*")
        refreshed_df = DAILY_SALES.refresh(
            transaction.read(LIVE_DAILY_SALES), removed=superseded_df, added=changes_df
        )
        transaction.replace(LIVE_DAILY_SALES, refreshed_df)
        transaction.append(
            LINE_VERSIONS, changes_df.drop("counted").sortWithinPartitions(KEY)
        )
        if small_files := transaction.small_files(LINE_VERSIONS):
            transaction.rewrite(LINE_VERSIONS, small_files, _compact_versions)

    return build_store_writer(raw_df, store, checkpoint_dir, process_batch)


def _compact_versions(versions: DataFrame) -> DataFrame:
    return get_latest_records(versions, DAILY_SALES.inputs).sort(KEY)
