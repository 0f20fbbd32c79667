"""Apply late-arriving corrections that the daily load misses because they are dated behind the watermark."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from caskbook.defaults import FEED
from caskbook.functions.common import struct_sql, utc_timestamp
from caskbook.operators.key_sets import KeySet
from caskbook.operators.marks import get_watermark
from caskbook.operators.normalize import valid_records
from caskbook.operators.summary import DAILY_SALES
from caskbook.plans.effects import compute_daily_restatements
from caskbook.plans.upsert import stage_batch, upsert
from caskbook.plans.warehouse import FACTS, WATERMARKS, Warehouse
from caskbook.quality.reconcile import is_stale
from caskbook.schema import UPDATABLE_COLUMNS, KEY, LOADED_AT
from caskbook.sources.scratch import Scratch

log = logging.getLogger(__name__)

RESTATED_DAYS = "restated_days"


def repair(
    warehouse: Warehouse, raw: DataFrame, run_at: datetime, feed: str = FEED
) -> DataFrame:
    """Upsert the lines behind the feed's watermark that are missing or stale in the fact table.

    A line qualifies if either its source date or its stored date is behind the watermark, so corrections that set the
    date to null or a placeholder are included. A backfill would reload every line for those days and rewind the
    watermark; this merges only the stale lines, across all days in one batch, and leaves the watermark unchanged.
    Returns the per-day restatements of the daily view, which are stored in ``restated_days`` until the next repair.
    """
    values_sql = struct_sql(UPDATABLE_COLUMNS)
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as transaction:
        source_batch = stage_batch(valid_records(raw, "record_id"), scratch)
        target, _ = source_batch.key_set.sift(
            transaction.read(FACTS).selectExpr(KEY, f"{values_sql} AS stored")
        )
        joined = source_batch.rows.selectExpr(KEY, f"{values_sql} AS source").join(
            target.hint("merge"), KEY, "left"
        )
        watermark = get_watermark(transaction.read(WATERMARKS), feed)
        stale_keys = scratch.save(
            joined.filter(
                is_stale(watermark) | is_stale(watermark, dated_by="stored")
            ).select(KEY)
        )
        stale_lines, _ = KeySet(stale_keys.rows, stale_keys.size, scratch).split(
            source_batch.rows
        )
        repair_batch = stage_batch(
            stale_lines.withColumn(LOADED_AT, utc_timestamp(run_at)),
            scratch,
            "last_arrival",
        )
        result = upsert(transaction, repair_batch, scratch, track=DAILY_SALES.inputs)
        transaction.replace(RESTATED_DAYS, compute_daily_restatements(result))

    log.info(
        "%s: %d missing lines inserted, %d outdated ones updated",
        feed,
        result.inserted,
        result.updated,
    )
    return transaction.read(RESTATED_DAYS)
