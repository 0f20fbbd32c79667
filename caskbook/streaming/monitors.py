"""Streaming monitors for incoming records. No watermarks are set because corrections can arrive years late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from caskbook.functions.common import MONEY_TYPE
from caskbook.functions.conversion import is_blank_sql
from caskbook.operators.joins import probe_join
from caskbook.operators.key_ranges import build_key_range_filter
from caskbook.operators.normalize import convert, valid_records
from caskbook.quality.facts import has_too_many_nulls
from caskbook.schema import UPDATABLE_COLUMNS, KEY
from caskbook.sources.scratch import Scratch
from caskbook.sources.store import Store, Transaction
from caskbook.streaming.runner import build_store_writer

FIRST_DELIVERIES = "first_deliveries"
CORRECTION_ALERTS = "correction_alerts"
HOURLY_QUALITY = "hourly_quality"


def drop_redeliveries(
    raw_df: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Deduplicate the stream, appending each version of an invoice line to ``first_deliveries`` exactly once.

    ``dropDuplicates`` would send all duplicates of a version to one task, whereas ``groupBy`` partially aggregates them
    before the shuffle. A version is new if its first and last occurrences are in the same micro-batch.
    """
    grouped = (
        valid_records(raw_df)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(KEY, *UPDATABLE_COLUMNS)
    )
    versions_df = (
        grouped.agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    with store.begin() as setup_txn:
        setup_txn.create(FIRST_DELIVERIES, versions_df.schema)

    def append_versions(
        transaction: Transaction, batch_df: DataFrame, _scratch: Scratch
    ) -> None:
        transaction.append(FIRST_DELIVERIES, batch_df)

    return build_store_writer(
        versions_df, store, checkpoint, append_versions
    ).outputMode("update")


def alert_on_corrections(
    raw_df: DataFrame, facts_df: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Append valid records that change a stored line's sale date or dollar amount to ``correction_alerts``.

    A plain stream-static join would shuffle the fact table for every micro-batch. Instead, each batch's size is checked
    first, and a typical batch is broadcast against a three-column scan pruned to the batch's key ranges.
    """
    stored_df = facts_df.selectExpr(
        KEY, "sale_date AS old_sale_date", "sale_dollars AS old_sale_dollars"
    )
    incoming_df = valid_records(raw_df, "record_id").selectExpr(
        "record_id",
        KEY,
        "sale_date AS new_sale_date",
        "sale_dollars AS new_sale_dollars",
    )
    with store.begin() as setup_txn:
        setup_txn.create(
            CORRECTION_ALERTS,
            _filter_corrections(incoming_df.join(stored_df, KEY)).schema,
        )

    def append_alerts(
        transaction: Transaction, batch_df: DataFrame, scratch: Scratch
    ) -> None:
        staged = scratch.save(batch_df)
        pruned_df = stored_df.filter(build_key_range_filter(staged.rows, staged.size))
        joined_df = probe_join(
            pruned_df, staged.rows, KEY, size=staged.size, spread="record_id"
        )
        transaction.append(CORRECTION_ALERTS, _filter_corrections(joined_df))

    return build_store_writer(incoming_df, store, checkpoint, append_alerts)


def _filter_corrections(joined_df: DataFrame) -> DataFrame:
    return joined_df.filter(
        "NOT (new_sale_date <=> old_sale_date AND new_sale_dollars <=> old_sale_dollars)"
    ).selectExpr(
        "record_id",
        KEY,
        "old_sale_date",
        "new_sale_date",
        "old_sale_dollars",
        "new_sale_dollars",
        f"CAST(coalesce(new_sale_dollars, 0) - coalesce(old_sale_dollars, 0) AS {MONEY_TYPE}) AS dollar_change",
    )


def compute_hourly_quality(raw_df: DataFrame) -> DataFrame:
    """Count data quality issues per landing hour, flagging hours with invalid records or too many null dollar amounts."""
    blank_store = f"{is_blank_sql('store')} AS no_store"
    blank_dollars = f"{is_blank_sql('sale_dollars')} AS no_dollars"
    hourly_df = (
        convert(raw_df, "landed_at", blank_store, blank_dollars)
        .groupBy(F.window("landed_at", "1 hour")["start"].alias("window_start"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(~F.col("is_valid")).alias("invalid_records"),
            F.count_if(F.isnull("sale_date")).alias("undated_records"),
            F.count_if("no_store").alias("null_store_records"),
            F.count_if("no_dollars").alias("null_dollar_records"),
        )
    )
    should_alert = (F.col("invalid_records") > 0) | has_too_many_nulls(
        "null_dollar_records", "record_count"
    )
    return hourly_df.withColumn("alert", should_alert)


def track_hourly_quality(
    raw_df: DataFrame, store: Store, checkpoint: str
) -> DataStreamWriter:
    """Upsert the :func:`compute_hourly_quality` rows changed by each micro-batch into ``hourly_quality``."""
    hourly_df = compute_hourly_quality(raw_df)
    with store.begin() as setup_txn:
        setup_txn.create(HOURLY_QUALITY, hourly_df.schema)

    def upsert_metrics(
        transaction: Transaction, updates_df: DataFrame, _scratch: Scratch
    ) -> None:
        # A window's record count only increases, so the row with the highest count is the latest.
        union_df = transaction.read(HOURLY_QUALITY).unionByName(updates_df)
        latest_df = union_df.groupBy("window_start").agg(
            F.max_by(F.struct(*hourly_df.columns), "record_count").alias("hour")
        )
        transaction.replace(HOURLY_QUALITY, latest_df.select("hour.*"))

    return build_store_writer(hourly_df, store, checkpoint, upsert_metrics).outputMode(
        "update"
    )
