"""Jobs that replay historical tables through each streaming query, stopping and restarting it during the replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.operators.summary import DAILY_SALES
from caskbook.plans.warehouse import Warehouse
from caskbook.schema import FACT_NAMES
from caskbook.sources.store import Store
from caskbook.sources.tables import invoice_facts, landed_pages, source_records
from caskbook.streaming import loads, monitors
from caskbook.streaming.runner import Replay


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming raw records into the fact table. Return it with the ID of the last record applied to each row."""
    replay = Replay(spark)
    warehouse = Warehouse.branched_from(spark, data_dir)
    replay.run(
        loads.merge_records(
            replay.records(source_records(spark, data_dir)),
            warehouse,
            replay.checkpoint,
        )
    )
    return warehouse.facts().selectExpr(*FACT_NAMES, "last_record_id")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid pages' records to a typed table exactly once and return it. Invalid pages are quarantined."""
    replay, store = Replay(spark), Store.fresh(spark)
    replay.run(
        loads.ingest_pages(
            replay.pages(landed_pages(spark, data_dir)), store, replay.checkpoint
        )
    )
    return store.read(loads.PAGE_RECORDS)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate raw records into daily sales. A correction retracts its line's previous amounts."""
    replay, store = Replay(spark), Store.fresh(spark)
    replay.run(
        loads.maintain_daily_sales(
            replay.records(source_records(spark, data_dir)), store, replay.checkpoint
        )
    )
    return DAILY_SALES.present(store.read(loads.LIVE_DAILY_SALES), "transaction_count")


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming records with data quality issues per hour, and flag the hours that trigger an alert."""
    replay, store = Replay(spark), Store.fresh(spark)
    replay.run(
        monitors.track_hourly_quality(
            replay.records(source_records(spark, data_dir)), store, replay.checkpoint
        )
    )
    return store.read(monitors.HOURLY_QUALITY)


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate invoice line versions redelivered by retries and overlapping windows."""
    replay, store = Replay(spark), Store.fresh(spark)
    replay.run(
        monitors.drop_redeliveries(
            replay.records(source_records(spark, data_dir)), store, replay.checkpoint
        )
    )
    return store.read(monitors.FIRST_DELIVERIES)


def stream_correction_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each incoming record that changes the date or dollar amount of an existing invoice line."""
    replay, store = Replay(spark), Store.fresh(spark)
    raw_df = replay.records(source_records(spark, data_dir))
    replay.run(
        monitors.alert_on_corrections(
            raw_df, invoice_facts(spark, data_dir), store, replay.checkpoint
        )
    )
    return store.read(monitors.CORRECTION_ALERTS)
