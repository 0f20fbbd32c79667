"""Operational drills: real loads on a temporary branch of the tables that verify the guarantees operations rely on.

Run them on every new cluster and file system, as the guarantees depend on its rename and visibility semantics.
"""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Iterable
from contextlib import suppress
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.defaults import FEED, LATEST_RUN, YEAR_END_RUN
from caskbook.functions.common import quoted_sql, total
from caskbook.operators.window import DateWindow, date_literal, filter_to_window
from caskbook.plans.history import load_history
from caskbook.plans.jobs import WEEK_AFTER_WATERMARK
from caskbook.plans.load import (
    LoadError,
    LoadRequest,
    LoadRun,
    RunSummary,
    attempt_load,
    merge_valid_records,
)
from caskbook.plans.page_load import load_pages
from caskbook.plans.warehouse import Warehouse
from caskbook.reports.views import CATEGORY_VIEW, DAILY_VIEW, replace_view
from caskbook.session import run_concurrently
from caskbook.sources import tables
from caskbook.sources.scratch import materialize
from caskbook.sources.store import ConcurrentWriteError
from caskbook.streaming.loads import merge_records
from caskbook.streaming.runner import Replay

log = logging.getLogger(__name__)

FIRST_WEEK = DateWindow(date(2019, 1, 1), date(2019, 1, 7))
CONCURRENT_LOAD_MONTH = DateWindow(date(2019, 4, 1), date(2019, 4, 30))

# A morning run, a same-day rerun, a run up to the present, and one that stops at year end.
LOGGED_RUNS = (
    LoadRequest(datetime(2019, 4, 8, 6)),
    LoadRequest(datetime(2019, 4, 8, 15)),
    LoadRequest(LATEST_RUN),
    LoadRequest(datetime(2020, 3, 1, 9), until=date(2019, 12, 31)),
)


def load_rerun_sequence(
    spark: SparkSession,
    data_dir: str,
    week: DateWindow = FIRST_WEEK,
    run_at: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Run four loads on an empty store: a week, the rest from the watermark, a no-op, and the week again (no inserts)."""
    warehouse = Warehouse.fresh(spark)
    raw_df = tables.source_records(spark, data_dir)
    week_request = LoadRequest(run_at, *week)
    incremental_request = LoadRequest(run_at)
    step_dfs = []
    for step, request in enumerate(
        [week_request, incremental_request, incremental_request, week_request], start=1
    ):
        summary = attempt_load(warehouse, raw_df, request)
        fields = _summary_literals(
            summary,
            "status",
            "since_date",
            "until_date",
            "records_loaded",
            "inserted",
            "updated",
        )
        step_dfs.append(
            _with_warehouse_state(warehouse, F.lit(step).alias("step"), *fields)
        )
    return _union(step_dfs)


def failed_load_summary(
    spark: SparkSession, data_dir: str, run_at: datetime = LATEST_RUN
) -> DataFrame:
    """Run the daily load on a window that may hold invalid records, and return its error counts and warehouse state."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    summary = attempt_load(
        warehouse, tables.source_records(spark, data_dir), LoadRequest(run_at)
    )
    count_cols = (
        "window_records",
        "missing_key_records",
        "invalid_records",
        "records_loaded",
    )
    return _with_warehouse_state(
        warehouse,
        *_summary_literals(summary, "status", "since_date", "until_date", *count_cols),
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, run_at: datetime = YEAR_END_RUN
) -> DataFrame:
    """Stop a load between its data write and watermark update, rerun it, and return the daily view with both watermarks."""
    raw_df = tables.source_records(spark, data_dir)
    request = LoadRequest(run_at)
    interrupted = Warehouse.branched_from(spark, data_dir)
    with suppress(LoadError):
        LoadRun(interrupted, request).write_facts(raw_df)

    reopened = Warehouse(spark, interrupted.root, sole_writer=True)
    watermark_after_stop = _mark(reopened).alias("mark_after_stop")
    attempt_load(reopened, raw_df, request)
    daily_df = replace_view(reopened.facts(), DAILY_VIEW)
    return daily_df.select(
        "*", watermark_after_stop, _mark(reopened).alias("mark_after_restart")
    )


def single_writer_loads(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = CONCURRENT_LOAD_MONTH,
    run_at: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Run two concurrent loads of the same window: one commits and the other is rejected with a write conflict."""
    warehouse = Warehouse(
        spark, Warehouse.branched_from(spark, data_dir).root, sole_writer=False
    )
    raw_df = tables.source_records(spark, data_dir)
    runs = [
        LoadRun(warehouse, LoadRequest(run_at, *window, quarantine=True))
        for _ in range(2)
    ]

    def try_commit(run: LoadRun) -> RunSummary:
        try:
            return run.finish()
        except ConcurrentWriteError as exc:
            log.info("%s", exc)
            return run.summary("refused")

    run_concurrently(spark, lambda run: run.write_facts(raw_df), runs)
    summaries = run_concurrently(spark, try_commit, runs)
    outcomes = F.array(
        *(
            F.struct(
                *_summary_literals(summary, "status", "records_loaded", "inserted")
            )
            for summary in summaries
        )
    )
    return _with_warehouse_state(warehouse, F.inline(outcomes))


def run_outcome_log(
    spark: SparkSession,
    data_dir: str,
    runs: Iterable[LoadRequest] = LOGGED_RUNS,
    on_failure: Callable[[str, float], None] = functools.partial(
        log.warning, "alert: %s, after %.2f seconds"
    ),
) -> DataFrame:
    """Run the daily load several times, alerting on each failure, and return the run history."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    raw_df = tables.source_records(spark, data_dir)
    for request in runs:
        attempt_load(warehouse, raw_df, replace(request, on_failure=on_failure))
    return load_history(warehouse).select(
        F.col("run_at").alias("started_at"),
        *(
            "status",
            "since_date",
            "until_date",
            "invalid_records",
            "records_loaded",
            "mark_after",
            "fact_rows",
        ),
        *("alert_count", "error_text", "elapsed_seconds"),
    )


def views_follow_loads(
    spark: SparkSession,
    data_dir: str,
    week: DateWindow = WEEK_AFTER_WATERMARK,
    namespace: str = "caskbook_drill",
) -> DataFrame:
    """Publish the views once, then load a week, the pages and a stream. Return a snapshot of both views per stage."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    raw_df = tables.source_records(spark, data_dir)
    replay = Replay(spark)
    stages = (
        lambda: warehouse.publish(namespace),
        lambda: merge_valid_records(
            warehouse, filter_to_window(raw_df, week), LATEST_RUN
        ),
        lambda: load_pages(warehouse, tables.landed_pages(spark, data_dir)),
        lambda: replay.run(
            merge_records(replay.records(raw_df), warehouse, replay.checkpoint)
        ),
    )
    snapshot_dfs = []
    for stage, run_stage in enumerate(stages):
        run_stage()
        daily_df, category_df = (
            spark.sql(
                f"SELECT {stage} AS stage, '{name}' AS view_name, * FROM {quoted_sql(namespace)}.{view}"
            )
            for name, view in (("daily", DAILY_VIEW), ("category", CATEGORY_VIEW))
        )
        snapshot_dfs.append(
            materialize(
                daily_df.unionByName(category_df, allowMissingColumns=True)
            ).rows
        )
    total_cols = (
        "total_sale_dollars",
        "total_bottles_sold",
        "total_volume_liters",
        "transaction_count",
    )
    return _union(snapshot_dfs).select(
        "stage", "view_name", "sale_date", "category_name", *total_cols
    )


def _summary_literals(summary: RunSummary, *names: str) -> list[Column]:
    def to_literal(value: str | int | date) -> Column:
        if isinstance(value, date):
            return date_literal(value)
        return F.lit(value).cast("bigint" if isinstance(value, int) else "string")

    return [to_literal(getattr(summary, name)).alias(name) for name in names]


def _mark(warehouse: Warehouse) -> Column:
    return date_literal(warehouse.mark(FEED))


def _with_warehouse_state(warehouse: Warehouse, *leading_cols: Column) -> DataFrame:
    """Return ``leading_cols`` followed by the warehouse's current watermark, row count and dollar total."""
    totals_df = warehouse.facts().agg(
        F.count("*").alias("fact_rows"),
        total("sale_dollars").alias("total_sale_dollars"),
    )
    return totals_df.select(*leading_cols, _mark(warehouse).alias("mark_after"), "*")


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)
