"""Derive feed status, pending load previews and run history from the watermark and run tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.defaults import FEED, FIRST_SALE_DATE
from caskbook.functions.common import safe_divide
from caskbook.functions.conversion import date_text_sql, outside_window_sql
from caskbook.operators.normalize import convert
from caskbook.operators.window import (
    DateWindow,
    date_literal,
    filter_to_window,
    next_since,
)
from caskbook.plans.warehouse import Warehouse
from caskbook.schema import KEY, RAW_KEY
from caskbook.sources.scratch import materialize
from caskbook.sources.store import Store

RUN_LOG = "run_log"


def get_feed_status(
    watermarks: DataFrame, today: date, feeds: DataFrame | None = None
) -> DataFrame:
    """Return each feed's watermark and next load window. ``feeds`` can add feeds that have no watermark yet."""
    if feeds is not None:
        watermarks = watermarks.join(
            feeds.select("feed_name").distinct(), "feed_name", "full"
        )
    since = next_since("last_loaded_date")
    until = date_literal(today - timedelta(days=1))
    state = (
        F.when(F.col("last_loaded_date").isNull(), "no_mark")
        .when(since > until, "up_to_date")
        .otherwise("behind")
    )
    return watermarks.select(
        "*",
        since.alias("next_since"),
        until.alias("next_until"),
        state.alias("state"),
        F.greatest(F.datediff(until, since) + 1, F.lit(0)).alias("pending_days"),
    )


def warehouse_status(warehouse: Warehouse, today: date, feed: str = FEED) -> DataFrame:
    """Return :func:`get_feed_status` for the warehouse's feeds and ``feed``. Read-only; requires no warehouse setup."""
    return get_feed_status(
        warehouse.marks(),
        today,
        warehouse.spark.sql("SELECT :feed AS feed_name", {"feed": feed}),
    )


def preview_pending_loads(
    watermarks: DataFrame, raw: DataFrame, facts: DataFrame, today: date
) -> DataFrame:
    """Compute a dry run of every feed's next load.

    All windows end yesterday, so a key is in a window if and only if its latest date is. Records and keys are counted
    once per day, and each feed's totals come from a reverse cumulative sum, which avoids joining feeds to records.
    """
    until = today - timedelta(days=1)
    feeds = watermarks.select("feed_name", next_since("last_loaded_date").alias("day"))
    earliest_start = (
        feeds.agg(F.min(F.least("day", date_literal(today)))).first()[0] or today
    )
    typed_records = convert(filter_to_window(raw, DateWindow(earliest_start, until)))
    records = materialize(
        typed_records.select(KEY, F.col("sale_date").alias("day"), "is_valid")
    ).rows

    daily_record_counts = records.groupBy("day").agg(
        F.count("*").alias("window_records"),
        F.count_if(~F.col("is_valid")).alias("invalid_records"),
    )
    latest_key_dates = (
        records.filter("is_valid").groupBy(KEY).agg(F.max("day").alias("day"))
    )
    daily_key_counts = (
        latest_key_dates.join(
            facts.select(KEY, F.lit(True).alias("is_stored")).hint("merge"), KEY, "left"
        )
        .groupBy("day")
        .agg(
            F.count_if(F.isnull("is_stored")).alias("new_keys"),
            F.count("is_stored").alias("known_keys"),
        )
    )

    timeline = daily_record_counts.unionByName(daily_key_counts, True).unionByName(
        feeds, True
    )
    cumulative_window = Window.orderBy(F.desc("day"))
    count_columns = ("window_records", "invalid_records", "new_keys", "known_keys")
    plans = timeline.select(
        "feed_name",
        F.col("day").alias("since_date"),
        date_literal(until).alias("until_date"),
        *(
            F.coalesce(F.sum(name).over(cumulative_window), F.lit(0)).alias(name)
            for name in count_columns
        ),
    )
    return plans.filter("feed_name IS NOT NULL").withColumn("outcome", _run_status())


def build_run_history(
    runs: DataFrame, watermarks: DataFrame, raw: DataFrame
) -> DataFrame:
    """Return one row per run with its window, status and resulting watermark, starting from ``watermarks``."""
    records = convert(raw, "run_id", f"{date_text_sql()} AS date_text")
    daily_counts = records.groupBy("run_id", "date_text").agg(
        F.count("*").alias("records"), F.count_if(~F.col("is_valid")).alias("invalid")
    )
    daily_counts = materialize(daily_counts).rows

    invalid_counts = daily_counts.groupBy("run_id").agg(
        F.sum("invalid").alias("invalid_records")
    )
    initial_watermarks = watermarks.select(
        "feed_name", F.col("last_loaded_date").alias("first_mark")
    )
    enriched_runs = (
        runs.join(invalid_counts, "run_id", "left")
        .fillna(0, "invalid_records")
        .join(initial_watermarks, "feed_name", "left")
    )
    runs_with_status = _with_run_watermarks(enriched_runs).withColumn(
        "status", _run_status()
    )

    def if_success(count: Column) -> Column:
        return F.coalesce(F.when(F.col("status") == "success", count), F.lit(0))

    gap_days = if_success(
        F.greatest(F.datediff("since_date", "mark_before") - 1, F.lit(0))
    ).alias("gap_days")
    out_of_window = F.when(F.expr(outside_window_sql("date_text")), F.col("records"))
    run_columns = ("run_id", "feed_name", "status", "since_date", "until_date")
    return (
        runs_with_status.join(daily_counts, "run_id", "left")
        .groupBy(*run_columns, gap_days, "mark_after")
        .agg(
            if_success(F.sum("records")).alias("records_loaded"),
            if_success(F.sum(out_of_window)).alias("out_of_window"),
        )
        .select(
            *run_columns, "records_loaded", "out_of_window", "gap_days", "mark_after"
        )
    )


def compute_final_watermarks(
    history: DataFrame, runs: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return the watermark table after the runs in a :func:`build_run_history` result.

    Each feed's row comes from its latest successful run. Feeds without one keep their existing row.
    """
    watermark_row = F.struct(
        F.col("until_date").alias("last_loaded_date"),
        F.col("started_at").alias("last_run_at"),
        F.col("records_loaded")
        .try_cast(watermarks.schema["records_loaded"].dataType)
        .alias("records_loaded"),
    )
    successful_runs = history.filter("status = 'success'").join(
        runs.select("run_id", "started_at"), "run_id"
    )
    latest = (
        successful_runs.groupBy("feed_name")
        .agg(F.max_by(watermark_row, "run_id").alias("row"))
        .select("feed_name", "row.*")
    )
    return watermarks.join(latest, "feed_name", "left_anti").unionByName(latest)


def compute_run_metrics(runs: DataFrame, raw: DataFrame) -> DataFrame:
    """Compute row counts, latency and throughput for each run."""
    record_stats = raw.groupBy("run_id").agg(
        F.count("*").alias("record_count"),
        F.count_distinct(F.nullif(RAW_KEY, F.lit(""))).alias("distinct_keys"),
        F.max("landed_at").alias("last_landed_at"),
    )
    latency = (
        (F.col("last_landed_at") - F.col("started_at"))
        .cast("decimal(24,6)")
        .cast("double")
    )
    return (
        runs.select("run_id", "feed_name", "started_at")
        .join(record_stats, "run_id", "left")
        .fillna(0, ["record_count", "distinct_keys"])
        .withColumns(
            {
                "latency_seconds": latency,
                "records_per_second": safe_divide(F.col("record_count"), latency),
            }
        )
    )


def log_runs(store: Store, metrics: DataFrame) -> DataFrame:
    """Append the runs that are not yet in the ``run_log`` table, and return the log."""
    with store.begin() as transaction:
        transaction.create(RUN_LOG, metrics.schema)
        transaction.append(
            RUN_LOG, metrics.join(transaction.read(RUN_LOG), "run_id", "left_anti")
        )
    return transaction.read(RUN_LOG)


def _with_run_watermarks(runs: DataFrame) -> DataFrame:
    """Add each run's load window and its watermarks before and after, without iterating over the runs.

    A valid run that starts from the watermark succeeds if and only if it ends after the watermark, so it can only
    advance it. A valid run with an explicit start date overwrites the watermark. The watermark is therefore a running
    maximum that resets at each overwrite.
    """
    feed_window = Window.partitionBy("feed_name").orderBy("run_id")
    until = F.col("until_date")
    initial_watermark = F.col("first_mark")
    is_valid = F.col("invalid_records") == 0
    is_overwrite = is_valid & (F.col("since_arg") <= until)
    never_overwritten = F.col("overwrites_so_far") == 0
    ends_before_first_sale = (
        never_overwritten
        & initial_watermark.isNull()
        & (until < date_literal(FIRST_SALE_DATE))
    )
    can_advance = is_valid & F.col("since_arg").isNull() & ~ends_before_first_sale
    segment_window = Window.partitionBy("feed_name", "overwrites_so_far").orderBy(
        "run_id"
    )
    running_max = F.max(F.when(is_overwrite | can_advance, until)).over(segment_window)
    return (
        runs.withColumn(
            "until_date",
            F.coalesce("until_arg", F.date_sub(F.col("started_at").cast("date"), 1)),
        )
        .withColumn("overwrites_so_far", F.count_if(is_overwrite).over(feed_window))
        .withColumn(
            "mark_after",
            F.greatest(running_max, F.when(never_overwritten, initial_watermark)),
        )
        .withColumn(
            "mark_before",
            F.coalesce(F.lag("mark_after").over(feed_window), initial_watermark),
        )
        .withColumn("since_date", F.coalesce("since_arg", next_since("mark_before")))
    )


def _run_status() -> Column:
    is_skipped = F.col("since_date") > F.col("until_date")
    return (
        F.when(is_skipped, "skipped")
        .when(F.col("invalid_records") > 0, "failed")
        .otherwise("success")
    )
