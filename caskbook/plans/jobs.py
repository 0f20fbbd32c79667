"""Load jobs that run against a directory of input tables.

The input directory is read-only. Each job runs on a new warehouse seeded from the directory's fact and watermark tables
and returns the resulting data. To load a persistent warehouse, call the underlying functions directly.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.defaults import FIRST_SALE_DATE, LATEST_RUN, TODAY, YEAR_END_RUN
from caskbook.functions.common import month_start, total
from caskbook.operators import changes
from caskbook.operators.summary import CATEGORY_SALES, DAILY_SALES
from caskbook.operators.window import DateWindow, date_literal, filter_to_window
from caskbook.plans import effects, schedule
from caskbook.plans.evolution import unpivot_added_columns, load_with_schema_evolution
from caskbook.plans.gated_load import load_passing_runs
from caskbook.plans.load import (
    LoadRequest,
    LoadRun,
    attempt_load,
    load_records,
    merge_valid_records,
)
from caskbook.plans.page_load import load_pages
from caskbook.plans.repair import repair
from caskbook.plans.warehouse import (
    CATEGORY_SUMMARY,
    DAILY_SUMMARY,
    WATERMARKS,
    Warehouse,
)
from caskbook.quality import gates
from caskbook.reports.rankings import compute_rank_changes
from caskbook.reports.views import DAILY_VIEW
from caskbook.schema import UPDATABLE_COLUMNS, FACT_NAMES
from caskbook.sources import tables
from caskbook.sources.extract import extract_pages
from caskbook.sources.pages import land_pages, read_extraction, read_landing
from caskbook.sources.scratch import Scratch, new_folder
from caskbook.sources.store import Store

CORRECTED_MONTH = DateWindow(date(2019, 2, 1), date(2019, 2, 28))
WEEK_AFTER_WATERMARK = DateWindow(date(2019, 4, 1), date(2019, 4, 7))
WEEKS_AROUND_WATERMARK = DateWindow(date(2019, 3, 25), date(2019, 4, 30))


def incremental_load(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    until: date | None = None,
    run_at: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Run the daily load from the watermark to yesterday and return the fact table, unchanged if the run fails."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    attempt_load(
        warehouse,
        tables.source_records(spark, data_dir),
        LoadRequest(run_at, since, until),
    )
    return warehouse.facts()


def initial_load(
    spark: SparkSession,
    data_dir: str,
    run_at: datetime = YEAR_END_RUN,
    namespace: str = "caskbook",
) -> DataFrame:
    """Initialize an empty warehouse, load the full history, publish it, and return the fact table."""
    warehouse = Warehouse.fresh(spark)
    attempt_load(warehouse, tables.source_records(spark, data_dir), LoadRequest(run_at))
    warehouse.publish(namespace)
    return warehouse.facts()


def extract_and_load(
    spark: SparkSession, data_dir: str, run_at: datetime = YEAR_END_RUN
) -> DataFrame:
    """Extract the daily load window to JSON page files, load them, and return the fact table.

    The source returns records in date order, so for each key the record with the latest sale date arrives last.
    """
    warehouse = Warehouse.branched_from(spark, data_dir)
    extract_dir = new_folder(spark, "extraction")
    run = LoadRun(warehouse, LoadRequest(run_at, prefiltered=True))
    raw = tables.source_records(spark, data_dir, for_parsing=False)
    try:
        extract_pages(
            raw,
            f"{extract_dir.path}/pages",
            *run.window,
            today=run_at.date(),
            compression="gzip",
        )
        run.attempt(read_extraction(spark, extract_dir.path))
    finally:
        extract_dir.remove()
    return warehouse.facts()


def audited_load(
    spark: SparkSession, data_dir: str, run_at: datetime = YEAR_END_RUN
) -> DataFrame:
    """Run the daily load, committing only if all records are valid and every merged day passes the audit.

    The audit checks for volume spikes and high null rates in sale dollars. Returns the per-day audit results with the
    run status, or a single status row if no day was merged.
    """
    warehouse = Warehouse.branched_from(spark, data_dir)
    run = LoadRun(warehouse, LoadRequest(run_at, audit=True), keep_scratch=True)
    summary = run.attempt(tables.source_records(spark, data_dir))
    daily_audit = run.audited_days
    if daily_audit is None:
        null_audit_row = F.lit(None).cast(
            gates.audit_days(warehouse.facts(), run.window).schema
        )
        daily_audit = spark.range(1).select(null_audit_row.alias("day")).select("day.*")
    return daily_audit.withColumns(
        {"status": F.lit(summary.status), "mark_after": date_literal(warehouse.mark())}
    )


def backfill_window(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = CORRECTED_MONTH,
    run_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Reload a past window to pick up corrections. Returns the fact table with the watermark, which moves back."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    attempt_load(
        warehouse, tables.source_records(spark, data_dir), LoadRequest(run_at, *window)
    )
    return warehouse.facts().withColumn("mark_after", date_literal(warehouse.mark()))


def overlap_load(
    spark: SparkSession,
    data_dir: str,
    overlap_days: int = 7,
    run_at: datetime = YEAR_END_RUN,
) -> DataFrame:
    """Run the daily load with a lookback of ``overlap_days``. Returns each merged line with its change type."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    run = LoadRun(
        warehouse,
        LoadRequest(run_at, overlap_days=overlap_days),
        keep_scratch=True,
        track=UPDATABLE_COLUMNS,
    )
    run.attempt(tables.source_records(spark, data_dir))
    if run.merge is None:
        return (
            warehouse.facts()
            .limit(0)
            .selectExpr(*FACT_NAMES, "string(NULL) AS change_type")
        )
    return effects.classify_merged_lines(run.merge, warehouse.facts(run.window))


def repair_stale_lines(
    spark: SparkSession, data_dir: str, run_at: datetime = LATEST_RUN
) -> DataFrame:
    """Merge only the lines behind the watermark that changed at the source. Returns the restatement for each day."""
    return repair(
        Warehouse.branched_from(spark, data_dir),
        tables.source_records(spark, data_dir),
        run_at,
    )


def bulk_backfill(
    spark: SparkSession, data_dir: str, run_at: datetime = LATEST_RUN
) -> DataFrame:
    """Stage the full history as Parquet and merge it, quarantining invalid records. Returns a monthly merge summary."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    run = LoadRun(
        warehouse,
        LoadRequest(run_at, since=FIRST_SALE_DATE, quarantine=True),
        keep_scratch=True,
    )
    run.complete(tables.source_records(spark, data_dir))
    return effects.summarize_staged_by_month(run.merge, warehouse.facts())


def upsert_with_quarantine(
    spark: SparkSession, data_dir: str, run_at: datetime = LATEST_RUN
) -> DataFrame:
    """Upsert valid records and quarantine the rest. Returns the fact table with each row's merge action."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    raw = tables.source_records(spark, data_dir)
    with warehouse.begin() as transaction:
        result = load_records(transaction, raw, run_at, Scratch(spark), quarantine=True)
    return effects.with_merge_action(result, warehouse.facts(), run_at)


def month_scoped_upsert(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = WEEK_AFTER_WATERMARK,
    run_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Upsert a short window into a table partitioned by month. Returns counts of rows added and removed per month."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    warehouse.cluster()
    previous_facts = warehouse.facts()
    raw = filter_to_window(tables.source_records(spark, data_dir), window)
    with warehouse.begin() as transaction:
        result = load_records(transaction, raw, run_at, Scratch(spark), quarantine=True)
    return effects.count_moves_by_month(result, previous_facts, warehouse.facts())


def cluster_facts_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table partitioned by month and sorted by date. Returns each partition's size and date range."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    warehouse.cluster()
    return (
        warehouse.facts()
        .select("sale_date", "sale_dollars", F.input_file_name().alias("file"))
        .groupBy(month_start().alias("sale_month"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("sale_date").alias("first_sale_date"),
            F.max("sale_date").alias("last_sale_date"),
            total("sale_dollars").alias("total_sale_dollars"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def load_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages through a landing directory, stopping each pull at its first bad page. Returns the fact table."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    landing_dir = land_pages(tables.landed_pages(spark, data_dir), compression="gzip")
    load_pages(warehouse, read_landing(spark, landing_dir))
    return warehouse.facts()


def schema_evolution_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pages, adding a column for each new field. Returns the values of the added columns."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    load_with_schema_evolution(warehouse, tables.landed_pages(spark, data_dir))
    return unpivot_added_columns(warehouse.facts())


def load_to_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every run that has no invalid records and return the daily sales view."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    raw = tables.source_records(spark, data_dir)
    load_passing_runs(warehouse, raw, gates.evaluate_validity_gate(raw))
    return spark.sql(f"SELECT * FROM {DAILY_VIEW}")


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the runs that pass the validity, volume and null rate gates. Returns the gate results for every run."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    raw = tables.source_records(spark, data_dir)
    with Scratch(spark) as scratch:
        return load_passing_runs(
            warehouse,
            raw,
            gates.evaluate_quality_gates(raw, warehouse.facts(), scratch),
        )


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = WEEKS_AROUND_WATERMARK,
    run_at: datetime = LATEST_RUN,
) -> DataFrame:
    """Materialize the daily summary, merge a window, and return the summary with refreshed days flagged."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    warehouse.keep_summary(DAILY_SUMMARY)
    merge_valid_records(
        warehouse,
        filter_to_window(tables.source_records(spark, data_dir), window),
        run_at,
    )
    return DAILY_SALES.present(
        warehouse.read(DAILY_SUMMARY), "transaction_count", "refreshed"
    )


def refresh_top_categories(
    spark: SparkSession, data_dir: str, run_at: datetime = LATEST_RUN
) -> DataFrame:
    """Materialize the category summary, merge all records, and return the summary with the ranks before and after."""
    warehouse = Warehouse.branched_from(spark, data_dir)
    warehouse.keep_summary(CATEGORY_SUMMARY)
    previous_summary = CATEGORY_SALES.present(warehouse.read(CATEGORY_SUMMARY))
    merge_valid_records(warehouse, tables.source_records(spark, data_dir), run_at)
    return compute_rank_changes(
        previous_summary, CATEGORY_SALES.present(warehouse.read(CATEGORY_SUMMARY))
    )


def merge_counts_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's source, insert and update counts, and the resulting fact table row count."""
    return changes.merge_counts(
        tables.source_records(spark, data_dir), tables.invoice_facts(spark, data_dir)
    )


def merge_change_feed(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return the table ``fact_changes``: the net changes of a merge, with values before and after."""
    change_feed = changes.change_feed(
        tables.source_records(spark, data_dir), tables.invoice_facts(spark, data_dir)
    )
    return (
        (store or Store.fresh(spark))
        .write(fact_changes=change_feed)
        .read("fact_changes")
    )


def invoice_line_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Write and return the table ``line_history``: every version of every invoice line."""
    history = changes.line_history(
        tables.source_records(spark, data_dir), tables.invoice_facts(spark, data_dir)
    )
    return (
        (store or Store.fresh(spark)).write(line_history=history).read("line_history")
    )


def load_status(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return each feed's watermark and next load window without loading or writing anything."""
    return schedule.get_feed_status(
        tables.load_marks(spark, data_dir), today, tables.load_runs(spark, data_dir)
    )


def pending_load_plan(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Preview each feed's next load: its record, insert and update counts, and whether it would fail."""
    raw = tables.source_records(spark, data_dir)
    facts = tables.invoice_facts(spark, data_dir)
    return schedule.preview_pending_loads(
        tables.load_marks(spark, data_dir), raw, facts, today
    )


def scheduled_run_history(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Replay watermark updates for all runs. Writes the final watermarks and ``run_history`` and returns the latter."""
    runs = tables.load_runs(spark, data_dir)
    watermarks = tables.load_marks(spark, data_dir)
    with (store or Store.fresh(spark)).begin() as transaction:
        transaction.replace(
            "run_history",
            schedule.build_run_history(
                runs, watermarks, tables.source_records(spark, data_dir)
            ),
        )
        history = transaction.read("run_history")
        transaction.replace(
            WATERMARKS, schedule.compute_final_watermarks(history, runs, watermarks)
        )
    return history


def run_metrics(
    spark: SparkSession, data_dir: str, store: Store | None = None
) -> DataFrame:
    """Append row counts, latency and throughput for runs not yet in the run log, and return the log."""
    raw = tables.source_records(spark, data_dir, for_parsing=False)
    metrics = schedule.compute_run_metrics(tables.load_runs(spark, data_dir), raw)
    return schedule.log_runs(store or Store.fresh(spark), metrics)
