"""Data quality jobs that run against the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caskbook.defaults import FEED
from caskbook.operators.changes import arrival_lags
from caskbook.operators.marks import get_watermark
from caskbook.quality import columns, drift, duplicates, facts, pages, reconcile, volume
from caskbook.sources.tables import (
    invoice_facts,
    landed_pages,
    load_marks,
    source_records,
)


def page_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each landed page as unreadable, rejected (missing key), warned (out-of-window dates) or passed."""
    return pages.check_pages(landed_pages(spark, data_dir))


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each pull for missing or duplicate pages, keys repeated across pages, and incomplete pagination."""
    return pages.audit_paging(landed_pages(spark, data_dir))


def schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added, removed and retyped fields per pull, and whether to add columns or halt."""
    return drift.detect_schema_changes(landed_pages(spark, data_dir))


def column_constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw records with a missing key or a non-numeric, overflowing or overlong value, per fact column."""
    return columns.build_constraint_report(source_records(spark, data_dir))


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum, maximum and out-of-range row counts for each numeric fact column."""
    return columns.build_range_report(invoice_facts(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact column for nulls, empty strings, distinct values and skew."""
    return columns.profile_columns(invoice_facts(spark, data_dir))


def fact_table_check(spark: SparkSession, data_dir: str, feed: str = FEED) -> DataFrame:
    """Report the fact table's row count, key uniqueness, date range and rows past the feed's watermark."""
    return facts.check_table(
        invoice_facts(spark, data_dir), get_watermark(load_marks(spark, data_dir), feed)
    )


def null_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null rate of ``sale_dollars`` per load date, and whether it exceeds the threshold."""
    return facts.compute_null_rates(invoice_facts(spark, data_dir))


def known_issue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing store numbers and zero-dollar sales per sale date."""
    return facts.count_known_issues(invoice_facts(spark, data_dir))


def amount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines whose dollars, liters or gallons are inconsistent with their bottle count, price and size."""
    return facts.find_inconsistent_amounts(invoice_facts(spark, data_dir))


def volume_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sale dates whose row count is more than three times the daily average of the previous 30 days."""
    return volume.detect_volume_spikes(invoice_facts(spark, data_dir))


def sale_date_gaps(spark: SparkSession, data_dir: str, feed: str = FEED) -> DataFrame:
    """Find date ranges up to the feed's watermark that have no rows in the fact table."""
    return volume.find_date_gaps(
        invoice_facts(spark, data_dir), get_watermark(load_marks(spark, data_dir), feed)
    )


def double_posted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoices that were posted again under a new number."""
    return duplicates.find_duplicate_invoices(invoice_facts(spark, data_dir))


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes that map to multiple names, with a preferred name for each."""
    return duplicates.find_name_conflicts(invoice_facts(spark, data_dir))


def source_fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily keys and dollar totals between the source's latest state and the fact table."""
    return reconcile.reconcile_by_day(
        source_records(spark, data_dir), invoice_facts(spark, data_dir)
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that a merge drops because they change insert-only columns."""
    return reconcile.find_dropped_corrections(
        source_records(spark, data_dir), invoice_facts(spark, data_dir)
    )


def backfill_plan(spark: SparkSession, data_dir: str, feed: str = FEED) -> DataFrame:
    """Find date windows behind the feed's watermark that need a backfill because the source has changed."""
    watermark = get_watermark(load_marks(spark, data_dir), feed)
    return reconcile.find_stale_windows(
        source_records(spark, data_dir), invoice_facts(spark, data_dir), watermark
    )


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the arrival lag of new lines and corrections, to help size the overlap between loads."""
    return arrival_lags(source_records(spark, data_dir), invoice_facts(spark, data_dir))
