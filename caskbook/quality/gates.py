"""Data quality gates that validate each run's batch before the merge, or the merged days before the commit.

Batch gates return one row per run: ``run_id``, ``record_count``, and a ``verdict`` (``loaded`` or a rejection reason).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import safe_divide
from caskbook.operators.normalize import convert
from caskbook.operators.window import DateWindow, add_days
from caskbook.quality.facts import has_too_many_nulls
from caskbook.quality.volume import (
    BASELINE_DAYS,
    count_daily_rows,
    is_spike,
    with_baseline,
)
from caskbook.schema import KEY
from caskbook.sources.scratch import Scratch


def evaluate_validity_gate(raw_df: DataFrame) -> DataFrame:
    """Reject a run as ``invalid`` if it contains any invalid record."""
    verdict = F.when(_has_invalid_record(), "invalid").otherwise("loaded")
    return (
        convert(raw_df, "run_id")
        .groupBy("run_id")
        .agg(F.count("*").alias("record_count"), verdict.alias("verdict"))
    )


def evaluate_quality_gates(
    raw_df: DataFrame, facts_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Reject a run for ``invalid`` records, a daily ``volume`` spike, or a high ``null_rate`` in ``sale_dollars``.

    Daily volume is the run's distinct key count for a date, compared with all known keys of the preceding days.
    """
    typed_df = convert(raw_df, "run_id").select(
        "run_id", KEY, "sale_date", "sale_dollars", "is_valid"
    )
    records_df = scratch.save(typed_df).rows
    dated_df = records_df.filter("is_valid AND sale_date IS NOT NULL")

    known_keys_df = (
        facts_df.select("sale_date", KEY)
        .union(dated_df.select("sale_date", KEY))
        .distinct()
    )
    daily_counts_df = dated_df.groupBy("run_id", "sale_date").agg(
        F.count_distinct(KEY).alias("run_keys")
    )
    spike_flags_df = (
        daily_counts_df.join(
            with_baseline(count_daily_rows(known_keys_df)), "sale_date"
        )
        .groupBy("run_id")
        .agg(F.bool_or(is_spike("run_keys")).alias("has_spike"))
    )
    runs_df = records_df.groupBy("run_id").agg(
        F.count("*").alias("record_count"),
        F.count_if(F.isnull("sale_dollars")).alias("null_dollars"),
        _has_invalid_record().alias("is_invalid"),
    )
    verdict = (
        F.when(F.col("is_invalid"), "invalid")
        .when(F.col("has_spike"), "volume")
        .when(has_too_many_nulls("null_dollars", "record_count"), "null_rate")
        .otherwise("loaded")
    )
    return runs_df.join(spike_flags_df, "run_id", "left").select(
        "run_id", "record_count", verdict.alias("verdict")
    )


def get_audit_window(window: DateWindow) -> DateWindow:
    """Return the date range that :func:`audit_days` reads: the window plus the baseline period of its first day."""
    return DateWindow(add_days(window.since, -BASELINE_DAYS), window.until)


def audit_days(facts_df: DataFrame, window: DateWindow) -> DataFrame:
    """Return each non-empty day in the window with its ``finding``: ``volume``, ``null_rate``, or null if it passes."""
    sale_date = F.col("sale_date")
    daily_df = (
        facts_df.filter(get_audit_window(window).holds(sale_date))
        .groupBy(sale_date)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("sale_dollars")).alias("null_dollars"),
        )
    )
    average = safe_divide(F.col("baseline_rows"), F.col("baseline_days")).alias(
        "average_rows"
    )
    finding = F.when(is_spike("row_count"), "volume").when(
        has_too_many_nulls("null_dollars", "row_count"), "null_rate"
    )
    return (
        with_baseline(daily_df)
        .filter(window.holds(sale_date))
        .select(*daily_df.columns, average, finding.alias("finding"))
    )


def _has_invalid_record() -> Column:
    return ~F.bool_and("is_valid")
