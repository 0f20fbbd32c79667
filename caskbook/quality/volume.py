"""Daily row count checks: volume spikes and date gaps up to the watermark."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.defaults import FIRST_SALE_DATE
from caskbook.functions.common import safe_divide
from caskbook.operators.window import date_literal

# A day is flagged if its row count exceeds SPIKE_FACTOR times the average over the preceding BASELINE_DAYS.
SPIKE_FACTOR = 3
BASELINE_DAYS = 30


def count_daily_rows(df: DataFrame) -> DataFrame:
    """Return ``row_count`` per non-null sale date. The result size depends on the date range, not the data volume."""
    return (
        df.filter("sale_date IS NOT NULL")
        .groupBy("sale_date")
        .agg(F.count("*").alias("row_count"))
    )


def with_baseline(
    daily_counts: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Add the trailing window's number of non-empty days and total rows to the output of :func:`count_daily_rows`."""
    window = Window.orderBy(F.unix_date("sale_date")).rangeBetween(-baseline_days, -1)
    baseline = {
        "baseline_days": F.count("*").over(window),
        "baseline_rows": F.sum("row_count").over(window),
    }
    return daily_counts.withColumns(baseline)


def is_spike(count_col: str, factor: int = SPIKE_FACTOR) -> Column:
    """Check if ``count_col`` exceeds ``factor`` times the baseline mean (integer math); false without a baseline."""
    return F.coalesce(
        F.col(count_col) * F.col("baseline_days") > factor * F.col("baseline_rows"),
        F.lit(False),
    )


def detect_volume_spikes(
    facts: DataFrame, factor: int = SPIKE_FACTOR, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return each sale date's row count, trailing average over non-empty days, and spike flag."""
    return with_baseline(count_daily_rows(facts), baseline_days).select(
        "sale_date",
        "row_count",
        "baseline_days",
        safe_divide(F.col("baseline_rows"), F.col("baseline_days")).alias(
            "average_rows"
        ),
        is_spike("row_count", factor).alias("flagged"),
    )


def find_date_gaps(
    facts: DataFrame, watermark: date | None, since: date = FIRST_SALE_DATE
) -> DataFrame:
    """Find date ranges with no rows between ``since`` and the watermark. The result is empty without a watermark."""
    start_date = date_literal(since)
    end_date = date_literal(watermark)
    loaded_dates = (
        facts.filter(F.col("sale_date").between(start_date, end_date))
        .select("sale_date")
        .distinct()
    )
    # Add a sentinel row for the day after the watermark so that a trailing gap is detected.
    sentinel = facts.sparkSession.range(0, 1, numPartitions=1).select(
        F.date_add(end_date, 1).alias("sale_date")
    )
    expected_date = F.date_add(F.lag("sale_date").over(Window.orderBy("sale_date")), 1)
    candidate_gaps = loaded_dates.unionByName(sentinel).select(
        F.coalesce(expected_date, start_date).alias("gap_start"),
        F.date_sub("sale_date", 1).alias("gap_end"),
    )
    start = F.col("gap_start")
    end_exclusive = F.date_add("gap_end", 1)
    return candidate_gaps.filter("gap_start <= gap_end").withColumns(
        {
            "gap_days": F.datediff(end_exclusive, start),
            "weekdays": _weekdays_before(end_exclusive) - _weekdays_before(start),
        }
    )


def _weekdays_before(day: Column) -> Column:
    """Count weekdays (Monday to Friday) before ``day``, starting from ``date.min``, which is a Monday."""
    elapsed_days = F.datediff(day, date_literal(date.min))
    return (5 * F.floor(elapsed_days / 7) + F.least(F.weekday(day), F.lit(5))).cast(
        "int"
    )
