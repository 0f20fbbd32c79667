"""Date windows: compute the date range of a load and filter raw records to it."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.defaults import FIRST_SALE_DATE
from caskbook.functions.conversion import sale_date_sql


class DateWindow(NamedTuple):
    """An inclusive date range from ``since`` to ``until``."""

    since: date
    until: date

    @property
    def is_empty(self) -> bool:
        return self.since > self.until

    def months(self) -> list[date]:
        """Return the first day of each month that the window overlaps."""
        first, last = (day.year * 12 + day.month - 1 for day in self)
        return [
            date(month // 12, month % 12 + 1, 1) for month in range(first, last + 1)
        ]

    def days(
        self, spark: SparkSession, output_col: str, num_partitions: int = 1
    ) -> DataFrame:
        """Build a date spine: one row per day, in the column ``output_col``."""
        offsets_df = spark.range(
            0, (self.until - self.since).days + 1, numPartitions=num_partitions
        )
        return offsets_df.select(
            F.date_add(date_literal(self.since), F.col("id").cast("int")).alias(
                output_col
            )
        )

    def holds(self, date_col: Column) -> Column:
        return date_col.between(date_literal(self.since), date_literal(self.until))


def date_literal(day: date | None) -> Column:
    """Return a date literal, or a null of type date, that is independent of the host time zone."""
    return F.lit(day and day.isoformat()).cast("date")


def add_days(day: date, days: int) -> date:
    """Shift a date by ``days``, clamping to ``date.min`` and ``date.max``, where sentinel dates may lie."""
    return date.fromordinal(
        min(max(day.toordinal() + days, date.min.toordinal()), date.max.toordinal())
    )


def get_next_window(
    mark: date | None,
    today: date,
    *,
    since: date | None = None,
    until: date | None = None,
    overlap_days: int = 0,
) -> DateWindow:
    """Return the next load window: from the day after the watermark to yesterday, as ``today`` may be incomplete.

    Explicit bounds take precedence. ``overlap_days`` rereads that many loaded days, none before the first sale date.
    """
    if since is None:
        since = FIRST_SALE_DATE if mark is None else add_days(mark, 1 - overlap_days)
        if overlap_days:
            since = max(since, FIRST_SALE_DATE)
    return DateWindow(since, until or add_days(today, -1))


def next_since(mark: str | Column) -> Column:
    """Return the start date of a run without explicit bounds, given a watermark column."""
    return F.coalesce(F.date_add(mark, 1), date_literal(FIRST_SALE_DATE))


def filter_to_window(raw_df: DataFrame, window: DateWindow) -> DataFrame:
    """Return the raw records whose sale date is in the window. Records without a date are dropped."""
    return raw_df.filter(
        _build_pushdown_filter(F.col("date"), window)
        & window.holds(F.expr(sale_date_sql()))
    )


def _build_pushdown_filter(raw_date: Column, window: DateWindow) -> Column:
    """Build a coarse predicate on the unparsed date, which unlike the exact one lets Parquet skip row groups."""
    since, until = window
    # "." sorts just after the "-" that follows the month.
    in_padded_range = raw_date.between(
        f"{since.year:04d}-{since.month:02d}-", f"{until.year:04d}-{until.month:02d}."
    )
    # In the window's last year, a month without zero padding may sort after that range.
    first = min(since.month if since.year == until.year else 1, 9)
    last = min(until.month, 9)
    return in_padded_range | raw_date.between(
        f"{until.year:04d}-{first}-", f"{until.year:04d}-{last}."
    )
