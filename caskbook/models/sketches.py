"""Bounded-size table summaries: distinct count sketches, quantiles, heavy hitters and samples."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import invoice_number, month_start
from caskbook.schema import FACT_NAMES, KEY
from caskbook.sources.scratch import materialize

# 2^14 registers give a HyperLogLog sketch a standard error of 0.8 percent, in at most 16 kB.
_SKETCH_BITS = 14
_DISTINCT_COUNT_FIELDS = ("store", "item", "invoice")

QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# RFC 4180 quoting, preserving surrounding whitespace. Null is an empty field; an empty string is a pair of quotes.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def monthly_sketches(facts: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog sketches of stores, items and invoices per category and month."""

    def build_sketch(column: Column) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        return F.hll_sketch_agg(
            F.when(column.isNotNull(), F.xxhash64(column)), _SKETCH_BITS
        )

    columns = (F.col("store_number"), F.col("item_number"), invoice_number())
    return (
        facts.filter("sale_date IS NOT NULL")
        .groupBy("category", month_start().alias("month"))
        .agg(
            F.count("*").alias("lines"),
            *(
                build_sketch(column).alias(name)
                for name, column in zip(_DISTINCT_COUNT_FIELDS, columns)
            ),
        )
    )


def distinct_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per category by month, by year and overall, using only :func:`monthly_sketches`."""
    periods_sql = "stack(3, 'month', month, 'year', trunc(month, 'year'), 'all', date(NULL)) AS (grain, period_start)"
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
        for name in _DISTINCT_COUNT_FIELDS
    ]
    return (
        sketches.selectExpr(periods_sql, "*")
        .groupBy("grain", "period_start", "category")
        .agg(F.sum("lines").alias("transaction_count"), *estimates)
    )


def sale_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate :data:`QUANTILES` of ``sale_dollars`` per category and year, with rank error at most ``1 / accuracy``."""
    aggregated = (
        facts.filter("sale_dollars IS NOT NULL")
        .groupBy("category", F.year("sale_date").alias("sale_year"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "sale_dollars", list(QUANTILES.values()), accuracy
            ).alias("found"),
        )
    )
    return aggregated.withColumns(
        {name: F.col("found")[index] for index, name in enumerate(QUANTILES)}
    ).drop("found")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_percent: int = 1
) -> DataFrame:
    """Find the values in each of ``columns`` that occur in at least ``min_percent`` percent of all rows.

    The counts are exact: the codes have low cardinality, so partial aggregation leaves little to shuffle, which is
    cheaper than passing every row through a frequent-items sketch.
    """
    unpivoted = df.unpivot([], list(columns), "field_name", "field_value").filter(
        "field_value IS NOT NULL"
    )
    counts = unpivoted.groupBy("field_name", "field_value").agg(
        F.count("*").alias("estimated_rows")
    )
    return counts.filter(F.col("estimated_rows") * 100 >= df.count() * min_percent)


def sample_lines(
    facts: DataFrame, sample_size: int = 1_000, seed: int = 0
) -> DataFrame:
    """Sample uniformly by taking the rows with the lowest key hashes, independent of row order and file layout."""
    hashed = facts.select(
        *FACT_NAMES, (F.xxhash64(F.lit(seed), KEY) / 2.0**64 + 0.5).alias("draw")
    )
    row_count = facts.count()
    # Pre-filter so tasks do not each send a full top-N to one partition. Double the threshold if too few rows pass.
    threshold = (sample_size + 8 * math.sqrt(sample_size)) / max(row_count, 1)
    while True:
        sample = materialize(
            hashed.filter(F.col("draw") <= threshold)
            .orderBy("draw", KEY)
            .limit(sample_size)
            .drop("draw")
        )
        if sample.size >= min(sample_size, row_count):
            return sample.rows
        threshold *= 2


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV, preserving quotes, commas and line breaks in values."""
    df.write.options(**CSV_OPTIONS).csv(path)
