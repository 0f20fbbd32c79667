"""Column-level quality reports. Each scans its table once, regardless of the number of columns."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.conversion import ERROR_REASONS, is_blank_sql, possible_errors
from caskbook.operators.normalize import validation_error_sql, with_typed_columns
from caskbook.schema import FACT_COLUMNS, FACT_NAMES

Range = tuple[int | Decimal, int | Decimal]

_CENT = Decimal("0.01")

# Expected range of each numeric column. Both bounds are inclusive.
VALUE_RANGES = {
    "pack": (1, 500),
    "bottle_volume_ml": (1, 10_000),
    "state_bottle_cost": (_CENT, 10_000),
    "state_bottle_retail": (_CENT, 10_000),
    "bottles_sold": (1, 10_000),
    "sale_dollars": (_CENT, 10_000),
    "volume_sold_liters": (_CENT, 1_000),
    "volume_sold_gallons": (_CENT, 1_000),
}


def build_constraint_report(raw_df: DataFrame) -> DataFrame:
    """Count the raw records that violate each constraint, per fact column."""

    def count_if_sql(condition: str) -> str:
        # Unlike count_if, this form gets its own method in codegen, which keeps the main generated method small.
        return f"count(IF({condition}, 1, NULL))"

    metrics = {
        column.name: {
            "null_or_empty": count_if_sql(is_blank_sql(column.raw)),
            **dict.fromkeys(ERROR_REASONS, "0L"),
            **{
                error: count_if_sql(f"{validation_error_sql(column)} = '{error}'")
                for error in possible_errors(column)
            },
            "max_raw_length": f"max(length({column.raw}))",
        }
        for column in FACT_COLUMNS
    }
    return _aggregate_per_column(with_typed_columns(raw_df), metrics).withColumn(
        "passed", F.greatest(*ERROR_REASONS) == 0
    )


def build_range_report(
    facts_df: DataFrame, ranges: Mapping[str, Range] = VALUE_RANGES
) -> DataFrame:
    """Report the minimum, maximum, and out-of-range and null row counts for each numeric column."""
    metrics = {
        name: {
            "min_value": f"CAST(min({name}) AS decimal(12,2))",
            "max_value": f"CAST(max({name}) AS decimal(12,2))",
            "below_range": f"count_if({name} < {low})",
            "above_range": f"count_if({name} > {high})",
            "null_rows": f"count_if({name} IS NULL)",
        }
        for name, (low, high) in ranges.items()
    }
    return _aggregate_per_column(facts_df, metrics).withColumn(
        "passed", F.greatest("below_range", "above_range") == 0
    )


def profile_columns(facts_df: DataFrame) -> DataFrame:
    """Profile each fact column: null, empty and exact distinct counts, and the frequency of its most common value."""
    string_values = F.array(*(F.col(name).cast("string") for name in FACT_NAMES))
    unpivoted_df = facts_df.select(F.posexplode(string_values).alias("pos", "value"))
    value, frequency = F.col("value"), F.col("count")
    stats_df = (
        unpivoted_df.groupBy("pos", "value")
        .count()
        .groupBy("pos")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("null_rows"),
            F.sum(F.when(value == "", frequency)).alias("empty_rows"),
            F.count(value).alias("distinct_values"),
            F.max(F.when(value.isNotNull(), frequency)).alias("top_value_rows"),
        )
    )
    column_names_df = facts_df.sparkSession.tvf.posexplode(
        F.lit(list(FACT_NAMES))
    ).toDF("pos", "column_name")
    return column_names_df.join(stats_df, "pos", "left").drop("pos").fillna(0)


def _aggregate_per_column(
    df: DataFrame, metrics: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per column."""
    structs = [
        f"struct('{column}' AS column_name, "
        + ", ".join(f"{sql} AS {name}" for name, sql in aggregates.items())
        + ")"
        for column, aggregates in metrics.items()
    ]
    return df.selectExpr(f"array({', '.join(structs)}) AS report").selectExpr(
        "inline(report)"
    )
