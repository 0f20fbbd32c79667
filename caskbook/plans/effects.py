"""Reports on a merge's changes, built from its staged batch and the resulting fact table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import (
    MONEY_TYPE,
    WHOLE_NUMBER_TYPE,
    month_start,
    struct_sql,
    total,
    utc_timestamp,
)
from caskbook.plans.upsert import MergeResult
from caskbook.schema import UPDATABLE_COLUMNS, FACT_NAMES, LOADED_AT
from caskbook.sources.store import partition_name


def with_merge_action(
    result: MergeResult, facts_df: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Label all facts ``inserted``, ``updated`` or ``untouched``. Only rows matching ``loaded_at`` are looked up."""
    matches_load_time = F.col(LOADED_AT).eqNullSafe(utc_timestamp(loaded_at))
    merged_df, other_df = _split_merged(result, facts_df.filter(matches_load_time))
    labeled_df = merged_df.withColumn(
        "merge_action", F.expr("IF(stored IS NULL, 'inserted', 'updated')")
    ).drop("stored")
    return labeled_df.unionByName(
        other_df.union(facts_df.filter(~matches_load_time)).withColumn(
            "merge_action", F.lit("untouched")
        )
    )


def classify_merged_lines(result: MergeResult, facts_df: DataFrame) -> DataFrame:
    """Label the merged facts ``inserted``, ``changed`` or ``same``. The merge must track the updatable columns."""
    is_unchanged = f"{struct_sql(UPDATABLE_COLUMNS)} = {struct_sql(f'stored.{name}' for name in UPDATABLE_COLUMNS)}"
    change_type = f"CASE WHEN stored IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'same' ELSE 'changed' END"
    merged_df, _ = _split_merged(result, facts_df)
    return merged_df.selectExpr(*FACT_NAMES, f"{change_type} AS change_type")


def summarize_staged_by_month(result: MergeResult, facts_df: DataFrame) -> DataFrame:
    """Return the merged table's row count, dollar total, and staged key and record counts per month."""
    month = month_start().alias("sale_month")
    dollars = total("sale_dollars").alias("total_sale_dollars")
    stored_df = facts_df.groupBy(month).agg(F.count("*").alias("fact_rows"), dollars)
    staged_df = (
        result.changes()
        .groupBy(month)
        .agg(
            F.count_if(F.isnull("stored")).alias("inserted_keys"),
            F.count("stored").alias("updated_keys"),
            F.sum("record_count").alias("staged_records"),
        )
    )
    return _combine_monthly_counts(
        [stored_df, staged_df],
        ["fact_rows", "inserted_keys", "updated_keys", "staged_records"],
    )


def count_moves_by_month(
    result: MergeResult, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Count each month's rows before and after the merge, its inserts and moves, and flag rewritten partitions."""
    month = month_start().alias("sale_month")
    old_month = month_start("stored.sale_date").alias("sale_month")
    changes_df = result.changes()
    has_moved = F.col("stored").isNotNull() & ~month_start().eqNullSafe(
        month_start("stored.sale_date")
    )
    monthly_dfs = [
        before_df.groupBy(month).agg(F.count("*").alias("rows_before")),
        changes_df.groupBy(month).agg(
            F.count_if(F.isnull("stored")).alias("inserted"),
            F.count_if(has_moved).alias("moved_in"),
        ),
        changes_df.filter(has_moved)
        .groupBy(old_month)
        .agg(F.count("*").alias("moved_out")),
        after_df.groupBy(month).agg(
            F.count("*").alias("rows_after"),
            total("sale_dollars").alias("total_sale_dollars"),
        ),
    ]
    count_cols = ["rows_before", "inserted", "moved_in", "moved_out", "rows_after"]
    is_rewritten = (
        partition_name(F.col("sale_month"))
        .isin(sorted(result.touched_months))
        .alias("rewritten")
    )
    return _combine_monthly_counts(monthly_dfs, count_cols).select(
        "sale_month", *count_cols, is_rewritten, "total_sale_dollars"
    )


def compute_daily_restatements(result: MergeResult) -> DataFrame:
    """Return the lines removed and added, and the net change in totals, per old or new sale date of a merged line.

    The merge must track bottles, dollars and liters.
    """
    columns = ("sale_date", "sale_dollars", "bottles_sold", "volume_sold_liters")
    added_df = result.batch.rows.select(*columns)
    removed_df = result.before.select(*columns)
    signed_df = added_df.withColumn("sign", F.lit(1)).unionByName(
        removed_df.withColumn("sign", F.lit(-1))
    )

    def net_change(column: str, data_type: str) -> Column:
        return total(F.coalesce(F.col("sign") * F.col(column), F.lit(0)), data_type)

    return signed_df.groupBy("sale_date").agg(
        F.count_if(F.col("sign") < 0).alias("lines_out"),
        F.count_if(F.col("sign") > 0).alias("lines_in"),
        net_change("sale_dollars", MONEY_TYPE).alias("dollar_change"),
        net_change("bottles_sold", WHOLE_NUMBER_TYPE).alias("bottle_change"),
        net_change("volume_sold_liters", MONEY_TYPE).alias("liter_change"),
    )


def _split_merged(
    result: MergeResult, facts_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the facts into merged rows, with the ``stored`` struct, and the rest. Only matched keys are joined."""
    merged_df, other_df = result.batch.key_set.split(facts_df)
    return result.with_stored(merged_df), other_df


def _combine_monthly_counts(
    monthly_dfs: list[DataFrame], count_cols: list[str]
) -> DataFrame:
    """Combine monthly aggregates into one row per month, including the null month. Missing counts default to 0."""
    combined_df = monthly_dfs[0]
    for df in monthly_dfs[1:]:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    return combined_df.groupBy("sale_month").agg(
        *(F.coalesce(F.max(name), F.lit(0)).alias(name) for name in count_cols),
        F.max("total_sale_dollars").alias("total_sale_dollars"),
    )
