"""Schema drift detection: compare the fields in each pull with the declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import eval_once_sql
from caskbook.functions.json_text import json_objects_sql, tag_strings_sql
from caskbook.schema import RAW_FIELDS

# No other JSON value type starts with this letter.
_STRING_TAG = "s"


def detect_schema_changes(pages_df: DataFrame) -> DataFrame:
    """Return one row per pull and ``added``, ``removed`` or ``retyped`` field, with the action to take for the pull.

    New fields can be added as columns. A type change halts the pull, as does an added field together with a removed
    one, which may indicate a rename. A field counts as present only where its value is non-null.
    """
    is_declared = F.col("field_name").isin(*RAW_FIELDS)
    value = F.col("value")
    has_valid_type = value.startswith(_STRING_TAG) | (
        (F.col("field_name") == "store_location") & value.startswith("{")
    )
    field_stats_df = (
        _explode_fields(pages_df)
        .groupBy("pull_id", "field_name")
        .agg(
            F.count("value").alias("seen"),
            F.count_if(~has_valid_type).alias("mistyped"),
        )
    )
    change_type = (
        F.when(~is_declared, F.when(F.col("seen") > 0, "added"))
        .when(F.col("seen") == 0, "removed")
        .when(F.col("mistyped") > 0, "retyped")
    )
    changes_df = field_stats_df.select(
        "pull_id",
        "field_name",
        change_type.alias("change_type"),
        F.when(is_declared, F.col("mistyped"))
        .otherwise(F.col("seen"))
        .alias("record_count"),
    ).filter("change_type IS NOT NULL")

    def has_change(change: str) -> Column:
        return F.bool_or(F.col("change_type") == change).over(
            Window.partitionBy("pull_id")
        )

    should_halt = has_change("retyped") | (has_change("added") & has_change("removed"))
    return changes_df.withColumn(
        "pull_action",
        F.when(should_halt, "halt").when(has_change("added"), "add").otherwise("none"),
    )


def _explode_fields(pages_df: DataFrame) -> DataFrame:
    """Explode records into field names and tagged values, plus a null per declared field for each non-empty page."""
    parse_sql = json_objects_sql(tag_strings_sql("body", _STRING_TAG))
    parsed_df = pages_df.selectExpr(
        "pull_id", f"{eval_once_sql(parse_sql)} AS records"
    ).filter("size(records) > 0")
    declared_entries = ", ".join(
        f"'{_STRING_TAG}{field}', string(NULL)" for field in RAW_FIELDS
    )
    records_df = parsed_df.selectExpr(
        "pull_id", f"explode(array_append(records, map({declared_entries}))) AS record"
    )

    # The parser preserves duplicate JSON keys; keep only the last occurrence.
    keys = "map_keys(record)"
    entries = "map_entries(record)"
    later_keys = f"slice({keys}, i + 2, size(record))"
    last_entries = (
        f"filter({entries}, (entry, i) -> NOT array_contains({later_keys}, entry.key))"
    )
    unique_entries = (
        f"IF(size(array_distinct({keys})) = size(record), {entries}, {last_entries})"
    )
    return records_df.selectExpr("pull_id", f"inline({unique_entries})").selectExpr(
        "pull_id", "substring(key, 2) AS field_name", "value"
    )
