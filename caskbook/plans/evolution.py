"""Load pages with schema evolution: new fields become columns, while renames and type changes halt their pull.

Field names are untrusted input. They are handled as values and become columns only at write time. They are never
interpolated into SQL text, where Spark would substitute ``${...}``.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from caskbook.functions.common import month_start, quoted_sql
from caskbook.operators.joins import can_broadcast, with_join_hint
from caskbook.operators.key_sets import KeySet
from caskbook.operators.normalize import valid_records
from caskbook.plans.page_load import PAGE_ARRIVAL_ORDER
from caskbook.plans.upsert import StagedBatch, TextSize, stage_batch, upsert
from caskbook.plans.warehouse import FACTS, Warehouse
from caskbook.quality.drift import detect_schema_changes
from caskbook.schema import FACT_NAMES, KEY, LOADED_AT
from caskbook.sources.pages import (
    explode_page_records,
    parse_pages,
    extract_undeclared_fields,
)
from caskbook.sources.scratch import MaterializedTable, Scratch

log = logging.getLogger(__name__)

HALTED_PULLS = "halted_pulls"

# Column names reserved by the merge and the writer, which added columns must not use.
_RESERVED_NAMES = ("", "_file", "_metadata", "batch", "sale_month", "stored")


def load_with_schema_evolution(warehouse: Warehouse, pages_df: DataFrame) -> None:
    """Upsert the valid records of all pulls with a compatible schema, adding columns to the fact table as needed.

    An added column holds the latest non-null value for each key. Halted pulls are written to the ``halted_pulls``
    table, with the schema changes that halted them.
    """
    with Scratch(warehouse.spark) as scratch, warehouse.begin() as transaction:
        changes = scratch.save(
            detect_schema_changes(pages_df),
            halting=F.count_if(F.col("pull_action") == "halt"),
        )
        halted_df = changes.rows.filter("pull_action = 'halt'").drop("pull_action")
        transaction.append(HALTED_PULLS, halted_df)
        if changes.metrics["halting"]:
            log.warning(
                "%d schema changes halted their pulls; see table %s",
                changes.metrics["halting"],
                HALTED_PULLS,
            )

        compatible_df = pages_df.join(
            with_join_hint(halted_df.select("pull_id"), changes.metrics["halting"]),
            "pull_id",
            "left_anti",
        )
        batch = stage_batch(
            _parse_valid_page_records(compatible_df), scratch, PAGE_ARRIVAL_ORDER
        )

        added_df = changes.rows.filter("pull_action = 'add' AND change_type = 'added'")
        if fields := sorted(
            row.field_name for row in added_df.select("field_name").distinct().collect()
        ):
            transaction.add_columns(
                FACTS, _build_new_columns(transaction.schema(FACTS), fields)
            )
            field_to_column = get_added_columns(transaction.schema(FACTS))
            evolved_pages_df = pages_df.join(
                with_join_hint(added_df.select("pull_id"), changes.size),
                "pull_id",
                "left_semi",
            )
            batch = _widen_batch(
                batch,
                evolved_pages_df,
                {field: field_to_column[field] for field in fields},
                scratch,
            )
        upsert(transaction, batch, scratch)


def get_added_columns(schema: StructType) -> dict[str, str]:
    """Map each source field added by schema evolution to its column name in the fact table."""
    return {
        column.metadata["source_field"]: column.name
        for column in schema
        if "source_field" in column.metadata
    }


def unpivot_added_columns(facts_df: DataFrame) -> DataFrame:
    """Unpivot the non-null values of a fact table's added columns into one row per key and source field."""
    entries = [
        F.struct(
            F.lit(field).alias("column_name"),
            F.col(quoted_sql(column)).alias("cell_value"),
        )
        for field, column in get_added_columns(facts_df.schema).items()
    ]
    entry_array = F.array(*entries).cast(
        "array<struct<column_name: string, cell_value: string>>"
    )
    unpivoted_df = facts_df.select(
        KEY, entry_array.alias("cells"), "sale_dollars"
    ).select(KEY, F.inline("cells"), "sale_dollars")
    return unpivoted_df.filter("cell_value IS NOT NULL")


def _build_new_columns(schema: StructType, fields: Iterable[str]) -> list[StructField]:
    """Build a column for each new field. Name collisions, which are case-insensitive in Spark, get a numeric suffix."""
    existing_fields = get_added_columns(schema)
    used_names = {name.lower() for name in [*schema.names, *_RESERVED_NAMES]}
    columns = []
    for field in fields:
        if field not in existing_fields:
            candidates = itertools.chain(
                [field], (f"{field}_{suffix}" for suffix in itertools.count(2))
            )
            name = next(name for name in candidates if name.lower() not in used_names)
            used_names.add(name.lower())
            columns.append(
                StructField(name, StringType(), metadata={"source_field": field})
            )
    return columns


def _parse_valid_page_records(pages_df: DataFrame) -> DataFrame:
    raw_df = explode_page_records(parse_pages(pages_df), "page_id", "fetched_at")
    return valid_records(raw_df, "page_id", "row_no", f"fetched_at AS {LOADED_AT}")


def _widen_batch(
    batch: StagedBatch,
    pages_df: DataFrame,
    field_to_column: dict[str, str],
    scratch: Scratch,
) -> StagedBatch:
    """Return the batch with a column for each added field, holding the key's latest value in ``pages_df``."""
    keys_df = _parse_valid_page_records(pages_df).select("page_id", "row_no", KEY)
    fields_df = extract_undeclared_fields(pages_df).join(
        keys_df.hint("merge"), ["page_id", "row_no"]
    )
    latest_df = fields_df.groupBy(KEY, "field_name").agg(
        F.max_by("value", F.expr(PAGE_ARRIVAL_ORDER)).alias("value")
    )
    per_key_df = latest_df.groupBy(KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "value"))).alias(
            "cells"
        ),
        F.sum(F.octet_length("field_name") + F.octet_length("value")).alias("bytes"),
    )
    added_values = scratch.save(per_key_df, text=TextSize.of(F.col("bytes")))
    text_size = TextSize(*added_values.metrics["text"])
    widened_df = _join_added_values(
        batch.rows.select(*FACT_NAMES, LOADED_AT, "_file"),
        added_values,
        text_size.total,
        scratch,
    ).select(
        *FACT_NAMES,
        LOADED_AT,
        "_file",
        *(
            F.try_element_at("cells", F.lit(field)).alias(name)
            for field, name in field_to_column.items()
        ),
    )
    return replace(
        batch,
        rows=widened_df,
        sparse=set(field_to_column.values()),
        sparse_text=text_size,
    )


def _join_added_values(
    staged_df: DataFrame,
    added_values: MaterializedTable,
    size_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Left-join staged rows to ``added_values``. Only rows that may have a match are shuffled, and at most once."""
    lookup_df = with_join_hint(added_values.rows, added_values.size, size_bytes)
    if can_broadcast(added_values.size, size_bytes):
        return staged_df.join(lookup_df, KEY, "left")
    candidates_df, unmatched_df = KeySet(
        added_values.rows, added_values.size, scratch
    ).sift(staged_df)
    file_id = F.xxhash64(F.lit("widened"), F.spark_partition_id(), month_start())
    joined = scratch.save(
        candidates_df.join(lookup_df, KEY, "left").withColumn("_file", file_id)
    )
    return joined.rows.unionByName(unmatched_df, allowMissingColumns=True)
