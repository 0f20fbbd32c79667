"""Change data capture: track each key's state history and compare its latest state with the stored row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caskbook.functions.common import struct_sql
from caskbook.operators.merge import get_latest_records
from caskbook.operators.normalize import valid_records
from caskbook.operators.ordered import OrderedGroups
from caskbook.schema import UPDATABLE_COLUMNS, KEY, LOADED_AT, RAW_KEY


def join_latest_with_facts(
    raw: DataFrame,
    facts: DataFrame,
    how: str,
    columns: Sequence[str] = UPDATABLE_COLUMNS,
) -> DataFrame:
    """Join each key's latest valid record to its fact row, returning the key, ``record_id``, ``source`` and ``stored``.

    Both sides have one row per key, so the join cannot be skewed. Each side is a struct, which is null if unmatched.
    """
    latest = get_latest_records(valid_records(raw, "record_id"), columns)
    source = latest.selectExpr(KEY, "record_id", f"{struct_sql(columns)} AS source")
    return source.join(
        facts.selectExpr(KEY, f"{struct_sql(columns)} AS stored").hint("merge"),
        KEY,
        how,
    )


def change_feed(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the net changes from merging ``raw``: one row per key that is inserted or whose updatable values change."""
    changed = join_latest_with_facts(raw, facts, "left").filter("NOT source <=> stored")
    return changed.selectExpr(
        KEY,
        "IF(stored IS NULL, 'insert', 'update') AS change_type",
        "record_id",
        *(f"stored.{name} AS old_{name}" for name in UPDATABLE_COLUMNS),
        *(f"source.{name} AS new_{name}" for name in UPDATABLE_COLUMNS),
    )


def line_history(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of invoice lines: one row per version, with its validity interval."""
    states, key_groups = _state_sequence(raw, facts, ["record_id"])
    versions = key_groups.annotate(
        states.filter(_is_insert() | _is_amendment()).select(
            KEY, "record_id", "state", "seen_at"
        ),
        following={"valid_to": "seen_at"},
        running={"version_no": F.lit(1)},
    )
    return versions.selectExpr(
        KEY,
        "int(version_no) AS version_no",
        "record_id",
        "state.*",
        "seen_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def merge_counts(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute merge metrics per run, as if valid records were upserted one at a time in run and record order."""
    states, _ = _state_sequence(raw, facts, ["run_id", "record_id"])
    merge_metrics = states.groupBy("run_id").agg(
        F.count_if(_is_insert()).alias("inserted"),
        F.count("state_before").alias("updated"),
        F.count_if(~_is_amendment()).alias("unchanged"),
    )
    source_counts = raw.groupBy("run_id").agg(F.count("*").alias("source_rows"))
    # Stored rows count as inserts with a null run_id, which sorts first. The unpartitioned window has one row per run.
    runs = source_counts.join(merge_metrics, "run_id", "full").fillna(
        0, ["inserted", "updated", "unchanged"]
    )
    return runs.select(
        "run_id",
        "source_rows",
        F.expr("source_rows - inserted - updated").alias("invalid_rows"),
        "inserted",
        "updated",
        "unchanged",
        F.sum("inserted").over(Window.orderBy("run_id")).alias("fact_rows_after"),
    ).filter("run_id IS NOT NULL")


def arrival_lags(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Count new lines and corrections by arrival lag, in days since the sale date."""
    states, _ = _state_sequence(raw, facts, ["record_id"])
    events = states.filter(
        "record_id IS NOT NULL AND state.sale_date IS NOT NULL"
    ).filter(_is_insert() | _is_amendment())
    lags = events.groupBy(
        F.datediff(F.col("seen_at").cast("date"), "state.sale_date").alias("lag_days")
    ).agg(
        F.count_if(_is_insert()).alias("new_lines"),
        F.count("state_before").alias("corrections"),
    )
    # The unpartitioned window has only one row per day of lag.
    event_count = F.sum(F.col("new_lines") + F.col("corrections"))
    by_lag = Window.orderBy("lag_days")
    global_window = by_lag.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return lags.withColumn(
        "cumulative_share", event_count.over(by_lag) / event_count.over(global_window)
    )


def _state_sequence(
    raw: DataFrame, facts: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, OrderedGroups]:
    """Union stored rows (null ``order_by``, so sorted first) with valid records, adding ``state`` and ``state_before``."""
    state_sql = f"{struct_sql(UPDATABLE_COLUMNS)} AS state"
    incoming = valid_records(raw, *order_by, "landed_at").selectExpr(
        KEY, *order_by, state_sql, "landed_at AS seen_at"
    )
    states = incoming.unionByName(
        facts.selectExpr(KEY, state_sql, f"{LOADED_AT} AS seen_at"),
        allowMissingColumns=True,
    )
    key_groups = OrderedGroups(
        raw.selectExpr(f"{RAW_KEY} AS {KEY}", *order_by), [KEY], order_by
    )
    return key_groups.annotate(states, previous={"state_before": "state"}), key_groups


def _is_insert() -> Column:
    return F.col("state_before").isNull()


def _is_amendment() -> Column:
    """Return whether a record changes the state of an existing key, or null for an insert."""
    return F.col("state") != F.col("state_before")
