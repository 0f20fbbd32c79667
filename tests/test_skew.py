"""Test that joins and windows match plain Spark and balance tasks when a hot key holds a third of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskbook.operators.joins import lookup_join, probe_join
from caskbook.operators.ordered import OrderedGroups
from tests.support import collect_rows, setting

NUM_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Yield skewed rows: a third with key 0, a third with a null key, and the rest spread over 100 keys."""
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        yield spark.range(NUM_ROWS, numPartitions=8).selectExpr(
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END AS key",
            "id",
            "IF(id % 5 = 0, NULL, string(hash(id) % 50)) AS text",
        )


def get_largest_task_share(df: DataFrame) -> float:
    partition_ids = [
        row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
    ]
    return max(map(partition_ids.count, set(partition_ids))) / NUM_ROWS


@pytest.mark.parametrize("lowest_key", [0, 1], ids=["with the hot key", "without it"])
def test_lookup_join_matches_left_join(spark, rows, any_size, lowest_key):
    lookup_df = spark.range(lowest_key, 50).selectExpr("id AS key", "-id AS value")
    joined_df = lookup_join(rows, lookup_df, "key", size=50, spread="id")
    assert collect_rows(joined_df) == collect_rows(rows.join(lookup_df, "key", "left"))
    assert get_largest_task_share(joined_df) < 0.25


def test_probe_join_matches_inner_join(spark, rows, monkeypatch):
    lookup_df = spark.range(-10, 50).selectExpr("id AS key", "-id AS value")
    expected = collect_rows(rows.join(lookup_df, "key"))
    assert (
        collect_rows(probe_join(lookup_df, rows, "key", size=NUM_ROWS, spread="id"))
        == expected
    )

    monkeypatch.setattr("caskbook.operators.joins.BROADCAST_ROWS", 2)
    monkeypatch.setattr("caskbook.operators.skew.MIN_CHUNK_ROWS", 5)
    salted_df = probe_join(lookup_df, rows, "key", size=NUM_ROWS, spread="id")
    assert collect_rows(salted_df) == expected
    assert get_largest_task_share(salted_df) < 0.15


@pytest.mark.parametrize("keys", [["key"], []])
def test_ordered_groups_match_window_functions(rows, any_size, keys):
    window = Window.partitionBy(*keys).orderBy("text", "id")
    expected_df = rows.select(
        "*",
        F.lag("text").over(window),
        F.lead("text").over(window),
        F.sum("id").over(window),
        F.sum("id").over(Window.partitionBy(*keys)),
    )
    annotated_df = OrderedGroups(rows, keys, ["text", "id"]).annotate(
        rows,
        previous={"before": "text"},
        following={"after": "text"},
        running={"so_far": "id"},
        totals={"all": "id"},
    )
    assert collect_rows(annotated_df) == collect_rows(expected_df)


@pytest.mark.parametrize("keys", [["key"], []])
def test_large_groups_are_split_across_tasks(rows, monkeypatch, keys):
    monkeypatch.setattr("caskbook.operators.skew.MIN_CHUNK_ROWS", 50)
    assert (
        get_largest_task_share(
            OrderedGroups(rows, keys, ["id"]).number(rows, "position")
        )
        < 0.3
    )
