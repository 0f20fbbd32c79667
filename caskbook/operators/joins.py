"""Skew-tolerant joins that choose their strategy from measured table sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.operators.skew import find_skewed_groups
from caskbook.session import get_shuffle_partitions
from caskbook.sources.scratch import materialize

BROADCAST_ROWS = 500_000
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

# Salts are hash-partitioned, so use extra ones to offset collisions. Each costs only one replicated row.
_SALTS_PER_CHUNK = 4
PRODUCT_ROWS_PER_SALT = 1_000_000


def can_broadcast(size: int, payload_bytes: int = 0) -> bool:
    """Return whether ``size`` rows can be broadcast. Pass ``payload_bytes`` for rows wider than a short key."""
    return size <= BROADCAST_ROWS and payload_bytes <= BROADCAST_THRESHOLD_BYTES


def with_join_hint(df: DataFrame, size: int, payload_bytes: int = 0) -> DataFrame:
    """Add a broadcast hint if the measured size is small enough, and a sort-merge hint otherwise.

    Spark's own estimate uses the compressed file size, which greatly underestimates a key column.
    """
    return F.broadcast(df) if can_broadcast(size, payload_bytes) else df.hint("merge")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    *,
    size: int,
    spread: str,
    payload_bytes: int = 0,
) -> DataFrame:
    """Left-join ``df``, of any size, to a materialized ``lookup_df`` of ``size`` rows that is unique on ``key``.

    A small lookup table is broadcast. Otherwise hot keys are salted by ``spread``, a high-cardinality column of ``df``.
    """
    if can_broadcast(size, payload_bytes):
        return df.join(F.broadcast(lookup_df), key, "left")
    return _salted_join(df, lookup_df, key, spread, "left")


def probe_join(
    lookup_df: DataFrame, df: DataFrame, key: str, *, size: int, spread: str
) -> DataFrame:
    """Inner-join ``lookup_df``, of any size and unique on ``key``, to a materialized ``df`` of ``size`` rows.

    ``df`` may contain duplicate keys. If small, it is broadcast, so the lookup table is scanned without a shuffle.
    Otherwise hot keys are salted as in :func:`lookup_join`.
    """
    if can_broadcast(size):
        return F.broadcast(df).join(lookup_df, key)
    return _salted_join(df, lookup_df, key, spread, "inner")


def many_to_many_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], *, size: int
) -> DataFrame:
    """Inner-join the distinct rows in ``left_df`` to a materialized ``right_df`` of ``size`` rows.

    Both sides have duplicate ``keys`` and the output is far larger than either, so the left side is repartitioned
    evenly regardless of its keys or size in bytes. A small right side is broadcast. A large one is replicated across
    salts in proportion to each key's output size.
    """
    num_partitions = get_shuffle_partitions(left_df.sparkSession)
    if can_broadcast(size):
        return left_df.repartition(num_partitions, *left_df.columns).join(
            F.broadcast(right_df), list(keys)
        )
    hashed_dfs = [
        df.withColumn("_hash", F.xxhash64(*keys)) for df in (left_df, right_df)
    ]
    count_dfs = (df.groupBy("_hash").count() for df in hashed_dfs)
    left_counts_df, right_counts_df = (
        df.toDF("_hash", name)
        for df, name in zip(count_dfs, ("_rows", "_copies"), strict=True)
    )
    salts_needed = F.least(
        F.ceil(F.col("_rows") * F.col("_copies") / PRODUCT_ROWS_PER_SALT),
        "_rows",
        F.lit(num_partitions),
    )
    hot_keys = materialize(
        left_counts_df.join(right_counts_df, "_hash")
        .select("_hash", salts_needed.alias("_salts"))
        .filter("_salts > 1")
    )

    salted_df, replicated_df = (
        df.join(with_join_hint(hot_keys.rows, hot_keys.size), "_hash", "left").drop(
            "_hash"
        )
        for df in hashed_dfs
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    join_keys = [*keys, "_salt"]
    salted_df = salted_df.withColumn(
        "_salt", F.pmod(F.xxhash64(*left_df.columns), num_salts)
    ).drop("_salts")
    replicated_df = replicated_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_salts")
    return (
        salted_df.repartition(num_partitions, *join_keys)
        .join(
            replicated_df.repartition(num_partitions, *join_keys).hint("merge"),
            join_keys,
        )
        .drop("_salt")
    )


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, spread: str, how: str
) -> DataFrame:
    """Join by salting each hot key in proportion to its row count and replicating its lookup row for every salt.

    Hot keys are materialized first so that both sides see the same set even if a stage is retried.
    """
    skewed_df = find_skewed_groups(df, F.xxhash64(key))
    hot_keys_df = materialize(
        skewed_df.selectExpr(
            "group_hash AS _hash", f"chunks * {_SALTS_PER_CHUNK} AS _salts"
        )
    ).rows

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.withColumn("_hash", F.xxhash64(key))
            .join(F.broadcast(hot_keys_df), "_hash", "left")
            .drop("_hash")
        )

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = (
        with_salt_count(df)
        .withColumn("_salt", F.pmod(F.xxhash64(spread), num_salts))
        .drop("_salts")
    )
    replicated_df = (
        with_salt_count(lookup_df)
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
        .drop("_salts")
    )
    return salted_df.join(replicated_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )
