"""A blocked Bloom filter stored as a table, so it can scale beyond a single machine.

Each key sets two bits in each of the four words of one block (Putze, Sanders and Singler, "Cache-, Hash- and
Space-Efficient Bloom Filters", 2007). Each block is a row: building is an aggregation, and probing is a join on the
block number. At 16 keys per block the table uses 2.5 bytes per key, with a false positive rate of about 1 in 700.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{index}" for index in range(4)]


def build_key_filter(df: DataFrame, key_column: str) -> DataFrame:
    """Build a Bloom filter on ``key_column``. Every row repeats the ``blocks`` count, which Parquet stores only once."""
    num_blocks = df.count() // KEYS_PER_BLOCK + 1
    word_aggs = [F.bit_or(word).alias(word) for word in _WORD_COLUMNS]
    key_filter = (
        df.select(*_block_and_bit_masks(key_column, num_blocks))
        .groupBy("block")
        .agg(*word_aggs)
    )
    return key_filter.withColumn("blocks", F.lit(num_blocks).cast("bigint"))


def probe_key_filter(
    key_filter: DataFrame, df: DataFrame, key_column: str
) -> DataFrame:
    """Add a ``maybe_stored`` column to ``df``. False means the key is definitely not in the filter."""
    first_row = key_filter.select("blocks").first()
    probes = df.select(
        "*",
        F.struct(
            *_block_and_bit_masks(key_column, first_row.blocks if first_row else 1)
        ).alias("_probe"),
    )
    blocks = key_filter.select("block", F.struct(*_WORD_COLUMNS).alias("_set"))
    joined = probes.join(blocks, F.expr("_probe.block = block"), "left")
    all_bits_set = functools.reduce(
        operator.and_,
        (F.expr(f"_probe.{word} & ~_set.{word} = 0") for word in _WORD_COLUMNS),
    )
    return joined.select(
        *df.columns, F.coalesce(all_bits_set, F.lit(False)).alias("maybe_stored")
    )


def _block_and_bit_masks(key_column: str, num_blocks: int) -> list[Column]:
    """Return a key's block number and a two-bit mask per word. Each bit position uses six bits of a second hash."""

    def bit_mask_sql(index: int) -> str:
        return f"shiftleft(1L, int(shiftright(xxhash64(1, {key_column}), {6 * index}) & 63))"

    masks = [
        F.expr(f"{bit_mask_sql(2 * index)} | {bit_mask_sql(2 * index + 1)}").alias(word)
        for index, word in enumerate(_WORD_COLUMNS)
    ]
    return [F.pmod(F.xxhash64(key_column), F.lit(num_blocks)).alias("block"), *masks]
