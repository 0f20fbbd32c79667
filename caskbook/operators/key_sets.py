"""Filter a wide table by a key set of any size without shuffling the table.

An invoice line takes ten times as many bytes in a shuffle as in a Parquet file. The keys are therefore broadcast as a
blocked Bloom filter of bounded size, and only keys are shuffled to remove false positives. A saturated filter makes the
joins larger but never affects correctness.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.operators.joins import (
    BROADCAST_THRESHOLD_BYTES,
    can_broadcast,
    with_join_hint,
)
from caskbook.schema import KEY
from caskbook.sources.scratch import Scratch

# Each key sets four bits in one word of one block. At four keys per word, the false positive rate is about 1 in 200.
_BITS_PER_KEY = 4
_WORDS_PER_BLOCK = 16
_KEYS_PER_BLOCK = 4 * _WORDS_PER_BLOCK
MAX_BLOCKS = BROADCAST_THRESHOLD_BYTES // (8 * _WORDS_PER_BLOCK)


class KeySet:
    """The keys of a materialized table of ``size`` rows. Results remain readable for the lifetime of ``scratch``."""

    def __init__(self, keys: DataFrame, size: int, scratch: Scratch):
        self._keys = keys.select(KEY)
        self._size = size
        self._scratch = scratch
        self._blocks = min(size // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)

    def sift(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into candidate matches, which may include false positives, and definite non-matches."""
        if can_broadcast(self._size):
            return split_by_join(df, self._keys, self._size)
        block, word, mask = self._place(F.xxhash64(f"rows.{KEY}"))
        probed_df = df.alias("rows").join(
            F.broadcast(self._filter.alias("bloom")), block == F.col("bloom.id"), "left"
        )
        might_match = F.isnotnull(f"rows.{KEY}") & F.col("bloom.words")[
            word
        ].bitwiseAND(mask).eqNullSafe(mask)
        return probed_df.filter(might_match).select("rows.*"), probed_df.filter(
            ~might_match
        ).select("rows.*")

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into matched and unmatched rows, with no false positives. Scans ``df`` several times."""
        candidates_df, unmatched_df = self.sift(df)
        if can_broadcast(self._size):
            return candidates_df, unmatched_df
        unmatched_keys = self._scratch.save(
            candidates_df.select(KEY).join(self._keys.hint("merge"), KEY, "left_anti")
        )
        false_positives_df, matched_df = split_by_join(
            candidates_df, unmatched_keys.rows, unmatched_keys.size
        )
        return matched_df, unmatched_df.union(false_positives_df)

    @cached_property
    def _filter(self) -> DataFrame:
        """The Bloom filter, with one row per block.

        Hashes are repartitioned first; otherwise every task would shuffle its own partial copy of every block.
        """
        block, word, mask = self._place(F.col("hash"))
        hashes_df = self._keys.select(F.xxhash64(KEY).alias("hash")).repartition(block)
        masks_df = hashes_df.select(
            block.alias("id"), word.alias("word"), mask.alias("bits")
        )
        words_sql = ", ".join(
            f"bit_or(IF(word = {i}, bits, 0))" for i in range(_WORDS_PER_BLOCK)
        )
        return self._scratch.save(
            masks_df.groupBy("id").agg(F.expr(f"array({words_sql}) AS words"))
        ).rows

    def _place(self, key_hash: Column) -> tuple[Column, Column, Column]:
        """Return the block index, word index and bit mask for a key hash."""
        offsets = (
            F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), offset)
            for offset in offsets
        )
        word = (
            F.shiftright(key_hash, 6 * _BITS_PER_KEY)
            .bitwiseAND(_WORDS_PER_BLOCK - 1)
            .cast("int")
        )
        return (
            F.shiftrightunsigned(key_hash, 32) % self._blocks,
            word,
            reduce(lambda a, b: a.bitwiseOR(b), bits),
        )


def split_by_join(
    df: DataFrame, keys: DataFrame, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows. Shuffles ``df`` unless the ``size`` keys can be broadcast."""
    keys_df = with_join_hint(keys.select(KEY), size).alias("keys")
    join_cond = F.col(f"rows.{KEY}") == F.col(f"keys.{KEY}")
    matched_df, unmatched_df = (
        df.alias("rows").join(keys_df, join_cond, how)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, unmatched_df
