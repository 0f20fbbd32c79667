"""Skew-tolerant window functions.

A window sends each group to one task. Here a skewed group is split into consecutive chunks, which are windowed
independently. The values a chunk needs from other chunks (previous row, next row, running sum) come from a small
carry-over table with one row per chunk. The result matches that of a plain window, which is all that runs if no group
is skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caskbook.operators.skew import SAMPLES_PER_CHUNK, find_skewed_groups


class OrderedGroups:
    """Window operations partitioned by ``keys`` and sorted by ``order``, ascending with nulls first.

    ``order`` must be unique within a group; without ``keys`` all rows form one group. The constructor samples those
    columns of ``rows`` to find skewed groups and their chunk boundaries. The boundaries affect only load balancing, so
    they may be sampled from any DataFrame that is cheap to read and distributed like the one to be annotated.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys, self._order = list(keys), list(order)
        self._group = F.struct(*self._keys or [F.lit(0).alias("whole")])
        self._position = F.struct(*self._keys, *self._order)

        skewed = find_skewed_groups(rows, F.xxhash64(self._group)).collect()
        self._is_large = F.xxhash64(self._group).isin(
            [group.group_hash for group in skewed]
        )
        self._cuts = (
            self._pick_cuts(rows.filter(self._is_large), skewed[0].chunk_rows)
            if skewed
            else []
        )

    def in_chunks(self, rows: DataFrame) -> tuple[DataFrame, WindowSpec]:
        """Return the rows with a ``_chunk`` ID column, and a window partitioned by group and chunk.

        Each row is assigned its chunk by binary search over the boundaries. Each step is a plain projection that adds
        one bit to the ID, so the search stays in generated code.
        """
        chunked_df = rows.withColumn("_chunk", F.lit(0))
        chunk_id = F.col("_chunk")
        bounds_type = ArrayType(rows.select(*self._keys, *self._order).schema)
        for step in (
            2**power for power in reversed(range(len(self._cuts).bit_length()))
        ):
            midpoints = F.from_json(
                F.lit("[" + ",".join(self._cuts[step - 1 :: 2 * step]) + "]"),
                bounds_type,
            )
            is_after_midpoint = F.get(midpoints, chunk_id) < self._position
            chunked_df = chunked_df.withColumn(
                "_chunk", 2 * chunk_id + F.when(is_after_midpoint, 1).otherwise(0)
            )
        return chunked_df, Window.partitionBy(*self._keys, "_chunk").orderBy(
            *self._order
        )

    def number(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.annotate(rows, running={output_col: F.lit(1)})

    def annotate(
        self,
        rows: DataFrame,
        *,
        previous: Mapping[str, str] | None = None,
        following: Mapping[str, str] | None = None,
        running: Mapping[str, str | Column] | None = None,
        totals: Mapping[str, str | Column] | None = None,
    ) -> DataFrame:
        """Add window columns, given as mappings from output name to source column.

        ``previous`` and ``following`` are the source's lag and lead within the group, ``running`` is its cumulative
        sum including the current row, and ``totals`` is its sum over the group. Summed sources must not be null.
        """
        previous, following, running, totals = (
            previous or {},
            following or {},
            running or {},
            totals or {},
        )
        df, window = self.in_chunks(rows)
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

        def lag_across_chunks(name: str, source: str, offset: int) -> Column:
            lagged = F.lag(source, offset).over(window)
            if not self._cuts:
                return lagged
            return F.when(
                F.lag("_chunk", offset).over(window).isNull(), F.col(f"_carry.{name}")
            ).otherwise(lagged)

        def sum_across_chunks(
            name: str, source: str | Column, frame: WindowSpec
        ) -> Column:
            chunk_sum = F.sum(source).over(frame)
            return (
                chunk_sum + F.coalesce(f"_carry.{name}", F.lit(0))
                if self._cuts
                else chunk_sum
            )

        if self._cuts:
            carry_df = self._carries(
                df.filter(self._is_large), previous, following, running, totals
            )
            df = df.withColumn("_group", self._group).join(
                F.broadcast(carry_df), ["_group", "_chunk"], "left"
            )
        return df.select(
            *rows.columns,
            *(
                lag_across_chunks(name, source, 1).alias(name)
                for name, source in previous.items()
            ),
            *(
                lag_across_chunks(name, source, -1).alias(name)
                for name, source in following.items()
            ),
            *(
                sum_across_chunks(name, source, running_frame).alias(name)
                for name, source in running.items()
            ),
            *(
                sum_across_chunks(name, source, full_frame).alias(name)
                for name, source in totals.items()
            ),
        )

    def _pick_cuts(self, skewed_df: DataFrame, chunk_rows: int) -> list[str]:
        """Return the sorted upper bounds of the chunks as JSON. They are sampled, as in range partitioning."""
        stride = min(SAMPLES_PER_CHUNK, chunk_rows)
        sample_df = skewed_df.select(self._position.alias("position")).sample(
            stride / chunk_rows, seed=0
        )
        bounds = F.filter(
            F.sort_array(F.collect_list("position")),
            lambda _, index: index % stride == stride - 1,
        )
        return sample_df.agg(
            F.transform(bounds, lambda position: F.to_json(position))
        ).first()[0]

    def _carries(
        self, skewed_df: DataFrame, previous, following, running, totals
    ) -> DataFrame:
        """Build the carry-over table. It has one row per chunk: a few per shuffle task, regardless of data size."""
        sort_key = F.struct(*self._order)
        chunk_stats_df = skewed_df.groupBy(self._group.alias("_group"), "_chunk").agg(
            *(
                F.max_by(source, sort_key).alias(name)
                for name, source in previous.items()
            ),
            *(
                F.min_by(source, sort_key).alias(name)
                for name, source in following.items()
            ),
            *(
                F.sum(source).alias(name)
                for name, source in {**running, **totals}.items()
            ),
        )
        group_window = Window.partitionBy("_group")
        ordered_window = group_window.orderBy("_chunk")
        carry = F.struct(
            *(F.lag(name).over(ordered_window).alias(name) for name in previous),
            *(F.lead(name).over(ordered_window).alias(name) for name in following),
            *(
                (F.sum(name).over(ordered_window) - F.col(name)).alias(name)
                for name in running
            ),
            *(
                (F.sum(name).over(group_window) - F.col(name)).alias(name)
                for name in totals
            ),
        )
        return chunk_stats_df.select("_group", "_chunk", carry.alias("_carry"))
