"""Key range predicates that let Parquet skip data that cannot contain any key in a batch.

Invoice numbers increase over time, so a batch is usually one dense run of keys plus a few old ones. A single min/max
range would span the whole table; several ranges, split at the widest gaps, cover little more than the batch.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.schema import KEY

MAX_RANGES = 48

# Keys are grouped by prefix, and only each group's min and max are collected to the driver.
_TARGET_GROUPS = 1_000
_MAX_GROUPS = 20_000
_KEY_PREFIX_BYTES = 64

KeyRange = tuple[str, str]


def build_key_range_filter(batch_df: DataFrame, row_count: int) -> Column:
    """Build a predicate that matches every key in the batch, or a literal true if the keys are too scattered."""
    suffix_length = (
        len(str(row_count // _TARGET_GROUPS)) + 2 if row_count > _TARGET_GROUPS else 0
    )
    bounds_df = batch_df.groupBy(F.left(KEY, F.length(KEY) - suffix_length)).agg(
        F.min(KEY), F.max(KEY)
    )
    bounds = bounds_df.limit(_MAX_GROUPS + 1).collect()
    if not bounds or len(bounds) > _MAX_GROUPS:
        return F.lit(bool(bounds))
    ranges = coalesce_ranges([(low, high) for _, low, high in bounds], MAX_RANGES)
    return F.col(KEY).between(ranges[0][0], ranges[-1][1]) & _build_range_predicate(
        ranges
    )


def coalesce_ranges(ranges: Sequence[KeyRange], max_ranges: int) -> list[KeyRange]:
    """Merge ``ranges`` into at most ``max_ranges`` ascending ranges that cover them, splitting at the widest gaps."""
    lows, highs = zip(*sorted(ranges), strict=True)
    running_max = list(itertools.accumulate(highs, max))
    gaps = [i for i in range(1, len(lows)) if lows[i] > running_max[i - 1]]
    splits = heapq.nlargest(
        max_ranges - 1,
        gaps,
        key=lambda i: _key_to_int(lows[i]) - _key_to_int(running_max[i - 1]),
    )
    return [
        (lows[start], running_max[end - 1])
        for start, end in itertools.pairwise([0, *sorted(splits), len(lows)])
    ]


def _key_to_int(key: str) -> int:
    return int.from_bytes(
        key.encode()[:_KEY_PREFIX_BYTES].ljust(_KEY_PREFIX_BYTES, b"\0")
    )


def _build_range_predicate(ranges: Sequence[KeyRange]) -> Column:
    """Build the predicate as a binary search, so each row is compared with only a few range bounds."""
    if len(ranges) == 1:
        return F.lit(True)
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    key = F.col(KEY)
    return ((key <= lower[-1][1]) & _build_range_predicate(lower)) | (
        (key >= upper[0][0]) & _build_range_predicate(upper)
    )
