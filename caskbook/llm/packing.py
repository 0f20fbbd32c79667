"""Pack pieces into sequences using best-fit bin packing in bulk-synchronous rounds.

Each round range-sorts the pending pieces together with the gaps (free space) of the open sequences, largest first.
Matching then works like bracket matching, with gaps as opening brackets and pieces as closing ones: each piece gets the
smallest gap that fits it and has not gone to a higher-ranked piece. A running sum across the range partitions gives
each bracket's depth, and matched pairs are adjacent at their depth, so the sweep needs only two windows and nothing is
matched twice. Each gap shrinks by the size of its assigned pieces before the next round. Between rounds, only the
counts per size are collected to the driver, to decide how many sequences to open.

Each depth holds at most one piece and one gap of each size, and range boundaries can split rows of equal size, so
frequent lengths do not cause skew. The number of rounds depends on the length distribution, not the corpus size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskbook.llm.frames import PassthroughFrame, StagingTables, union_all
from caskbook.operators.joins import with_join_hint
from caskbook.operators.ordered import OrderedGroups
from caskbook.session import configured

_SWEEP_ORDER = ["negated_size", "is_piece", "id", "part"]

# Keep row groups small: pieces may hold kilobytes of token ids, and a task buffers a whole row group on read or write.
_PIECE_SETTINGS = {"parquet.block.size": str(2**20), "parquet.page.size": str(2**17)}


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. A sequence's pieces are contiguous from offset 0.

    Every row is assigned, and duplicate rows are packed separately. Raises ``ValueError`` if a length is null or
    outside the range 1 to ``capacity``. Sequence ids are not consecutive.
    """
    staging = StagingTables(pieces.sparkSession)
    passthrough = PassthroughFrame(pieces, "length")
    length = F.col("length")
    with configured(pieces.sparkSession, _PIECE_SETTINGS):
        indexed = staging.save(
            passthrough.rows.withColumn("id", F.monotonically_increasing_id()),
            short=F.count_if(length.between(1, capacity - 1)),
            full=F.count_if(length == capacity),
        )
    num_short = indexed.metrics["short"]
    if num_short + indexed.metrics["full"] < indexed.size:
        raise ValueError(f"every length must be from 1 to {capacity}")

    # Short pieces only use sequence ids below num_short, so ids from there on are free for full-length pieces.
    packed = indexed.rows.filter(length == capacity).withColumns(
        {"sequence": F.col("id") + num_short, "at": F.lit(0)}
    )
    if num_short:
        pending = indexed.rows.filter(length < capacity)
        assignments = staging.save(_assign_sequences(pending, capacity, staging))
        packed = packed.unionByName(
            pending.join(with_join_hint(assignments.rows, assignments.size), "id")
        )
    return passthrough.finish(
        packed, sequence_id=F.col("sequence"), offset=F.col("at").cast("long")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _assign_sequences(
    pieces: DataFrame, capacity: int, staging: StagingTables
) -> DataFrame:
    """Assign each piece ``id`` a ``sequence`` and an offset (``at``) within it."""
    state = pieces.select(
        F.lit(True).alias("is_piece"), "id", F.col("length").cast("long").alias("size")
    )
    round_results, num_opened = [], 0
    piece_counts, gap_counts = _count_sizes(state, capacity)
    while piece_counts.any():
        min_length, max_length = np.flatnonzero(piece_counts)[[0, -1]].tolist()
        num_new = count_new_sequences(piece_counts, gap_counts)
        new_sequences = pieces.sparkSession.range(num_opened, num_opened + num_new)
        num_opened += num_new
        state = state.filter(F.col("size") >= min_length).select(
            "is_piece", "id", "size"
        )
        state = state.union(new_sequences.select(F.lit(False), "id", F.lit(capacity)))

        max_parts = (
            int(piece_counts.sum())
            // (int(gap_counts[max_length:].sum()) + num_new)
            * 2
            + 3
        )
        state = staging.save(
            _match_pieces_to_gaps(_split_gaps(state, max_length, max_parts))
        ).rows
        round_results.append(state)
        piece_counts, gap_counts = _count_sizes(state, capacity)

    assignments = union_all(round_results).select(
        F.col("id").alias("sequence"), F.inline("taken")
    )
    end_offset = F.sum("size").over(
        Window.partitionBy("sequence").orderBy(F.desc("size"), "id")
    )
    return assignments.select(
        "id", "sequence", (end_offset - F.col("size")).alias("at")
    )


def _count_sizes(state: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of pending pieces and open gaps, indexed by size from 0 to ``capacity``."""
    piece_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    for is_piece, size, count in state.groupBy("is_piece", "size").count().collect():
        (piece_counts if is_piece else gap_counts)[size] = count
    return piece_counts, gap_counts


def count_new_sequences(piece_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences the longest pending pieces need, given the existing gaps.

    No sequences are opened for shorter pieces yet, as they may fit in the gaps that the longer ones leave.
    """
    capacity = len(piece_counts) - 1
    max_length = np.flatnonzero(piece_counts)[-1]
    per_sequence = capacity // max_length
    length_cutoff = (
        capacity // (per_sequence + 1)
        if per_sequence < 4
        else max_length // 2 if per_sequence < 8 else 0
    )
    sizes, num_new = np.arange(capacity + 1), 0
    for length in np.flatnonzero(piece_counts * (sizes > length_cutoff)):
        surplus_tokens = (piece_counts - gap_counts)[length:] @ sizes[length:]
        surplus_pieces = piece_counts[length:].sum() - gap_counts @ (sizes // length)
        num_new = max(
            num_new,
            -(-surplus_tokens // capacity),
            -(-surplus_pieces // (capacity // length)),
        )
    return int(num_new)


def _split_gaps(state: DataFrame, max_length: int, max_parts: int) -> DataFrame:
    """Split each gap that fits several of the longest pieces into one part per piece, so it can fill in one round."""
    size, part = F.col("size"), F.col("part")
    num_parts = F.least(
        F.greatest(F.floor(size / max_length), F.lit(1)), F.lit(max_parts)
    )
    split = state.withColumn("part", F.explode(F.sequence(F.lit(1), num_parts)))
    return split.withColumn(
        "size",
        F.when(part > 1, max_length).otherwise(size - (num_parts - 1) * max_length),
    )


def _match_pieces_to_gaps(state: DataFrame) -> DataFrame:
    """Return the unmatched pieces, and each gap with its remaining size and assigned pieces (``taken``)."""
    is_piece = F.col("is_piece")
    state = state.withColumn("negated_size", -F.col("size"))
    annotated = OrderedGroups(state, [], _SWEEP_ORDER).annotate(
        state, running={"open": F.when(is_piece, -1).otherwise(1)}
    )
    depth_window = Window.partitionBy("depth").orderBy(*_SWEEP_ORDER)
    paired = annotated.withColumn(
        "depth", F.col("open") + is_piece.cast("long")
    ).withColumns(
        {
            "before": F.lag("id").over(depth_window),
            "after": F.lead(F.struct("id", "size")).over(depth_window),
        }
    )
    matched = F.when(~is_piece, F.col("after"))
    remaining = paired.filter(~is_piece | F.col("before").isNull()).groupBy(
        "is_piece", "id"
    )
    return remaining.agg(
        F.sum(F.col("size") - F.coalesce(matched["size"], F.lit(0))).alias("size"),
        F.collect_list(matched).alias("taken"),
    )
