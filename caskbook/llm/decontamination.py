"""Detect benchmark contamination by finding exact and fuzzy matches of benchmark items in documents.

Items are indexed by the LSH keys of their CGK embeddings, with enough repetitions to reach the target recall. Each task
embeds item-sized sliding windows of its texts the same way and verifies hash collisions by exact edit distance.
A window is skipped if too few of its word bigrams occur in any item of its size. This prefilter is lossless because an
edit changes at most two bigrams. The corpus is only scanned, once per benchmark block.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.arrays import (
    gram_hashes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    split_normalized_words,
    concat_ranges,
    run_starts,
    slice_bounds,
)
from caskbook.llm.cgk import RandomWalks, substring_distances, walks_for_recall
from caskbook.llm.frames import PassthroughFrame, with_columns_once, union_all
from caskbook.operators.joins import lookup_join
from caskbook.sources.scratch import Scratch

# Bytes of benchmark text indexed per block. This limits the index each task holds in memory to about 50 MB.
BLOCK_BYTES = 2**20

# Passages are bucketed by length in powers of this factor, and each bucket shares one window size.
_SIZE_STEP = 1.25
_PAIR_SLOT_BITS = 21
_ROWS_PER_BATCH = 256

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, edits: int, item_words: int, near_word: long>>"
)


@dataclass(frozen=True)
class LeakCriteria:
    """Matching thresholds for benchmark leak detection.

    Words are lowercased runs of letters and digits. An item has leaked if its word-level edit distance to some span of
    a text is at most ``max_edit_share`` times its word count. ``recall`` is the target recall at exactly that distance.
    Items longer than ``passage_words`` are split into equal passages that are matched independently. Items shorter
    than ``min_words`` are ignored because they are too likely to match by chance.
    """

    max_edit_share: float = 0.2
    recall: float = 0.99
    passage_words: int = 64
    min_words: int = 5


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria | None = None
) -> DataFrame:
    """Add ``leaks`` and ``contaminated`` columns, given a benchmark with ``item_id`` and ``text`` columns.

    ``leaks`` lists the closest match of each item found: ``item_id``, the edit distance (``edits``), the number of
    words compared (``item_words``) and the approximate starting word offset (``near_word``). Matching uses only the
    text, so rows without an id are checked too. Null and empty texts on either side never match, and benchmark items
    are deduplicated.
    """
    criteria, scratch = criteria or LeakCriteria(), Scratch(docs.sparkSession)
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .dropna(subset="text")
        .distinct()
    )
    items = scratch.save(items, bytes=F.sum(F.octet_length("text") + 8))
    num_blocks = (items.metrics["bytes"] or 0) // BLOCK_BYTES + 1

    def find_block_leaks(block: int) -> Column:
        block_df = items.rows.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block
        )
        return _search_column(_build_index(block_df.toArrow(), criteria))

    passthrough = PassthroughFrame(docs, "text")
    df, leaks = passthrough.rows, find_block_leaks(0)
    if num_blocks > 1:
        df = df.withColumns({"digest": F.md5("text"), "spread": F.spark_partition_id()})
        hits = (
            df.select("digest", F.explode(find_block_leaks(block)).alias("leak"))
            for block in range(1, num_blocks)
        )
        hits = union_all(scratch.save(block_hits).rows for block_hits in hits).groupBy(
            "digest"
        )
        lookup = scratch.save(
            hits.agg(F.collect_set("leak").alias("more")),
            bytes=F.sum(48 * F.size("more")),
        )
        df = lookup_join(
            df,
            lookup.rows,
            "digest",
            size=lookup.size,
            spread="spread",
            payload_bytes=lookup.bytes,
        )
        leaks = F.concat(leaks, F.coalesce("more", F.array()))
    df = with_columns_once(df, leaks=F.sort_array(leaks))
    return passthrough.finish(
        df, leaks=F.col("leaks"), contaminated=F.size("leaks") > 0
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, criteria: LeakCriteria | None = None
) -> DataFrame:
    """Drop rows that contain a benchmark item, leaving the other rows unchanged."""
    passthrough = PassthroughFrame(docs, "text")
    return passthrough.finish(
        find_leaks(passthrough.rows, benchmark, criteria).filter("NOT contaminated")
    )


class _WindowHashTables(NamedTuple):
    """LSH tables for the passages that share a window size, flattened into one array sorted by key."""

    words: int
    edits: int
    walks: RandomWalks
    keys: np.ndarray
    passage: np.ndarray


class _PassageIndex(NamedTuple):
    """Search index over the passages of one benchmark block.

    Bit ``n`` of a ``pair_sizes`` slot is set if a word bigram from window size class ``n`` hashes to that slot.
    """

    item_id: pa.Array
    words: np.ndarray
    length: np.ndarray
    edits: np.ndarray
    sizes: list[_WindowHashTables]
    pair_sizes: np.ndarray


def _build_index(items: pa.Table, criteria: LeakCriteria) -> _PassageIndex:
    words = split_normalized_words(items["text"].combine_chunks())
    passage_counts = np.where(
        words.counts >= criteria.min_words,
        -(-words.counts // criteria.passage_words),
        0,
    )
    item_idx = sizes_to_segment_ids(passage_counts)
    passage_idx = concat_ranges(0, passage_counts)
    item_offsets = sizes_to_offsets(words.counts)[item_idx]
    item_words = words.counts[item_idx]
    starts, ends = (
        item_offsets + item_words * i // passage_counts[item_idx]
        for i in (passage_idx, passage_idx + 1)
    )
    passages = _extract_windows(words.hashes(), starts, ends, criteria.passage_words)
    lengths = ends - starts
    edits = np.floor(np.round(lengths * criteria.max_edit_share, 6)).astype(np.int64)

    size_classes, class_ids = np.unique(
        np.floor(np.log(lengths) / np.log(_SIZE_STEP)), return_inverse=True
    )
    tables = []
    pair_sizes = np.zeros(
        2**_PAIR_SLOT_BITS, np.min_scalar_type(2 ** len(size_classes) - 1)
    )
    for class_id in range(len(size_classes)):
        members = np.flatnonzero(class_ids == class_id)
        width = int(lengths[members].min())
        max_edits = int(edits[members].max())
        windows, walks = passages[members, :width], walks_for_recall(
            width, max_edits, criteria.recall
        )
        pair_sizes[_pair_slots(windows.ravel()).reshape(windows.shape)[:, :-1]] |= (
            1 << class_id
        )
        keys = np.concatenate(
            [walks.keys(windows[batch]) for batch in _batch_slices(len(windows))]
        )
        order = np.argsort(keys, axis=None)
        passage_ids = members[order // keys.shape[1]].astype(np.int32)
        tables.append(
            _WindowHashTables(width, max_edits, walks, keys.ravel()[order], passage_ids)
        )
    return _PassageIndex(
        items["item_id"].combine_chunks().take(item_idx),
        passages,
        lengths,
        edits,
        tables,
        pair_sizes,
    )


def _search_column(index: _PassageIndex) -> Column:
    @F.arrow_udf(_LEAKS_SCHEMA)
    def search(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _find_closest_matches(texts[batch], index)
                for batch in slice_bounds(texts)
            ]
        )

    return search("text")


def _find_closest_matches(texts: pa.Array, index: _PassageIndex) -> pa.ListArray:
    """Return the closest verified match of each benchmark item in each text."""
    words = split_normalized_words(texts)
    hashes = words.hashes()
    offsets = sizes_to_offsets(words.counts)
    word_to_text = sizes_to_segment_ids(words.counts)
    passage_ids, starts = _find_candidate_pairs(
        hashes, offsets[1:][word_to_text], index
    )
    text_ids = word_to_text[starts]

    edits = np.zeros(len(starts), np.int32)
    for batch in _batch_slices(len(starts)):
        lengths = index.length[passage_ids[batch]]
        margins = 2 * index.edits[passage_ids[batch]]
        span_starts = np.maximum(starts[batch] - margins, offsets[text_ids[batch]])
        span_ends = np.minimum(
            starts[batch] + lengths + margins, offsets[text_ids[batch] + 1]
        )
        spans = _extract_windows(
            hashes, span_starts, span_ends, (span_ends - span_starts).max()
        )
        edits[batch] = substring_distances(
            index.words[passage_ids[batch]], lengths, spans
        )

    item_codes = index.item_id.dictionary_encode(
        null_encoding="encode"
    ).indices.to_numpy()[passage_ids]
    order = np.lexsort((index.length[passage_ids], starts, edits, item_codes, text_ids))
    order = order[edits[order] <= index.edits[passage_ids[order]]]
    best = order[run_starts(text_ids[order], item_codes[order])]
    fields = {
        "item_id": index.item_id.take(passage_ids[best]),
        "edits": edits[best],
        "item_words": index.length[passage_ids[best]].astype(np.int32),
        "near_word": starts[best] - offsets[text_ids[best]],
    }
    leaks = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(text_ids[best], minlength=len(texts))), leaks
    )


def _find_candidate_pairs(
    hashes: np.ndarray, text_ends: np.ndarray, index: _PassageIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (passage id, window start) pairs that share an LSH key."""
    pair_sizes = index.pair_sizes.take(_pair_slots(hashes))
    candidates = [np.empty(0, np.int64)]
    for class_id, table in enumerate(index.sizes):
        prefix_sums = sizes_to_offsets(
            np.pad(pair_sizes >> class_id & 1, (0, table.words))
        )
        min_bigrams = table.words - 1 - 2 * table.edits
        starts = np.flatnonzero(
            prefix_sums[table.words - 1 : table.words - 1 + len(hashes)]
            - prefix_sums[: len(hashes)]
            >= min_bigrams
        )
        starts = starts[
            prefix_sums[np.minimum(starts + table.words, text_ends[starts]) - 1]
            - prefix_sums[starts]
            >= min_bigrams
        ]
        for batch in _batch_slices(len(starts)):
            keys = table.walks.keys(
                _extract_windows(
                    hashes, starts[batch], text_ends[starts[batch]], table.words
                )
            )
            left = np.searchsorted(table.keys, keys.ravel())
            hits = np.flatnonzero(table.keys.take(left, mode="clip") == keys.ravel())
            match_counts = (
                np.searchsorted(table.keys, table.keys[left[hits]], "right")
                - left[hits]
            )
            passage_ids = table.passage[concat_ranges(left[hits], match_counts)].astype(
                np.int64
            )
            candidates.append(
                np.unique(
                    passage_ids * len(hashes)
                    + np.repeat(starts[batch][hits // keys.shape[1]], match_counts)
                )
            )
    return np.divmod(np.concatenate(candidates), max(len(hashes), 1))


def _extract_windows(
    hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> np.ndarray:
    """Return one row of hashes per ``[start, end)`` range, truncated or zero-padded to ``width``."""
    positions = starts[:, None] + np.arange(width)
    return hashes.take(positions, mode="clip") * (positions < ends[:, None])


def _pair_slots(hashes: np.ndarray) -> np.ndarray:
    return (gram_hashes(hashes, 2) >> 64 - _PAIR_SLOT_BITS).view(np.int64)


def _batch_slices(count: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_PER_BATCH)
        for start in range(0, count, _ROWS_PER_BATCH)
    ]
