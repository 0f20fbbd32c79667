"""Executor-side array helpers for size-bounded partition slicing and vectorised tokenisation."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task uses about 50 bytes of array memory per byte of the slice being processed.
SLICE_BYTES = 2**19
SLICE_ROWS = 2**11


def slice_bounds(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row ranges with about ``target_bytes`` of text and at most ``SLICE_ROWS`` rows each."""
    sizes = np.maximum(
        pc.binary_length(texts).fill_null(0).to_numpy(), -(-target_bytes // SLICE_ROWS)
    )
    starts = run_starts(sizes_to_offsets(sizes)[:-1] // target_bytes)
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)
    release_memory()


def text_slices(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a partition into slices with about ``target_bytes`` in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_bounds(batch["text"], target_bytes):
            yield batch[row_slice]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Yield the key and rows of each group in a sorted partition. A group that spans batches is yielded in parts."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, end in pairwise([*run_starts(*columns).tolist(), len(batch)]):
            yield tuple(column[start] for column in columns), batch.slice(
                start, end - start
            )
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise keep their peak usage in later stages."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run: the first row and every row where any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = run_starts(*columns)
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to zero."""
    sums = np.zeros(
        (len(sizes), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    sums[sizes > 0] = np.add.reduceat(
        values, sizes_to_offsets(sizes)[:-1][sizes > 0], dtype=sums.dtype
    )
    return sums


def splitmix64(values: np.ndarray, seed: np.ndarray | int = 0) -> np.ndarray:
    """Return the pseudo-random 64-bit output at index ``seed`` of the SplitMix64 stream initialised with each value."""
    mixed = (
        values.astype(np.uint64, copy=False)
        + (np.atleast_1d(seed).astype(np.uint64) + 1) * 0x9E3779B97F4A7C15
    )
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def gram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each position of ``hashes``, zero-padding past the end."""
    ngrams = np.zeros(len(hashes), np.uint64)
    for shift in range(ngram_size):
        ngrams *= 0x9FB21C651E98DF25
        ngrams[: max(len(hashes) - shift, 0)] += hashes[shift:]
    return splitmix64(ngrams)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all strings and their offsets. Nulls are treated as empty strings."""
    strings = strings.fill_null("").cast(pa.large_string())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pad each text with a space on both sides, and return the concatenated code points and padded lengths."""
    padded = [f" {text or ''} " for text in texts.to_pylist()]
    return np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32), np.array(
        [*map(len, padded)], np.int64
    )


class TokenizedTexts(NamedTuple):
    """Flattened words of a text batch. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has ``counts[t]`` words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in 8-byte chunks."""
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))

        def read_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return uint64_view[positions] << (8 * np.maximum(8 - remaining, 0)).astype(
                np.uint64
            )

        lengths = self.ends - self.starts
        hashes = splitmix64(read_chunks(self.starts, lengths), lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        offsets = 8 * concat_ranges(1, extra_chunks)
        word_idx = np.repeat(long_words, extra_chunks)
        remaining = lengths[word_idx] - offsets
        hashes[long_words] += segment_sums(
            splitmix64(
                read_chunks(self.starts[word_idx] + offsets, remaining), remaining
            ),
            extra_chunks,
        )
        return hashes

    def joined(self, word_indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Join the words at ``word_indices`` into space-separated strings, with ``sizes[i]`` words in string ``i``."""
        offsets = np.append(
            np.column_stack((self.starts, self.ends)).ravel(), len(self.data)
        )
        words_and_separators = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        word_lists = pa.LargeListArray.from_arrays(
            sizes_to_offsets(sizes), words_and_separators.take(2 * word_indices)
        )
        return pc.binary_join(word_lists, pa.scalar(" ", pa.large_string()))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalising the words."""
    data, offsets = _bytes_with_separators(texts)
    return _split_on_separators((data == 32) | (data - 9 <= 4), data, offsets)


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric words."""
    data, offsets = _bytes_with_separators(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return _split_on_separators(
        (data < 128) & (data - ord("a") > 25) & (data - ord("0") > 9), data, offsets
    )


def _bytes_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = string_bytes(texts)
    return np.insert(data, offsets[1:], 32), offsets + np.arange(len(offsets))


def _split_on_separators(
    is_separator: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> TokenizedTexts:
    boundaries = np.flatnonzero(np.diff(is_separator, prepend=True))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(data, starts, ends, np.diff(np.searchsorted(starts, offsets)))
