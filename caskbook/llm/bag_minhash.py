"""Word-shingle multisets (bags), BagMinHash signatures (Ertl, 2018) and exact weighted Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from caskbook.llm.arrays import (
    gram_hashes,
    splitmix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    split_words,
)

_MAX_POINTS_AT_ONCE = 128
_COLUMNS_AT_ONCE = 2048


class Multisets(NamedTuple):
    """A batch of ``count`` multisets, with one row per ``bag`` and distinct ``element`` and its integer ``weight``."""

    count: int
    bag: np.ndarray
    element: np.ndarray
    weight: np.ndarray

    def sizes(self) -> np.ndarray:
        """Return the total weight of each bag."""
        return np.bincount(self.bag, self.weight, self.count).astype(np.int64)

    def units(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a bag id and a hash per unit of weight, giving plain sets with the same overlap as the multisets."""
        return np.repeat(self.bag, self.weight), splitmix64(
            np.repeat(self.element, self.weight), concat_ranges(0, self.weight)
        )


def build_shingle_multisets(texts: pa.Array, shingle_size: int) -> Multisets:
    """Hash and count each text's shingles of ``shingle_size`` lowercase words. A shorter text forms one shingle."""
    words = split_words(pc.utf8_lower(texts))
    starts = sizes_to_offsets(words.counts + shingle_size)
    padded_hashes = np.zeros(starts[-1], np.uint64)
    padded_hashes[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    shingle_counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    bag_ids = sizes_to_segment_ids(shingle_counts)
    elements = gram_hashes(padded_hashes, shingle_size)[
        concat_ranges(starts[:-1], shingle_counts)
    ]
    order = np.argsort(splitmix64(elements, bag_ids))
    first_idx, weights = find_runs(bag_ids[order], elements[order])
    return Multisets(
        len(texts), bag_ids[order[first_idx]], elements[order[first_idx]], weights
    )


def minhash_signatures(bags: Multisets, num_hashes: int) -> np.ndarray:
    """Compute ``num_hashes`` hashes per bag, each with collision probability equal to the weighted Jaccard similarity.

    Each unit of an element's weight is a Poisson process with rate 1. Its points are assigned to random signature
    components, and each component keeps its earliest point. Rather than being simulated individually, the units form
    the leaves of a binary tree, and the subtrees for units 1, 2, 3-4, 5-8 and so on each run as one process with their
    combined rate. Random bits route a point to a leaf of its subtree, and the point is accepted if that unit is within
    the element's weight. A process stops once its time exceeds all components of its bag, so the cost is roughly the
    number of elements plus ``num_hashes * log(num_hashes)``.
    """
    subtree_counts = np.frexp(bags.weight - 1)[1] + 1
    row_idx = sizes_to_segment_ids(subtree_counts)
    height = concat_ranges(0, subtree_counts)
    unit_offset = (1 << height) >> 1
    rate, remaining_weight = (
        np.maximum(unit_offset, 1),
        bags.weight[row_idx] - unit_offset,
    )
    bag_ids, seeds, time = (
        bags.bag[row_idx],
        splitmix64(bags.element[row_idx], height),
        np.zeros(len(row_idx)),
    )

    min_times = np.full((bags.count, num_hashes), np.inf)
    num_drawn = 0
    while len(seeds):
        num_points = min(num_drawn // 2 + 1, _MAX_POINTS_AT_ONCE)
        bits = splitmix64(seeds, num_drawn + np.arange(num_points)[:, None])
        num_drawn += num_points
        arrival_times = (
            time
            - np.cumsum(np.log(((bits >> 11) + 1).view(np.int64) * 2.0**-53), axis=0)
            / rate
        )
        choices = (splitmix64(bits) >> 1).view(np.int64)
        component = (choices >> 32) * num_hashes >> 31
        is_accepted = choices & (rate - 1) < remaining_weight
        np.minimum.at(
            min_times.ravel(),
            (bag_ids * num_hashes + component).ravel(),
            np.where(is_accepted, arrival_times, np.inf).ravel(),
        )

        active_idx = np.flatnonzero(arrival_times[-1] < min_times.max(axis=1)[bag_ids])
        bag_ids, seeds, time, rate, remaining_weight = (
            column[active_idx]
            for column in (bag_ids, seeds, arrival_times[-1], rate, remaining_weight)
        )
    return splitmix64(min_times.view(np.uint64))


def weighted_jaccard(bags: Multisets) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights.

    Intended for a few hundred bags. Each unit of weight shared by at least two bags becomes an indicator column, so
    intersection sizes can be computed as a matrix product.
    """
    bag_ids, unit_hashes = bags.units()
    order = np.argsort(unit_hashes)
    _, bag_counts = find_runs(unit_hashes[order])
    bag_ids = bag_ids[order][np.repeat(bag_counts > 1, bag_counts)]
    column_idx = sizes_to_segment_ids(bag_counts[bag_counts > 1])
    offsets = sizes_to_offsets(bag_counts[bag_counts > 1])

    intersection = np.zeros((bags.count, bags.count))
    for start in range(0, len(offsets) - 1, _COLUMNS_AT_ONCE):
        end = min(start + _COLUMNS_AT_ONCE, len(offsets) - 1)
        indicators = np.zeros((bags.count, end - start), np.float32)
        entries = slice(offsets[start], offsets[end])
        indicators[bag_ids[entries], column_idx[entries] - start] = 1
        intersection += indicators @ indicators.T
    total_weights = bags.sizes()
    np.fill_diagonal(intersection, total_weights)
    return intersection / np.maximum(
        total_weights[:, None] + total_weights - intersection, 1
    )
