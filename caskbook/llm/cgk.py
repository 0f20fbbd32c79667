"""Locality-sensitive hashing (LSH) for edit distance, over rows of word hashes.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk that emits the current symbol at each step
and advances according to a random bit determined by the step and symbol. Walks over two similar strings realign soon
after each edit, so their embeddings have a small Hamming distance. Sampling positions from the embeddings gives hash
keys that such strings are likely to share (Zhang and Zhang, "EmbedJoin", 2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from caskbook.llm.arrays import splitmix64

SAMPLED_POSITIONS = 4
TABLES_PER_WALK = 8

# A walk advances every second step on average, so it needs about twice a string's length to reach the end.
_STEPS_PER_SYMBOL = 2
_TRIAL_PAIRS = 2000
_WALKS_PER_TRIAL = 4


class RandomWalks(NamedTuple):
    """CGK walk parameters: random coins per step, and sampled positions and weights per walk and hash table."""

    coins: np.ndarray
    places: np.ndarray
    weights: np.ndarray

    def embed(self, strings: np.ndarray) -> np.ndarray:
        """Return the embeddings with shape (walks, steps, strings). Strings are zero-padded on the right."""
        num_strings, length = strings.shape
        num_walks, num_steps = self.coins.shape
        symbols = np.pad(strings, ((0, 0), (0, num_steps - length))).ravel()
        cursor = np.tile(np.arange(num_strings) * num_steps, (num_walks, 1))
        embeddings = np.empty((num_walks, num_steps, num_strings), np.uint64)
        for step in range(num_steps):
            embeddings[:, step] = current = symbols.take(cursor)
            cursor += (current * self.coins[:, step, None] >> 63).view(np.int64)
        return embeddings

    def keys(self, strings: np.ndarray) -> np.ndarray:
        """Return each string's LSH keys, one per walk and hash table."""
        sampled = self.embed(strings)[
            np.arange(len(self.coins))[:, None, None], self.places
        ]
        return (
            (sampled * self.weights[..., None]).sum(axis=2).reshape(-1, len(strings)).T
        )


def walks_for_recall(length: int, edits: int, recall: float) -> RandomWalks:
    """Sample walks until the target ``recall`` is reached on trial pairs with the given length and number of edits.

    A pair is found when it shares a key. Recall is higher for closer pairs, and identical strings always collide.
    """
    rng = np.random.default_rng([length, edits])
    originals = _random_symbols(rng, _TRIAL_PAIRS, length + edits)
    edited = _apply_random_edits(originals, length, edits, rng)[:, :length]
    originals, walks = originals[:, :length], []
    while not walks or len(originals) > (1 - recall) * _TRIAL_PAIRS:
        walks.append(_sample_walks(length, rng))
        missed = (walks[-1].keys(originals) != walks[-1].keys(edited)).all(axis=1)
        originals = originals[missed]
        edited = edited[missed]
    return RandomWalks(*map(np.concatenate, zip(*walks, strict=True)))


def substring_distances(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> np.ndarray:
    """Return, per row, the minimum edit distance between ``pattern[:length]`` and any substring of the text."""
    positions = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(positions)), np.int32)
    distances = np.zeros(len(texts), np.int32)
    for prefix_len in range(1, lengths.max(initial=0) + 1):
        costs[:, 1:] = np.minimum(
            costs[:, :-1] + (texts != patterns[:, prefix_len - 1, None]),
            costs[:, 1:] + 1,
        )
        costs[:, 0] = prefix_len
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        distances[lengths == prefix_len] = costs[lengths == prefix_len].min(axis=1)
    return distances


def _sample_walks(length: int, rng: np.random.Generator) -> RandomWalks:
    num_steps = _STEPS_PER_SYMBOL * length
    shape = (_WALKS_PER_TRIAL, TABLES_PER_WALK, SAMPLED_POSITIONS)
    coins = _random_symbols(rng, _WALKS_PER_TRIAL, num_steps) | 1
    return RandomWalks(
        coins, rng.integers(num_steps, size=shape), _random_symbols(rng, *shape) | 1
    )


def _random_symbols(rng: np.random.Generator, *shape: int) -> np.ndarray:
    return splitmix64(rng.integers(2**63, size=shape))


def _apply_random_edits(
    strings: np.ndarray, length: int, edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply random insertions, substitutions and deletions within the first ``length`` symbols of each string."""
    num_strings, width = strings.shape
    columns = np.arange(width)
    for _ in range(edits):
        position = rng.integers(length, size=(num_strings, 1))
        shift = rng.integers(-1, 2, size=(num_strings, 1))
        strings = np.take_along_axis(
            strings,
            np.clip(columns + shift * (columns >= position), 0, width - 1),
            axis=1,
        )
        strings = np.where(
            (columns == position) & (shift <= 0),
            _random_symbols(rng, num_strings, 1),
            strings,
        )
    return strings
