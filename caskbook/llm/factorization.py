"""A factorization machine for binary classification (Rendle, 2010), trained on Spark by iterative parameter mixing.

Each feature has a weight and a latent factor vector, and a pairwise interaction is the dot product of two such vectors.
The sum over all pairs equals (square of the sum - sum of the squares) / 2, so scoring a row is linear in its number of
features. In each training round, every shard trains a local copy of the model and the copies are averaged (McDonald,
Hall and Mann, 2010).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from caskbook.llm.arrays import sizes_to_offsets, concat_ranges, find_runs, segment_sums

_ROWS_PER_STEP = 32
_MIN_STEPS_PER_ROUND = 48
_LEARNING_RATE = 0.2
_INITIAL_ACCUMULATOR = 1.0
_WEIGHT_DECAY, _FACTOR_DECAY = 0.01, 0.2


class SparseRows(NamedTuple):
    """Sparse feature rows stored in flat arrays. Row ``r`` has ``sizes[r]`` (feature index, value) entries."""

    sizes: np.ndarray
    feature: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        entries = concat_ranges(
            sizes_to_offsets(self.sizes)[indices], self.sizes[indices]
        )
        return SparseRows(
            self.sizes[indices], self.feature[entries], self.value[entries]
        )


def predict_proba(model: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return each row's probability of class 1. ``model`` has one row per feature: its weight, then its factors."""
    return _forward(model, rows)[0]


def train(
    examples: DataFrame, num_features: int, rank: int, num_rounds: int
) -> np.ndarray:
    """Fit a model to rows with ``shard``, a unique ``order``, ``target`` in [0, 1] and ``feature``/``value`` arrays.

    Each shard must fit in one task's memory. Empty input yields an all-zero model, which predicts 0.5.
    """
    model = (
        np.random.default_rng(0)
        .normal(0, 0.01, (num_features, 1 + rank))
        .astype(np.float32)
    )
    for round_idx in range(num_rounds):
        shard_models = _train_shard_models(examples, model, seed=round_idx)
        if not shard_models:
            return np.zeros_like(model)
        model = np.mean(shard_models, axis=0)
    return model


def _train_shard_models(
    examples: DataFrame, model: np.ndarray, seed: int
) -> list[np.ndarray]:
    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("order")
        feature, value = (shard[name].combine_chunks() for name in ("feature", "value"))
        rows = SparseRows(
            feature.value_lengths().to_numpy(),
            feature.flatten().to_numpy(),
            value.flatten().to_numpy(),
        )
        return pa.table(
            {
                "model": [
                    _run_adagrad(
                        model.copy(), rows, shard["target"].to_numpy(), seed
                    ).tobytes()
                ]
            }
        )

    model_rows = (
        examples.groupBy("shard").applyInArrow(train_shard, "model binary").collect()
    )
    return [
        np.frombuffer(row.model, model.dtype).reshape(model.shape)
        for row in sorted(model_rows)
    ]


def _forward(
    model: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-row probabilities, per-entry terms (feature parameters times value) and per-row sums of the terms."""
    terms = model.take(rows.feature, axis=0) * rows.value[:, None]
    sums = segment_sums(terms, rows.sizes)
    sum_squares = segment_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.sizes
    )
    logits = sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - sum_squares) / 2
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums


def _run_adagrad(
    model: np.ndarray, rows: SparseRows, targets: np.ndarray, seed: int
) -> np.ndarray:
    """Minimize logistic loss with mini-batch Adagrad for one epoch, or several if there are few rows."""
    rng = np.random.default_rng(seed)
    accumulator = np.full_like(model, _INITIAL_ACCUMULATOR)
    decay = np.array(
        [_WEIGHT_DECAY, *[_FACTOR_DECAY] * (model.shape[1] - 1)], np.float32
    )
    num_epochs = -(-_MIN_STEPS_PER_ROUND * _ROWS_PER_STEP // len(targets))
    order = np.concatenate([rng.permutation(len(targets)) for _ in range(num_epochs)])
    for batch_start in range(0, len(order), _ROWS_PER_STEP):
        batch_indices = order[batch_start : batch_start + _ROWS_PER_STEP]
        batch = rows.take(batch_indices)
        predictions, terms, sums = _forward(model, batch)
        entry_gradients = np.repeat(sums, batch.sizes, axis=0) - terms
        entry_gradients[:, 0] = 1
        entry_gradients *= (
            np.repeat(predictions - targets[batch_indices], batch.sizes) * batch.value
        )[:, None]

        feature_order = np.argsort(batch.feature)
        starts, counts = find_runs(batch.feature[feature_order])
        active_features = batch.feature[feature_order[starts]]
        gradient = (
            segment_sums(entry_gradients[feature_order], counts)
            + decay * model[active_features]
        )
        accumulator[active_features] += gradient**2
        model[active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(accumulator[active_features])
        )
    return model
