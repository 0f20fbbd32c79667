"""Score document quality with a factorisation machine over word, structural and metadata features.

Words and metadata are hashed into a fixed number of features. Each structural statistic is encoded both as a continuous
value and as a one-hot bin, so the model can learn, for example, that low lexical diversity indicates poor quality only
in short texts.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from caskbook.llm.arrays import (
    gram_hashes,
    sizes_to_offsets,
    sizes_to_segment_ids,
    split_normalized_words,
    find_runs,
    slice_bounds,
    string_bytes,
    segment_sums,
    text_slices,
)
from caskbook.llm.factorization import SparseRows, predict_proba, train
from caskbook.llm.frames import (
    PassthroughFrame,
    StagingTables,
    with_columns_once,
    text_or_empty,
)
from caskbook.operators.joins import with_join_hint

HASHED_FEATURES = 2**16
ROWS_PER_SHARD = 2048

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@^_~",
    "|/\\[]{}",
    "\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
_NUM_BINS = 12
_NUM_FEATURES = HASHED_FEATURES + _NUM_STATISTICS * (_NUM_BINS + 1)

_EXAMPLE_SCHEMA = (
    "shard long, order long, target double, feature array<int>, value array<float>"
)


class QualityModel(NamedTuple):
    """A trained factorisation machine and the metadata columns it uses in addition to the text."""

    parameters: np.ndarray
    metadata: tuple[str, ...]


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    metadata: Sequence[str] = (),
    max_examples: int = 32_768,
    rank: int = 8,
    rounds: int = 3,
) -> QualityModel:
    """Train on the documents whose ``doc_id`` has a ``label`` of 0 or 1 in ``labels``.

    At most ``max_examples`` documents are sampled by a hash of the id. Null labels are skipped, and multiple labels for
    the same id are averaged. If several texts share an id, the one that sorts first is used.
    """
    with StagingTables(docs.sparkSession) as staging:
        targets = labels.select(
            F.col("doc_id").cast("long"), F.col(label).cast("double").alias("target")
        ).dropna()
        targets = staging.save(
            targets.groupBy("doc_id").agg(F.avg("target").alias("target"))
        )
        sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(max(targets.size, 1)))
        sample = staging.save(
            targets.rows.filter(sample_key < 2 * max_examples)
            .orderBy(sample_key, "doc_id")
            .limit(max_examples)
        )

        inputs = F.struct(
            text_or_empty().alias("text"),
            _metadata_features(docs, metadata).alias("metadata"),
        )
        df = docs.select(F.col("doc_id").cast("long"), inputs.alias("inputs"))
        df = df.join(with_join_hint(sample.rows, sample.size), "doc_id")
        df = df.groupBy("doc_id", "target").agg(F.min("inputs").alias("inputs"))
        shard = F.pmod(F.hash("doc_id"), F.lit(sample.size // ROWS_PER_SHARD + 1)).cast(
            "long"
        )
        df = df.select(
            shard.alias("shard"), F.col("doc_id").alias("order"), "target", "inputs.*"
        )
        examples = staging.save(df.mapInArrow(_build_examples, _EXAMPLE_SCHEMA)).rows
        return QualityModel(
            train(examples, _NUM_FEATURES, rank, rounds), tuple(metadata)
        )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

    Null text is scored as an empty string, and null metadata is treated as a separate category.
    """

    @F.arrow_udf("double")
    def predict_quality(texts: pa.Array, metadata: pa.Array) -> pa.Array:
        feature_batches = (
            _extract_features(texts[bounds], metadata[bounds])
            for bounds in slice_bounds(texts)
        )
        return pa.array(
            np.concatenate(
                [
                    predict_proba(model.parameters, features)
                    for features in feature_batches
                ]
            )
        )

    passthrough = PassthroughFrame(docs, "text", *model.metadata)
    df = with_columns_once(
        passthrough.rows,
        score=predict_quality("text", _metadata_features(docs, model.metadata)),
    )
    return passthrough.finish(
        df, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int")
    )


def _metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    """Return the bias feature followed by one hashed feature per column. Numbers are binned by order of magnitude."""

    def to_category(name: str) -> Column:
        is_numeric = isinstance(docs.schema[name].dataType, NumericType)
        return F.floor(F.asinh(name)) if is_numeric else F.col(name).cast("string")

    features = [
        F.pmod(F.hash(F.lit(name), to_category(name)), F.lit(HASHED_FEATURES))
        for name in columns
    ]
    return F.array(F.lit(0), *features)


def _build_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        features = _extract_features(batch["text"], batch["metadata"])
        examples = batch.select(["shard", "order", "target"])
        for name, column in (("feature", features.feature), ("value", features.value)):
            examples = examples.append_column(
                name, pa.ListArray.from_arrays(sizes_to_offsets(features.sizes), column)
            )
        yield examples


def _extract_features(texts: pa.Array, metadata: pa.Array) -> SparseRows:
    """Build sparse feature rows: square-root term frequencies, then statistics and their bins, then metadata."""
    words = split_normalized_words(texts)
    hashes = words.hashes()
    text_ids = sizes_to_segment_ids(words.counts)
    num_words = np.maximum(words.counts, 1)
    word_rows, word_features, term_counts = _count_by_text(
        text_ids, hashes, HASHED_FEATURES
    )
    term_freqs = term_counts / num_words[word_rows]
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigram_rows, _, trigram_counts = _count_by_text(
        text_ids[2:][in_same_text], gram_hashes(hashes, 3)[:-2][in_same_text], 2**48
    )

    word_lengths = words.ends - words.starts
    statistics = np.column_stack(
        (
            np.sqrt(2 * _character_class_ratios(texts)),
            np.log2(1 + words.counts) / 16,
            segment_sums(word_lengths, words.counts) / num_words / 12,
            segment_sums(word_lengths <= 3, words.counts) / num_words,
            np.bincount(word_rows, minlength=len(texts)) / num_words,
            np.sqrt(np.bincount(word_rows, term_freqs**2, len(texts))),
            np.bincount(trigram_rows, trigram_counts - 1, len(texts)) / num_words,
        )
    ).clip(0, 1)
    stat_features = np.tile(
        HASHED_FEATURES + np.arange(_NUM_STATISTICS) * (_NUM_BINS + 1), len(texts)
    )
    bin_features = (
        stat_features
        + 1
        + np.minimum(statistics.ravel() * _NUM_BINS, _NUM_BINS - 1).astype(np.int64)
    )
    stat_rows = np.repeat(np.arange(len(texts)), _NUM_STATISTICS)
    metadata_features = metadata.flatten().to_numpy()

    row_ids = np.concatenate(
        (
            word_rows,
            stat_rows,
            stat_rows,
            sizes_to_segment_ids(metadata.value_lengths().to_numpy()),
        )
    )
    feature_ids = np.concatenate(
        (word_features, stat_features, bin_features, metadata_features), dtype=np.int32
    )
    values = (
        np.sqrt(term_freqs),
        statistics.ravel(),
        np.full(len(stat_rows), 0.5),
        np.ones(len(metadata_features)),
    )
    order = np.argsort(row_ids, kind="stable")
    return SparseRows(
        np.bincount(row_ids),
        feature_ids[order],
        np.concatenate(values, dtype=np.float32)[order],
    )


def _count_by_text(
    text_ids: np.ndarray, hashes: np.ndarray, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each distinct (text id, hash bucket) pair with its count. ``num_buckets`` must be a power of two."""
    keys = np.sort(text_ids * num_buckets + (hashes & num_buckets - 1).view(np.int64))
    starts, counts = find_runs(keys)
    return keys[starts] // num_buckets, keys[starts] & num_buckets - 1, counts


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    data, offsets = string_bytes(texts)
    class_lookup = bytearray(256)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, 1):
        for character in characters:
            class_lookup[ord(character)] = class_id
    classes = np.frombuffer(data.tobytes().translate(class_lookup), np.uint8)
    positions = np.flatnonzero(classes > 0)
    num_classes = len(_CHARACTER_CLASSES)
    flat_idx = (
        sizes_to_segment_ids(np.diff(np.searchsorted(positions, offsets))) * num_classes
        + classes[positions]
        - 1
    )
    counts = np.bincount(flat_idx, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )
    return counts / np.maximum(np.diff(offsets), 1)[:, None]
