"""Tokenize documents and split the token ids into pieces that each fit in one training sequence."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.llm.arrays import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    release_memory,
    text_slices,
)
from caskbook.llm.encoders import Encoder
from caskbook.llm.frames import text_or_empty

_TOKEN_ID_DTYPE = np.dtype("<u4")


def token_pieces(
    docs: DataFrame, tokenizer_file: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, 0-based ``piece``, ``start``, ``length``, ``ids`` (little-endian uint32).

    Each text is encoded without special tokens and followed by ``end_id``, so a null or empty text yields one token.
    Documents longer than ``capacity`` are split into pieces of that length, of which only the first may be shorter.
    All rows are processed, including duplicates and rows with a null id. ``tokenizer_file`` uses the JSON format of the
    tokenizers library and only needs to exist on the driver.
    """
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            encoded_docs = [
                np.array([*encoder.encode(text), end_id], _TOKEN_ID_DTYPE)
                for text in batch["text"].to_pylist()
            ]
            yield _split_into_pieces(batch["doc_id"], encoded_docs, capacity)
        encoder.unload()
        release_memory()

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded_docs: list[np.ndarray], capacity: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) for ids in encoded_docs])
    piece_counts = -(-token_counts // capacity)
    doc_index = sizes_to_segment_ids(piece_counts)
    piece_index = concat_ranges(0, piece_counts)
    end = (
        token_counts[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    length = np.minimum(end, capacity)
    offsets = (sizes_to_offsets(length) * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.concatenate(encoded_docs, dtype=_TOKEN_ID_DTYPE)),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": end - length,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_index), buffers),
        }
    )
