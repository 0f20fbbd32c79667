"""Remove passages that appear in an earlier document, using super-k-mer partitioning.

Identical word windows have the same minimiser (the bigram with the lowest hash), so they land in the same bucket.
Adjacent windows usually share a minimiser and are shuffled as one string, a super-k-mer, so each word is shuffled
about three times instead of once per window (Deorowicz et al., "KMC 2", 2015). Within a bucket, windows are sorted and
compared by their words, so hash collisions cannot affect the result.

Two steps reduce bucket skew. Super-k-mers are deduplicated map-side, so only the first occurrence's text is shuffled.
Windows with a very frequent minimiser are partitioned individually by their own hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.arrays import (
    TokenizedTexts,
    gram_hashes,
    splitmix64,
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    find_runs,
    slice_bounds,
    iter_sorted_groups,
    split_words,
    segment_sums,
    text_slices,
)
from caskbook.llm.frames import (
    DOCUMENT_KEY,
    PassthroughFrame,
    StagingTables,
    with_columns_once,
    select_valid_documents,
    total_text_bytes,
    join_document_results,
)
from caskbook.session import get_shuffle_partitions

# Target bytes of input text per bucket, and per slice that is serialized into shuffle payloads.
BUCKET_TEXT_BYTES = 3 * 2**20
PARCEL_TEXT_BYTES = 4 * 2**20

# A minimiser is frequent if it has this many super-k-mers in a document sample. This affects only load balancing.
SAMPLE_RATE = 1 / 256
FREQUENT_IN_SAMPLE = 16
_MAX_FREQUENT = 2**20

_MINIMISER_WORDS = 2
_SPAN_SCHEMA = "doc_id long, variant int, start int, end int"
_SPAN_COLUMNS = ["doc_id", "variant", "start", "end"]


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and not normalized, and all windows are matched against the original input. Adds
    ``n_words``, ``n_removed`` and ``kept_text`` (the remaining words joined by a space); null and empty texts give 0, 0
    and "". Duplicates within a document or across rows with the same id are kept, as are all words of a null-id row.
    """
    if window < _MINIMISER_WORDS:
        raise ValueError(f"a window has at least {_MINIMISER_WORDS} words")
    spans = _merge_spans(find_repeated_spans(select_valid_documents(docs), window))
    results = StagingTables(docs.sparkSession).save(
        spans, bytes=F.sum(32 * F.size("spans"))
    )

    passthrough = PassthroughFrame(docs, "doc_id", "text")
    df = with_columns_once(
        join_document_results(passthrough.rows, results),
        cut=_remove_spans(F.col("text"), F.col("spans")),
    )
    return passthrough.finish(
        df,
        **{name: F.col("cut")[name] for name in ("n_words", "n_removed", "kept_text")},
    )


def find_repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Return the word ranges ``[start, end)`` covered by repeated windows. Ranges may overlap."""
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_buckets = n_partitions * (
        total_text_bytes(docs) // (n_partitions * BUCKET_TEXT_BYTES) + 1
    )
    pack = partial(
        _pack_super_kmers,
        window=window,
        frequent=_frequent_minimisers(docs, window),
        buckets=n_buckets,
    )
    # Map-side deduplication depends on row order, which must be deterministic across task retries.
    payloads = docs.sortWithinPartitions(*DOCUMENT_KEY).mapInArrow(
        pack, "bucket long, parcel binary"
    )
    shuffled = payloads.repartitionById(
        n_partitions, (F.col("bucket") % n_partitions).cast("int")
    ).sortWithinPartitions("bucket")
    return shuffled.mapInArrow(
        partial(_find_spans_per_bucket, window=window), _SPAN_SCHEMA
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``spans``.

    Starts and ends are sorted independently; a start greater than the previous end marks a gap.
    """
    doc_spans = spans.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    doc_spans = with_columns_once(
        doc_spans, starts=F.sort_array("spans.start"), ends=F.sort_array("spans.end")
    )

    def has_gap(prev_index: Column, next_index: Column) -> Column:
        return F.coalesce(
            F.get("ends", prev_index) < F.get("starts", next_index), F.lit(True)
        )

    starts = F.filter("starts", lambda _, i: has_gap(i - 1, i)).alias("start")
    ends = F.filter("ends", lambda _, i: has_gap(i, i + 1)).alias("end")
    return doc_spans.select(*DOCUMENT_KEY, F.arrays_zip(starts, ends).alias("spans"))


def _frequent_minimisers(docs: DataFrame, window: int) -> np.ndarray:
    def extract_minimisers(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            *_, keys = _super_kmers(
                split_words(batch["text"]), window, np.empty(0, np.uint64)
            )
            yield pa.record_batch({"minimiser": keys.view(np.int64)})

    sample = (
        docs.select("text")
        .sample(SAMPLE_RATE, seed=0)
        .mapInArrow(extract_minimisers, "minimiser long")
    )
    counts = (
        sample.groupBy("minimiser").count().filter(F.col("count") >= FREQUENT_IN_SAMPLE)
    )
    return (
        counts.orderBy(F.desc("count"))
        .limit(_MAX_FREQUENT)
        .toArrow()["minimiser"]
        .to_numpy()
        .view(np.uint64)
    )


def _super_kmers(
    words: TokenizedTexts, window: int, frequent: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, first word index, word count and partition key of each super-k-mer."""
    hashes = words.hashes()
    bigram_hashes = gram_hashes(hashes, _MINIMISER_WORDS)
    minimisers = bigram_hashes.copy()
    for shift in range(1, window - _MINIMISER_WORDS + 1):
        np.minimum(minimisers[:-shift], bigram_hashes[shift:], out=minimisers[:-shift])

    window_counts = np.maximum(words.counts - window + 1, 0)
    text_index = sizes_to_segment_ids(window_counts)
    first_word = concat_ranges(sizes_to_offsets(words.counts)[:-1], window_counts)
    keys = minimisers[first_word]
    if (is_hot_key := np.isin(keys, frequent)).any():
        keys[is_hot_key] = gram_hashes(hashes, window)[first_word[is_hot_key]]
    starts, sizes = find_runs(text_index, keys)
    return text_index[starts], first_word[starts], sizes + window - 1, keys[starts]


def _pack_super_kmers(
    batches: Iterable[pa.RecordBatch], window: int, frequent: np.ndarray, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize documents into compressed super-k-mer payloads, one per document slice and bucket.

    Known duplicates are sent without their words and bucketed by document id; their spans pass through unchanged.
    """
    for batch in text_slices(batches, PARCEL_TEXT_BYTES):
        words = split_words(batch["text"])
        text_index, first_word, sizes, keys = _super_kmers(words, window, frequent)
        start = first_word - sizes_to_offsets(words.counts)[text_index]
        doc_ids = batch["doc_id"].to_numpy()[text_index]
        strings = words.joined(concat_ranges(first_word, sizes), sizes)
        is_duplicate = _has_earlier_occurrence(
            strings.dictionary_encode().indices.to_numpy(), doc_ids
        )
        kmers = pa.record_batch(
            {
                "doc_id": doc_ids,
                "variant": batch["variant"].take(text_index),
                "start": start.astype(np.int32),
                "end": (start + sizes).astype(np.int32),
                "words": pc.if_else(is_duplicate, None, strings).cast(pa.string()),
            }
        )
        bucket_ids = (
            splitmix64(np.where(is_duplicate, doc_ids.view(np.uint64), keys)) % buckets
        ).astype(np.int64)
        order = np.argsort(bucket_ids, kind="stable")
        kmers, (starts, counts) = kmers.take(order), find_runs(bucket_ids[order])
        payloads = [
            _compress(kmers.slice(*run))
            for run in zip(starts.tolist(), counts.tolist(), strict=True)
        ]
        yield pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]],
                "parcel": pa.array(payloads, pa.binary()),
            }
        )


def _compress(kmers: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, kmers.schema, options=options) as stream:
        stream.write_batch(kmers)
    return sink.getvalue().to_pybytes()


def _find_spans_per_bucket(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's repeated spans. Oversized buckets are caused by duplicates and are deduplicated early."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for _, chunks in groupby(iter_sorted_groups(batches, "bucket"), itemgetter(0)):
        buffered = []
        remaining_bytes = 4 * BUCKET_TEXT_BYTES
        for payload in (payload for _, chunk in chunks for payload in chunk["parcel"]):
            buffered.append(
                pa.ipc.open_stream(
                    payload.as_buffer(), options=options
                ).read_next_batch()
            )
            remaining_bytes -= buffered[-1].get_total_buffer_size()
            if remaining_bytes < 0:
                duplicate_spans, deduplicated = _deduplicate_super_kmers(
                    pa.concat_batches(buffered)
                )
                buffered = [deduplicated]
                remaining_bytes = max(deduplicated.nbytes, BUCKET_TEXT_BYTES)
                yield duplicate_spans
        duplicate_spans, deduplicated = _deduplicate_super_kmers(
            pa.concat_batches(buffered)
        )
        yield duplicate_spans
        if len(deduplicated):
            yield _find_repeated_windows(deduplicated, window)


def _deduplicate_super_kmers(
    kmers: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the spans of super-k-mers that exactly duplicate an earlier document's, and the remaining super-k-mers."""
    codes = kmers["words"].dictionary_encode().indices.fill_null(len(kmers)).to_numpy()
    is_duplicate = (codes == len(kmers)) | _has_earlier_occurrence(
        codes, kmers["doc_id"].to_numpy()
    )
    return kmers.select(_SPAN_COLUMNS).filter(is_duplicate), kmers.filter(~is_duplicate)


def _find_repeated_windows(kmers: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find a bucket's repeated windows by sorting on hash, then comparing the words of windows that share a hash."""
    words = pc.split_pattern(kmers["words"], " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    window_counts = np.diff(offsets) - window + 1
    kmer_index = sizes_to_segment_ids(window_counts)
    first_word = concat_ranges(offsets[:-1], window_counts)

    hashes = gram_hashes(splitmix64(word_ids), window)[first_word]
    order = np.argsort(hashes)
    _, counts = find_runs(hashes[order])
    candidates = np.sort(order[np.repeat(counts > 1, counts)])
    ngrams = sliding_window_view(word_ids, window)[first_word[candidates]]
    _, codes = np.unique(
        ngrams.view(f"S{window * ngrams.itemsize}").ravel(), return_inverse=True
    )
    repeated = candidates[
        _has_earlier_occurrence(
            codes, kmers["doc_id"].to_numpy()[kmer_index[candidates]]
        )
    ]

    starts, sizes = find_runs(first_word[repeated] - np.arange(len(repeated)))
    kmer_index = kmer_index[repeated[starts]]
    first_word = first_word[repeated[starts]]
    start = (
        kmers["start"].to_numpy()[kmer_index] + first_word - offsets[kmer_index]
    ).astype(np.int32)
    end = (start + sizes + window - 1).astype(np.int32)
    return pa.record_batch(
        [*kmers.select(DOCUMENT_KEY).take(kmer_index).columns, start, end],
        names=_SPAN_COLUMNS,
    )


def _has_earlier_occurrence(codes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return a mask of rows whose code also occurs with a smaller document id. Codes must not exceed the row count."""
    min_doc_ids = np.full(len(codes) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    return min_doc_ids[codes] < doc_ids


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("n_words long, n_removed long, kept_text string")
    def remove_spans_udf(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_spans_from_slice(texts[rows], span_lists[rows])
                for rows in slice_bounds(texts)
            ]
        )

    return remove_spans_udf(text, spans)


def _remove_spans_from_slice(texts: pa.Array, span_lists: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    spans = span_lists.flatten()
    offsets = np.repeat(
        sizes_to_offsets(words.counts)[:-1],
        span_lists.value_lengths().fill_null(0).to_numpy(),
    )
    start_counts, end_counts = (
        np.bincount(
            offsets + spans.field(bound).to_numpy(), minlength=len(words.starts) + 1
        )
        for bound in ("start", "end")
    )
    is_kept = np.cumsum(start_counts - end_counts)[:-1] == 0
    n_kept = segment_sums(is_kept, words.counts)
    columns = [
        words.counts,
        words.counts - n_kept,
        words.joined(np.flatnonzero(is_kept), n_kept).cast(pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept_text"])
