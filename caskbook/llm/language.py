"""Language identification with rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the most frequent character n-grams (n = 1 to 3) in descending frequency. A text is assigned the language
with the smallest out-of-place distance. Letters are lowercased, and all other characters are treated as spaces.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caskbook.llm.arrays import (
    code_points,
    concat_ranges,
    find_runs,
    slice_bounds,
    text_slices,
)
from caskbook.llm.frames import PassthroughFrame, with_columns_once, text_or_empty

UNDETERMINED = "und"

# Each n-gram is stored as up to three code points packed into one 64-bit integer.
_CODE_POINT_BITS = 21
# Keep slices small enough that sorting their n-grams stays within the CPU cache.
_SLICE_BYTES = 2**17


class LanguageProfiles(NamedTuple):
    """Profiles for all languages, each with at most ``size`` n-grams, stored as parallel arrays sorted by n-gram."""

    languages: list[str]
    size: int
    gram: np.ndarray
    language: np.ndarray
    rank: np.ndarray


def learn_profiles(labeled_docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build profiles from the n-gram counts of every ``text`` with a non-null ``lang``. Ties are broken by n-gram.

    At most ``size`` rows per language are collected to the driver, regardless of corpus size.
    """
    examples = labeled_docs.select(F.col("lang").cast("string"), "text").dropna()
    counts = examples.mapInArrow(
        _count_by_language, "lang string, gram long, count long"
    )
    totals = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    entries = (
        totals.withColumn("rank", rank)
        .filter(F.col("rank") <= size)
        .toArrow()
        .sort_by("gram")
    )
    languages, lang_ids = np.unique(entries["lang"].to_numpy(), return_inverse=True)
    return LanguageProfiles(
        languages.tolist(),
        size,
        entries["gram"].to_numpy(),
        lang_ids,
        entries["rank"].to_numpy() - 1,
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, max_ngrams: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using the ``max_ngrams`` most frequent n-grams of each full text.

    The score is 1 minus the ratio of the out-of-place distance to its maximum, so 0 means that none of the n-grams are
    in the language's profile. Ties are broken by language name. Texts that are null or have no letters get ``und``
    with score 0, as do all texts if ``profiles`` has no languages.
    """

    @F.arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        slices = slice_bounds(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [_nearest_language(texts[batch], profiles, max_ngrams) for batch in slices]
        )

    passthrough = PassthroughFrame(docs, "text")
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    has_letter = text_or_empty().rlike(r"\p{L}")
    prediction = (
        F.when(has_letter, predict_language("text")).otherwise(unknown)
        if profiles.languages
        else unknown
    )
    df = with_columns_once(passthrough.rows, found=prediction)
    return passthrough.finish(
        df, lang_pred=F.col("found.lang"), score=F.col("found.score")
    )


def keep_known_languages(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Filter to rows that score at least ``min_score`` for a known language, leaving them unchanged.

    If ``profiles`` has no languages, keep every row whose text contains a letter.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    passthrough = PassthroughFrame(docs, "text")
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return passthrough.finish(
        identify_language(passthrough.rows, profiles).filter(is_known)
    )


def _count_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        languages = batch["lang"].dictionary_encode()
        lang_ids, ngrams, counts = _count_ngrams(
            batch["text"], languages.indices.to_numpy()
        )
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(lang_ids),
                "gram": ngrams,
                "count": counts,
            }
        )


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group, sorted by group and n-gram. Spaces may appear only at the start or end of an n-gram."""
    codepoints, sizes = code_points(texts)
    alphabet, char_ids = _build_alphabet(codepoints)
    bits = len(alphabet).bit_length()
    key_type = np.uint32 if len(texts) << 3 * bits <= 2**32 else np.uint64
    char_ids = char_ids.astype(key_type)
    group_prefix = np.repeat(group_ids.astype(key_type) << 3 * bits, sizes)

    is_letter = char_ids > 1
    bigrams = char_ids[:-1] << bits | char_ids[1:]
    keys = np.concatenate(
        (
            (group_prefix | char_ids)[is_letter],
            (group_prefix[:-1] | bigrams)[is_letter[:-1] | is_letter[1:]],
            (group_prefix[:-2] | bigrams[:-1] << bits | char_ids[2:])[is_letter[1:-1]],
        )
    )
    keys.sort()
    starts, counts = find_runs(keys)
    keys = keys[starts].astype(np.int64)
    ngrams = sum(
        alphabet[keys >> i * bits & 2**bits - 1] << i * _CODE_POINT_BITS
        for i in range(3)
    )
    return keys >> 3 * bits, ngrams, counts


def _build_alphabet(codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the case-folded alphabet and each character's index in it. Index 0 is padding and 1 is the space."""
    unique_codepoints = np.flatnonzero(np.bincount(codepoints))
    folded = [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LM" else 32
        for char in map(chr, unique_codepoints)
    ]
    alphabet = np.unique([0, 32, *folded])
    codepoint_to_id = np.zeros(unique_codepoints[-1] + 1, np.uint32)
    codepoint_to_id[unique_codepoints] = np.searchsorted(alphabet, folded)
    return alphabet, codepoint_to_id.take(codepoints)


def _nearest_language(
    texts: pa.Array, profiles: LanguageProfiles, max_ngrams: int
) -> pa.StructArray:
    text_ids, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    distinct_counts = np.bincount(text_ids, minlength=len(texts))
    ranks = np.empty_like(text_ids)
    ranks[np.argsort((text_ids << 40) - counts, kind="stable")] = concat_ranges(
        0, distinct_counts
    )
    max_ngrams = min(max_ngrams, profiles.size)
    text_ids, ngrams, ranks = (
        column[ranks < max_ngrams] for column in (text_ids, ngrams, ranks)
    )

    # An n-gram missing from a profile gets the maximum penalty (the profile size), so only shared n-grams contribute.
    left = np.searchsorted(profiles.gram, ngrams)
    match_counts = np.searchsorted(profiles.gram, ngrams, "right") - left
    entry_idx = concat_ranges(left, match_counts)
    num_languages = len(profiles.languages)
    weights = profiles.size - np.abs(
        profiles.rank[entry_idx] - np.repeat(ranks, match_counts)
    )
    flat_idx = (
        np.repeat(text_ids, match_counts) * num_languages + profiles.language[entry_idx]
    )
    similarities = np.bincount(flat_idx, weights, len(texts) * num_languages).reshape(
        len(texts), num_languages
    )

    scores = similarities.max(axis=1) / (
        np.clip(distinct_counts, 1, max_ngrams) * profiles.size
    )
    predictions = pa.array(profiles.languages).take(similarities.argmax(axis=1))
    return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])
