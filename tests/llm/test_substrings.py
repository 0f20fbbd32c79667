"""Tests for repeated passage removal against a brute-force reference that tracks every window."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from caskbook.llm import substrings
from caskbook.llm.arrays import split_words
from caskbook.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    ODD_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    words_in,
)


def brute_force(texts: list[str | None], window: int) -> list[tuple]:
    seen, results = set(), []
    for words in map(words_in, texts):
        ngrams = [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        removed = {
            pos
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for pos in range(start, start + window)
        }
        results.append(
            (
                len(words),
                len(removed),
                " ".join(word for pos, word in enumerate(words) if pos not in removed),
            )
        )
        seen.update(ngrams)
    return results


def corpus() -> list[str | None]:
    generator = TextGenerator(0)
    passages = [generator.text(size) for size in (12, 13, 14, 60)] + [
        "ha " * 40,
        "a b " * 20,
        "é " * 13,
    ]
    mixed_texts = [
        generator.choice(" \n\t").join(
            [
                generator.text(generator.randrange(20)),
                *generator.choices(passages, k=2),
                generator.text(3),
            ]
        )
        for _ in range(150)
    ]
    small_vocab_texts = [" ".join(generator.choices("ab", k=80)) for _ in range(30)]
    return [
        *ODD_TEXTS,
        *mixed_texts,
        *small_vocab_texts,
        passages[3].upper(),
        passages[3].replace(" ", " \r\n"),
        *mixed_texts[:5],
    ]


@pytest.mark.parametrize("window", [2, 13])
def test_removes_only_windows_seen_in_earlier_documents(spark, window):
    result = remove_repeated_passages(make_documents_df(spark, corpus()), window)
    assert collect_by_doc_id(
        result, "n_words", "n_removed", "kept_text"
    ) == brute_force(corpus(), window)


@pytest.mark.parametrize("any_size", ["large"], indirect=True)
def test_frequent_minimisers_and_oversized_buckets_do_not_affect_result(
    spark, monkeypatch, any_size
):
    limits = {
        "BUCKET_TEXT_BYTES": 2_000,
        "PARCEL_TEXT_BYTES": 3_000,
        "SAMPLE_RATE": 1.0,
        "FREQUENT_IN_SAMPLE": 20,
    }
    for name, value in limits.items():
        monkeypatch.setattr(substrings, name, value)
    result = remove_repeated_passages(make_documents_df(spark, corpus()))
    assert collect_by_doc_id(
        result, "n_words", "n_removed", "kept_text"
    ) == brute_force(corpus(), 13)


def test_super_kmers_keep_shuffle_amplification_below_3x():
    _, _, sizes, _ = substrings._super_kmers(
        split_words(pa.array([TextGenerator(0).text(20_000)])),
        13,
        np.empty(0, np.uint64),
    )
    assert (sizes - 12).sum() == 20_000 - 12
    assert sizes.sum() < 3 * 20_000


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        substrings,
        "gram_hashes",
        lambda hashes, _width: np.zeros(len(hashes), np.uint64),
    )
    kmers = {
        "doc_id": [1, 2],
        "variant": [0, 0],
        "start": [0, 10],
        "end": [3, 14],
        "words": ["a b c", "x b c y"],
    }
    assert substrings._find_repeated_windows(pa.record_batch(kmers), 2).to_pylist() == [
        {"doc_id": 2, "variant": 0, "start": 11, "end": 13}
    ]
