"""Test benchmark leak detection against a reference substring edit distance."""

from __future__ import annotations

import pytest

from caskbook.llm import decontamination
from caskbook.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import (
    TextGenerator,
    make_benchmark_df,
    collect_by_doc_id,
    make_documents_df,
)


def min_substring_edit_distance(item_words: list[str], doc_words: list[str]) -> int:
    costs = [0] * (len(doc_words) + 1)
    for i, item_word in enumerate(item_words, 1):
        prev_costs, costs = costs, [i]
        for j, doc_word in enumerate(doc_words):
            costs.append(
                min(
                    prev_costs[j] + (doc_word != item_word),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


@pytest.mark.parametrize("block_bytes", [2**20, 1_000])
def test_meets_recall_target_without_false_positives(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    generator = TextGenerator(0)
    sizes = [5, 9, 15, 17, 24, 30, 41, 50, 64]
    items = [generator.text(size) for size in sizes]
    injected_leaks = [
        (item_id, n_edits)
        for item_id, size in enumerate(sizes)
        for n_edits in range(size // 4 + 2)
    ] * 6
    texts = [
        f"{generator.text(generator.randrange(9))} {generator.edited(items[item_id], n_edits)} {generator.text(generator.randrange(9))}"
        for item_id, n_edits in injected_leaks
    ]
    distances = [
        min_substring_edit_distance(items[item_id].split(), text.split())
        for (item_id, _), text in zip(injected_leaks, texts)
    ]
    expected = {
        (doc_id, item_id, distance)
        for doc_id, ((item_id, _), distance) in enumerate(
            zip(injected_leaks, distances)
        )
        if 5 * distance <= sizes[item_id]
    }

    leaks = collect_by_doc_id(
        find_leaks(make_documents_df(spark, texts), make_benchmark_df(spark, items)),
        "leaks",
    )

    actual = {
        (doc_id, leak["item_id"], leak["edits"])
        for doc_id, doc_leaks in enumerate(leaks)
        for leak in doc_leaks
    }
    assert actual <= expected
    assert len(actual) >= 0.99 * len(expected)
    assert all(distance > 0 for _, _, distance in expected - actual)


def test_ignores_case_punctuation_and_short_items(spark):
    item = "What is the café's oldest recipe, and who wrote it down?"
    texts = [
        "Quiz:\nWHAT IS THE CAFÉ’S | oldest recipe—and who wrote it down",
        "who wrote it down? yes",
        "yes",
    ]
    assert (
        collect_by_doc_id(
            drop_contaminated(
                make_documents_df(spark, texts), make_benchmark_df(spark, [item, "yes"])
            ),
            "text",
        )
        == texts[1:]
    )


def test_detects_passages_of_long_items_and_reports_each_item_once(spark):
    words = TextGenerator(0).words(200)
    item = " ".join(words)
    benchmark_df = make_benchmark_df(spark, [item])
    docs = make_documents_df(spark, [" ".join(["so", *words[150:]]), f"{item} {item}"])
    leaks = collect_by_doc_id(
        find_leaks(docs, benchmark_df.union(benchmark_df)), "leaks"
    )
    assert (
        leaks
        == [
            [
                {
                    "item_id": 0,
                    "edits": 0,
                    "item_words": 50,
                    "near_word": pytest.approx(0, abs=1),
                }
            ]
        ]
        * 2
    )


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_by_doc_id(
        find_leaks(
            make_documents_df(spark, ["a b c d e f"]), make_benchmark_df(spark, [])
        ),
        "contaminated",
    ) == [False]
