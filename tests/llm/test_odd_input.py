"""Edge case tests for all operators: nulls, duplicate rows, very long texts, column name conflicts and empty tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from caskbook.llm.boilerplate import find_frequent_lines, remove_frequent_lines
from caskbook.llm.decontamination import find_leaks
from caskbook.llm.language import identify_language, learn_profiles
from caskbook.llm.near_duplicates import find_near_duplicates
from caskbook.llm.pii import find_personal_data
from caskbook.llm.quality import train_quality_model, score_quality
from caskbook.llm.similar_lines import remove_similar_lines
from caskbook.llm.substrings import remove_repeated_passages
from caskbook.llm.text_stats import with_text_stats
from tests.llm.support import (
    ODD_TEXTS,
    TextGenerator,
    make_benchmark_df,
    make_documents_df,
)

PASSAGE = TextGenerator(0).text(30)
OTHER = TextGenerator(1).text(30)
LONG = TextGenerator(2).text(90_000) + " " + "x1" * 100_000

# Each entry is (operator, output column, expected values). The values are for: a null text, the first document
# containing a passage, a later duplicate, and a duplicate with a null doc_id.
OPERATORS = {
    "passages": (remove_repeated_passages, "n_removed", [0, 0, 30, 0]),
    "stats": (with_text_stats, "n_words", [0, 30, 30, 30]),
    "frequent lines": (
        lambda docs: remove_frequent_lines(
            docs, find_frequent_lines(docs, max_on_host=1)
        ),
        "kept",
        [True, False, False, True],
    ),
    "language": (
        lambda docs: identify_language(docs, learn_profiles(docs)),
        "lang_pred",
        ["und", "xx", "xx", "xx"],
    ),
    "leaks": (
        lambda docs: find_leaks(
            docs, make_benchmark_df(docs.sparkSession, [PASSAGE, *ODD_TEXTS])
        ),
        "contaminated",
        [False, True, True, True],
    ),
    "near duplicates": (
        find_near_duplicates,
        "is_duplicate",
        [False, False, True, False],
    ),
    "similar lines": (remove_similar_lines, "n_lines_removed", [0, 0, 1, 0]),
    "personal data": (
        find_personal_data,
        "masked_text",
        [None, PASSAGE, PASSAGE, PASSAGE],
    ),
    "quality": (
        lambda docs: score_quality(
            docs,
            train_quality_model(
                docs,
                docs.selectExpr("doc_id", "1 AS quality"),
                metadata=["n_chars", "lang"],
                rounds=1,
            ),
        ),
        "predicted",
        [1, 1, 1, 1],
    ),
}
CONFLICTING_COLUMN_NAMES = [
    "variant",
    "words",
    "removed",
    "share",
    "found",
    "cut",
    "copies",
    "_carried_0",
    "a.`b`",
]


@pytest.mark.parametrize("name", OPERATORS)
def test_edge_case_rows_produce_expected_results(spark, name):
    operator, column, expected = OPERATORS[name]
    rows = [
        *ODD_TEXTS,
        LONG,
        *[{"doc_id": 100, "text": PASSAGE}] * 2,
        {"doc_id": 101, "text": PASSAGE},
        {"doc_id": 101, "text": OTHER, "lang": None, "source": None, "n_chars": None},
        {"doc_id": None, "text": PASSAGE},
    ]
    extra_columns = {
        name: F.lit(name) for name in [*CONFLICTING_COLUMN_NAMES, column.upper()]
    }
    docs = make_documents_df(spark, rows).withColumns(
        {"original": F.col("text"), **extra_columns}
    )

    result = operator(docs).toArrow().to_pylist()

    input_rows = docs.select("doc_id", "text").collect()
    assert Counter((row["doc_id"], row["original"]) for row in result) == Counter(
        input_rows
    )
    assert all(
        row[col_name] == col_name
        for row in result
        for col_name in CONFLICTING_COLUMN_NAMES
    )
    for key, value in zip(
        [(0, None), (100, PASSAGE), (101, PASSAGE), (None, PASSAGE)], expected
    ):
        assert {
            row[column] for row in result if (row["doc_id"], row["original"]) == key
        } == {value}
    (other,) = (row for row in result if row["original"] == OTHER)
    assert (
        other["text"],
        other.get("n_removed", 0),
        other.get("is_duplicate", False),
    ) == (OTHER, 0, False)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    operator, column, _ = OPERATORS[name]
    assert operator(make_documents_df(spark, [])).select(column).collect() == []


@pytest.mark.parametrize(
    "name", ["passages", "language", "leaks", "near duplicates", "quality"]
)
def test_handles_partition_with_no_words(spark, name):
    operator, column, expected = OPERATORS[name]
    assert [
        row[0]
        for row in operator(make_documents_df(spark, [None, "", " "]))
        .select(column)
        .collect()
    ] == expected[:1] * 3
