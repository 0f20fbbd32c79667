"""Test the language and quality classifiers against reference implementations and held-out documents."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from caskbook.llm import jobs
from caskbook.llm.corpus import read_table
from caskbook.llm.factorization import SparseRows, predict_proba
from caskbook.llm.language import (
    identify_language,
    keep_known_languages,
    learn_profiles,
)
from caskbook.llm.quality import train_quality_model, score_quality
from tests.llm.support import (
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    write_corpus,
)

SYLLABLES = {"aa": "ba da ga ma na", "bb": "ki li mi ni si", "cc": "жу фы я ще"}


def make_labelled_texts(count: int = 5) -> list[dict]:
    generator = TextGenerator(0)
    languages = [lang for lang in SYLLABLES for _ in range(count)]
    return [
        {"lang": lang, "text": generator.text(40, syllables=SYLLABLES[lang])}
        for lang in languages
    ]


def build_ngram_profile(texts: list[str], size: int) -> dict[str, int]:
    normalized = "".join(
        char if char.isalpha() else " " for char in " ".join(texts).lower()
    )
    padded = (f" {word} " for word in normalized.split())
    ngrams = Counter(
        word[start : start + n]
        for word in padded
        for n in (1, 2, 3)
        for start in range(len(word) - n + 1)
    )
    del ngrams[" "]
    ranked = sorted(ngrams, key=lambda ngram: (-ngrams[ngram], len(ngram), ngram))
    return {ngram: rank for rank, ngram in enumerate(ranked[:size])}


def test_language_score_matches_out_of_place_distance(spark):
    rows = make_labelled_texts()
    profile_size = 40
    top_k = 15
    texts = ["Bada, KIMI! gama", "lisi 12 nini ba", "Жуя", "xyz"]
    profiles = {
        lang: build_ngram_profile(
            [row["text"] for row in rows if row["lang"] == lang], profile_size
        )
        for lang in SYLLABLES
    }

    def predict_language(text: str) -> tuple:
        doc_profile = build_ngram_profile([text], top_k)
        distance, lang = min(
            (
                sum(
                    abs(ranks[ngram] - rank) if ngram in ranks else profile_size
                    for ngram, rank in doc_profile.items()
                ),
                lang,
            )
            for lang, ranks in profiles.items()
        )
        return lang, pytest.approx(1 - distance / (len(doc_profile) * profile_size))

    predictions_df = identify_language(
        make_documents_df(spark, [*texts, "12 ?"]),
        learn_profiles(make_documents_df(spark, rows), profile_size),
        top_k,
    )
    assert collect_by_doc_id(predictions_df, "lang_pred", "score") == [
        *map(predict_language, texts),
        ("und", 0.0),
    ]


def test_drops_only_texts_matching_no_known_language(spark):
    docs = make_documents_df(spark, ["bada", "中文", "42", None, "kimi lisi"])
    assert collect_by_doc_id(
        keep_known_languages(
            docs, learn_profiles(make_documents_df(spark, make_labelled_texts()))
        ),
        "text",
    ) == [
        "bada",
        "kimi lisi",
    ]
    assert (
        keep_known_languages(
            docs, learn_profiles(docs.withColumn("lang", F.lit(None)))
        ).count()
        == 3
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = make_labelled_texts()
    held_out = collect_by_doc_id(
        jobs.document_languages(spark, write_corpus(tmp_path, rows)), "held_out"
    )
    relabelled = [
        row | {"lang": "leak"} if is_held_out else row
        for row, is_held_out in zip(rows, held_out)
    ]
    assert any(held_out)
    assert collect_by_doc_id(
        jobs.document_languages(spark, write_corpus(tmp_path, relabelled)), "lang_pred"
    ) == [row["lang"] for row in rows]


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    predictions_df = jobs.document_languages(spark, sample_dir).join(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang = lang_pred))")
        .first()[0]
        > 0.98
    )


def test_sum_of_squares_identity_matches_explicit_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = rng.normal(0, 0.5, (9, 4))
    values = rng.random(5)
    features = np.array([0, 3, 4, 7, 8])
    pairs = itertools.combinations(zip(model[features, 1:], values), 2)
    logit = model[features, 0] @ values + sum(a @ b * x * y for (a, x), (b, y) in pairs)
    actual = predict_proba(model, SparseRows(np.array([0, 5]), features, values))
    assert actual == pytest.approx([0.5, 1 / (1 + np.exp(-logit))])


def test_quality_model_learns_word_metadata_interaction(spark):
    cases = [
        {"text": word, "source": source}
        for word in ("red", "tan")
        for source in ("a", "b")
    ]
    docs = make_documents_df(spark, cases * 30)
    labels_df = docs.selectExpr(
        "doc_id", "int((text = 'red') = (source = 'a')) AS quality"
    )
    model = train_quality_model(docs, labels_df, metadata=["source"], max_examples=100)
    assert collect_by_doc_id(
        score_quality(make_documents_df(spark, cases), model), "predicted"
    ) == [1, 0, 0, 1]


def test_quality_score_is_one_half_without_labels(spark):
    docs = make_documents_df(spark, ["a text", None])
    model = train_quality_model(docs, docs.selectExpr("doc_id", "int(NULL) AS quality"))
    assert collect_by_doc_id(score_quality(docs, model), "score") == [0.5, 0.5]


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir):
    scored_df = jobs.quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    recall = dict(
        scored_df.filter("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(quality = predicted))"))
        .collect()
    )
    assert (recall[0] > 0.75, recall[1] > 0.95) == (True, True)
