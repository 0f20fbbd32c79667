"""Test BagMinHash against weighted Jaccard similarity, and near-duplicate clusters against brute-force results."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrame

from caskbook.llm import linking
from caskbook.llm.bag_minhash import Multisets, minhash_signatures, weighted_jaccard
from caskbook.llm.near_duplicates import (
    SimilarityCriteria,
    _count_exclusive_shingles,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    ODD_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    words_in,
)
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1, 1, 1, 0], [0, 1, 1, 1]),
        ([3], [7]),
        ([1000, 1, 5], [600, 90, 6]),
        ([2] * 300, [3] * 300),
    ],
)
def test_minhash_collision_rate_matches_weighted_jaccard(first, second):
    weights = np.array([first, second])
    bag_ids, element_ids = np.nonzero(weights)
    bags = Multisets(
        2, bag_ids, element_ids.astype(np.uint64), weights[bag_ids, element_ids]
    )
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert np.mean(np.equal(*minhash_signatures(bags, 10_000))) == pytest.approx(
        similarity, abs=0.015
    )
    assert weighted_jaccard(bags).tolist() == [[1, similarity], [similarity, 1]]


def reference_cluster_representatives(texts: list[str | None]) -> list[int]:
    tokenized = [words_in((text or "").lower()) for text in texts]
    bags = [
        Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        )
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            cluster_ids[a] != cluster_ids[b]
            and bags[a]
            and 5 * (bags[a] & bags[b]).total() >= 4 * (bags[a] | bags[b]).total()
        ):
            min_id, max_id = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return cluster_ids


def test_clusters_match_connected_components_of_similar_pairs(
    spark, monkeypatch, request, any_size
):
    if request.node.callspec.params["any_size"] == "large":
        monkeypatch.setattr(linking, "TILE_ROWS", 6)
    generator = TextGenerator(0)
    base_text = generator.text(120)
    edit_chain = [generator.text(100)]
    shared_prefix = generator.text(50)
    for _ in range(15):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [
        *(generator.edited(base_text, generator.randint(1, 4)) for _ in range(60)),
        *edit_chain,
        *(f"{shared_prefix} {generator.text(20)}" for _ in range(20)),
        *("la " * count for count in (30, 34, 60)),
        *["one two", "One\ntwo", "two one"],
        *ODD_TEXTS,
    ]
    generator.shuffle(texts)
    expected = reference_cluster_representatives(texts)

    actual = collect_by_doc_id(
        find_near_duplicates(make_documents_df(spark, texts)),
        "class_id",
        "class_size",
        "is_duplicate",
    )

    assert actual == [
        (cluster_id, expected.count(cluster_id), cluster_id != doc_id)
        for doc_id, cluster_id in enumerate(expected)
    ]


def test_skips_comparing_texts_that_only_share_a_template(spark):
    class SizeCheckingCriteria(SimilarityCriteria):
        def of_sketches(self, sketches):
            assert len(sketches) <= 2
            return super().of_sketches(sketches)

    generator = TextGenerator(0)
    template = generator.text(100)
    texts = [f"{template} n{i} {generator.text(19)}" for i in range(4_000)]
    result_df = find_near_duplicates(
        make_documents_df(spark, [*texts, f"{texts[7]} more"]), SizeCheckingCriteria()
    )
    assert collect_rows(result_df.filter("is_duplicate"), "doc_id", "class_id") == [
        (4_000, 7)
    ]


def test_keeps_one_row_per_cluster_when_representative_is_duplicated(spark):
    text = TextGenerator(0).text(80)
    rows = [{"doc_id": 1, "text": text}] * 3 + [
        {"doc_id": 2, "text": f"{text} more"},
        {"doc_id": 3, "text": "other"},
    ]
    assert collect_rows(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [(1, text), (3, "other")]


def test_emits_shared_shingles_once_per_task(spark, monkeypatch):
    template = TextGenerator(0).text(104)
    texts = [*(f"{template} n{i}" for i in range(300)), f"{template} n7 more"]
    nodes_df = make_documents_df(spark, texts).withColumnRenamed("doc_id", "node")
    captured_dfs = []
    original_map_in_arrow = type(nodes_df).mapInArrow

    def spy_map_in_arrow(*args) -> DataFrame:
        captured_dfs.append(original_map_in_arrow(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(type(nodes_df), "mapInArrow", spy_map_in_arrow)
    assert collect_rows(_count_exclusive_shingles(nodes_df, 5)) == [
        (node, 1) for node in range(301) if node != 7
    ]
    assert captured_dfs[0].count() <= 3 * 100 + 302
