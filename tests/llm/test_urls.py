"""Tests for URL rules, the blocklist and its Bloom filter. All URLs are synthetic."""

from __future__ import annotations

from pyspark.sql import functions as F

from caskbook.llm import urls
from caskbook.llm.urls import (
    UrlRule,
    build_bloom_filter,
    canonical_url,
    classify_urls,
    probe_bloom_filter,
)
from tests.support import create_df, collect_rows


def make_urls_df(spark, *url_values: str | None):
    return create_df(spark, [{"url": url} for url in url_values], "url string")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "shop.test", "/en/"),
        UrlRule("allow", "www.shop.test", "/en/"),
    ]
    expected = {
        "http://A.Shop.TEST/en/1?x#y": (
            "a.shop.test",
            "/en/1",
            "shop.test/en/",
            "block",
        ),
        "http://m.www.shop.test/en/1": (
            "m.www.shop.test",
            "/en/1",
            "www.shop.test/en/",
            "allow",
        ),
        "http://myshop.test/en/1": ("myshop.test", "/en/1", "test/", "allow"),
        "http://shop.test/EN/": ("shop.test", "/EN/", "test/", "allow"),
        "http://shop.test?/en/": ("shop.test", "", None, "allow"),
        "https://www.bad.invalid/a/#top": ("www.bad.invalid", "/a/", None, "block"),
        "https://bad.invalid/A": ("bad.invalid", "/A", None, "allow"),
        "x?://É.invalid/://b\nc": ("É.invalid", "/://b\nc", None, "allow"),
        **dict.fromkeys(["shop.test/en/", "", None], ("", "", None, "allow")),
    }
    blocklist_df = make_urls_df(
        spark,
        "http://bad.invalid/a",
        "http://bad.invalid/a",
        "http://myshop.test/en/1",
        "",
        None,
    )
    pages_df = make_urls_df(spark, *expected, None).withColumns(
        {name: F.lit(7) for name in ("canonical", "block", "HOST")}
    )

    classified_rows = collect_rows(
        classify_urls(pages_df, blocklist_df, rules),
        "url",
        "canonical",
        "host",
        "path",
        "rule",
        "verdict",
    )

    assert {row[0]: row[2:] for row in classified_rows} == expected
    assert [row[1] for row in classified_rows] == [7] * (len(expected) + 1)


def test_equivalent_urls_have_same_canonical_form(spark):
    raw_url = "HTTP://me@WWW.Site.test.:80//a//b/?z=1&utm_source=x&a=2#top"
    urls_df = make_urls_df(spark, raw_url, "https://site.test/a/b?a=2&z=1")
    assert (
        collect_rows(urls_df.select(canonical_url(F.col("url"))))
        == [("site.test/a/b?a=2&z=1",)] * 2
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).select(
        "id", F.concat(F.lit("site.test/"), "id").alias("canonical")
    )
    num_blocks = 8_000 // urls.URLS_PER_BLOCK
    candidates_df = probe_bloom_filter(
        urls_df, build_bloom_filter(urls_df.filter("id < 8000"), num_blocks), num_blocks
    ).filter("maybe_listed")
    true_positives, false_positives = candidates_df.agg(
        F.count_if(F.col("id") < 8_000), F.count_if(F.col("id") >= 8_000)
    ).first()
    assert (true_positives, false_positives < 100) == (8_000, True)


def test_join_removes_false_positives_from_saturated_bloom_filter(
    spark, monkeypatch, any_size
):
    monkeypatch.setattr(urls, "MAX_BLOCKS", 1)
    pages_df = spark.range(3_000).selectExpr(
        "id", "concat('http://site.test/', least(id, 2000)) AS url"
    )
    blocked_df = classify_urls(pages_df, pages_df.filter("id >= 1000")).filter(
        "verdict = 'block'"
    )
    assert collect_rows(blocked_df, "id") == [
        (page_id,) for page_id in range(1_000, 3_000)
    ]


def test_handles_empty_input_or_blocklist(spark):
    single_url_df = make_urls_df(spark, "http://site.test/")
    empty_df = make_urls_df(spark)
    assert (
        collect_rows(classify_urls(single_url_df, empty_df), "verdict"),
        classify_urls(empty_df, single_url_df).count(),
    ) == ([("allow",)], 0)
