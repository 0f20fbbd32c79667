"""Text statistics, frequent lines and similar lines, by hand and against brute force."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from operator import xor

import pytest

from caskbook.llm.boilerplate import find_frequent_lines, remove_frequent_lines
from caskbook.llm.frames import StagingTables
from caskbook.llm.jobs import quality_rules
from caskbook.llm.similar_lines import _xor_of_tokens, remove_similar_lines
from caskbook.llm.text_stats import with_text_stats
from tests.llm.support import (
    ODD_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    make_documents_df,
    words_in,
    write_corpus,
)


def test_text_statistics(spark):
    expected = {
        "a b c a b c d": (7, 7, 0, 0, 6),
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "<b>\U0001f377</b> | 5%": (3, 11, 6, 0, 0),
        "x\n \nx\n \nx \nX\nx": (5, 5, 0, 2, 0),
        "ab c d a bc d": (6, 8, 0, 0, 0),
    }
    stats_df = with_text_stats(make_documents_df(spark, expected))
    assert collect_by_doc_id(
        stats_df, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    ) == [*expected.values()]


def test_removes_lines_over_host_or_corpus_limit_and_rejects_low_content_documents(
    spark, any_size
):
    rows = [
        ("a", "Page 1 of 9\nthe first story, told at length"),
        ("a", "\npage  22 OF 30\nshort"),
        ("a", "PAGE 3 of 4\nPAGE 3 of 4"),
        ("b", "Page 1 of 9\nagain\nagain\nagain"),
        ("b", "Page 2 of 9"),
        *(
            (host, f"share\n{host or 'none':>5}".replace(" ", "x"))
            for host in ("b", "c", "d", None, "e", "f")
        ),
    ]
    docs = make_documents_df(
        spark, [{"source": host, "text": text} for host, text in rows]
    )
    result_df = remove_frequent_lines(
        docs, find_frequent_lines(docs, max_on_host=2, max_in_corpus=5)
    )
    assert collect_by_doc_id(result_df, "text", "n_lines_removed", "kept")[:6] == [
        ("the first story, told at length", 1, True),
        ("\nshort", 1, False),
        ("", 2, False),
        (rows[3][1], 0, True),
        (rows[4][1], 0, True),
        ("xxxxb", 1, True),
    ]


def test_base_quality_rules_at_boundary_values(spark, tmp_path):
    generator = TextGenerator(0)
    repeated = " ".join([generator.text(15)] * 2)
    texts = [
        generator.text(49),
        generator.text(50),
        f"{repeated} {generator.text(30)}",
        f"{repeated} {generator.text(29)}",
    ]
    assert collect_by_doc_id(
        quality_rules(spark, write_corpus(tmp_path, texts)), "kept"
    ) == [False, True, True, False]


def reference_remove_similar_lines(
    texts: list[str | None], threshold: Fraction
) -> list[str | None]:
    seen, results = [], []
    for text in texts:
        retained_lines = []
        for line in (text or "").split("\n"):
            tokens = set(words_in(line.lower()))
            if not (
                tokens
                and any(
                    len(tokens & other) >= threshold * len(tokens | other)
                    for other in seen
                )
            ):
                retained_lines.append(line)
            seen.append(tokens)
        results.append(text and "\n".join(retained_lines))
    return results


@pytest.mark.parametrize(
    ("any_size", "threshold"),
    [("small", "0.8"), ("large", "0.5")],
    indirect=["any_size"],
)
def test_line_dedup_matches_brute_force(spark, any_size, threshold):
    generator = TextGenerator(0)
    originals = [
        generator.text(size) for size in (5, 8, 10, 20, 40, 90, 400) for _ in range(4)
    ]
    lines = [
        generator.edited(line, generator.randrange(len(line) // 30 + 2))
        for line in originals * 12
    ]
    lines += [
        " ".join(generator.choices("abcdefGHIJ", k=generator.randrange(12)))
        for _ in range(300)
    ]
    generator.shuffle(lines)
    texts = [
        *ODD_TEXTS,
        *("\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)),
    ]

    result_df = remove_similar_lines(make_documents_df(spark, texts), float(threshold))
    assert collect_by_doc_id(result_df, "text") == reference_remove_similar_lines(
        texts, Fraction(threshold)
    )


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, monkeypatch):
    sizes, original_save = [], StagingTables.save

    def spy_save(staging, df, **metrics):
        saved = original_save(staging, df, **metrics)
        sizes.append(saved.size)
        return saved

    monkeypatch.setattr(StagingTables, "save", spy_save)
    line = TextGenerator(0).text(60)
    result_df = remove_similar_lines(
        make_documents_df(spark, [f"{line} n{i}" for i in range(1_000)])
    )
    assert collect_by_doc_id(result_df, "n_lines_removed") == [0] + [1] * 999
    assert max(sizes) < 20_000


def test_lines_at_threshold_match_across_size_buckets(spark):
    texts = []
    for size in (4, 7, 15, 28, 31, 52, 63, 104, 127):
        for label, n_extra in (("at", size // 4), ("below", size // 4 + 1)):
            words = [f"{label}{size}w{i}" for i in range(size + n_extra)]
            texts.append(f"{' '.join(words)}\n{' '.join(words[:size])}")
    assert (
        collect_by_doc_id(
            remove_similar_lines(make_documents_df(spark, texts)), "n_lines_removed"
        )
        == [1, 0] * 9
    )


def test_normalizes_whitespace_and_preserves_session_config(spark):
    docs = make_documents_df(
        spark,
        [separator.join(["One", "two", "", "three"]) for separator in " \t\r\x0b\x0c"],
    )
    conf_keys = ["spark.sql.ansi.enabled", "parquet.enable.dictionary"]
    original_conf = [spark.conf.get(key, None) for key in conf_keys]
    assert collect_by_doc_id(remove_similar_lines(docs), "n_lines_removed") == [
        0,
        1,
        1,
        1,
        1,
    ]
    assert [spark.conf.get(key, None) for key in conf_keys] == original_conf


def test_xor_expression_includes_all_tokens_for_any_line_length(spark):
    generator = TextGenerator(0)
    lines = [
        [generator.getrandbits(63) for _ in range(size)]
        for size in (1, 7, 8, 9, 159, 160, 161, 400)
    ]
    df = spark.createDataFrame([(tokens,) for tokens in lines], "tokens array<long>")
    assert [bits for (bits,) in df.select(_xor_of_tokens("{token}")).collect()] == [
        reduce(xor, tokens) for tokens in lines
    ]


def test_splits_text_once_for_line_counting_and_removal(spark, capsys):
    result_df = remove_similar_lines(
        make_documents_df(spark, ["a b\n\nB\t\ta\r\n", "", None])
    )
    assert collect_by_doc_id(result_df, "text", "n_lines", "n_lines_removed") == [
        ("a b\n\n", 4, 1),
        ("", 1, 0),
        (None, 0, 0),
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert (plan.count("split("), plan.count("replace(")) == (1, 0)


def test_writes_prefixes_once_and_keeps_first_occurrence_regardless_of_input_order(
    spark, any_size, monkeypatch
):
    saved_columns = []
    original_save = StagingTables.save

    def spy_save(staging, df, **metrics):
        saved_columns.extend(df.columns)
        return original_save(staging, df, **metrics)

    monkeypatch.setattr(StagingTables, "save", spy_save)
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [(9, "a b"), *[(-4, "c\nb a\nA b")] * 2, (2, "c")]
    ]
    assert collect_by_doc_id(
        remove_similar_lines(make_documents_df(spark, rows)), "text"
    ) == ["c\nb a", "c\nb a", "", ""]
    assert saved_columns.count("prefix") == 1


def test_similarity_join_avoids_rlike_caching_and_per_token_logarithms(
    spark, monkeypatch, capsys
):
    plans, original_save = [], StagingTables.save

    def spy_save(staging, df, **metrics):
        df.explain()
        plans.append((df.columns, capsys.readouterr().out))
        return original_save(staging, df, **metrics)

    monkeypatch.setattr(StagingTables, "save", spy_save)
    result_df = remove_similar_lines(
        make_documents_df(spark, ["a b c d e f g", "a\tb c d e f g h", "a b c d e x y"])
    )
    assert collect_by_doc_id(result_df, "n_lines_removed") == [0, 1, 0]
    join_plan = "".join(plan for columns, plan in plans if columns == ["a_id", "b_id"])
    assert "LOG2" in join_plan
    n_rlike_plans = sum("RLIKE" in plan for _, plan in plans)
    n_cache_scans = join_plan.count("InMemoryTableScan")
    n_per_token_logs = sum(
        "LOG2" in node and "position#" in node for node in join_plan.splitlines()
    )
    assert (n_rlike_plans, n_cache_scans, n_per_token_logs) == (0, 0, 0)
