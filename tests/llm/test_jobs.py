"""Test corpus jobs against their SQL definitions, the query plans of Spark-native jobs, and the full pipeline."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from caskbook.catalog import sql_definition
from caskbook.llm import jobs
from caskbook.llm.corpus import DOCUMENT_COLUMNS, read_documents
from caskbook.llm.frames import StagingTables
from caskbook.sources.scratch import Scratch, materialize
from tests.llm.support import TextGenerator, make_documents_df, write_corpus
from tests.support import assert_matches_sql, collect_rows


@pytest.mark.parametrize("job", [jobs.repeated_passages, jobs.quality_rules])
def test_job_matches_sql_definition(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sql_definition(job), sample_dir)


@pytest.mark.parametrize(
    "job", [jobs.quality_rules, jobs.similar_lines, jobs.personal_data]
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, tmp_path, monkeypatch, capsys, job
):
    original_save = Scratch.save

    def explain_and_save(scratch, df, **metrics):
        df.explain()
        return original_save(scratch, df, **metrics)

    monkeypatch.setattr(Scratch, "save", explain_and_save)
    job(spark, write_corpus(tmp_path, ["a b c"])).explain()
    assert (
        re.findall(
            "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
        )
        == []
    )


def test_each_stage_drops_expected_documents(spark, tmp_path, tokenizer_dir):
    generator = TextGenerator(0)
    words = generator.words(200)
    item = generator.text(25)
    footer = generator.text(12)
    body = generator.text(40)
    texts = [
        f"{' '.join(words)}\n{footer}",
        None,
        "12345",
        f"{body}\n{footer} too",
        " ".join(words),
        "\n".join(" ".join(words[start : start + 20]) for start in range(0, 200, 20)),
        f"{generator.text(50)} {generator.edited(item, 2)}",
        {"text": generator.text(2_000), "lang": None, "source": None, "n_chars": None},
    ]
    corpus_dir = write_corpus(
        tmp_path, [*texts, {"doc_id": 0, "text": texts[0]}], [item]
    )
    ids_by_stage = []
    docs = read_documents(spark, corpus_dir)
    conflicting_columns = {
        name: F.lit("extra")
        for name in (
            "score",
            "n_lines_removed",
            "is_duplicate",
            "contaminated",
            "length",
        )
    }

    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(
            stage(spark, docs.withColumns(conflicting_columns), corpus_dir)
        ).rows
        assert docs.columns == DOCUMENT_COLUMNS
        ids_by_stage.append([doc_id for (doc_id,) in collect_rows(docs, "doc_id")])

    assert ids_by_stage == [
        [0, 0, 3, 4, 5, 6, 7],
        [0, 0, 3, 5, 6, 7],
        [0, 3, 6, 7],
        [0, 3, 7],
    ]
    assert collect_rows(docs.where("doc_id = 3"), "text", "n_chars") == [
        (body, len(body))
    ]
    piece_columns = ("doc_id", "piece", "ids_crc32")
    packed_df = corpus_pipeline.packing(
        spark, docs.withColumns(conflicting_columns), corpus_dir
    )
    assert collect_rows(
        corpus_pipeline.run(spark, corpus_dir), *piece_columns
    ) == collect_rows(packed_df, *piece_columns)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, tmp_path, tokenizer_dir):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []


def test_arrow_batch_size_limit_applies_after_stage_returns(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    session = spark.newSession()
    corpus_pipeline.language_id(session, make_documents_df(session, ["a b c"]), "")
    sizes_df = (
        session.range(0, 4_000, 1, 1)
        .selectExpr("repeat('x', 2000) AS text")
        .mapInArrow(get_batch_sizes, "size long")
    )
    for df in (sizes_df, StagingTables(session).save(sizes_df).rows):
        assert max(size for (size,) in df.collect()) < 1.1 * 2**20


def test_pipeline_restores_session_config(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:1])
    session = spark.newSession()
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, write_corpus(tmp_path, ["a b c"])).count() == 1
    assert session.conf.getAll == original_conf
