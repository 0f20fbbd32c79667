"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes a session, the previous stage's output, and the corpus folder. All but the last return the
``documents`` schema. Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.

A stage's output is evaluated lazily when the caller writes it, so each stage leaves :data:`LOW_MEMORY_SETTINGS` set on
the session. :func:`run` restores the original settings when it finishes.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_table
from caskbook.llm.decontamination import drop_contaminated
from caskbook.llm.frames import WORD_PATTERN, StagingTables
from caskbook.llm.jobs import pack_documents
from caskbook.llm.language import keep_known_languages, learn_profiles
from caskbook.llm.near_duplicates import drop_near_duplicates
from caskbook.llm.similar_lines import remove_similar_lines
from caskbook.session import build_session, configured

# Off-heap buffers outlive their task, so they accumulate on executors that run consecutive stages.
LOW_MEMORY_SETTINGS = {
    # Each batch sent to Python is held in Arrow's memory pool, the socket buffer and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Each vectored I/O thread retains a buffer the size of the largest range it has read.
    "parquet.hadoop.vectored.io.enabled": "false",
    # Texts are kilobytes each, so batching thousands into one array inflates the heap.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def _apply_low_memory_settings(spark: SparkSession) -> None:
    for key, value in LOW_MEMORY_SETTINGS.items():
        spark.conf.set(key, value)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages."""
    _apply_low_memory_settings(spark)
    return keep_known_languages(docs, learn_profiles(docs)).select(*DOCUMENT_COLUMNS)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents left with no words as a result."""
    _apply_low_memory_settings(spark)
    deduped_df = remove_similar_lines(docs)
    is_changed = F.col("n_lines_removed") > 0
    n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
    filtered_df = deduped_df.filter(~is_changed | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates, that with the smallest id. Rows without an id or a word stay."""
    _apply_low_memory_settings(spark)
    return drop_near_duplicates(docs).select(*DOCUMENT_COLUMNS)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are retained."""
    _apply_low_memory_settings(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(
        *DOCUMENT_COLUMNS
    )


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each document, treating null text as empty, and assign each piece a position in a training sequence."""
    _apply_low_memory_settings(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus. Each stage's output is materialized, then deleted once the next is written."""
    docs = read_documents(spark, sf_dir)
    previous_staging = None
    with configured(spark, LOW_MEMORY_SETTINGS):
        for _, stage in STAGES:
            staging = StagingTables(spark)
            docs = staging.save(stage(spark, docs, sf_dir)).rows
            if previous_staging:
                previous_staging.remove()
            previous_staging = staging
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
