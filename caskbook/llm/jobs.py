"""Jobs that run each corpus operator on a full corpus directory with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.llm.boilerplate import find_frequent_lines, remove_frequent_lines
from caskbook.llm.corpus import (
    default_tokenizer,
    is_held_out,
    read_documents,
    read_table,
)
from caskbook.llm.decontamination import find_leaks
from caskbook.llm.language import identify_language, learn_profiles
from caskbook.llm.near_duplicates import find_near_duplicates
from caskbook.llm.packing import pack_pieces
from caskbook.llm.pii import find_personal_data
from caskbook.llm.quality import train_quality_model, score_quality
from caskbook.llm.similar_lines import remove_similar_lines
from caskbook.llm.substrings import remove_repeated_passages
from caskbook.llm.text_stats import with_text_stats
from caskbook.llm.tokens import token_pieces

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# PII types that get their own count column in the report.
_COUNTED_KINDS = ("email", "ip", "card", "phone")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents, and report word counts and a hash of each remaining text."""
    deduped_df = remove_repeated_passages(read_documents(spark, data_dir))
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its counts and whether it is kept: long enough, not repetitive, and not mostly frequent lines."""
    docs = read_documents(spark, data_dir)
    stats_df = remove_frequent_lines(with_text_stats(docs), find_frequent_lines(docs))
    word_count = F.col("n_words")
    failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * word_count
    )
    return stats_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed.alias("base_failed"),
        (~failed & F.col("kept")).alias("kept"),
        *("n_lines_removed", "kept_share"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on all documents outside the holdout set."""
    docs = read_documents(spark, data_dir)
    predictions_df = identify_language(
        docs, learn_profiles(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, matched item count and ids, and minimum word edit distance."""
    leaks_df = find_leaks(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return leaks_df.select(
        "doc_id",
        "contaminated",
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join("leaks.item_id", ",").alias("items"),
        F.array_min("leaks.edits").alias("min_edits"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its class of near duplicates: five-word shingles with a weighted Jaccard similarity from 0.8."""
    clusters_df = find_near_duplicates(read_documents(spark, data_dir))
    return clusters_df.select("doc_id", "class_id", "class_size", "is_duplicate")


def similar_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines with at least 80% word overlap with an earlier line, and report line counts and remaining text."""
    return remove_similar_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_lines_removed", "text"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Report each document chunk's token id checksum and its position in a 1,024-token training sequence."""
    return pack_documents(read_documents(spark, data_dir), tokenizer_file).drop("ids")


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, returning the columns of :func:`packed_pieces` plus the token ``ids``."""
    pieces = token_pieces(
        docs,
        tokenizer_file or default_tokenizer(),
        capacity=SEQUENCE_TOKENS,
        end_id=END_OF_DOCUMENT,
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all PII spans per document, plus counts and a hash of the email, IP address, card and phone spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _COUNTED_KINDS
        ),
        F.sha2(format_spans(filter_spans(*_COUNTED_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("max_score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels outside the holdout set."""
    docs = read_documents(spark, data_dir)
    labels = read_table(spark, data_dir, "labels")
    model = train_quality_model(
        docs, labels.filter(~is_held_out()), metadata=["n_chars"]
    )
    return score_quality(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
