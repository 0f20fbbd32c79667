"""Read the corpus tables, each stored as ``<name>.parquet``: ``documents``, ``benchmark``, ``labels`` and ``pages``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.sources.tables import repartition_small_input, table_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "documents")
    return repartition_small_input(spark.read.parquet(path), path, "doc_id")


def is_held_out() -> Column:
    """Flag the holdout set: the third of documents excluded from training and used to measure model accuracy."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def default_tokenizer() -> str:
    """Return the path to the byte-level BPE tokenizer (vocabulary size 50,257) in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
