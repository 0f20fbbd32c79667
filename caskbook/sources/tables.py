"""Readers for the five input tables.

Each table is a ``<name>.parquet`` file or directory under the data directory. If the data directory is a warehouse,
facts and watermarks are read from its latest commit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from caskbook.schema import (
    FACT_SCHEMA,
    WATERMARK_SCHEMA,
    PAGE_SCHEMA,
    RECORD_SCHEMA,
    RUN_SCHEMA,
)
from caskbook.sources.files import FileSystem
from caskbook.sources.store import Store

# Approximate minimum size of a Spark input split.
_SPLIT_BYTES = 4 * 2**20


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw records from a Parquet file or directory, validating that all required columns are present.

    Missing columns would read as null, so loading the wrong files would advance the watermark past unloaded dates.
    """
    actual_columns = spark.read.parquet(path).columns
    if missing_columns := [
        name
        for name in StructType.fromDDL(RECORD_SCHEMA).names
        if name not in actual_columns
    ]:
        raise ValueError(
            f"{path} does not hold raw records: it lacks {', '.join(missing_columns)}"
        )
    return _read_for_parsing(spark, path, RECORD_SCHEMA, "record_id")


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def invoice_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table, which has one row per invoice line."""
    return _read_stored(spark, data_dir, "invoice_facts", FACT_SCHEMA)


def source_records(
    spark: SparkSession, data_dir: str, *, for_parsing: bool = True
) -> DataFrame:
    """Read the raw source records. ``record_id`` increases in arrival order."""
    path = table_path(data_dir, "source_records")
    if for_parsing:
        return _read_for_parsing(spark, path, RECORD_SCHEMA, "record_id")
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed API responses with their request metadata."""
    return _read_for_parsing(
        spark, table_path(data_dir, "landed_pages"), PAGE_SCHEMA, "page_id"
    )


def load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the run history, which has one row per load job run."""
    return spark.read.schema(RUN_SCHEMA).parquet(table_path(data_dir, "load_runs"))


def load_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the watermark table, which has one row per feed with its last loaded date."""
    return _read_stored(spark, data_dir, "load_marks", WATERMARK_SCHEMA)


def _read_stored(
    spark: SparkSession, data_dir: str, table_name: str, schema: str
) -> DataFrame:
    snapshot = Store(spark, data_dir).snapshot()
    return (
        snapshot.read(table_name)
        if table_name in snapshot
        else spark.read.schema(schema).parquet(table_path(data_dir, table_name))
    )


def _read_for_parsing(
    spark: SparkSession, path: str, schema: str, partition_key: str
) -> DataFrame:
    return repartition_small_input(
        spark.read.schema(schema).parquet(path), path, partition_key
    )


def repartition_small_input(df: DataFrame, path: str, partition_key: str) -> DataFrame:
    """Repartition ``df`` across all cores if its input at ``path`` is too small to give half of them a split.

    Parsing a row costs several times as much as shuffling it, and a daily batch is often a single file.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        FileSystem(df.sparkSession, path).size(path) < parallelism * _SPLIT_BYTES // 2
    )
    return df.repartition(parallelism, partition_key) if is_small else df
