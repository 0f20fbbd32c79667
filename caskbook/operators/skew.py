"""Detect skewed groups that are too large for one task, so that joins and windows can split them into chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.session import get_shuffle_partitions

# A group of up to this many rows is never worth splitting.
MIN_CHUNK_ROWS = 25_000
SAMPLES_PER_CHUNK = 16
_CHUNKS_PER_TASK = 4


def find_skewed_groups(df: DataFrame, group_hash: Column) -> DataFrame:
    """Return the ``group_hash``, number of ``chunks`` and ``chunk_rows`` of each group larger than one chunk.

    Sizes are estimated from a sample. A chunk is a fixed fraction of the rows, so there are at most a few skewed groups
    per shuffle task, regardless of the data.
    """
    fraction = min(SAMPLES_PER_CHUNK / MIN_CHUNK_ROWS, 1.0)
    size = F.col("size")
    sample_df = df.select(group_hash.alias("group_hash")).sample(fraction, seed=0)
    sizes_df = (
        sample_df.groupBy("group_hash")
        .agg((F.count("*") / fraction).alias("size"))
        .filter(size > MIN_CHUNK_ROWS)
    )

    target_rows = F.ceil(
        sizes_df.agg(F.sum(size)).scalar()
        / (_CHUNKS_PER_TASK * get_shuffle_partitions(df.sparkSession))
    )
    chunked_df = sizes_df.withColumn(
        "chunk_rows", F.greatest(target_rows, F.lit(MIN_CHUNK_ROWS))
    )
    num_chunks = F.ceil(size / F.col("chunk_rows")).alias("chunks")
    return chunked_df.select("group_hash", num_chunks, "chunk_rows").filter(
        "chunks > 1"
    )
