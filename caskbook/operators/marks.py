"""Read and update the watermark table, which tracks the last loaded date for each feed."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions.common import utc_timestamp
from caskbook.operators.window import date_literal


def get_watermark(watermarks_df: DataFrame, feed: str) -> date | None:
    """Return the feed's watermark, or ``None`` if the feed has no row or its date is null."""
    row = (
        watermarks_df.filter(F.col("feed_name") == feed)
        .select("last_loaded_date")
        .first()
    )
    return row.last_loaded_date if row else None


def upsert_watermark(
    watermarks_df: DataFrame,
    feed: str,
    watermark: date,
    run_at: datetime,
    records_loaded: int,
) -> DataFrame:
    """Return the watermark table with the feed's row inserted or replaced."""
    new_row_df = watermarks_df.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(feed).alias("feed_name"),
        date_literal(watermark).alias("last_loaded_date"),
        utc_timestamp(run_at).alias("last_run_at"),
        F.lit(records_loaded)
        .try_cast(watermarks_df.schema["records_loaded"].dataType)
        .alias("records_loaded"),
    )
    return (
        watermarks_df.filter(F.col("feed_name") != feed)
        .unionByName(new_row_df)
        .coalesce(1)
    )
