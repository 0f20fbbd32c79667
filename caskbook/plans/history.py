"""Run history: an audit record of every load run.

A successful run's metadata is part of its commit, so metadata and data become visible atomically. Any other outcome is
written to a separate small file, because a commit would cause a valid concurrent run to be rejected.
"""

from __future__ import annotations

import json
import uuid
from operator import methodcaller

from pyspark.sql import DataFrame

from caskbook.sources.store import Store

_RUN_METADATA_SCHEMA = (
    "feed_name string, run_at timestamp_ntz, status string, since_date date, until_date date, records_loaded bigint, "
    "inserted bigint, updated bigint, invalid_records bigint, out_of_window bigint, gap_days int, mark_after date, "
    "fact_rows bigint, alert_count int, error_text string, elapsed_seconds double"
)


def record_uncommitted_run(
    store: Store, version: int, metadata: dict[str, object]
) -> None:
    """Write the metadata of a skipped or failed run that left the store at ``version``."""
    record = json.dumps(
        {"version": version, **metadata}, default=methodcaller("isoformat")
    )
    store.files.create_exclusive(f"{_folder(store)}/{uuid.uuid4().hex}.json", record)


def load_history(store: Store) -> DataFrame:
    """Return one row per run, regardless of outcome, with the resulting ``version``, watermark and fact row count."""
    committed_df = store.notes(_RUN_METADATA_SCHEMA).filter("status IS NOT NULL")
    if not store.files.exists(_folder(store)):
        return committed_df
    return committed_df.unionByName(
        store.spark.read.json(_folder(store), f"version bigint, {_RUN_METADATA_SCHEMA}")
    )


def _folder(store: Store) -> str:
    return f"{store.root}/_runs"
