"""Tests for the storage layer behind atomic multi-table commits."""

from __future__ import annotations

import subprocess
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from caskbook.sources.files import FileSystem
from caskbook.sources.scratch import Scratch


def test_exactly_one_concurrent_exclusive_create_succeeds(spark, tmp_path):
    fs = FileSystem(spark, str(tmp_path))
    path = str(tmp_path / "claim")
    with ThreadPoolExecutor(8) as pool:
        outcomes = list(
            pool.map(
                lambda writer_id: fs.create_exclusive(path, str(writer_id)), range(16)
            )
        )
    assert (outcomes.count(True), fs.read_text(path)) == (1, str(outcomes.index(True)))


def test_temporary_warehouses_are_deleted_on_application_exit(tmp_path):
    script = f"""
from caskbook import Warehouse, build_session
trial = Warehouse.fresh(build_session("local[1]", {{"spark.checkpoint.dir": {str(tmp_path)!r}}}))
trial.set_up()
print(trial.version())
"""
    # The JVM inherits the output pipes, so capturing output also waits for the JVM to exit.
    repo_root = Path(__file__).parents[1]
    process = subprocess.run(
        [sys.executable, "-c", script], cwd=repo_root, capture_output=True, timeout=300
    )
    assert (process.stdout.split()[-1:], list(tmp_path.glob("caskbook-*"))) == (
        [b"1"],
        [],
    )


def test_task_retry_writes_and_counts_rows_once(spark):
    def fail_on_first_attempt(row_id):
        if row_id % 1_000 == 900 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")
        return row_id

    df = spark.range(2_000, numPartitions=2).select(
        F.udf(fail_on_first_attempt, "bigint")("id").alias("id")
    )
    with Scratch(spark) as scratch:
        saved = scratch.save(df, total=F.sum("id"))
        assert (saved.size, saved.rows.count(), saved.metrics) == (
            2_000,
            2_000,
            {"total": sum(range(2_000))},
        )


def test_scratch_uses_checkpoint_dir_and_is_cleaned_up(spark):
    with Scratch(spark) as scratch:
        saved = scratch.save(spark.range(4), highest=F.max("id"))
        file_path = Path(urlparse(saved.rows.inputFiles()[0]).path)
        assert (saved.size, saved.metrics, file_path.exists()) == (
            4,
            {"highest": 3},
            True,
        )
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not file_path.exists()
