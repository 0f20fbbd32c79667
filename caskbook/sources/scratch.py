"""Materialize intermediate tables in the cluster's shared scratch directory.

Materializing a table truncates lineage, protects it from executor loss, and lets downstream steps prune columns and
plan joins using its actual size.
"""

from __future__ import annotations

import itertools
import re
import tempfile
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from caskbook.sources.files import FileSystem, ManagedFolder


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(
        _create_temp_folder(spark, Path(tempfile.gettempdir()).as_uri(), "shared").path
    )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Create a temporary directory under the scratch root. It is deleted when the application exits."""
    return _create_temp_folder(spark, get_scratch_root(spark), label)


def _create_temp_folder(spark: SparkSession, parent: str, label: str) -> ManagedFolder:
    folder = FileSystem(spark, parent).new_folder(parent, f"caskbook-{label}")
    folder.remove_on_exit()
    return folder


class MaterializedTable(NamedTuple):
    """A materialized intermediate table, with the row count and metrics observed during the write."""

    rows: DataFrame
    size: int
    metrics: dict[str, Any]

    @property
    def bytes(self) -> int:
        """The ``bytes`` metric, which reports the total size of a table's large values, or 0 if not recorded."""
        return self.metrics.get("bytes") or 0


class Scratch:
    """A temporary directory of intermediate tables, deleted when the ``with`` block or the application exits."""

    def __init__(self, spark: SparkSession):
        self._folder = new_folder(spark, "scratch")
        self._numbers = itertools.count()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._folder.remove()

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        """Write ``rows`` to Parquet and read them back. ``metrics`` are aggregates observed during the write.

        Metrics are collected in the job's final stage, where Spark counts each task once regardless of retries.
        """
        path = f"{self._folder.path}/{next(self._numbers)}"
        observation = Observation()
        aggregates = [
            aggregate.alias(name)
            for name, aggregate in {"_size": F.count("*"), **metrics}.items()
        ]
        rows.observe(observation, *aggregates).write.parquet(path)
        observed = observation.get
        return MaterializedTable(
            rows.sparkSession.read.schema(rows.schema).parquet(path),
            observed.pop("_size"),
            observed,
        )


def materialize(rows: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize ``rows`` for the lifetime of the application, so lazily evaluated results can still read them."""
    return Scratch(rows.sparkSession).save(rows, **metrics)
