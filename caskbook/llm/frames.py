"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.operators.joins import with_join_hint
from caskbook.session import configured
from caskbook.sources.scratch import MaterializedTable, Scratch

# Composite document key. The variant is a hash of the text, and distinguishes different texts that share a doc_id.
DOCUMENT_KEY = ["doc_id", "variant"]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_OTHER_WHITESPACE = "\n\r\t\x0b\x0c"

_STEP_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class StagingTables(Scratch):
    """Staging tables for jobs with large intermediate results.

    Each step's shuffle files are cleaned up once its table is written. Tasks send text to Python in small Arrow
    batches, unless the session configures its own batch size.
    """

    def save(self, rows: DataFrame, **metrics: Column) -> MaterializedTable:
        spark = rows.sparkSession
        with configured(
            spark,
            _STEP_SETTINGS
            | {_BATCH_BYTES_CONF: spark.conf.get(_BATCH_BYTES_CONF, "8m")},
        ):
            return super().save(rows, **metrics)


class PassthroughFrame:
    """Wrapper that preserves a DataFrame's columns as it passes through an operator.

    In ``rows``, all columns except ``input_cols`` are aliased to avoid name collisions with intermediate columns.
    """

    def __init__(self, df: DataFrame, *input_cols: str):
        self._names = df.columns
        self._aliases = [
            name if name in input_cols else f"_carried_{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def finish(self, rows: DataFrame, /, **outputs: Column) -> DataFrame:
        """Restore the original columns. Outputs replace columns of the same name and are otherwise appended."""
        pending = dict(outputs)
        columns = []
        for name, alias in zip(self._names, self._aliases, strict=True):
            if name.lower() not in outputs:
                columns.append(F.col(alias).alias(name))
            elif name.lower() in pending:
                columns.append(pending.pop(name.lower()).alias(name.lower()))
        return rows.select(
            *columns, *(output.alias(name) for name, output in pending.items())
        )


def select_valid_documents(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``variant``, ``text`` and any extra columns from rows with a non-null id and text."""
    valid_df = docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
    return valid_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.hash("text").alias("variant"),
        "text",
        *extra_cols,
    )


def join_document_results(docs: DataFrame, results: MaterializedTable) -> DataFrame:
    """Left-join per-document results. A results table with array columns must have a ``bytes`` metric."""
    results_df = with_join_hint(results.rows, results.size, results.bytes)
    return docs.withColumn("variant", F.hash("text")).join(
        results_df, DOCUMENT_KEY, "left"
    )


def with_columns_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns in order, evaluating each only once per row.

    Catalyst inlines projected expressions into the filters and lambdas that use them, but does not inline generators.
    """
    for name, column in columns.items():
        rows = rows.withColumn(name, F.explode(F.array(column)))
    return rows


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def total_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(replace_whitespace(text), " "), "")


def replace_whitespace(text: Column) -> Column:
    """Replace ASCII whitespace with spaces, since splitting on one character is three times as fast as on a regex.

    Checking for a character is much faster than replacing it, even when it is absent. As a result, ``text`` is
    evaluated several times and should be a cheap expression.
    """
    replaced = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        _OTHER_WHITESPACE,
        text,
    )
    return F.when(
        reduce(or_, map(text.contains, _OTHER_WHITESPACE)), replaced
    ).otherwise(text)


def remove_lines(text: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based indices. If ``indices`` is null, return the text unchanged."""
    remaining = let(
        F.split(text, "\n"), lambda lines: join_lines_except(lines, indices)
    )
    return F.when(indices.isNull(), text).otherwise(remaining)


def join_lines_except(lines: Column, indices: Column) -> Column:
    """Join ``lines`` with newlines, excluding those at the given indices."""
    remaining_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
    return F.array_join(
        F.transform(remaining_indices, lambda index: lines[index]), "\n"
    )
