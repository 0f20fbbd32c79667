"""Remove lines that many documents share, such as menus and footers, and reject what is then too thin.

Only hashes of lines are shuffled. The verdict needs no text either, so a caller who selects just the verdict moves
none. Everything here is built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.llm.frames import (
    DOCUMENT_KEY,
    WHITESPACE_PATTERN,
    PassthroughFrame,
    StagingTables,
    with_columns_once,
    select_valid_documents,
    join_document_results,
    remove_lines,
)
from caskbook.operators.joins import lookup_join
from caskbook.sources.scratch import MaterializedTable


def find_frequent_lines(
    docs: DataFrame,
    host: str = "source",
    max_on_host: int = 10,
    max_in_corpus: int = 100,
) -> MaterializedTable:
    """Find each document's lines that too many documents of its ``host``, or of the whole corpus, hold.

    Lines are compared in lower case, with all numbers alike and white space squeezed. Blank lines are never frequent.
    Documents are counted by distinct id, and the null host is a host like any other. The result has a row for each
    document with such lines: their numbers as ``removed``, and the ``share`` of its normalised text in the others.
    """
    with StagingTables(docs.sparkSession) as steps:
        flagged = lines = steps.save(
            _hash_lines(select_valid_documents(docs, F.col(host).alias("host")))
        ).rows
        for key, limit in (("on_host", max_on_host), ("in_corpus", max_in_corpus)):
            counts = lines.groupBy(key).agg(
                F.count_distinct("doc_id").alias(f"documents_{key}")
            )
            frequent = steps.save(counts.filter(F.col(f"documents_{key}") > limit))
            flagged = lookup_join(
                flagged, frequent.rows, key, size=frequent.size, spread="doc_id"
            )

        goes = F.coalesce("documents_on_host", "documents_in_corpus").isNotNull()
        losses = flagged.groupBy(*DOCUMENT_KEY).agg(
            F.collect_set(F.when(goes, F.col("line_no"))).alias("removed"),
            (F.sum(F.when(goes, 0).otherwise(F.col("chars"))) / F.sum("chars")).alias(
                "share"
            ),
        )
        return StagingTables(docs.sparkSession).save(
            losses.filter(F.size("removed") > 0), bytes=F.sum(4 * F.size("removed"))
        )


def remove_frequent_lines(
    docs: DataFrame, frequent_lines: MaterializedTable, min_kept_share: float = 0.5
) -> DataFrame:
    """Remove from ``text`` what :func:`find_frequent_lines` found in the same documents.

    Adds ``n_lines_removed``, ``kept_share`` and ``kept``, which is false for a depleted document. A row without an id
    or a text loses nothing and is kept.
    """
    carried = PassthroughFrame(docs, "doc_id", "text")
    share = F.coalesce("share", F.lit(1.0))
    return carried.finish(
        join_document_results(carried.rows, frequent_lines),
        text=remove_lines(F.col("text"), F.col("removed")),
        n_lines_removed=F.coalesce(F.array_size("removed"), F.lit(0)).cast("long"),
        kept_share=share,
        kept=share >= min_kept_share,
    )


def normalised_line(line: Column) -> Column:
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(F.lower(line), "[0-9]+", "0"), WHITESPACE_PATTERN, " "
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        *DOCUMENT_KEY,
        "host",
        F.posexplode(F.split("text", "\n")).alias("line_no", "line"),
    )
    filled = with_columns_once(lines, plain=normalised_line(F.col("line"))).filter(
        F.col("plain") != ""
    )
    return filled.select(
        *DOCUMENT_KEY,
        "line_no",
        F.length("plain").alias("chars"),
        F.xxhash64("plain", "host").alias("on_host"),
        F.xxhash64("plain").alias("in_corpus"),
    )
