"""Helpers for building small test corpora. All texts, addresses and identifiers in these tests are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "12 34",
    "café\xa0\U0001f377 中文 \x00",
]


class TextGenerator(random.Random):
    """Seeded generator of synthetic words and text."""

    def words(
        self,
        count: int,
        syllables: str = "ba de fi go hu ka le mi no pu ra se ti vo wu",
    ) -> list[str]:
        return [
            "".join(self.choices(syllables.split(), k=self.randint(2, 4)))
            for _ in range(count)
        ]

    def text(self, count: int, **options) -> str:
        return " ".join(self.words(count, **options))

    def edited(self, text: str, n_edits: int) -> str:
        """Apply ``n_edits`` random word insertions, substitutions or deletions to the text."""
        words = text.split(" ")
        for _ in range(n_edits):
            index, (n_deleted, n_inserted) = self.randrange(len(words)), self.choice(
                [(0, 1), (1, 1), (1, 0)]
            )
            words[index : index + n_deleted] = self.words(n_inserted)
        return " ".join(words)


def make_document_rows(texts: Iterable[str | None | dict]) -> list[dict]:
    """Build ``documents`` rows with IDs starting at 0. A dict entry supplies the text and may override other columns."""
    rows = (text if isinstance(text, dict) else {"text": text} for text in texts)
    return [
        {
            "doc_id": doc_id,
            "lang": "xx",
            "source": "web",
            "n_chars": len(row["text"] or ""),
            **row,
        }
        for doc_id, row in enumerate(rows)
    ]


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | dict]
) -> DataFrame:
    return create_df(spark, make_document_rows(texts), DOCUMENT_SCHEMA).repartition(3)


def make_benchmark_df(spark: SparkSession, items: Iterable[str | None]) -> DataFrame:
    rows = ({"item_id": item_id, "text": text} for item_id, text in enumerate(items))
    return create_df(spark, rows, "item_id long, text string")


def write_corpus(
    corpus_dir: Path, texts: Iterable[str | None | dict], items: list[str] = ()
) -> str:
    pq.write_table(
        create_arrow_table(make_document_rows(texts), DOCUMENT_SCHEMA),
        corpus_dir / "documents.parquet",
    )
    columns = {
        "item_id": pa.array(range(len(items)), pa.int64()),
        "text": pa.array(items, pa.string()),
    }
    pq.write_table(pa.table(columns), corpus_dir / "benchmark.parquet")
    return str(corpus_dir)


def words_in(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect columns in ``doc_id`` order, as scalars for a single column or tuples for several."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
