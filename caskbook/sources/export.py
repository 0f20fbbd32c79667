"""Read and write full invoice line exports as CSV with a header and the 24 typed columns.

Quotes are escaped by doubling, per RFC 4180. Null is an empty field, and an empty string is a pair of quotes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from caskbook.schema import FACT_COLUMNS, FACT_NAMES

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_export(
    df: DataFrame, output_dir: str, compression: str | None = None
) -> None:
    """Write the fact columns of ``df`` to a new directory. ``compression`` is a codec name, such as ``gzip``."""
    df.select(*FACT_NAMES).write.options(**_CSV_OPTIONS, lineSep="\n").csv(
        output_dir, compression=compression
    )


def read_export(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read a CSV export. A header mismatch or malformed row fails the job that reads it.

    Values may contain line breaks, so files are not splittable. Large exports should consist of many files.
    """
    schema = ", ".join(f"{column.name} {column.type}" for column in FACT_COLUMNS)
    strict_options = {
        "mode": "FAILFAST",
        "enforceSchema": False,
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    # Use a sentinel nullValue so quoted empty strings are not read as null. Empty fields are still read as null.
    format_options = {
        "multiLine": True,
        "lineSep": line_sep,
        "nullValue": uuid.uuid4().hex,
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options, **format_options)
        .csv(path)
    )
