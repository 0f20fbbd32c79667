"""Land, read and parse pages: source API responses that each contain a JSON array of raw records.

A landing directory stores pages as JSON Lines, one envelope per response with the request metadata and the raw
``body``. Envelopes allow many pages per splittable file and stop a malformed body from corrupting other pages.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.functions import json_text
from caskbook.functions.common import eval_once_sql, quoted_sql
from caskbook.schema import PAGE_SCHEMA, RAW_FIELDS
from caskbook.sources.scratch import new_folder

# A malformed envelope indicates a writer bug, so fail fast. Spark's default timestamp format drops microseconds.
ENVELOPE_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def land_pages(
    pages_df: DataFrame, landing_dir: str | None = None, *, compression: str = "none"
) -> str:
    """Append pages to a landing directory (new by default) and return its path. Readers detect the ``compression``."""
    landing_dir = landing_dir or new_folder(pages_df.sparkSession, "landing").path
    pages_df.write.mode("append").options(
        compression=compression, **ENVELOPE_OPTIONS
    ).json(landing_dir)
    return landing_dir


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read pages from a landing directory without parsing their bodies."""
    return (
        spark.read.schema(PAGE_SCHEMA)
        .options(recursiveFileLookup=True, **ENVELOPE_OPTIONS)
        .json(landing_dir)
    )


def read_extraction(spark: SparkSession, extraction_dir: str) -> DataFrame:
    """Read raw records from an extraction stored as one plain JSON array per file. A malformed page fails the job.

    The page number is parsed from the end of the path, e.g. ``page-00007.json`` or ``page_no=7/part-0.txt``.
    ``record_id`` increases with page and row number.
    """
    files_df = spark.read.option("recursiveFileLookup", True).text(
        extraction_dir, wholetext=True
    )
    page_no_sql = r"try_cast(regexp_extract(_metadata.file_path, r'/page(?:_no=|-)(\d+)(?:[./][^/]*)?\z', 1) AS int)"
    mtime_sql = "unix_seconds(_metadata.file_modification_time)"
    pages_df = files_df.selectExpr(
        f"coalesce({page_no_sql}, raise_error(concat('no page number in ', _metadata.file_path))) AS page_no",
        f"TIMESTAMP_NTZ '1970-01-01' + {mtime_sql} * INTERVAL 1 SECOND AS landed_at",
        "value AS body",
    )
    validated_sql = "coalesce(records, raise_error(concat('page ', page_no, ' is not a JSON array of records')))"
    records_df = explode_page_records(
        parse_pages(pages_df).withColumn("records", F.expr(validated_sql)),
        "page_no",
        "landed_at",
    )
    record_id_sql = "shiftleft(bigint(page_no), 32) + row_no AS record_id"
    return records_df.selectExpr(
        record_id_sql, "bigint(NULL) AS run_id", "landed_at", *RAW_FIELDS
    )


def parse_pages(pages_df: DataFrame, fields: Sequence[str] = RAW_FIELDS) -> DataFrame:
    """Replace ``body`` with ``records``, an array of string structs, or null if the body is not an array of objects.

    Only the declared ``fields`` are kept. Non-string values are returned as their JSON text.
    """

    def parse_records_sql(json_sql: str) -> str:
        return json_text.json_objects_sql(json_sql, fields)

    # Reparse the few pages that need it to restore the original formatting of non-nested numbers.
    fields_sql = ", ".join(
        f"{_preserve_number_format_sql(f'parsed.{name}', f'spelled.{name}')} AS {name}"
        for name in map(quoted_sql, fields)
    )
    verbatim_sql = parse_records_sql(json_text.quote_number_members_sql("body"))
    restored_sql = (
        f"zip_with(page, {verbatim_sql}, (parsed, spelled) -> struct({fields_sql}))"
    )
    needs_reparse_sql = (
        f"page IS NOT NULL AND {json_text.has_fractional_member_sql('body')}"
    )
    records_sql = f"transform(array({parse_records_sql('body')}), page -> IF({needs_reparse_sql}, {restored_sql}, page))[0]"
    return pages_df.selectExpr(
        "* EXCEPT (body)", f"{eval_once_sql(records_sql)} AS records"
    )


def explode_page_records(
    parsed_df: DataFrame, *page_columns: str, keep_empty: bool = False
) -> DataFrame:
    """Explode parsed pages into one row per record, with ``page_columns``, a 1-based ``row_no`` and the record fields.

    With ``keep_empty``, a page without records produces one row with a null ``row_no``.
    """
    explode_fn = "posexplode_outer" if keep_empty else "posexplode"
    exploded_df = parsed_df.selectExpr(
        *page_columns, f"{explode_fn}(records) AS (position, record)"
    )
    return exploded_df.selectExpr(
        "* EXCEPT (position, record)", "position + 1 AS row_no", "record.*"
    )


def extract_undeclared_fields(pages_df: DataFrame) -> DataFrame:
    """Return ``page_id``, ``row_no``, ``field_name`` and ``value`` for each field that :func:`parse_pages` drops.

    If a record has duplicate keys, the last value is used. Null values are excluded.
    """
    parsed_sql, verbatim_sql = map(
        json_text.json_objects_sql, ("body", json_text.quote_number_members_sql("body"))
    )
    records_df = pages_df.selectExpr(
        "page_id",
        f"posexplode(arrays_zip({parsed_sql}, {verbatim_sql})) AS (position, record)",
    )
    entries_sql = "arrays_zip(map_keys(record.`0`), map_values(record.`0`), map_values(record.`1`))"
    fields_df = records_df.selectExpr(
        "page_id",
        "position + 1 AS row_no",
        f"posexplode({entries_sql}) AS (place, member)",
    )
    value_sql = _preserve_number_format_sql("member.`1`", "member.`2`")
    fields_df = fields_df.selectExpr(
        "*", "member.`0` AS field_name", f"{value_sql} AS value"
    )
    undeclared = fields_df.filter(~F.col("field_name").isin(*RAW_FIELDS)).groupBy(
        "page_id", "row_no", "field_name"
    )
    return undeclared.agg(F.max_by("value", "place").alias("value")).filter(
        "value IS NOT NULL"
    )


def _preserve_number_format_sql(parsed_sql: str, verbatim_sql: str) -> str:
    """Build SQL that selects the value with its original number formatting, or the parsed value if it is nested."""
    return f"IF(left({parsed_sql}, 1) IN ('{{', '['), {parsed_sql}, {verbatim_sql})"
