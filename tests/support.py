"""Helpers for building test tables and comparing results. All stores, items and amounts are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caskbook import schema

TABLE_SCHEMAS = {
    "invoice_facts": schema.FACT_SCHEMA,
    "source_records": schema.RECORD_SCHEMA,
    "landed_pages": schema.PAGE_SCHEMA,
    "load_runs": schema.RUN_SCHEMA,
    "load_marks": schema.WATERMARK_SCHEMA,
}
LOADED_AT = datetime(2019, 1, 1, 6)
LANDED_AT = datetime(2019, 6, 1, 6, 0, 0, 123456)


def make_fact(
    key: str, day: str | None = "2019-01-07", dollars: str | None = "10.00", **columns
) -> dict:
    """Build a fact row. Unspecified columns are null."""
    return {
        "invoice_item_number": key,
        "sale_date": day,
        "sale_dollars": dollars,
        "_loaded_at": LOADED_AT,
        **columns,
    }


def make_line(
    key: str | None,
    day: str | None = "2019-01-07",
    dollars: str | None = "10.00",
    **fields,
) -> dict:
    """Build an invoice line in the source format."""
    return {"invoice_line_no": key, "date": day, "sale_dollars": dollars, **fields}


def make_source_records(lines: Iterable[dict], first_id: int = 1) -> list[dict]:
    """Convert invoice lines to raw records, assigning record IDs in input order."""
    ingestion_metadata = {"run_id": 1, "landed_at": LANDED_AT}
    return [
        {"record_id": record_id, **ingestion_metadata, **row}
        for record_id, row in enumerate(lines, first_id)
    ]


def page(page_id: int, body: list | str | None, pull_id: int = 1, **columns) -> dict:
    """Build a landed page row for January 2019. A list body is serialized to JSON; a string is used as is."""
    return {
        "page_id": page_id,
        "pull_id": pull_id,
        "page_no": page_id,
        "page_limit": 10,
        "since_date": "2019-01-01",
        "until_date": "2019-01-31",
        "fetched_at": LANDED_AT,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **columns,
    }


def create_arrow_table(rows: Iterable[Mapping], ddl: str) -> pa.Table:
    """Create an Arrow table from rows and a DDL schema. Dates and decimals may be passed as strings."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(ddl))

    def cast_value(value, arrow_type):
        if value is not None and pa.types.is_decimal(arrow_type):
            return Decimal(value)
        return (
            date.fromisoformat(value)
            if isinstance(value, str) and pa.types.is_date(arrow_type)
            else value
        )

    typed_rows = [
        {
            field.name: cast_value(row.get(field.name), field.type)
            for field in arrow_schema
        }
        for row in rows
    ]
    return pa.Table.from_pylist(typed_rows, arrow_schema)


def create_df(spark: SparkSession, rows: Iterable[Mapping], ddl: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, ddl), StructType.fromDDL(ddl))


def create_facts_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, schema.FACT_SCHEMA)


def create_records_df(
    spark: SparkSession, *lines: dict, first_id: int = 1
) -> DataFrame:
    return create_df(spark, make_source_records(lines, first_id), schema.RECORD_SCHEMA)


def create_pages_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return create_df(spark, rows, schema.PAGE_SCHEMA)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to a directory as Parquet and return its path. Unspecified tables are empty."""
    for name, ddl in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), ddl), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting dates and decimals to strings."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = [
        tuple(str(value) if type(value) in (date, Decimal) else value for value in row)
        for row in _iter_rows(table)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a config value on the shared Spark session."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the application so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()


def make_incompressible_text(seed: int) -> str:
    """Generate 400 random characters that resist shuffle compression, so rows containing them show in shuffle size."""
    return random.Random(seed).randbytes(200).hex()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the data directory."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(file)).create_view(file.stem)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query, ignoring row order and floating-point error."""
    actual, expected = df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if not actual[name].equals(expected[name]):
            for index, (actual_value, expected_value) in enumerate(
                zip(actual[name].to_pylist(), expected[name].to_pylist())
            ):
                assert _values_match(
                    actual_value, expected_value
                ), f"{name} should be {expected_value!r} in {actual.slice(index, 1).to_pylist()}"


def _iter_rows(table: pa.Table) -> Iterable[tuple]:
    return zip(*(column.to_pylist() for column in table.columns))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
