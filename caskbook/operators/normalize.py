"""Cast and validate raw records in a single pass, without a shuffle.

Whole-stage codegen emits one method for a scan and the expressions after it, and the JVM only JIT-compiles methods of
up to 8,000 bytes. Beyond that limit the conversion takes twice as long, so a test checks the generated method's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caskbook.functions import conversion
from caskbook.functions.common import eval_once_sql, with_row_struct
from caskbook.schema import FACT_COLUMNS, KEY, FactColumn

_VALIDATED_COLUMNS = [
    column for column in FACT_COLUMNS if conversion.possible_errors(column)
]


def convert(raw_df: DataFrame, *passthrough: str) -> DataFrame:
    """Return the ``passthrough`` select expressions, the 24 typed fact columns and ``is_valid`` for every record."""
    typed_cols = [
        f"{_typed_column_name(column)} AS {column.name}" for column in FACT_COLUMNS
    ]
    return with_typed_columns(raw_df).selectExpr(
        *passthrough, *typed_cols, f"{eval_once_sql(_is_valid())} AS is_valid"
    )


def valid_records(raw_df: DataFrame, *passthrough: str) -> DataFrame:
    """Return the ``passthrough`` select expressions and the 24 fact columns for records that pass validation."""
    return convert(raw_df, *passthrough).filter("is_valid").drop("is_valid")


def convert_or_reject(raw_df: DataFrame, *passthrough: str) -> DataFrame:
    """Like :func:`valid_records`, but keep invalid records, with a null key and the raw row in struct ``rejected``."""
    is_valid = F.col("is_valid")
    overrides = {
        KEY: F.when(is_valid, F.col(KEY)),
        "rejected": F.when(~is_valid, F.col("rejected")),
    }
    return (
        convert(with_row_struct(raw_df, "rejected"), *passthrough, "rejected")
        .withColumns(overrides)
        .drop("is_valid")
    )


def with_validation_errors(raw_df: DataFrame) -> DataFrame:
    """Add a ``faults`` array with the field name, reason and raw value of each validation error (empty if valid)."""
    error_structs = ", ".join(
        f"struct('{column.raw}' AS field_name, {validation_error_sql(column)} AS reason, {column.raw} AS raw_value)"
        for column in _VALIDATED_COLUMNS
    )
    errors_sql = (
        f"filter(array({error_structs}), finding -> finding.reason IS NOT NULL)"
    )
    return with_typed_columns(raw_df).selectExpr(
        *raw_df.columns, f"{errors_sql} AS faults"
    )


def invalid_records(raw_df: DataFrame) -> DataFrame:
    """Return the raw records that would fail a load, with their ``faults``, as rows for a quarantine table."""
    validated_df = with_typed_columns(raw_df).selectExpr(
        *raw_df.columns, f"{eval_once_sql(_is_valid())} AS is_valid"
    )
    return with_validation_errors(validated_df.filter("NOT is_valid").drop("is_valid"))


def with_typed_columns(raw_df: DataFrame) -> DataFrame:
    """Add intermediate columns with the converted values, leaving the raw columns unchanged."""
    return raw_df.selectExpr(
        "*",
        f"{conversion.sale_date_sql()} AS _typed_sale_date",
        *conversion.location_to_wkt_sql("store_location", "_typed_store_location"),
        *(
            f"{conversion.parse_number_sql(column)} AS {_typed_column_name(column)}"
            for column in FACT_COLUMNS
            if column.is_number
        ),
    )


def validation_error_sql(column: FactColumn) -> str:
    """Return SQL for the column's validation error (null if valid). Requires :func:`with_typed_columns` output."""
    return f"IF({conversion.is_invalid_sql(column, _typed_column_name(column))}, {conversion.error_reason_sql(column)}, NULL)"


def _typed_column_name(column: FactColumn) -> str:
    is_plain_text = column.type == "string" and column.name != "store_location"
    return column.raw if is_plain_text else f"_typed_{column.name}"


def _is_valid() -> str:
    invalid_conds = (
        conversion.is_invalid_sql(column, _typed_column_name(column))
        for column in _VALIDATED_COLUMNS
    )
    return f"({' OR '.join(invalid_conds)}) IS NOT TRUE"
