"""Expression helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caskbook.schema import KEY

MONEY_TYPE = "decimal(38,2)"
WHOLE_NUMBER_TYPE = "decimal(38,0)"


def total(column: str | Column, result_type: str = MONEY_TYPE) -> Column:
    """Return the exact sum of a decimal column, cast to a maximum-precision decimal type."""
    return F.sum(column).cast(result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is not positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )


def is_non_empty(column: str) -> Column:
    """Return a predicate for non-null, non-empty strings that can be pushed down to the Parquet scan."""
    return F.col(column) != ""


def normalize_text(column: str | Column) -> Column:
    """Trim and uppercase a string so that variants of the same name compare equal."""
    return F.upper(F.trim(column))


def invoice_number() -> Column:
    """Extract the invoice number: the line's key up to the last hyphen, or the whole key if it has no hyphen."""
    line_number = f"substring_index({KEY}, '-', -1)"
    return F.expr(
        f"IF(contains({KEY}, '-'), left({KEY}, length({KEY}) - length({line_number}) - 1), {KEY})"
    )


def month_start(column: str = "sale_date") -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(column, "month")


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def utc_timestamp(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC, regardless of the host or session time zone."""
    return F.lit(as_utc(timestamp).isoformat()).cast("timestamp_ntz")


def struct_sql(columns: Iterable[str]) -> str:
    """Pack columns into a struct. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(columns)})"


def quoted_sql(name: str) -> str:
    """Quote a column name. SQL text undergoes ``${...}`` substitution, so pass data-derived names to ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def string_sql(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def eval_once_sql(expression: str) -> str:
    """Return a select expression that evaluates an expensive expression only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression, so a parsed value that is both
    filtered on and returned is parsed twice. Filters on a generator's output are not pushed down.
    """
    return f"explode(array({expression}))"


def with_row_struct(df: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` containing the entire row, and reselect the original columns from it.

    Spark generates a separate method for the code downstream of this projection. This matters for long expression
    chains, because the JVM does not JIT-compile methods larger than 8,000 bytes.
    """
    return df.selectExpr(f"{eval_once_sql(struct_sql(df.columns))} AS {name}").select(
        f"{name}.*", name
    )
