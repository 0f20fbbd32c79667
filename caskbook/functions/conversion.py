"""Convert raw source strings to typed values: dates (lenient), numbers (strict) and GeoJSON points.

These expressions never raise, regardless of ANSI mode. Values that cannot be converted become null, and
:func:`is_invalid_sql` determines whether that makes the record invalid.
"""

from __future__ import annotations

from caskbook.functions.json_text import from_last_member_sql, is_json_sql
from caskbook.schema import KEY, FactColumn

ERROR_REASONS = ("missing_key", "bad_number", "overflow", "too_long")

_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
_EXPONENT = r"(?:[eE][+-]?\d++)"

# Match the formats used by nearly all points. Each coordinate's capture group excludes trailing zeros.
_COORDINATE = r"(-?(?:0|[1-9]\d*+)(?:\.\d(?:\d{0,13}[1-9])?+|(?!\d)))0*+"
_POINT_TYPE = r'"type": ?"Point"'
_STANDARD_GEOJSON_POINT = rf'\A\{{(?:{_POINT_TYPE}, ?)?"coordinates": ?\[{_COORDINATE}, ?{_COORDINATE}\](?:, ?{_POINT_TYPE})?\}}\z'


def date_text_sql(text: str = "date") -> str:
    """Extract the date part (first ten characters) of a raw date string. Null becomes an empty string."""
    return f"coalesce(left({text}, 10), '')"


def sale_date_sql(text: str = "date") -> str:
    """Parse the first ten characters as a date, returning null unless they are exactly a valid year-month-day."""
    date_part = f"left({text}, 10)"
    return rf"IF({date_part} RLIKE r'\A(?!0000)\d{{4}}-\d\d?-\d\d?\z', try_cast({date_part} AS date), NULL)"


def outside_window_sql(
    date_text: str, since: str = "since_date", until: str = "until_date"
) -> str:
    """Check by string comparison whether a date is outside the requested window. Always true for an empty string."""
    return f"{date_text} NOT BETWEEN string({since}) AND string({until})"


def is_blank_sql(text: str) -> str:
    """Check whether a string is null or empty. Whitespace-only strings are not considered blank."""
    return f"coalesce({text}, '') = ''"


def parse_number_sql(column: FactColumn) -> str:
    """Parse a numeric column's raw field into its target type.

    Integers allow only digits and an optional sign, so ``12.0`` is rejected. Decimals may have a decimal point and an
    exponent, and are rounded half away from zero.
    """
    text = column.raw
    if column.is_integer:
        return f"IF({_full_match_sql(text, _INTEGER)}, try_cast(try_cast({text} AS bigint) AS {column.type}), NULL)"
    # The decimal cast treats 0e99 as an overflow and would compute a billion digits for 1e-999999999.
    without_underflow = f"IF(abs(try_cast({text} AS double)) < 1e-38, '0', {text})"
    return f"""try_cast(CASE
        WHEN {_full_match_sql(text, _DECIMAL)} THEN {text}
        WHEN {_full_match_sql(text, _DECIMAL + _EXPONENT)} THEN {without_underflow}
    END AS {column.type})"""


def location_to_wkt_sql(text: str, output_col: str) -> list[str]:
    """Return select expressions that convert a GeoJSON point to WKT ``POINT (x y)``, with ``output_col`` last.

    Objects without exactly two numeric coordinates become null, and non-object text is left unchanged. The standard
    format takes a regex fast path; only other formats fall back to the JSON parser.
    """
    is_object = f"startswith({text}, '{{')"
    is_pair = r"get_json_object(_members, '$.coordinates') RLIKE r'\A\[[-\d.E]++,[-\d.E]++\]\z'"
    parsed_point = f"IF({is_pair}, concat('POINT (', {_format_coordinate_sql('_x')}, ' ', {_format_coordinate_sql('_y')}, ')'), NULL)"
    return [
        f"nullif(regexp_replace({text}, r'{_STANDARD_GEOJSON_POINT}', 'POINT ($1 $2)'), {text}) AS _usual_point",
        f"IF(_usual_point IS NULL AND {is_object} AND {is_json_sql(text)}, {text}, NULL) AS _unusual_object",
        f"{from_last_member_sql('_unusual_object', 'coordinates')} AS _members",
        "get_json_object(_members, '$.coordinates[0]') AS _x",
        "get_json_object(_members, '$.coordinates[1]') AS _y",
        f"IF({is_object}, coalesce(_usual_point, {parsed_point}), {text}) AS {output_col}",
    ]


def possible_errors(column: FactColumn) -> tuple[str, ...]:
    """Return the error reasons that apply to a column. Dates have none: an unparseable date just becomes null."""
    if column.is_number:
        return ("bad_number", "overflow")
    if column.name == KEY:
        return ("missing_key", "too_long")
    return ("too_long",) if column.limit else ()


def is_invalid_sql(column: FactColumn, typed_value: str) -> str:
    """Check a field for any of its :func:`possible_errors`, given its ``typed_value``. False or null means valid."""
    if column.is_number:
        return f"({typed_value} IS NULL AND {column.raw} != '')"
    # The byte length check is cheap and short-circuits the character count for nearly every record.
    is_too_long = f"(octet_length({typed_value}) > {column.limit} AND length({typed_value}) > {column.limit})"
    return (
        f"({is_blank_sql(column.raw)} OR {is_too_long})"
        if column.name == KEY
        else is_too_long
    )


def error_reason_sql(column: FactColumn) -> str:
    """Classify an invalid field as one of :data:`ERROR_REASONS`."""
    if column.is_number:
        pattern = _INTEGER if column.is_integer else f"{_DECIMAL}{_EXPONENT}?"
        return f"IF({_full_match_sql(column.raw, pattern)}, 'overflow', 'bad_number')"
    return (
        f"IF({is_blank_sql(column.raw)}, 'missing_key', 'too_long')"
        if column.name == KEY
        else "'too_long'"
    )


def _full_match_sql(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A\s*+{pattern}\s*+\z'"


def _format_coordinate_sql(number: str) -> str:
    """Format a number from the JSON parser, expanding scientific notation such as ``1.25E7`` to a plain decimal."""
    plain_decimal = rf"regexp_replace(string(try_cast({number} AS decimal(38,20))), r'(\.\d+?)0*\z', '$1')"
    return f"coalesce(IF(contains({number}, 'E'), {plain_decimal}, NULL), {number})"
