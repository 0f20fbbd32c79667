"""Strict JSON parsing on top of ``from_json``.

By default, ``from_json`` ignores text after the first value, returns partial results for malformed documents, reformats
fractional numbers and cannot distinguish ``12`` from ``"12"``. Each function here works around one of these limitations.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Sequence

from caskbook.functions.common import quoted_sql, string_sql

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'broken')"
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'

# Never occurs in input. When appended to the input in a JSON array, it is second only if the input is a single value.
_SENTINEL = uuid.uuid4().hex


def object_array_type(names: Iterable[str]) -> str:
    """Return the DDL type for an array of structs with a string field for each of ``names``."""
    return (
        "array<struct<"
        + ", ".join(f"{quoted_sql(name)}: string" for name in names)
        + ">>"
    )


def json_objects_sql(text: str, names: Sequence[str] = ()) -> str:
    """Parse ``text``, returning null unless it is exactly one well-formed JSON array of objects.

    Each object becomes a struct with the fields in ``names``, or a map of all its members if ``names`` is empty.
    """
    value_type = object_array_type(names) if names else "array<map<string, string>>"
    schema = string_sql(f"values array<{value_type}>, broken string")
    suffix = string_sql(
        "," + json.dumps([{names[0] if names else "seal": _SENTINEL}]) + "]}"
    )
    envelope = f"""from_json(concat('{{"values":[', {text}, {suffix}), {schema}, {_STRICT_JSON_OPTIONS})"""
    is_well_formed = f"parsed.broken IS NULL AND contains(string(get(parsed.values, 1)), '{_SENTINEL}')"
    objects = "get(parsed.values, 0)"
    validated = f"IF({is_well_formed} AND NOT exists({objects}, object -> object IS NULL), {objects}, NULL)"
    return f"transform(array({envelope}), parsed -> {validated})[0]"


def is_json_sql(text: str) -> str:
    """Check that ``text`` is exactly one valid JSON value. Unlike ``from_json``, this supports whole-stage codegen."""
    strict_strings_pattern = r'\A(?:[^"\x27]++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+\z'
    return (
        f"({text} RLIKE r'{strict_strings_pattern}' AND {_is_single_value_sql(text)})"
    )


def from_last_member_sql(text: str, member_name: str) -> str:
    """Drop the members of a well-formed JSON object that precede the last occurrence of ``member_name``.

    The object is unchanged unless that occurrence is a top-level key. With duplicate keys the last value should take
    precedence, but ``get_json_object`` returns the first.
    """
    quoted_name = string_sql(json.dumps(member_name))
    trimmed_object = (
        f"concat('{{', {quoted_name}, substring_index({text}, {quoted_name}, -1))"
    )
    return f"IF({_is_single_value_sql(trimmed_object)}, {trimmed_object}, {text})"


def has_fractional_member_sql(text: str) -> str:
    """Check cheaply for numeric members that ``from_json`` may reformat, such as ``12.50``, ``1e3`` or ``-0``."""
    return rf"""{text} RLIKE r'"\s*+:\s*+(?:-0|-?\d++[.eE])'"""


def quote_number_members_sql(text: str) -> str:
    """Quote the numeric object members in well-formed JSON to preserve their original formatting."""
    prefix_pattern = rf'\G((?:"{_STRING_CONTENT}"|[^":]++|:(?!\s*+-?\d))*+:\s*+)'
    return (
        rf"""regexp_replace({text}, r'{prefix_pattern}(-?\d[\d.eE+-]*+)', '$1"$2"')"""
    )


def tag_strings_sql(text: str, tag: str) -> str:
    """Prefix every JSON string and key with ``tag``, so strings are identifiable after all values are parsed as text."""
    return (
        f"""regexp_replace({text}, r'"({_STRING_CONTENT}(?:"|\\\\?\\z))', '"{tag}$1')"""
    )


def _is_single_value_sql(text: str) -> str:
    return f"""get_json_object(concat('[', {text}, ',"{_SENTINEL}"]'), '$[1]') = '{_SENTINEL}'"""
