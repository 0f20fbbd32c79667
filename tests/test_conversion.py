"""Tests for casting raw strings to typed values and reporting validation errors. All corrupt values are synthetic."""

from __future__ import annotations

import random
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest

from caskbook.operators.normalize import convert, invalid_records, valid_records
from caskbook.schema import FACT_COLUMNS
from tests.support import make_line, create_records_df, collect_rows, setting

DATE_CASES = {
    "2019-04-01T00:00:00.000": "2019-04-01",
    "2019-04-01 and more": "2019-04-01",
    "2019-1-7": "2019-01-07",
    "2020-02-29": "2020-02-29",
    "0001-01-01": "0001-01-01",
    "9999-12-31": "9999-12-31",
    **dict.fromkeys(
        [
            "2019-02-29",
            "2019-13-01",
            "0000-01-01",
            "2019-1-7T00:00",
            " 2019-1-7",
            "2019-1-7\n",
        ]
    ),
    **dict.fromkeys(
        [
            "2019",
            "2019-04",
            "19-04-01",
            "+2019-4-1",
            "04/01/2019",
            "\u0662019-04-01",
            "",
            None,
        ]
    ),
}
INTEGER_CASES = {
    "12": "12",
    " +012\t": "12",
    "\x0b7\f": "7",
    "-0": "0",
    "0" * 60 + "5": "5",
    "9999999999": "9999999999",
}
AMOUNT_CASES = {
    "12.345": "12.35",
    "-12.345": "-12.35",
    "1.005": "1.01",
    ".5": "0.50",
    "5.": "5.00",
    "5.e1": "50.00",
    "\r\n+1E3 ": "1000.00",
    "39852e-2": "398.52",
    "-0.004": "0.00",
    "0.00" + "4" + "9" * 60: "0.00",
    "0e99": "0.00",
    "1e-999999999": "0.00",
    "9999999999.994": "9999999999.99",
}
LOCATION_CASES = {
    '{"type":"Point","coordinates":[-93.60,41.600]}': "POINT (-93.6 41.6)",
    '{"coordinates": [-100, 41.00], "type": "Point"}': "POINT (-100 41.0)",
    '{ "type" : "Other",\n "coordinates" : [ 100 , 0.050 ] } ': "POINT (100 0.05)",
    '{"coordinates" : [12345678.50, 0.001]}': "POINT (12345678.5 0.001)",
    '{"coordinates":[1,2],"coordinates":[3,4]}': "POINT (3 4)",
    '{"coordinates":[1,2],"coordinates":null}': None,
    '{"coordinates":[1,2],"was":{"coordinates":[3,4]}}': "POINT (1 2)",
    '{"coordinates":[1,2],"was":[{"coordinates":[3,4]},5]}': "POINT (1 2)",
    '{"coordinates":[1,2],"kind":"coordinates"}': "POINT (1 2)",
    '{"coordinates":[' + "7" * 245 + ",2]}": "POINT (" + "7" * 245 + " 2)",
    '{"coordinates" : [' + "7" * 150 + ",2]}": "POINT (" + "7" * 150 + " 2)",
    '{"note":"it\'s here","coordinates":[1,2]}': "POINT (1 2)",
    **dict.fromkeys(
        [
            '{"coordinates":[1,2,3]}',
            '{"coordinates":[1]}',
            '{"coordinates":[[1,2]]}',
            "{}",
        ]
    ),
    **dict.fromkeys(
        [
            '{"coordinates":["1","2"]}',
            '{"coordinates":[1,null]}',
            '{"coordinates":[true,2]}',
        ]
    ),
    **dict.fromkeys(
        [
            '{"coordinates":"[1,2]"}',
            '{"Coordinates":[1,2]}',
            '{"at":{"coordinates":[1,2]}}',
        ]
    ),
    **dict.fromkeys(
        ['{"coordinates":[1,2]', '{"coordinates":[1,2]} x', "{'coordinates':[1,2]}"]
    ),
    **dict.fromkeys(
        ['{"coordinates":[01,2]}', '{"coordinates":[00,2]}', '{"coordinates":[1.,2]}']
    ),
    **dict.fromkeys(['{"coordinates":[1,2]}]', '{"coordinates":[1,2]},0]']),
    **{
        text: text
        for text in ["POINT (1.50 2)", ' {"coordinates":[1,2]}', "[1,2]", "", None]
    },
}
INVALID_FIELD_CASES = [
    ("invoice_line_no", None, "missing_key"),
    ("invoice_line_no", "", "missing_key"),
    ("invoice_line_no", "K" * 51, "too_long"),
    ("store_location", "x" * 256, "too_long"),
    *(
        ("store_location", '{"coordinates":[' + "7" * digits + ",2]}", "too_long")
        for digits in (246, 300, 2_000)
    ),
    ("store_location", '{"coordinates" : [' + "7" * 400 + ",2]}", "too_long"),
    *(
        ("pack", text, "bad_number")
        for text in ["12.0", "1e1", " ", "1_000", "+", "\u0661", "1\x00", "\u00a01"]
    ),
    *(("pack", text, "overflow") for text in ["10000000000", "-" + "9" * 50]),
    *(
        ("sale_dollars", text, "bad_number")
        for text in ["NaN", "Infinity", "1,204.00", "$4", ".", "1e", "0x1", "1d"]
    ),
    *(
        ("sale_dollars", text, "overflow")
        for text in ["9999999999.995", "1e10", "1e999999999", "1e99999999999"]
    ),
]


def convert_field_values(spark, field: str, column: str, raw_values) -> dict:
    raw_df = create_records_df(
        spark, *(make_line("K") | {field: text} for text in raw_values)
    )
    return dict(collect_rows(valid_records(raw_df, f"{field} AS text"), "text", column))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("field", "column", "expected"),
    [
        ("date", "sale_date", DATE_CASES),
        ("sale_bottles", "bottles_sold", INTEGER_CASES | {"": None, None: None}),
        ("sale_dollars", "sale_dollars", AMOUNT_CASES | {"": None, None: None}),
        ("store_location", "store_location", LOCATION_CASES),
        (
            "name",
            "store_name",
            {text: text for text in [" Mixed Case ", "", 'a"\n', None]},
        ),
    ],
)
def test_converts_raw_strings_to_typed_values(spark, ansi, field, column, expected):
    with setting(spark, "spark.sql.ansi.enabled", ansi):
        assert convert_field_values(spark, field, column, expected) == expected


def test_validation_errors_report_field_raw_value_and_reason(spark):
    raw_df = create_records_df(
        spark,
        *(make_line("K") | {field: text} for field, text, _ in INVALID_FIELD_CASES),
    )
    errors_df = invalid_records(raw_df).selectExpr("record_id", "inline(faults)")
    assert [
        row[1:]
        for row in collect_rows(
            errors_df, "record_id", "field_name", "raw_value", "reason"
        )
    ] == INVALID_FIELD_CASES


def test_record_can_have_multiple_validation_errors(spark):
    (record,) = invalid_records(
        create_records_df(spark, make_line("", dollars="x", pack="y"))
    ).collect()
    assert [error.field_name for error in record.faults] == [
        "invoice_line_no",
        "pack",
        "sale_dollars",
    ]


def test_length_limits_count_code_points(spark):
    limited_columns = [column for column in FACT_COLUMNS if column.limit]
    lines = [
        make_line("K") | {column.raw: "\U0001f377" * (column.limit + extra)}
        for column in limited_columns
        for extra in (0, 1)
    ]
    validation_results = collect_rows(
        convert(create_records_df(spark, *lines), "record_id"), "record_id", "is_valid"
    )
    assert [is_valid for _, is_valid in validation_results] == [True, False] * len(
        limited_columns
    )


def test_location_length_is_checked_after_conversion(spark):
    padded_json = '{"coordinates":[1,2]' + " " * 300 + "}"
    assert convert_field_values(
        spark, "store_location", "store_location", [padded_json]
    ) == {padded_json: "POINT (1 2)"}


def test_number_parsing_matches_python_decimal_on_random_input(spark):
    rng = random.Random(0)
    raw_values = {
        "".join(rng.choices("00145599..e-+ ", k=rng.randrange(1, 9)))
        for _ in range(8_000)
    }
    numbers = {
        text: Decimal(text)
        for text in raw_values
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)? *", text)
    }
    expected = {
        text: str(number.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0)
        for text, number in numbers.items()
        if number.copy_abs() < Decimal("99999999.995")
    }
    assert (
        convert_field_values(spark, "sale_liters", "volume_sold_liters", raw_values)
        == expected
    )
