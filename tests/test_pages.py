"""Tests for reading, landing and writing JSON pages. The malformed bodies are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date

import pytest

from caskbook.quality.drift import detect_schema_changes
from caskbook.quality.pages import audit_paging, check_pages
from caskbook.schema import RAW_FIELDS
from caskbook.sources.pages import (
    land_pages,
    parse_pages,
    read_extraction,
    read_landing,
)
from tests.support import make_line, page, create_pages_df, collect_rows

COMPLETE_RECORD = dict.fromkeys(RAW_FIELDS, "1")
MALFORMED_BODIES = [
    *[None, "", " ", "null", "7", '"[]"', "{}", '{"error": true}', "<html>busy</html>"],
    *["[1]", "[null]", "[[]]", '[{}, "x"]', '[""]', "[{}, []]"],
    *[
        '[{"store": "1"}',
        '[{"store": "1"}, {"sto',
        "[{}] x",
        "[{}],[{}]",
        "[{}]]",
        "[{},]",
    ],
    *[
        "[{'store': '1'}]",
        '[{"store": NaN}]',
        '[{"store": 01}]',
        '[{"store": "a\nb"}]',
        '[{"other": tru}]',
    ],
    *["[{}],[{}]]}", '[{}]],"complete":true}', '[{}]],"other":[1', "\ufeff[{}]"],
]


def parse_with_spark(
    spark, bodies, fields=("store", "name")
) -> list[list[tuple] | None]:
    parsed_df = parse_pages(
        create_pages_df(
            spark, *(page(page_id, body) for page_id, body in enumerate(bodies))
        ),
        fields,
    )
    return [
        row.records and [tuple(record) for record in row.records]
        for row in parsed_df.orderBy("page_id").collect()
    ]


def parse_with_python(body: str) -> list[tuple] | None:
    try:
        records = json.loads(body, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(records, list) or not all(
        isinstance(record, dict) for record in records
    ):
        return None
    values = [(record.get("store"), record.get("name")) for record in records]
    return [
        tuple(json.dumps(value) if isinstance(value, bool) else value for value in pair)
        for pair in values
    ]


def test_parses_only_well_formed_arrays_of_objects(spark):
    assert dict(
        zip(MALFORMED_BODIES, parse_with_spark(spark, MALFORMED_BODIES))
    ) == dict.fromkeys(MALFORMED_BODIES)
    assert parse_with_spark(spark, ["[]", " [\n] ", "[{}]"]) == [[], [], [(None, None)]]


def test_values_are_parsed_as_strings(spark):
    cases = {
        r'[{"store": "a\"b\\\né🍷", "name": ""}]': ('a"b\\\né\U0001f377', ""),
        '[{"store": 12.50, "name": true}]': ("12.50", "true"),
        '[{"store" : 1e3, "name":-0}]': ("1e3", "-0"),
        '[{"store": 123456789012345678901234567890, "name": null}]': (
            "123456789012345678901234567890",
            None,
        ),
        r'[{"store": "x\": 1.50", "name": 2.0}]': ('x": 1.50', "2.0"),
        '[{"store": {"at": [1, 2], "size": 2.5}, "name": 0.10}]': (
            '{"at":[1,2],"size":2.5}',
            "0.10",
        ),
        '[{"store": "first", "Name": "other", "store": "last"}]': ("last", None),
        '[{"store": "first", "store": null, "broken": "x", "value": []}]': (None, None),
    }
    assert parse_with_spark(spark, cases) == [[record] for record in cases.values()]


def test_parser_matches_python_on_fuzzed_bodies(spark):
    rng = random.Random(0)
    body = '[{"store": "a\\"b", "x": [1, {}], "name": 12.50},\n {"name": "c: 1", "store": true}]'

    def mutate_body() -> str:
        position = rng.randrange(len(body))
        return (
            body[:position]
            + rng.choice(["", *'",:}] \\0.e-'])
            + body[position + rng.randrange(2) :]
        )

    bodies = sorted(
        {mutate_body() for _ in range(1_500)} | {body[:end] for end in range(len(body))}
    )
    assert dict(zip(bodies, parse_with_spark(spark, bodies))) == {
        body: parse_with_python(body) for body in bodies
    }


def test_multi_megabyte_page_is_fully_parsed(spark):
    records = [{"store": 'q"' * 100, "name": str(i)} for i in range(10_000)] + [
        {"name": 1.5}
    ]
    (parsed,) = parse_with_spark(spark, [records])
    assert (len(parsed), parsed[-2], parsed[-1]) == (
        10_001,
        ('q"' * 100, "9999"),
        (None, "1.5"),
    )


def test_landing_round_trip_preserves_pages(spark):
    pages_df = create_pages_df(
        spark,
        *(
            page(page_id, body)
            for page_id, body in enumerate([*MALFORMED_BODIES, '[\r\n{"a":"\u2028"}]'])
        ),
    )
    assert collect_rows(read_landing(spark, land_pages(pages_df))) == collect_rows(
        pages_df
    )


def test_check_pages_reports_counts_and_status(spark):
    bodies = [
        [],
        [make_line(" ")],
        [make_line("A", "2019-1-7"), make_line("B", None)],
        [make_line("", "2019-02-01"), make_line(None)],
        "[{",
    ]
    checked_df = check_pages(
        create_pages_df(
            spark, *(page(page_id, body) for page_id, body in enumerate(bodies))
        )
    )
    assert [row[2:] for row in collect_rows(checked_df)] == [
        (0, 0, 0, "passed"),
        (1, 0, 0, "passed"),
        (2, 0, 2, "warned"),
        (2, 2, 1, "rejected"),
        (None, None, None, "unreadable"),
    ]


def test_paging_audit_uses_latest_copy_of_each_page(spark):
    pages_df = create_pages_df(
        spark,
        page(1, "cut off", page_no=1, page_limit=2),
        page(2, [make_line("A"), make_line("A")], page_no=1, page_limit=2),
        page(3, [make_line("B")], page_no=2, page_limit=2),
        page(4, [make_line("A"), make_line("")], pull_id=2, page_no=1, page_limit=2),
        page(5, [make_line("A"), make_line("")], pull_id=2, page_no=4, page_limit=2),
    )
    assert collect_rows(audit_paging(pages_df)) == [
        (1, 2, 1, 0, 0, 3, 0, True, True),
        (2, 2, 0, 0, 2, 4, 1, False, False),
    ]


def test_reports_schema_changes_and_action_per_pull(spark):
    pulls = [
        [COMPLETE_RECORD | {"store_location": {"coordinates": [1, 2]}, "unseen": None}],
        [COMPLETE_RECORD | {"promo": "x"}, COMPLETE_RECORD | {"promo": 1}],
        [COMPLETE_RECORD | {"city": None}],
        [COMPLETE_RECORD | {"city": None, "City": "x"}],
        [COMPLETE_RECORD | {"pack": 6, "name": '{"a": 1}'}, COMPLETE_RECORD],
        [],
        *MALFORMED_BODIES,
    ]
    assert collect_rows(
        detect_schema_changes(
            create_pages_df(
                spark, *(page(n, body, pull_id=n) for n, body in enumerate(pulls))
            )
        )
    ) == [
        (1, "promo", "added", 2, "add"),
        (2, "city", "removed", 0, "none"),
        (3, "City", "added", 1, "halt"),
        (3, "city", "removed", 0, "halt"),
        (4, "pack", "retyped", 1, "halt"),
    ]


@pytest.mark.parametrize(
    ("file_name", "body", "complaint"),
    [
        ("page-2.json", '[{"store": "1"}', "page 2 is not a JSON array"),
        ("notes.json", "[{}]", "no page number"),
    ],
)
def test_read_extraction_fails_on_invalid_file(
    spark, tmp_path, file_name, body, complaint
):
    (tmp_path / "page-1.json").write_text("[{}]")
    (tmp_path / file_name).write_text(body)
    with pytest.raises(Exception, match=complaint):
        read_extraction(spark, str(tmp_path)).collect()
