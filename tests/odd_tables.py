"""Small tables covering every known data quality issue in the source. All rows, valid or corrupt, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from tests.support import make_source_records, page

_SPELLINGS = [
    "Corner Cellar",
    "corner cellar",
    "Corner Cellar ",
    "Stra\u00dfe",
    "STRASSE",
]
_NAMES = [*_SPELLINGS, 'The "Tap",\nAnnex', "\U0001f377", "\uffee", "", None]
_AMOUNTS = ["12.50", "12.50", "25.00", "0.00", "-3.30", "99999999.99", None]
_ODD_BODIES = [
    None,
    "",
    "[]",
    " [ ] ",
    "null",
    '{"error": true}',
    "[1]",
    "[null]",
    '[{"store": "7"}',
    "[{}] x",
]
_POINTS = [
    "POINT (-93.6 41.6)",
    "POINT (-93.605 41.603)",
    "POINT (-93.61 41.609)",
    "POINT (-93.7 41.7)",
    "POINT (179.999 10)",
    "POINT (-179.999 10)",
    "POINT (0 89.999)",
    "POINT (181 0)",
    "POINT (1e1 2)",
    "behind the mill",
    None,
]
_RAW_POINTS = [
    '{"type":"Point","coordinates":[-93.60,41.600]}',
    '{"coordinates": [-93, 41.0], "type": "Point"}',
    '{ "type" : "Other",\n "coordinates" : [ 100 , 0.5 ] }',
    '{"coordinates":[1,2,3]}',
    '{"coordinates":["1","2"]}',
    '{"coordinates":[1,2]',
    "{}",
    "",
    *_POINTS[-3:],
]
_ODD_DATES = [
    "2019-4-2",
    "2019-04-2",
    "2019-02-30",
    "2019-4-2T00:00",
    "garbage",
    "",
    None,
    "1970-01-01",
    "2099-12-31",
]
_INVALID_FIELD_OVERRIDES = [
    {"invoice_line_no": None},
    {"invoice_line_no": ""},
    {"invoice_line_no": "K" * 51},
    {"sale_bottles": "12.0"},
    {"sale_dollars": "NaN", "pack": " "},
    {"sale_dollars": "1,204.00"},
    {"sale_liters": "99999999.995"},
    {"store": "\u00e9" * 21},
    {"store_location": "x" * 256},
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for all five tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "invoice_facts": _generate_facts(rng),
        "source_records": _generate_source_records(rng),
        "landed_pages": _generate_pages(rng),
        "load_runs": _generate_runs(rng),
        "load_marks": [
            {
                "feed_name": "wholesale_daily",
                "last_loaded_date": "2019-03-31",
                "records_loaded": 7,
            },
            {"feed_name": "Wholesale_Daily", "last_loaded_date": "2099-01-01"},
            {"feed_name": "ancient", "last_loaded_date": "1969-12-01"},
            {"feed_name": "unmarked"},
        ],
    }


def _random_date(rng: random.Random) -> date:
    start = rng.choice(
        [
            date(2018, 2, 1),
            date(2018, 12, 29),
            date(2019, 2, 20),
            date(2019, 3, 25),
            date(2019, 4, 1),
        ]
    )
    return start + timedelta(days=rng.randrange(12))


def _random_key(rng: random.Random) -> str:
    return (
        rng.choice("WWWWw")
        + f"{rng.randrange(100, 170)}-{rng.randrange(4)}"
        + rng.choice(["", "", "", " "])
    )


def _generate_facts(rng: random.Random) -> list[dict]:
    rows = []
    for invoice in range(150):
        store = rng.randrange(14)
        invoice_fields = {
            "sale_date": (
                _random_date(rng)
                if invoice % 9
                else rng.choice([None, date(1970, 1, 1), date(2099, 12, 31)])
            ),
            "store_number": [None, "", " "][store] if store < 3 else str(store * 7),
            "store_location": _POINTS[(store + (rng.random() < 0.05)) % len(_POINTS)],
            "address": rng.choice(
                [f"{store // 2} Mill Rd", f" {store // 2} MILL RD ", "", None]
            ),
            "zip_code": rng.choice([f"5{store % 3}", "", None]),
        }
        for line_no in range(rng.randrange(1, 8)):
            text_fields = (
                "store_name",
                "city",
                "county",
                "category_name",
                "vendor_name",
                "item_description",
            )
            code_fields = ("county_number", "category", "vendor_number")
            price_fields = ("state_bottle_cost", "state_bottle_retail")
            amount_fields = (
                *price_fields,
                "sale_dollars",
                "volume_sold_liters",
                "volume_sold_gallons",
            )
            rows.append(
                {
                    "invoice_item_number": f"W{invoice}-{line_no}",
                    **invoice_fields,
                    **{name: rng.choice(_NAMES) for name in text_fields},
                    **{
                        name: rng.choice(["1", "01", "2", "", None])
                        for name in code_fields
                    },
                    **{name: rng.choice(_AMOUNTS) for name in amount_fields},
                    "item_number": rng.choice([*"AAABBBCCDDEFGHIJKLa", "", None]),
                    "pack": rng.choice([6, 0, None]),
                    "bottle_volume_ml": rng.choice([750, 9_999_999_999, None]),
                    "bottles_sold": rng.choice([1, 2, 12, 0, -1, 9_999_999_999, None]),
                    "_loaded_at": datetime(
                        2019, 4, rng.randrange(1, 4), 23, 59, 59, 999_999
                    ),
                }
            )
    duplicate_rows = [
        row | {"invoice_item_number": "X-" + row["invoice_item_number"]}
        for row in rows[:30]
    ]
    irregular_key_rows = [
        rows[40] | {"invoice_item_number": key}
        for key in ["plain", "-1", "w1-0", "W1-0 ", "W1-", ""]
    ]
    spike_rows = [
        rows[50]
        | {"invoice_item_number": f"S-{line_no}", "sale_date": date(2019, 3, 4)}
        for line_no in range(90)
    ]
    return rows + duplicate_rows + irregular_key_rows + spike_rows


def _generate_invoice_line(rng: random.Random) -> dict:
    text_fields = (
        "name",
        "address",
        "city",
        "county",
        "category_name",
        "vendor_name",
        "im_desc",
    )
    code_fields = (
        "store",
        "zipcode",
        "county_number",
        "category",
        "vendor_no",
        "itemno",
    )
    integer_fields = ("pack", "bottle_volume_ml", "sale_bottles")
    amount_fields = (
        "state_bottle_cost",
        "state_bottle_retail",
        "sale_liters",
        "sale_gallons",
    )
    return {
        "invoice_line_no": "W1-0" if rng.random() < 0.2 else _random_key(rng),
        "date": (
            f"{_random_date(rng)}T00:00:00.000"
            if rng.random() < 0.85
            else rng.choice(_ODD_DATES)
        ),
        "store_location": rng.choice(_RAW_POINTS),
        **{name: rng.choice(_NAMES) for name in text_fields},
        **{
            name: rng.choice(["1", "21", "A", "\u00e9" * 20, "", None])
            for name in code_fields
        },
        **{
            name: rng.choice(["12", " +012\t", "-1", "", None])
            for name in integer_fields
        },
        **{
            name: rng.choice(
                ["12.5", "12.50", "1.25e1", "-12.345", ".5", "5.", "", None]
            )
            for name in amount_fields
        },
        "sale_dollars": rng.choice(
            ["12.5", "12.495", "25", "0", "-3.3"] * 8 + ["", None]
        ),
    }


def _generate_source_records(rng: random.Random) -> list[dict]:
    lines = []
    for _ in range(500):
        lines += [_generate_invoice_line(rng)] * rng.choice([1, 1, 2])
    lines += [
        _generate_invoice_line(rng) | {"date": "2020-01-15"} | override
        for override in _INVALID_FIELD_OVERRIDES
    ] + [{}]
    rng.shuffle(lines)

    def add_ingestion_metadata(row: dict) -> dict:
        landed_at = datetime(2019, 4, 1) + timedelta(
            microseconds=rng.randrange(3 * 10**11)
        )
        return row | {"run_id": rng.randrange(1, 45), "landed_at": landed_at}

    spike_rows = [
        _generate_invoice_line(rng)
        | {"invoice_line_no": f"V-{n}", "date": "2019-04-14", "run_id": 50}
        for n in range(150)
    ]
    return make_source_records(
        [*map(add_ingestion_metadata, lines), *spike_rows], first_id=2**40
    )


def _generate_pages(rng: random.Random) -> list[dict]:
    drift_by_pull_id = {
        2: lambda row: row | {"promo": rng.choice(["spring", "", None])},
        3: lambda row: row
        | {"Promo": rng.choice([7, True, None]), "sale_date": "soon", "a.b c`d": "odd"},
        4: lambda row: row | {"pack": 12},
        5: lambda row: {
            name.replace("city", "town"): value for name, value in row.items()
        },
        6: lambda row: row | {"county": None},
        7: lambda row: row | rng.choice([{}] * 40 + _INVALID_FIELD_OVERRIDES),
        8: lambda row: row
        | {"store_location": {"type": "Point", "coordinates": [-93.5, 41]}},
    }
    pages = []
    for page_id in range(1, 90):
        pull_id = rng.randrange(1, 16)
        records = [
            drift_by_pull_id.get(pull_id, dict)(_generate_invoice_line(rng))
            for _ in range(rng.randrange(1, 7))
        ]
        body = json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=page_id % 2 == 0
        )
        if pull_id > 10 and rng.random() < 0.5:
            body = rng.choice(_ODD_BODIES)
        request = {
            "since_date": "2019-02-01",
            "until_date": rng.choice(["2019-04-30", "2199-01-01"]),
            "fetched_at": datetime(2019, 5, 1)
            + timedelta(microseconds=rng.randrange(10**11)),
            "page_no": rng.randrange(1, 6),
            "page_limit": 4,
        }
        pages.append(page(page_id, body, pull_id, **request))
    return [*pages, page(90, [_generate_invoice_line(rng)], pull_id=16, page_no=1)]


def _generate_runs(rng: random.Random) -> list[dict]:
    def random_date_bound() -> date | None:
        return rng.choice([None, None, None, _random_date(rng), date(2011, 6, 1)])

    return [
        {
            "run_id": run_id,
            "feed_name": rng.choice(
                ["wholesale_daily"] * 4
                + ["Wholesale_Daily", "ancient", "unmarked", "unknown"]
            ),
            "started_at": datetime(2019, 4, 1, 6) + timedelta(hours=9 * run_id),
            "since_arg": random_date_bound(),
            "until_arg": random_date_bound(),
        }
        for run_id in range(3, 90)
    ]
