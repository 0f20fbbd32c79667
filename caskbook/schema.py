"""Column definitions for the invoice fact table and schemas for its supporting tables."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class FactColumn:
    """A fact table column and the raw source field it maps from.

    ``limit`` is the maximum string length in code points. An ``amendable`` column is updated by later records
    for the same invoice line; all other columns are insert-only and keep their initial value.
    """

    name: str
    raw: str
    type: str
    limit: int | None = None
    amendable: bool = False

    @property
    def is_number(self) -> bool:
        return self.type.startswith("decimal")

    @property
    def is_integer(self) -> bool:
        return self.type.endswith(",0)")


# Source field mapping and declared type for each column, in table order.
FACT_COLUMNS = (
    FactColumn("invoice_item_number", "invoice_line_no", "string", limit=50),
    FactColumn("sale_date", "date", "date", amendable=True),
    FactColumn("store_number", "store", "string", limit=20),
    FactColumn("store_name", "name", "string", limit=255, amendable=True),
    FactColumn("address", "address", "string", limit=500),
    FactColumn("city", "city", "string", limit=100),
    FactColumn("zip_code", "zipcode", "string", limit=20),
    FactColumn("store_location", "store_location", "string", limit=255),
    FactColumn("county_number", "county_number", "string", limit=20),
    FactColumn("county", "county", "string", limit=100),
    FactColumn("category", "category", "string", limit=20),
    FactColumn("category_name", "category_name", "string", limit=255),
    FactColumn("vendor_number", "vendor_no", "string", limit=20),
    FactColumn("vendor_name", "vendor_name", "string", limit=255),
    FactColumn("item_number", "itemno", "string", limit=20),
    FactColumn("item_description", "im_desc", "string", limit=500),
    FactColumn("pack", "pack", "decimal(10,0)"),
    FactColumn("bottle_volume_ml", "bottle_volume_ml", "decimal(10,0)"),
    FactColumn("state_bottle_cost", "state_bottle_cost", "decimal(10,2)"),
    FactColumn("state_bottle_retail", "state_bottle_retail", "decimal(10,2)"),
    FactColumn("bottles_sold", "sale_bottles", "decimal(10,0)", amendable=True),
    FactColumn("sale_dollars", "sale_dollars", "decimal(12,2)", amendable=True),
    FactColumn("volume_sold_liters", "sale_liters", "decimal(10,2)", amendable=True),
    FactColumn("volume_sold_gallons", "sale_gallons", "decimal(10,2)", amendable=True),
)

KEY = "invoice_item_number"
RAW_KEY = "invoice_line_no"
LOADED_AT = "_loaded_at"

FACT_NAMES = tuple(column.name for column in FACT_COLUMNS)
RAW_FIELDS = tuple(column.raw for column in FACT_COLUMNS)
UPDATABLE_COLUMNS = tuple(column.name for column in FACT_COLUMNS if column.amendable)
INSERT_ONLY_COLUMNS = tuple(
    name for name in FACT_NAMES if name != KEY and name not in UPDATABLE_COLUMNS
)

FACT_SCHEMA = ", ".join(
    [
        *(f"{column.name} {column.type}" for column in FACT_COLUMNS),
        f"{LOADED_AT} timestamp_ntz",
    ]
)
RAW_SCHEMA = ", ".join(f"{field} string" for field in RAW_FIELDS)
RECORD_SCHEMA = (
    f"record_id bigint, run_id bigint, landed_at timestamp_ntz, {RAW_SCHEMA}"
)
PAGE_SCHEMA = (
    "page_id bigint, pull_id bigint, page_no int, page_limit int, "
    "since_date date, until_date date, fetched_at timestamp_ntz, body string"
)
RUN_SCHEMA = "run_id bigint, feed_name string, started_at timestamp_ntz, since_arg date, until_arg date"
WATERMARK_SCHEMA = "feed_name string, last_loaded_date date, last_run_at timestamp_ntz, records_loaded decimal(10,0)"
