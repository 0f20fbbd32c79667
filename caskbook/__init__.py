"""Incremental loading and analysis of wholesale invoice lines on Spark."""

from caskbook.operators.window import DateWindow
from caskbook.plans.history import load_history
from caskbook.plans.load import (
    LoadError,
    LoadRequest,
    RunSummary,
    backfill,
    load_from_api,
    run_load,
)
from caskbook.plans.reload import reload_facts
from caskbook.plans.repair import repair
from caskbook.plans.schedule import warehouse_status
from caskbook.plans.warehouse import Warehouse
from caskbook.session import build_session
from caskbook.sources.api import PagedApi
from caskbook.sources.export import read_export
from caskbook.sources.pages import read_extraction
from caskbook.sources.tables import read_records

__all__ = [
    "DateWindow",
    "LoadError",
    "LoadRequest",
    "PagedApi",
    "RunSummary",
    "Warehouse",
    "backfill",
    "build_session",
    "load_from_api",
    "load_history",
    "read_export",
    "read_extraction",
    "read_records",
    "reload_facts",
    "repair",
    "run_load",
    "warehouse_status",
]
