"""Registry of jobs and their reference SQL queries.

A job is a public function in a package's ``jobs`` module or in ``plans.drills``. It takes a SparkSession and a
directory of tables and returns a DataFrame.

The reference queries are stored in each package's ``sql`` directory, one file per job, in the DuckDB dialect. They
favour clarity over scalability and read the five input tables as views. The tests compare each job's output with its
reference query. A ``{{name}}`` placeholder expands to the shared fragment ``operators/sql/name.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from caskbook.models import jobs as model_jobs
from caskbook.plans import drills
from caskbook.plans import jobs as load_jobs
from caskbook.quality import jobs as quality_jobs
from caskbook.reports import jobs as report_jobs
from caskbook.sources import jobs as input_jobs
from caskbook.streaming import jobs as stream_jobs

Job = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (
    load_jobs,
    drills,
    input_jobs,
    quality_jobs,
    report_jobs,
    stream_jobs,
    model_jobs,
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order and then definition order."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(job: Job) -> str | None:
    """Return the reference query for ``job`` with its default arguments, or None if it has no SQL equivalent."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0])
        / "sql"
        / f"{job.__name__}.sql"
    )
    return (
        _expand_sql_template(sql_file.read_text(encoding="utf-8"))
        if sql_file.is_file()
        else None
    )


def _expand_sql_template(sql: str) -> str:
    def load_fragment(match: re.Match) -> str:
        return _expand_sql_template(
            (
                resources.files("caskbook.operators") / "sql" / f"{match[1]}.sql"
            ).read_text(encoding="utf-8")
        )

    return re.sub(r"\{\{(\w+)\}\}", load_fragment, sql).strip()
