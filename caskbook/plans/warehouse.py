"""Storage for a sales feed: a fact table partitioned by month, a watermark table, and the views over them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskbook.defaults import FEED
from caskbook.functions.common import month_start, quoted_sql
from caskbook.operators.joins import with_join_hint
from caskbook.operators.marks import get_watermark
from caskbook.operators.summary import CATEGORY_SALES, DAILY_SALES
from caskbook.operators.window import DateWindow
from caskbook.reports.views import VIEW_QUERIES, replace_view
from caskbook.schema import FACT_SCHEMA, KEY, WATERMARK_SCHEMA
from caskbook.session import tuned_for_wide_rows
from caskbook.sources.scratch import Scratch
from caskbook.sources.store import Snapshot, Store, Transaction
from caskbook.sources.tables import table_path

FACTS = "invoice_facts"
WATERMARKS = "load_marks"
QUARANTINE = "quarantine"
DAILY_SUMMARY = "daily_summary"
CATEGORY_SUMMARY = "category_summary"

SUMMARIES = {DAILY_SUMMARY: DAILY_SALES, CATEGORY_SUMMARY: CATEGORY_SALES}
_SCHEMAS = {FACTS: FACT_SCHEMA, WATERMARKS: WATERMARK_SCHEMA}
_MONTH_COLUMN = "sale_month"
_NAMESPACES = "published_namespaces"

# Minimum number of rows a month needs, within roughly one task's input, to be written as a separate file.
MIN_FILE_ROWS = 25_000
_ROWS_PER_TASK = 500_000


class Warehouse(Store):
    """A store for a fact table and its watermarks. Both tables read as empty before setup.

    Every commit also replaces the views, in the session and in all published namespaces.
    """

    @classmethod
    def branched_from(cls, spark: SparkSession, data_dir: str) -> Warehouse:
        """Create a warehouse as a zero-copy clone of the tables in ``data_dir``, which is never written to."""
        warehouse = cls.fresh(spark)
        source_snapshot = Store(spark, data_dir).snapshot()
        with Store(spark, warehouse.root, sole_writer=True).begin() as transaction:
            for name, schema in _SCHEMAS.items():
                if name in source_snapshot:
                    transaction.branch(name, source_snapshot)
                else:
                    transaction.adopt(name, table_path(data_dir, name), schema)
        return warehouse

    def begin(self) -> Transaction:
        """Start a transaction, creating the fact and watermark tables in it if they are missing."""
        transaction = super().begin()
        for name, schema in _SCHEMAS.items():
            transaction.create(name, schema)
        return transaction

    def set_up(self) -> None:
        """Create any missing tables and replace the views. This operation is idempotent."""
        if all(name in self.snapshot() for name in _SCHEMAS):
            self.after_commit()
        else:
            self.begin().commit()

    def after_commit(self) -> None:
        self.replace_views()
        snapshot = self.begin()
        for namespace in snapshot.properties.get(_NAMESPACES, []):
            self._replace_views_in(namespace, snapshot)

    def replace_views(self) -> None:
        """Point this session's views at the current snapshot: the two reports, and ``v_<table>`` for both tables."""
        snapshot = self.begin()
        for name in _SCHEMAS:
            snapshot.read(name).createOrReplaceTempView(f"v_{name}")
        for name in VIEW_QUERIES:
            replace_view(snapshot.read(FACTS), name)

    def publish(self, namespace: str) -> None:
        """Publish tables and reports as catalog views, refreshed on every commit. Create the namespace if needed."""
        with self.begin() as transaction:
            self._replace_views_in(namespace, transaction)
            transaction.properties[_NAMESPACES] = sorted(
                {namespace, *transaction.properties.get(_NAMESPACES, [])}
            )
        self.replace_views()

    def _replace_views_in(self, namespace: str, snapshot: Snapshot) -> None:
        prefix = quoted_sql(namespace)
        queries = {name: _scan_sql(snapshot, name) for name in _SCHEMAS}
        queries |= {
            name: query.format(facts=f"{prefix}.{FACTS}")
            for name, query in VIEW_QUERIES.items()
        }
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {prefix} LOCATION :root",
            {"root": f"{self.root}/_catalog"},
        )
        for name, query in queries.items():
            self.spark.sql(f"CREATE OR REPLACE VIEW {prefix}.{name} AS {query}")

    def facts(self, window: DateWindow | None = None) -> DataFrame:
        """Read the current fact table, optionally filtered to a date window."""
        return read_facts(self.begin(), window)

    def marks(self) -> DataFrame:
        return self.begin().read(WATERMARKS)

    def mark(self, feed: str = FEED) -> date | None:
        return get_watermark(self.marks(), feed)

    def cluster(self) -> None:
        """Recluster the whole fact table by month. Regular loads recluster only the files they change."""
        with self.begin() as transaction:
            write_facts(transaction, transaction.read(FACTS))

    def keep_summary(self, name: str) -> None:
        """Materialize one of :data:`SUMMARIES`. Every later merge updates it in the same commit."""
        with self.begin() as transaction:
            transaction.replace(name, SUMMARIES[name].build(transaction.read(FACTS)))


def read_facts(snapshot: Snapshot, window: DateWindow | None = None) -> DataFrame:
    """Read a snapshot's fact table, optionally filtered to a date window. Partitions are pruned before file listing."""
    if window is None:
        return snapshot.read(FACTS)
    months = {month.isoformat() for month in window.months()}
    return snapshot.read(FACTS, months).filter(window.holds(F.col("sale_date")))


def write_facts(transaction: Transaction, facts_df: DataFrame) -> None:
    """Overwrite the whole fact table."""
    transaction.replace(FACTS, _cluster_by_date(facts_df), partition_by=_MONTH_COLUMN)


def import_facts(transaction: Transaction, facts_df: DataFrame) -> None:
    """Like :func:`write_facts`, but shuffle only the rows that are not already clustered by month."""
    spark = facts_df.sparkSession
    with Scratch(spark) as scratch, tuned_for_wide_rows(spark):
        group_id = F.xxhash64(
            "_metadata.file_path",
            F.expr(f"_metadata.row_index DIV {_ROWS_PER_TASK}"),
            month_start(),
        )
        staged_df = scratch.save(facts_df).rows.withColumn("_file", group_id)
        large_groups = scratch.save(
            staged_df.groupBy("_file").count().filter(F.col("count") >= MIN_FILE_ROWS)
        )
        split_dfs = (
            staged_df.join(
                with_join_hint(large_groups.rows, large_groups.size), "_file", how
            ).drop("_file")
            for how in ("anti", "semi")
        )
        transaction.replace(
            FACTS, _cluster_by_date(*split_dfs), partition_by=_MONTH_COLUMN
        )


def rewrite_facts(
    transaction: Transaction,
    files: Collection[str],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Rewrite the given fact table files, applying ``transform`` to their rows."""
    transaction.rewrite(
        FACTS,
        files,
        lambda df: _cluster_by_date(transform(df)),
        partition_by=_MONTH_COLUMN,
    )


def update_fact_files(
    transaction: Transaction,
    files: Collection[str],
    transform: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
) -> None:
    """Like :func:`rewrite_facts`, but ``transform`` returns a pair of unclustered and already clustered rows.

    Clustered rows are written by the task that reads them, so only the unclustered rows are shuffled.
    """
    with tuned_for_wide_rows(transaction.store.spark):
        transaction.rewrite(
            FACTS,
            files,
            lambda df: _cluster_by_date(*transform(df)),
            partition_by=_MONTH_COLUMN,
        )


def _cluster_by_date(
    facts_df: DataFrame, clustered_df: DataFrame | None = None
) -> DataFrame:
    """Partition rows by month and sort them by date. Rows in ``clustered_df`` are not shuffled.

    Rebalancing, unlike repartitioning, lets Spark split a large month over as many tasks and files as it needs. Sorting
    by key within a day keeps the lines of an invoice together, which makes the files 25% smaller.
    """
    partitioned_df = facts_df.withColumn(_MONTH_COLUMN, month_start()).hint(
        "rebalance", _MONTH_COLUMN
    )
    if clustered_df is not None:
        partitioned_df = partitioned_df.union(
            clustered_df.withColumn(_MONTH_COLUMN, month_start())
        )
    return partitioned_df.sortWithinPartitions(_MONTH_COLUMN, "sale_date", KEY)


def _scan_sql(snapshot: Snapshot, table_name: str) -> str:
    """Build SQL that selects a table's declared columns, with one scan for all live partitions of each write."""
    columns = [column.split(" ") for column in _SCHEMAS[table_name].split(", ")]
    partitions_by_parent: dict[str, list[str]] = {}
    for folder in snapshot.folders(table_name):
        parent, _, partition = folder.rpartition("/")
        partitions_by_parent.setdefault(parent, []).append(partition)
    patterns = [
        parent + "/{" + ",".join(partitions) + "}"
        for parent, partitions in partitions_by_parent.items()
    ]
    select_list = ", ".join(column for column, _ in columns)
    typed_nulls = ", ".join(
        f"CAST(NULL AS {column_type}) AS {column}" for column, column_type in columns
    )
    scans = [
        f"SELECT {select_list} FROM parquet.{quoted_sql(pattern)}"
        for pattern in patterns
    ]
    return " UNION ALL ".join(scans) or f"SELECT {typed_nulls} WHERE false"
