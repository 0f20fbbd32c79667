"""Streaming readers for landing folders, exactly-once micro-batch commits, and replay of a table as a stream."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from caskbook.schema import PAGE_SCHEMA, RECORD_SCHEMA
from caskbook.sources.files import FileSystem
from caskbook.sources.pages import ENVELOPE_OPTIONS
from caskbook.sources.scratch import Scratch, new_folder
from caskbook.sources.store import Store, Transaction

BatchHandler = Callable[[Transaction, DataFrame, Scratch], None]

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_record_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream raw records from Parquet files. ``options`` are file source options, such as ``maxBytesPerTrigger``."""
    return (
        spark.readStream.schema(RECORD_SCHEMA)
        .options(**_file_source_options(), **options)
        .parquet(path)
    )


def read_page_stream(spark: SparkSession, path: str, **options) -> DataFrame:
    """Stream pages from JSON files; see :mod:`caskbook.sources.pages`."""
    return (
        spark.readStream.schema(PAGE_SCHEMA)
        .options(**_file_source_options(), **ENVELOPE_OPTIONS, **options)
        .json(path)
    )


def make_transactional_handler(
    store: Store, checkpoint: str, handler: BatchHandler
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that commits the writes of ``handler`` atomically with the batch ID.

    Spark replays a batch if the query stopped before checkpointing it; batches already committed are skipped.
    Batch IDs are tracked per query ID, so a stream restarted with a new checkpoint is not mistaken for the old one.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(
            FileSystem(store.spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        with Scratch(store.spark) as scratch, store.begin() as transaction:
            if transaction.has_batch(query_id, batch_id):
                # A stateful query only commits its state once the batch is fully consumed.
                batch_df.write.format("noop").mode("append").save()
            else:
                handler(transaction, batch_df, scratch)
                transaction.record_batch(query_id, batch_id)

    return commit_batch


def build_store_writer(
    stream_df: DataFrame, store: Store, checkpoint: str, handler: BatchHandler
) -> DataStreamWriter:
    """Build a writer that applies each micro-batch to the store exactly once."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint)
    return writer.foreachBatch(make_transactional_handler(store, checkpoint, handler))


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with one off-heap RocksDB state store per core, unless the session config overrides this."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    with _session_defaults(spark, defaults):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume from the checkpoint, process all available data, and stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()


class Replay:
    """Replays a stored table through a streaming query to rebuild the query's output from historical data.

    The table is split into deliveries that arrive in arbitrary order. The query is stopped and resumed between them.
    """

    def __init__(self, spark: SparkSession, deliveries: int = 3):
        folder = new_folder(spark, "replay")
        self._spark = spark
        self._deliveries = deliveries
        self._files = FileSystem(spark, folder.path)
        self._waiting = f"{folder.path}/waiting"
        self.landing = f"{folder.path}/landing"
        self.checkpoint = f"{folder.path}/checkpoint"
        self._files.make_folder(self.landing)

    def records(self, raw_df: DataFrame) -> DataFrame:
        """Stage raw records for replay and return the stream that will read them."""
        self._in_deliveries(raw_df, "record_id").parquet(
            self._waiting, compression="zstd"
        )
        return read_record_stream(self._spark, self.landing)

    def pages(self, pages_df: DataFrame) -> DataFrame:
        """Stage pages for replay and return the stream that will read them."""
        self._in_deliveries(pages_df, "page_id").options(**ENVELOPE_OPTIONS).json(
            self._waiting
        )
        return read_page_stream(self._spark, self.landing)

    def run(self, writer: DataStreamWriter) -> None:
        """Atomically move each delivery into the landing folder and run the query until it catches up."""
        deliveries = [
            name
            for name in self._files.children(self._waiting)
            if name.startswith("delivery=")
        ]
        for name in deliveries:
            self._files.move(
                f"{self._waiting}/{name}", f"{self.landing}/{name.replace('=', '-')}"
            )
            run_available_now(self._spark, writer)
        if not deliveries:
            run_available_now(self._spark, writer)

    def _in_deliveries(self, df: DataFrame, id_column: str) -> DataFrameWriter:
        delivery_id = F.pmod(F.xxhash64(id_column), F.lit(self._deliveries))
        return df.withColumn("delivery", delivery_id).write.partitionBy("delivery")


def _file_source_options() -> dict[str, str | bool]:
    """Return options to read files of any age recursively. By default Spark skips files a week older than the newest."""
    return {"recursiveFileLookup": True, "maxFileAge": "36500d"}


@contextmanager
def _session_defaults(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query keeps a copy of the config it started with."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
