"""Shared pieces of the streaming jobs: file sources and append-only, epoch-tagged sinks.

Sinks never rewrite or delete: every micro-batch appends rows tagged with its epoch, so a
batch replayed after a failure only appends copies of rows already there, which readers drop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sparktally.session import read_if_written

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def file_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files landing in ``source_dir``, oldest first."""
    schema = spark.read.parquet(source_dir).schema
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def epoch_appender(path: str, before: Callable[[DataFrame, int], None] | None = None):
    """A ``foreachBatch`` function appending each batch, tagged ``epoch``, to ``path``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        if before is not None:
            before(batch, epoch_id)
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.mode("append").parquet(path)

    return write


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Rows appended by :func:`epoch_appender`, or an empty frame before the first batch."""
    return read_if_written(spark, path, schema + ", epoch bigint")


def start_with_state_on_disk(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB, off the executors' heap.

    The setting holds for this query alone.  One restarted from a checkpoint keeps the kind of
    store that it began with.
    """
    before = spark.conf.get(STATE_STORE_CONF)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE_CONF, before)


def run_until_drained(*queries) -> None:
    """Wait for available-now queries to process everything that has landed, then stop."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
