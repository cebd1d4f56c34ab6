"""Posts per site and hour of writing, from the post log as a stream, late rows included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.streaming.common import (
    epoch_appender,
    file_stream,
    read_appended,
    run_until_drained,
    start_with_state_on_disk,
)

COUNT_SCHEMA = "site string, window_start timestamp, n_posts bigint"


def stream_posts_per_hour(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Distinct deliveries per site and UTC hour of ``created_at``.

    Replays are dropped by ``tweet_id`` with streaming deduplication, and hourly windows are
    counted with a stateful aggregation.  No watermark is set, because a row must count however
    late it arrives; the state therefore grows with the number of deliveries and windows, and
    a RocksDB state store keeps it off the heap.  Every batch appends the windows it changed.
    """
    rows = file_stream(spark, source_dir, files_per_batch).where(F.col("created_at").isNotNull())
    counts = (
        rows.dropDuplicates(["tweet_id"])
        .groupBy("site", F.window("created_at", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_posts"))
        .select("site", F.col("w.start").alias("window_start"), "n_posts")
    )
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(epoch_appender(f"{out}/counts"))
        .option("checkpointLocation", f"{checkpoint}/counts")
        .trigger(availableNow=True)
    )
    run_until_drained(start_with_state_on_disk(spark, writer))
    return hourly_counts(spark, f"{out}/counts")


def hourly_counts(spark: SparkSession, path: str) -> DataFrame:
    """The latest count of every (site, hour) window."""
    rows = read_appended(spark, path, COUNT_SCHEMA)
    return rows.groupBy("site", "window_start").agg(
        F.max_by("n_posts", "epoch").alias("n_posts")
    )
