"""Posting sessions: each account's posts, split at long pauses, from a stream with late rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktally.streaming.common import (
    epoch_appender,
    file_stream,
    read_appended,
    run_until_drained,
    start_with_state_on_disk,
)

PAUSE_MINUTES = 30
SESSION_SCHEMA = "user string, session_start timestamp, session_end timestamp, n_posts bigint"


def merge_sessions(parts: DataFrame, *within: Column, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Join the sessions of each user that lie no more than ``pause_minutes`` apart or overlap.

    Sessions of single posts give the sessions of those posts, and sessions of parts of the posts
    give those of all posts, in whatever way they were cut.  ``within`` keeps groups apart, so that
    a user with most of the posts can be merged day by day first.
    """
    groups = [F.col("user"), *within]
    before = Window.partitionBy(*groups).orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, -1)
    until = F.max("session_end").over(before) + F.expr(f"INTERVAL {pause_minutes} MINUTES")
    starts = parts.select("*", F.coalesce(F.col("session_start") > until, F.lit(True)).cast("int").alias("starts"), *[c.alias(f"within{i}") for i, c in enumerate(within)])
    groups = ["user", *[f"within{i}" for i in range(len(within))]]
    running = Window.partitionBy(*groups).orderBy("session_start", "session_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        starts.withColumn("number", F.sum("starts").over(running))
        .groupBy(*groups, "number")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_posts").alias("n_posts"))
        .select("user", "session_start", "session_end", "n_posts")
    )


def stream_posting_sessions(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Sessions of the posts landing in ``source_dir``, whenever and in whatever order they arrive.

    Replayed rows are dropped by ``tweet_id`` in checkpointed state.  Each batch appends the
    sessions of its own posts to ``out``/sessions; a late post is such a session too, and extends or
    joins others when they are read.  Returns the sessions of all posts so far.
    """
    rows = file_stream(spark, source_dir, files_per_batch).where("created_at is not null").dropDuplicates(["tweet_id"])
    append = epoch_appender(f"{out}/sessions")

    def write(batch: DataFrame, epoch_id: int) -> None:
        posts = batch.select("user", F.col("created_at").alias("session_start"), F.col("created_at").alias("session_end"), F.lit(1).cast("long").alias("n_posts"))
        append(merge_sessions(posts, F.to_date("session_start")), epoch_id)

    writer = (
        rows.select("tweet_id", "user", "created_at")
        .writeStream.outputMode("append")
        .foreachBatch(write)
        .option("checkpointLocation", f"{checkpoint}/sessions")
        .trigger(availableNow=True)
    )
    run_until_drained(start_with_state_on_disk(spark, writer))
    return posting_sessions(spark, f"{out}/sessions")


def posting_sessions(spark: SparkSession, path: str) -> DataFrame:
    """The merged sessions of all batches; one that was written twice after a failure counts once."""
    return merge_sessions(read_appended(spark, path, SESSION_SCHEMA).distinct())
