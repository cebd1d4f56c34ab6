"""Posts that arrive although a takedown of their text was requested, from two streams."""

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

#: Tasks over which the posts of one text are spread.  Requests are few and go to each of them.
SPREAD = 8
BREACH_SCHEMA = "tweet_id bigint, site string, arrived_at timestamp, requested_at timestamp"


def stream_takedown_breaches(
    spark: SparkSession, posts_dir: str, takedowns_dir: str, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Match posts landing in ``posts_dir`` with takedowns landing in ``takedowns_dir``.

    A post is a breach if its exact text was requested to be taken down no later than the post
    arrived.  Either may be read first, so both sides stay in checkpointed state on the executors'
    disks, without a limit of time: state grows with the posts and requests read.  Each match is
    appended to ``out``/breaches once; a restart with the same ``checkpoint`` goes on after the last
    finished batch.  Returns all breaches found so far.
    """
    posts = file_stream(spark, posts_dir, files_per_batch).where("text is not null").select(
        "tweet_id", "site", "text", "arrived_at", F.pmod(F.xxhash64("tweet_id"), F.lit(SPREAD)).alias("part")
    )
    requests = file_stream(spark, takedowns_dir, files_per_batch).where("text is not null").select(
        "text", "requested_at", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("part")
    )
    found = posts.join(requests, ["text", "part"]).where("requested_at <= arrived_at")
    writer = (
        found.select("tweet_id", "site", "arrived_at", "requested_at")
        .writeStream.outputMode("append")
        .foreachBatch(epoch_appender(f"{out}/breaches"))
        .option("checkpointLocation", f"{checkpoint}/breaches")
        .trigger(availableNow=True)
    )
    run_until_drained(start_with_state_on_disk(spark, writer))
    return breaches(spark, f"{out}/breaches")


def breaches(spark: SparkSession, path: str) -> DataFrame:
    """Each post that breaches a takedown once, with the time of the first request for its text.

    If any request came before the post, so did the first one, which makes it the earliest match.
    """
    return read_appended(spark, path, BREACH_SCHEMA).groupBy("tweet_id").agg(
        F.min("site").alias("site"), F.min("arrived_at").alias("arrived_at"), F.min("requested_at").alias("first_requested_at")
    )
