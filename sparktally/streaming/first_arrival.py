"""Insert-only post stores fed by a stream: the first arrival of every text, kept once.

The winner of each text is a streaming aggregation, ``min`` over the struct (``arrived_at``,
``tweet_id``, ...), grouped by text.  Spark keeps one state row per text in its checkpointed
state store and every micro-batch only touches the texts it carries; the work stays on the
JVM inside generated code.  Each state row also carries the timestamp of the micro-batch that
delivered its winner, so a batch can tell a new winner from a text it has already stored and
appends only the new ones.  A replayed delivery ties with its original on (``arrived_at``,
``tweet_id``), and the original, from the earlier batch, stays the winner.  A micro-batch
re-run after a failure reuses its recorded batch timestamp, so it appends the same rows again
and readers collapse such copies.  Rows that land out of arrival order are still handled: the
earlier row replaces the winner and readers keep the smallest arrival per text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.posts import contains_any, truncated_score
from sparktally.operators.ordering import number_rows
from sparktally.streaming.common import (
    epoch_appender,
    file_stream,
    read_appended,
    run_until_drained,
    start_with_state_on_disk,
)

POST_SCHEMA = (
    "tweet_id bigint, site string, user string, text string, score int, arrived_at timestamp"
)
WINNER_FIELDS = ["arrived_at", "tweet_id", "site", "user", "score"]


def first_arrivals(posts: DataFrame) -> DataFrame:
    """Per text, the earliest arrival so far and the batch time that delivered it, as a stream
    in update mode (a text appears in every batch that carries it)."""
    return (
        posts.withColumn("__batch", F.current_timestamp())
        .groupBy("text")
        .agg(
            F.min(F.struct(*WINNER_FIELDS, "__batch")).alias("w"),
            F.max("__batch").alias("__seen"),
        )
    )


def new_winners(batch: DataFrame) -> DataFrame:
    """Rows of an update batch of :func:`first_arrivals` whose winner arrived in that batch."""
    return batch.where(F.col("w.__batch") == F.col("__seen")).select(
        "w.tweet_id", "w.site", "w.user", "text", "w.score", "w.arrived_at"
    )


def stream_posts(tweets: DataFrame) -> DataFrame:
    return tweets.where(F.col("text").isNotNull()).select(
        "tweet_id", "site", "user", "text", truncated_score("retweets").alias("score"), "arrived_at"
    )


def stream_upsert_posts(
    spark: SparkSession, source_dir: str, out: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Merge the post log landing in ``source_dir`` into the store at ``out``/stored.

    Each batch appends, per text not yet stored, its first-arriving row; stored rows are never
    rewritten.  Returns the stored set.
    """
    winners = first_arrivals(stream_posts(file_stream(spark, source_dir, files_per_batch)))
    store = epoch_appender(f"{out}/stored")

    def append(batch: DataFrame, epoch_id: int) -> None:
        store(new_winners(batch), epoch_id)

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", f"{checkpoint}/stored")
        .trigger(availableNow=True)
    )
    run_until_drained(start_with_state_on_disk(spark, writer))
    return stored_posts(spark, f"{out}/stored")


def stored_posts(spark: SparkSession, path: str) -> DataFrame:
    """The stored set: per text, the earliest-arriving stored row."""
    rows = read_appended(spark, path, POST_SCHEMA)
    best = rows.groupBy("text").agg(F.min(F.struct(*WINNER_FIELDS)).alias("w"))
    return best.select("w.tweet_id", "w.site", "w.user", "text", "w.score")


def stream_trending(
    spark: SparkSession, source_dir: str, keywords: Sequence[str], out: str, checkpoint: str,
    files_per_batch: int = 1,
) -> DataFrame:
    """Maintain the trending list while the post log lands in ``source_dir``.

    Returns the trending posts numbered by score (nulls last), then text.  They are read from the
    stored set, so posts stored before a keyword was asked for count too.
    """
    stream_upsert_posts(spark, source_dir, out, checkpoint, files_per_batch)
    hot = stored_posts(spark, f"{out}/stored").where(contains_any("text", keywords))
    return number_rows(hot, [F.col("score").desc_nulls_last(), F.col("text").asc()])
