"""JSON Lines export and import of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.posts import truncated_double

FEED_SCHEMA = "user string, text string, retweets double"


def write_json_feed(rows: DataFrame, path: str, user_col: str = "site") -> None:
    """Write one JSON object per row and line: ``user``, ``text`` and a whole ``retweets``.

    ``retweets`` is truncated toward zero and written as a JSON number such as ``51.0``,
    never with an exponent.
    Quotes, backslashes, control characters and non-ASCII text are escaped by the JSON writer,
    so every line is valid JSON and reads back unchanged.
    """
    rows.select(
        F.col(user_col).alias("user"), "text", truncated_double("retweets").cast("decimal(20,1)").alias("retweets")
    ).write.mode("errorifexists").json(path)


def read_json_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines written by :func:`write_json_feed`; malformed lines fail the read."""
    return spark.read.schema(FEED_SCHEMA).option("mode", "FAILFAST").json(path)
