"""How far posts had spread when their removal was requested, and how often they came back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Seconds whose events are summed up together; a text that most posts share is spread over its blocks.
BLOCK_SECONDS = 3600
_GROUP = ["match", "key"]


def _readings(text: str = "text") -> F.Column:
    """The two ways to compare a text: as it is, and in upper case without spaces at its ends."""
    exact = F.struct(F.lit("exact").alias("match"), F.col(text).alias("key"))
    return F.inline(F.array(exact, F.struct(F.lit("near").alias("match"), F.upper(F.trim(text)).alias("key"))))


def review_takedowns(takedowns: DataFrame, tweets: DataFrame) -> DataFrame:
    """For each request whether its text matches posts, and their number before and after it.

    ``match`` is ``exact`` if some post has the text, else ``near`` if one does apart from case and
    outer spaces, else ``none``.  ``n_before`` and ``shares_before`` count the matching posts that
    had arrived when the request came, ``n_after`` those that arrived later.  Replayed rows of a
    post count once.  A request without a text matches nothing.

    Posts and requests of one text are lined up in time and counted by running sums, so no pairs of
    posts and requests are formed.
    """
    block = F.floor(F.unix_seconds("at") / BLOCK_SECONDS).alias("block")
    requests = takedowns.where("text is not null").select("takedown_id", F.col("requested_at").alias("at"), _readings())
    wanted = requests.where("match = 'near'").select("key").distinct()
    shares = F.coalesce(F.col("retweets").try_cast("long"), F.lit(0)).alias("shares")
    posts = (
        tweets.select("tweet_id", "text", F.col("arrived_at").alias("at"), shares, F.upper(F.trim("text")).alias("key"))
        .join(wanted, "key", "left_semi")
        .select("tweet_id", "text", "at", "shares")
        .distinct()
        .select("at", "shares", _readings())
        .groupBy(*_GROUP, "at")
        .agg(F.count("*").alias("n"), F.sum("shares").alias("shares"))
    )
    nothing = F.lit(0).cast("long")
    events = posts.select(*_GROUP, "at", block, "n", "shares", F.lit(None).cast("long").alias("takedown_id")).unionAll(
        requests.select(*_GROUP, "at", block, nothing.alias("n"), nothing.alias("shares"), "takedown_id")
    )
    # Equal times share a running sum, so a post that arrives with the request came before it.
    inside = Window.partitionBy(*_GROUP, "block").orderBy("at")
    asked = events.select(
        *_GROUP, "block", "takedown_id", *[F.sum(c).over(inside).alias(c) for c in ("n", "shares")]
    ).where("takedown_id is not null")
    group = Window.partitionBy(*_GROUP)
    earlier = group.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = events.groupBy(*_GROUP, "block").agg(F.sum("n").alias("n"), F.sum("shares").alias("shares"))
    blocks = blocks.select(
        *_GROUP,
        "block",
        F.sum("n").over(group).alias("n_all"),
        *[F.coalesce(F.sum(c).over(earlier), nothing).alias(f"{c}_earlier") for c in ("n", "shares")],
    )
    before = F.expr("n + n_earlier")
    found = (
        asked.join(blocks, [*_GROUP, "block"])
        .where("n_all > 0")
        .groupBy("takedown_id")
        # "exact" sorts before "near".
        .agg(F.min(F.struct("match", before.alias("n_before"), F.expr("shares + shares_earlier").alias("shares_before"), (F.col("n_all") - before).alias("n_after"))).alias("found"))
        .select("takedown_id", "found.*")
    )
    return (
        takedowns.select("takedown_id")
        .join(found, "takedown_id", "left")
        .fillna("none", ["match"])
        .fillna(0, ["n_before", "shares_before", "n_after"])
    )
