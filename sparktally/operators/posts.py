"""Post-set operators: posts keyed by their text, first arrival wins.

A post set is a DataFrame with one row per distinct ``text``.  "First" always means an explicit
order column (arrival time and id, a feed priority), never whichever row Spark meets first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.posts import contains_any, display_line, truncated_score, utc_day
from sparktally.operators.ordering import (
    first_per_key,
    number_rows,
    number_rows_within,
    top_per_group,
)

POST_COLUMNS = ["tweet_id", "site", "user", "text", "score"]


def arrival() -> list[Column]:
    """Arrival order of log rows: receive time, then id."""
    return [F.col("arrived_at").asc(), F.col("tweet_id").asc()]


def by_score() -> list[Column]:
    """Score descending with nulls last, then text."""
    return [F.col("score").desc_nulls_last(), F.col("text").asc()]


def posts_from_log(tweets: DataFrame) -> DataFrame:
    """Posts of a post log: rows with text, the share count truncated to an int ``score``."""
    return tweets.where(F.col("text").isNotNull()).select(
        "tweet_id", "site", "user", "text",
        truncated_score("retweets").alias("score"),
        "arrived_at",
    )


def filter_posts(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows satisfying ``predicate``; a null verdict counts as false."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def keyword_filter(df: DataFrame, keywords: Sequence[str], text_col: str = "text") -> DataFrame:
    """Rows whose text contains any keyword as a case-sensitive substring."""
    return df.where(contains_any(text_col, keywords))


def dedupe(posts: DataFrame, keys: Sequence[str] = ("text",), order=None) -> DataFrame:
    """One row per ``keys``: the first to arrive.  Idempotent."""
    return first_per_key(posts, list(keys), order or arrival())


def dedupe_per_source(posts: DataFrame, source_col: str = "site") -> DataFrame:
    """One row per (source, text); a text may survive once in every source."""
    return dedupe(posts, (source_col, "text"))


def merge_feeds(posts: DataFrame, feed_order: Sequence[Column], arrival_order=None) -> DataFrame:
    """One post set from many feeds: per text, the first feed in ``feed_order`` holding it wins,
    and within that feed the first arrival."""
    return first_per_key(posts, ["text"], list(feed_order) + list(arrival_order or arrival()))


def union_posts(left: DataFrame, right: DataFrame, prefer: str = "left") -> DataFrame:
    """Union of two post sets by text; on a collision the ``prefer`` side's row is kept."""
    if prefer not in ("left", "right"):
        raise ValueError("prefer must be 'left' or 'right'")
    lp, rp = (0, 1) if prefer == "left" else (1, 0)
    both = left.withColumn("__side", F.lit(lp)).unionByName(right.withColumn("__side", F.lit(rp)))
    return merge_feeds(both, [F.col("__side").asc()]).drop("__side")


def insert_if_absent(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored set plus, per text it lacks, the batch's first arrival; stored rows never change."""
    fresh = dedupe(batch).join(stored.select("text"), "text", "left_anti")
    return stored.unionByName(fresh.select(*stored.columns))


def contains_texts(probes: DataFrame, posts: DataFrame, name: str = "found") -> DataFrame:
    """``probes`` with a boolean ``name``: whether some post has exactly the probe's text.

    Only texts that some probe names are made distinct.
    """
    texts = posts.select("text").join(probes.select("text").distinct(), "text", "left_semi").distinct()
    marked = texts.withColumn("__hit", F.lit(True))
    return probes.join(marked, "text", "left").withColumn(
        name, F.col("__hit").isNotNull()
    ).drop("__hit")


def remove_texts(posts: DataFrame, removals: DataFrame) -> DataFrame:
    """Posts whose text no removal names exactly; unmatched removals change nothing."""
    return posts.join(removals.select("text").distinct(), "text", "left_anti")


def apply_takedowns(
    rows: DataFrame, takedowns: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split rows into (kept, removed, matched).

    ``removed`` holds the rows whose text some takedown names, unchanged; ``matched`` holds the
    takedown requests (``takedown_id``, ``text``) that removed at least one row, joinable to
    ``removed`` on text.  The ids stay in their own table rather than as an array on every
    removed row: a text carried by many rows and named by many takedowns would otherwise repeat
    every id on every row, a record growing with the product of the two.  Null text is never
    removed.
    """
    named = takedowns.where(F.col("text").isNotNull()).select("text").distinct()
    kept = rows.join(named, "text", "left_anti").select(*rows.columns)
    removed = rows.join(named, "text", "left_semi").select(*rows.columns)
    matched = takedowns.join(removed.select("text").distinct(), "text", "left_semi").select("takedown_id", "text")
    return kept, removed, matched


def top_post(posts: DataFrame) -> DataFrame:
    """The post with the highest non-null score, ties to the smallest text; empty if none."""
    return posts.where(F.col("score").isNotNull()).orderBy(*by_score()).limit(1)


def rank_posts(posts: DataFrame) -> DataFrame:
    """All posts with ``position`` 1.. by score (nulls last), then text."""
    return number_rows(posts, by_score())


def trending(posts: DataFrame, keyword_lists: Mapping[str, Sequence[str]]) -> DataFrame:
    """Posts matching any keyword list, numbered by score, then text."""
    words = sorted({w for ws in keyword_lists.values() for w in ws})
    return rank_posts(keyword_filter(posts, words))


def site_top_posts(posts: DataFrame, k: int = 3, source_col: str = "site") -> DataFrame:
    """The ``k`` best-scored posts (non-null score) of each source, numbered 1..k."""
    scored = posts.where(F.col("score").isNotNull())
    return top_per_group(scored, [source_col], by_score(), k).withColumn(
        "position", F.col("position").cast("int")
    )


def posts_by_source(rows: DataFrame, source_col: str = "site") -> DataFrame:
    """Each source's rows in arrival order, duplicates kept, as one array per source.

    The array of a source is built in one task, so its size is that source's row count.
    """
    entry = F.struct("arrived_at", "tweet_id", "text", "retweets")
    return rows.groupBy(source_col).agg(
        F.transform(
            F.sort_array(F.collect_list(entry)),
            lambda e: F.struct(
                e["tweet_id"].alias("tweet_id"), e["text"].alias("text"),
                e["retweets"].alias("retweets"),
            ),
        ).alias("posts")
    )


def site_post_positions(rows: DataFrame, source_col: str = "site") -> DataFrame:
    """Every row of each source numbered 1.. in arrival order, duplicates and null texts kept.

    The same order as :func:`posts_by_source`, one row per post instead of one array per
    source, so a source holding most of the rows is spread over many tasks.
    """
    return number_rows_within(
        rows.select(source_col, "arrived_at", "tweet_id", "text", "retweets"),
        [source_col],
        [F.col(c).asc() for c in ("arrived_at", "tweet_id", "text", "retweets")],
    ).select(source_col, "position", "tweet_id", "text", "retweets")


def keyword_list_counts(
    rows: DataFrame, keyword_lists: Mapping[str, Sequence[str]], source_col: str = "site"
) -> DataFrame:
    """Per source and keyword list, the number of distinct texts matching the list (0 if none).

    Texts that match no list are dropped before the others are made distinct.
    """
    names = sorted(keyword_lists)
    marks = [f"__m{i}" for i in range(len(names))]
    matching = [contains_any("text", keyword_lists[n]).alias(m) for n, m in zip(names, marks)]
    flags = rows.select(source_col, "text", *matching).where(F.greatest(F.lit(False), F.lit(False), *marks)).distinct()
    counts = flags.groupBy(source_col).agg(
        *[F.count_if(F.col(f"__m{i}")).alias(f"__m{i}") for i in range(len(names))]
    )
    sources = rows.select(source_col).distinct()
    full = sources.join(counts, source_col, "left")
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("list_name"),
                    F.coalesce(F.col(f"__m{i}"), F.lit(0)).cast("long").alias("n_texts"),
                )
                for i, n in enumerate(names)
            ]
        )
    )
    return full.select(source_col, stacked.alias("s")).select(source_col, "s.list_name", "s.n_texts")


def daily_interest(tweets: DataFrame, topics: Mapping[str, Sequence[str]], days: int = 7) -> DataFrame:
    """How many posts and shares each topic draws day by day, and over the last ``days`` days.

    A post belongs to each topic of which its text contains a keyword, and to the UTC day on which
    it first arrived, with that row's share count (null counts 0).  Every day between the first and
    the last arrival of any row has a row for each topic: ``platform``, ``day``, ``n_posts``,
    ``total_score``, and both sums over the running days.  Only texts with a keyword are shuffled.
    """
    day = utc_day("arrived_at")
    names = F.array_compact(F.array(*[F.when(contains_any("text", words), name) for name, words in topics.items()]))
    matching = keyword_filter(posts_from_log(tweets), [w for words in topics.values() for w in words])
    found = (
        dedupe(matching)
        .select(F.explode(names).alias("platform"), day.alias("day"), F.coalesce("score", F.lit(0)).alias("score"))
        .groupBy("platform", "day")
        .agg(F.count("*").alias("n_posts"), F.sum("score").alias("total_score"))
    )
    span = tweets.agg(F.min(day).alias("first"), F.max(day).alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        F.explode(F.array(*[F.lit(name) for name in topics])).alias("platform"), "day"
    )
    sums = ["n_posts", "total_score"]
    recent = Window.partitionBy("platform").orderBy("day").rowsBetween(1 - days, 0)
    filled = calendar.join(found, ["platform", "day"], "left").fillna(0, sums)
    return filled.select("*", *[F.sum(c).over(recent).alias(f"{c}_{days}d") for c in sums])


def display_lines(rows: DataFrame, user_col: str = "site") -> DataFrame:
    """``tweet_id`` and the two-line display string of every row with text and a share count."""
    ok = rows.where(F.col("text").isNotNull() & F.col("retweets").isNotNull())
    return ok.select(
        "tweet_id", display_line(user_col, "text", truncated_score("retweets")).alias("line")
    )
