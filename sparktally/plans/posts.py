"""Post queries over the ``tweets``, ``takedowns`` and ``term_lists`` tables of one folder.

Each function takes ``(spark, folder)`` and returns a DataFrame.  Posts are log rows with text,
one post per text, the first to arrive by (arrived_at, tweet_id) winning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import influence
from sparktally.operators import posts as ops
from sparktally.operators.takedowns import review_takedowns
from sparktally.operators.trends import daily_trends
from sparktally.session import read_table, run_dir
from sparktally.sources import jsonl
from sparktally.sources.terms import load_terms

KEYWORD_LISTS = ("google", "apple")
HIGH_SHARE_COUNT = 100
BASE_SITE = "dealstream"


def tweets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tweets")


def keyword_lists(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    lists = read_table(spark, folder, "term_lists")
    return {name: load_terms(lists, name) for name in KEYWORD_LISTS}


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.posts_from_log(tweets(spark, folder))


def deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dedupe(posts(spark, folder))


def filter_posts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.filter_posts(tweets(spark, folder), F.col("retweets") >= HIGH_SHARE_COUNT)


def keyword_filter(spark: SparkSession, folder: str) -> DataFrame:
    words = keyword_lists(spark, folder)["google"]
    return ops.keyword_filter(tweets(spark, folder), words).select("tweet_id", "site", "text")


def dedupe_posts(spark: SparkSession, folder: str) -> DataFrame:
    return deduplicated(spark, folder).select(*ops.POST_COLUMNS)


def dedupe_per_source(spark: SparkSession, folder: str) -> DataFrame:
    return ops.dedupe_per_source(posts(spark, folder)).select(*ops.POST_COLUMNS)


def posts_by_source(spark: SparkSession, folder: str) -> DataFrame:
    return ops.posts_by_source(tweets(spark, folder))


def site_post_positions(spark: SparkSession, folder: str) -> DataFrame:
    return ops.site_post_positions(tweets(spark, folder))


def contains_posts(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "takedowns")
    return ops.contains_texts(requests, tweets(spark, folder)).select("takedown_id", "found")


def remove_posts(spark: SparkSession, folder: str) -> DataFrame:
    requests = read_table(spark, folder, "takedowns")
    return ops.remove_texts(deduplicated(spark, folder), requests).select(*ops.POST_COLUMNS)


def top_post(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_post(deduplicated(spark, folder)).select(*ops.POST_COLUMNS)


def rank_posts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.rank_posts(deduplicated(spark, folder).select(*ops.POST_COLUMNS))


def trending_posts(spark: SparkSession, folder: str) -> DataFrame:
    lists = keyword_lists(spark, folder)
    return ops.trending(deduplicated(spark, folder).select(*ops.POST_COLUMNS), lists)


def insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Store the first post of each text from one site, then add every other site's posts."""
    all_posts = posts(spark, folder)
    out = run_dir(spark, "insert_if_absent")
    base = ops.dedupe(all_posts.where(F.col("site") == BASE_SITE)).select(*ops.POST_COLUMNS)
    base.write.parquet(f"{out}/stored_v1")
    stored = spark.read.parquet(f"{out}/stored_v1")
    batch = all_posts.where(F.col("site") != BASE_SITE)
    ops.insert_if_absent(stored, batch).write.parquet(f"{out}/stored_v2")
    return spark.read.parquet(f"{out}/stored_v2")


def union_posts(spark: SparkSession, folder: str) -> DataFrame:
    all_posts = posts(spark, folder)
    left = ops.dedupe(all_posts.where(F.col("tweet_id") % 2 == 0))
    right = ops.dedupe(all_posts.where(F.col("tweet_id") % 2 != 0))
    return ops.union_posts(left, right).select(*ops.POST_COLUMNS)


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    merged = ops.merge_feeds(posts(spark, folder), [F.col("site").asc()])
    return merged.select(*ops.POST_COLUMNS)


def apply_takedowns(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned log, the removed rows and the takedown requests that removed them
    (joinable on text) as tables; returns the cleaned log."""
    requests = read_table(spark, folder, "takedowns")
    kept, removed, matched = ops.apply_takedowns(tweets(spark, folder), requests)
    out = run_dir(spark, "apply_takedowns")
    kept.write.parquet(f"{out}/cleaned")
    removed.write.parquet(f"{out}/removed")
    matched.write.parquet(f"{out}/removed_by")
    return spark.read.parquet(f"{out}/cleaned")


def site_top_posts(spark: SparkSession, folder: str) -> DataFrame:
    top = ops.site_top_posts(ops.dedupe_per_source(posts(spark, folder)), 3)
    return top.select("site", "position", "tweet_id", "text", "score")


def keyword_list_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ops.keyword_list_counts(tweets(spark, folder), keyword_lists(spark, folder))


def emit_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Send every display line to a text sink, then return the lines with their ids."""
    lines = ops.display_lines(tweets(spark, folder))
    out = run_dir(spark, "emit_posts")
    lines.write.parquet(f"{out}/lines")
    delivered = spark.read.parquet(f"{out}/lines")
    delivered.select("line").write.text(f"{out}/sink")
    return delivered


def write_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    rows = tweets(spark, folder).where(F.col("text").isNotNull() & F.col("retweets").isNotNull())
    path = f"{run_dir(spark, 'write_json_feed')}/feed"
    jsonl.write_json_feed(rows, path)
    return jsonl.read_json_feed_lines(spark, path)


def approx_distinct_texts_per_site(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct texts per site from a fixed-size HyperLogLog++ sketch per site (1% error)."""
    return tweets(spark, folder).groupBy("site").agg(
        F.approx_count_distinct("text", 0.01).cast("long").alias("n_texts_est")
    )


def account_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts by how much influential accounts repeat their posts."""
    return influence.account_influence(tweets(spark, folder))


def platform_interest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, the posts and shares that each phone platform draws."""
    return ops.daily_interest(tweets(spark, folder), keyword_lists(spark, folder))


def daily_trends_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words of each day that its posts use more than those of the week before."""
    return daily_trends(tweets(spark, folder))


def takedown_review_job(spark: SparkSession, folder: str) -> DataFrame:
    """For each takedown request, how far its posts had spread and how often they came back."""
    return review_takedowns(read_table(spark, folder, "takedowns"), tweets(spark, folder))
