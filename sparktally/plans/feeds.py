"""Feed queries and jobs over the ``feed_pages`` and ``term_lists`` tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.posts import display_line
from sparktally.operators import posts as post_ops
from sparktally.operators import reconciliation
from sparktally.operators.ordering import number_rows
from sparktally.session import read_if_written, read_table, run_dir
from sparktally.sources.feeds import crawled_texts, json_objects_to_maps, quarantine_report, stage_feed_posts
from sparktally.sources.terms import load_terms

KEYWORD_LISTS = ("google", "apple")
POST_OUT = ["page_id", "pos", "author", "text", "score"]


def pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_pages")


def feed_arrival() -> list:
    """Arrival order of feed posts: crawl time, page, position on the page."""
    return [F.col("fetched_at").asc(), F.col("page_id").asc(), F.col("pos").asc()]


def _quarantine(parsed, out: str) -> None:
    parsed.bad_pages.write.parquet(f"{out}/quarantine_pages")
    parsed.bad_posts.write.parquet(f"{out}/quarantine_posts")


def read_json_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the ``data`` pages (score field ``retweets``); bad input is quarantined."""
    out = run_dir(spark, "read_json_feed")
    data_pages = pages(spark, folder).where(F.col("format") == "data")
    parsed = stage_feed_posts(data_pages, f"{out}/staging", "retweets")
    _quarantine(parsed, out)
    return parsed.posts.select(*POST_OUT)


def read_api_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Posts of the ``api`` pages (score field ``retweet_count``); bad input is quarantined."""
    out = run_dir(spark, "read_api_feed")
    api_pages = pages(spark, folder).where(F.col("format") == "api")
    parsed = stage_feed_posts(api_pages, f"{out}/staging", "retweet_count")
    _quarantine(parsed, out)
    return parsed.posts.select(*POST_OUT)


def json_to_map(spark: SparkSession, folder: str) -> DataFrame:
    return json_objects_to_maps(pages(spark, folder))


def trending_feed_posts(feed_pages: DataFrame, keywords: list[str], out: str) -> DataFrame:
    """The trending job on data pages: parse, deduplicate each site, merge in site order, keep
    keyword posts, number them by score and write their display lines in that order."""
    data_pages = feed_pages.where(F.col("format") == "data")
    parsed = stage_feed_posts(data_pages, f"{out}/staging", "retweets")
    _quarantine(parsed, out)
    per_site = post_ops.dedupe(parsed.posts, ("site", "text"), feed_arrival())
    merged = post_ops.merge_feeds(per_site, [F.col("site").asc()], feed_arrival())
    kept = post_ops.keyword_filter(merged, keywords)
    ranked = number_rows(
        kept.select("site", "text", "score"),
        [F.col("score").desc_nulls_last(), F.col("text").asc()],
    )
    result = ranked.select(
        "position",
        F.col("site").alias("user"),
        "text",
        F.col("score").alias("retweets"),
        display_line("site", "text", "score").alias("line"),
    )
    result.write.parquet(f"{out}/trending")
    stored = feed_pages.sparkSession.read.parquet(f"{out}/trending")
    stored.orderBy("position").select("line").write.text(f"{out}/printed")
    return stored


def trending_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    lists = read_table(spark, folder, "term_lists")
    words = sorted({w for name in KEYWORD_LISTS for w in load_terms(lists, name)})
    out = run_dir(spark, "trending_feed_job")
    return trending_feed_posts(pages(spark, folder), words, out)


STORED_SCHEMA = "text string, site string, score int, page_id bigint, pos int, fetched_at timestamp"
POSTS_SCHEMA = ("page_id bigint, pos int, author string, text string, score int, "
                "site string, fetched_at timestamp")


def ingest_feed_pages(feed_pages: DataFrame, store: str) -> DataFrame:
    """Ingest pages of both formats into the post store under ``store``; returns the stored set.

    Bad pages and posts go to quarantine tables with a reason; valid posts not yet in the post
    table are appended to it; texts the stored set lacks get their earliest-arriving valid post
    appended, and stored rows are never rewritten.  Every append skips what is already there,
    so ingesting the same pages again, or re-running after a failure, changes nothing.
    """
    spark = feed_pages.sparkSession
    parsed = stage_feed_posts(feed_pages, run_dir(spark, "feed_ingest_staging"))
    bad_pages_old = read_if_written(spark, f"{store}/quarantine_pages",
                                   "page_id bigint, site string, format string, reason string")
    parsed.bad_pages.join(bad_pages_old.select("page_id"), "page_id", "left_anti").write.mode(
        "append").parquet(f"{store}/quarantine_pages")
    bad_posts_old = read_if_written(spark, f"{store}/quarantine_posts",
                                   "page_id bigint, pos int, site string, element string, reason string")
    parsed.bad_posts.join(bad_posts_old.select("page_id", "pos"), ["page_id", "pos"],
                          "left_anti").write.mode("append").parquet(f"{store}/quarantine_posts")
    posts_old = read_if_written(spark, f"{store}/posts", POSTS_SCHEMA)
    parsed.posts.join(posts_old.select("page_id", "pos"), ["page_id", "pos"], "left_anti").write.mode(
        "append").parquet(f"{store}/posts")
    stored_old = read_if_written(spark, f"{store}/stored", STORED_SCHEMA)
    firsts = post_ops.dedupe(parsed.posts, ("text",), feed_arrival())
    fresh = firsts.join(stored_old.select("text"), "text", "left_anti")
    fresh.select("text", "site", "score", "page_id", "pos", "fetched_at").write.mode(
        "append").parquet(f"{store}/stored")
    return spark.read.parquet(f"{store}/stored")


def feed_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many crawled pages of each site can't be read, by kind of problem."""
    return quarantine_report(pages(spark, folder))


def feed_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    store = run_dir(spark, "feed_ingest_job")
    stored = ingest_feed_pages(pages(spark, folder), store)
    return stored.select("text", "site", "score", "page_id", "pos")


def reconcile_feeds(feed_pages: DataFrame, tweets: DataFrame, out: str) -> DataFrame:
    """Count per site the posts that only the crawled pages or only the log holds.

    The crawled texts that the log lacks are written to ``out``/not_logged.
    """
    spark = feed_pages.sparkSession
    reconciliation.text_holders(crawled_texts(feed_pages), tweets).write.parquet(f"{out}/holders")
    holders = spark.read.parquet(f"{out}/holders")
    reconciliation.missing_from_log(holders).write.parquet(f"{out}/not_logged")
    return reconciliation.reconcile(holders, feed_pages.select("site").unionAll(tweets.select("site")))


def feed_reconciliation_job(spark: SparkSession, folder: str) -> DataFrame:
    """What the crawler and the post log each missed, by site."""
    out = run_dir(spark, "feed_reconciliation_job")
    return reconcile_feeds(pages(spark, folder), read_table(spark, folder, "tweets"), out)
