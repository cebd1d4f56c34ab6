"""Streaming jobs: batch equivalence, replays, late rows and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sparktally.operators import corpus
from sparktally.operators import posts as post_ops
from sparktally.sources.articles import parse_articles
from sparktally.streaming import breaches, first_arrival, hourly, sessions, term_counts

TWEETS = ("tweet_id long, site string, user string, text string, retweets double, "
          "created_at timestamp, arrived_at timestamp")
T0 = dt.datetime(2024, 3, 1)


def at(hours):
    return T0 + dt.timedelta(hours=hours)


def line(text):
    return "<page> <title>T</title><text>" + text + "</text></page>  "


def land(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def test_term_counts_survive_restart(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    first = [(0, line("Java Scala")), (1, "junk"), (2, line("Java, java"))]
    second = [(3, line("Java")), (4, line("")), (5, line("Scala Scala Java"))]
    land(spark, first, "line_no long, line string", src)
    got = {r.term: r.n_docs for r in term_counts.stream_term_counts(spark, src, ["Java", "Scala"], out, ck).collect()}
    assert got == {"Java": 1, "Scala": 1}
    land(spark, second, "line_no long, line string", src)
    got = {r.term: r.n_docs for r in term_counts.stream_term_counts(spark, src, ["Java", "Scala"], out, ck).collect()}
    assert got == {"Java": 3, "Scala": 2}
    again = {r.term: r.n_docs for r in term_counts.stream_term_counts(spark, src, ["Java", "Scala"], out, ck).collect()}
    assert again == got
    everything = spark.createDataFrame(first + second, "line_no long, line string")
    batch = {r.term: r.n_docs for r in corpus.rank_mentioned_terms(parse_articles(everything).rows, ["Java", "Scala"]).collect()}
    assert batch == got
    assert spark.read.parquet(f"{out}/quarantine").count() == 1


def tweet_batches():
    # Made-up post log rows: replays, a repeated text with another score, a null text,
    # and a row written long before it arrived.
    b1 = [
        (1, "s1", "u", "hello iPhone", 10.0, at(0), at(1)),
        (2, "s2", "u", "plain", 3.0, at(0.5), at(1.5)),
        (2, "s2", "u", "plain", 3.0, at(0.5), at(1.5)),
        (3, "s1", "u", None, 1.0, at(0.2), at(1.6)),
    ]
    b2 = [
        (4, "s3", "u", "hello iPhone", 99.0, at(2), at(3)),
        (5, "s1", "u", "android news", 7.9, at(-48), at(4)),
        (6, "s2", "u", "plain", None, at(2.5), at(5)),
        (7, "s2", "u", "an ipad", None, None, at(6)),
    ]
    return b1, b2


def test_first_arrival_store_and_trending(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    b1, b2 = tweet_batches()
    land(spark, b1, TWEETS, src)
    stored = first_arrival.stream_upsert_posts(spark, src, out, ck)
    assert sorted(r.tweet_id for r in stored.collect()) == [1, 2]
    land(spark, b2, TWEETS, src)
    words = ["iPhone", "android", "plain"]
    trending = first_arrival.stream_trending(spark, src, words, out, ck)
    stored = first_arrival.stored_posts(spark, f"{out}/stored")
    log = spark.createDataFrame(b1 + b2, TWEETS)
    want = post_ops.dedupe(post_ops.posts_from_log(log)).select(*post_ops.POST_COLUMNS)
    assert sorted(tuple(r) for r in stored.collect()) == sorted(tuple(r) for r in want.collect())
    # Posts stored before the keywords were given are in the list too.
    assert sorted(map(tuple, trending.collect())) == sorted(map(tuple, post_ops.trending(want, {"k": words}).collect()))


def test_trending_stream_matches_batch(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    b1, b2 = tweet_batches()
    land(spark, b1, TWEETS, src)
    land(spark, b2, TWEETS, src)
    words = ["iPhone", "android", "ipad"]
    got = first_arrival.stream_trending(spark, src, words, out, ck, files_per_batch=1)
    log = spark.createDataFrame(b1 + b2, TWEETS)
    want = post_ops.trending(post_ops.dedupe(post_ops.posts_from_log(log)).select(*post_ops.POST_COLUMNS), {"k": words})
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in want.collect())
    assert [r.text for r in got.orderBy("position").collect()] == ["hello iPhone", "android news", "an ipad"]


def test_hourly_counts_with_late_rows_and_restart(spark, scratch):
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    b1, b2 = tweet_batches()
    land(spark, b1, TWEETS, src)
    hourly.stream_posts_per_hour(spark, src, out, ck)
    land(spark, b2, TWEETS, src)
    land(spark, b1[:2], TWEETS, src)
    got = {(r.site, r.window_start): r.n_posts for r in hourly.stream_posts_per_hour(spark, src, out, ck).collect()}
    log = spark.createDataFrame(b1 + b2, TWEETS).where(F.col("created_at").isNotNull())
    want = {}
    for r in log.dropDuplicates(["tweet_id"]).collect():
        hour = r.created_at.replace(minute=0, second=0, microsecond=0)
        want[(r.site, hour)] = want.get((r.site, hour), 0) + 1
    assert got == want


TAKEDOWNS = "takedown_id long, text string, requested_at timestamp"


def test_breaches_in_any_order_and_after_a_restart(spark, scratch):
    # Made-up posts and requests: a post read before its request, a replay, a request that came
    # too late, two requests for one text, and texts that differ in case or are missing.
    posts = [(1, "s1", "u", "stolen", 1.0, at(0), at(5)), (2, "s2", "u", "early", 1.0, at(0), at(1)), (3, "s1", "u", "Stolen", 1.0, at(0), at(6))]
    more = [posts[0], (4, "s3", "u", "stolen", 1.0, at(0), at(3)), (5, "s3", "u", None, 1.0, at(0), at(9)), (6, "s3", "u", "late", 1.0, at(0), at(8))]
    requests = [(1, "stolen", at(3)), (2, "early", at(2)), (3, "late", at(8))]
    earlier = [(4, "stolen", at(2)), (5, None, at(0))]
    want = [(1, "s1", at(5), at(2)), (4, "s3", at(3), at(2)), (6, "s3", at(8), at(8))]
    for name, (first, second) in {"requests late": ((posts, earlier), (more, requests)), "posts late": ((more, requests), (posts, earlier))}.items():
        place = f"{scratch}/{name.replace(' ', '-')}"
        for rows, asked in (first, second):
            land(spark, rows, TWEETS, f"{place}/posts")
            land(spark, asked, TAKEDOWNS, f"{place}/takedowns")
            got = breaches.stream_takedown_breaches(spark, f"{place}/posts", f"{place}/takedowns", f"{place}/out", f"{place}/ck")
        assert sorted(map(tuple, got.collect())) == want


def test_late_posts_extend_and_join_sessions(spark, scratch):
    # Made-up posts: pauses of exactly 30 minutes and of just more, a session over midnight, and a
    # late post between two sessions.
    def post(i, user, minutes):
        return (i, "s", user, None, 1.0, None if minutes is None else T0 + dt.timedelta(minutes=minutes), at(1))

    minutes = {1: 0, 2: 30, 3: 90, 4: 1430, 5: 1445, 6: None}
    first = [post(i, "ann", m) for i, m in minutes.items()] + [post(7, "bob", 10), post(8, "bob", 40.001)]
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    land(spark, first, TWEETS, src)

    def found():
        got = sessions.stream_posting_sessions(spark, src, out, ck).collect()
        minute = lambda t: round((t - T0).total_seconds() / 60, 3)
        return sorted((r.user, minute(r.session_start), minute(r.session_end), r.n_posts) for r in got)

    bob = [("bob", 10, 10, 1), ("bob", 40.001, 40.001, 1)]
    assert found() == [("ann", 0, 30, 2), ("ann", 90, 90, 1), ("ann", 1430, 1445, 2), *bob]
    land(spark, [*first[:3], post(9, "ann", 60)], TWEETS, src)
    assert found() == [("ann", 0, 90, 4), ("ann", 1430, 1445, 2), *bob]
    assert found() == [("ann", 0, 90, 4), ("ann", 1430, 1445, 2), *bob]
