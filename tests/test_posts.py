"""Post-set operators: collision rules, ties, empties and agreement with the reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparktally.operators import posts as ops
from sparktally.plans import posts as plans
from sparktally.sources.jsonl import read_json_feed_lines, write_json_feed

SCHEMA = "tweet_id long, site string, user string, text string, score int, arrived_at timestamp"
T0 = dt.datetime(2024, 3, 1)


def at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_filter_union_and_rank(spark):
    log = frame(
        spark,
        [
            (21, "north", "ida", "late bus", 4, at(3)),
            (22, "north", "bo", "early bus", None, at(1)),
            (23, "south", "ida", "full bus", 0, at(2)),
            (24, "south", "cy", "fast bus", 4, at(4)),
        ],
    )
    assert ops.filter_posts(log, F.col("score") == 4).count() == 2  # a null score is no match
    north, south = log.where("site = 'north'"), log.where("site = 'south'")
    assert ops.union_posts(north, south).count() == 4
    assert ops.union_posts(log, north).count() == 4
    assert ops.union_posts(log.limit(0), south).count() == 2
    ranked = ops.rank_posts(log).orderBy("position").collect()
    assert [r.text for r in ranked] == ["fast bus", "late bus", "full bus", "early bus"]


def test_collision_and_arrival(spark):
    left = frame(spark, [(1, "l", "l", "same", 1, at(5))])
    right = frame(spark, [(2, "r", "r", "same", 9, at(1))])
    assert [r.score for r in ops.union_posts(left, right).collect()] == [1]
    assert [r.score for r in ops.union_posts(left, right, prefer="right").collect()] == [9]
    log = frame(
        spark,
        [
            (5, "x", "u", "t", 3, at(2)),
            (4, "y", "u", "t", 4, at(2)),
            (9, "y", "u", "t", 4, at(1)),
            (9, "y", "u", "t", 4, at(1)),
        ],
    )
    once = ops.dedupe(log)
    assert [r.tweet_id for r in once.collect()] == [9]
    assert sorted(tuple(r) for r in ops.dedupe(once).collect()) == sorted(tuple(r) for r in once.collect())
    assert ops.dedupe(log.repartition(3)).collect() == once.collect()
    per_site = {(r.site, r.tweet_id) for r in ops.dedupe_per_source(log).collect()}
    assert per_site == {("x", 5), ("y", 9)}


def test_ties_empty_and_nulls(spark):
    rows = frame(
        spark,
        [
            (1, "s", "u", "b", 100, at(1)),
            (2, "s", "u", "a", 100, at(2)),
            (3, "s", "u", "c", None, at(3)),
        ],
    )
    assert [r.text for r in ops.top_post(rows).collect()] == ["a"]
    assert ops.top_post(rows.where("score is null")).count() == 0
    ranked = ops.rank_posts(rows).orderBy("position").collect()
    assert [(r.text, r.position) for r in ranked] == [("a", 1), ("b", 2), ("c", 3)]
    assert ops.rank_posts(rows.limit(0)).count() == 0


def test_keywords_are_substrings(spark):
    rows = frame(
        spark,
        [
            (1, "s", "u", "Curiosity is new", 1, at(1)),
            (2, "s", "u", "radios", 1, at(1)),
            (3, "s", "u", None, 1, at(1)),
            (4, "s", "u", "an iPhone", 1, at(1)),
            (5, "s", "u", "IOS", 1, at(1)),
        ],
    )
    got = sorted(r.tweet_id for r in ops.keyword_filter(rows, ["ios", "iPhone"]).collect())
    assert got == [1, 2, 4]
    with pytest.raises(ValueError):
        ops.keyword_filter(rows, [""])


def test_insert_never_updates(spark):
    stored = frame(spark, [(1, "s", "u", "kept", 1, at(1))]).drop("arrived_at")
    batch = frame(spark, [(2, "s", "u", "kept", 50, at(0)), (3, "s", "u", "new", 5, at(2)), (4, "s", "u", "new", 6, at(1))])
    got = {r.text: r.tweet_id for r in ops.insert_if_absent(stored, batch.drop()).collect()}
    assert got == {"kept": 1, "new": 4}


def test_json_feed_round_trip(spark, scratch):
    # Made-up posts for the test, with quotes, backslashes, newlines and non-ASCII text.
    rows = spark.createDataFrame(
        [
            (1, "s1", 'say "hi" \\o/', 51.0),
            (2, "s2", "line\nbreak \u00e9 \U0001f600", 51.9),
            (3, "s3", "neg", -2.5),
        ],
        "tweet_id long, site string, text string, retweets double",
    )
    path = f"{scratch}/feed"
    write_json_feed(rows, path)
    back = sorted(tuple(r) for r in read_json_feed_lines(spark, path).collect())
    assert back == sorted(
        [("s1", 'say "hi" \\o/', 51.0), ("s2", "line\nbreak \u00e9 \U0001f600", 51.0), ("s3", "neg", -2.0)]
    )
    raw = spark.read.text(path).collect()
    assert all('"retweets":' in r.value and r.value.rstrip("}").endswith(".0") for r in raw)


ORDERED = {"rank_posts", "trending_posts", "top_post"}


def test_approx_distinct_texts(spark, sf001, duck):
    exact = dict(duck.execute("SELECT site, count(DISTINCT text) FROM tweets GROUP BY site").fetchall())
    got = {r.site: r.n_texts_est for r in plans.approx_distinct_texts_per_site(spark, sf001).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_site_positions_spread_a_hot_site(spark):
    # One site holds most rows, with exact replays and null texts; the numbering must still run
    # 1..n per site in arrival order although the hot site spans many partitions.
    rows = [(i, "hot", f"u{i}", None if i % 7 == 0 else f"t{i % 50}", i % 5, at(i // 3)) for i in range(400)]
    rows += [(3, "hot", "u3", "t3", 3, at(1))] * 3
    rows += [(i, "cold", "c", f"c{i}", 1, at(i)) for i in range(5)]
    rows += [(9, None, "n", "orphan", 1, at(0))]
    log = frame(spark, rows).withColumnRenamed("score", "retweets")
    got = ops.site_post_positions(log.repartition(8)).collect()
    key = lambda r: (r[5], r[0], r[3] is not None, r[3] or "", r[4])
    expected = []
    for site in ("hot", "cold", None):
        mine = sorted((r for r in rows if r[1] == site), key=key)
        expected += [(site, n + 1, r[0], r[3]) for n, r in enumerate(mine)]
    assert sorted(((r.site, r.position, r.tweet_id, r.text) for r in got), key=str) == sorted(
        expected, key=str
    )


def test_takedowns_split_rows_and_record_requests(spark):
    rows = spark.createDataFrame(
        [(1, "a"), (2, "a"), (3, "b"), (4, None), (5, "c"), (6, "A")],
        "tweet_id bigint, text string",
    )
    takedowns = spark.createDataFrame(
        [(10, "a"), (11, "a"), (12, "c"), (13, "zzz"), (14, None), (15, "a")],
        "takedown_id bigint, text string",
    )
    kept, removed, matched = ops.apply_takedowns(rows, takedowns)
    assert sorted(r.tweet_id for r in kept.collect()) == [3, 4, 6]
    assert sorted(tuple(r) for r in removed.collect()) == [(1, "a"), (2, "a"), (5, "c")]
    assert removed.columns == rows.columns
    assert sorted(tuple(r) for r in matched.collect()) == [(10, "a"), (11, "a"), (12, "c"), (15, "a")]
