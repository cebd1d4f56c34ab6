"""Trends, takedown reviews, feed reconciliation, survey weights and bounded key checks against
plain Python or reference SQL."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from comparing import assert_same

from sparktally.operators import keysets
from sparktally.operators.takedowns import review_takedowns
from sparktally.operators.trends import daily_trends
from sparktally.plans import feeds, posts, survey
from sparktally.plans import keysets as keyset_plans
from sparktally.plans.sql import reference_sql
from sparktally.session import read_table

T0 = dt.datetime(2024, 3, 1)
TWEETS = "tweet_id long, site string, text string, retweets double, arrived_at timestamp"


def test_bounded_checks(spark, sf001, duck):
    assert_same(keyset_plans.keys_bounded_checks(spark, sf001), duck, reference_sql("keys_bounded_checks"))
    rows = [("far", 1001), ("far", -1001), ("none", None), ("edge", -1000), ("edge", 1000), ("low", -15), ("low", -11), ("low", -15)]
    got = keysets.keys_bounded_checks(
        spark.createDataFrame(rows, "set_name string, k long"), lambda k: k > 0, lambda k: k % 1000 == 0, lambda k: keysets.floor_divide(k, 10)
    )
    assert {tuple(r) for r in got.collect()} == {("far", True, False, 0), ("none", True, False, 0), ("edge", False, True, 2), ("low", False, False, 1)}


def test_daily_trends(spark, sf001, duck):
    assert_same(posts.daily_trends_job(spark, sf001), duck, reference_sql("daily_trends"))
    # Eight days of posts made up for the test; only the last has a week before it.
    rows = [(i, "s", f"old  word{i}", 1.0, T0 + dt.timedelta(days=i)) for i in range(7)]
    rows += [(9, "s", "new new old", 1.0, T0 + dt.timedelta(days=7)), (10, "s", None, 1.0, T0 - dt.timedelta(days=9))]
    got = daily_trends(spark.createDataFrame(rows, TWEETS)).orderBy("position").collect()
    assert [(r.word, r.n_posts, r.n_week, r.score) for r in got] == [("new", 1, 0, 1.0), ("old", 1, 7, 0.0)]
    assert daily_trends(spark.createDataFrame([], TWEETS)).count() == 0


def reviewed(takedowns, tweets):
    """The review by looking at all posts of each text."""
    exact, near = defaultdict(set), defaultdict(set)
    for t in tweets:
        if t.text is not None:
            post = (t.tweet_id, t.arrived_at, int(t.retweets or 0))
            exact[t.text].add(post)
            near[t.text.strip(" ").upper()].add(post)
    for r in takedowns:
        match, found = "none", set()
        if r.text is not None:
            match, found = next(
                ((m, f) for m, f in (("exact", exact.get(r.text)), ("near", near.get(r.text.strip(" ").upper()))) if f), (match, found)
            )
        before = [p for p in found if p[1] <= r.requested_at]
        yield r.takedown_id, match, len(before), sum(p[2] for p in before), len(found) - len(before)


def test_takedown_review(spark, sf001):
    hours = lambda h: T0 + dt.timedelta(hours=h)
    tweets = [
        (1, "s", "Straße frei", 2.9, hours(0)), (1, "s", "Straße frei", 2.9, hours(0)), (2, "s", "Straße frei", None, hours(5)),
        (3, "s", "STRASSE FREI ", -1.5, hours(3)), (4, "s", None, 4.0, hours(1)), (5, "s", "", 1.0, hours(1)),
    ]
    takedowns = [(1, "Straße frei", hours(0)), (2, "strasse frei", hours(4)), (3, "STRASSE FREI ", hours(2)), (4, None, hours(2)), (5, "other", hours(2)), (6, " ", hours(2)), (7, "strasse frei", hours(9))]
    small = spark.createDataFrame(takedowns, "takedown_id long, text string, requested_at timestamp"), spark.createDataFrame(tweets, TWEETS)
    for requests, log in (small, (read_table(spark, sf001, "takedowns"), read_table(spark, sf001, "tweets"))):
        got = review_takedowns(requests, log).select("takedown_id", "match", "n_before", "shares_before", "n_after")
        assert sorted(map(tuple, got.collect())) == sorted(reviewed(requests.collect(), log.collect()))


def strict_texts(payload):
    """The texts on a page, or none if it is not a strict JSON array."""
    def refuse(constant):
        raise ValueError(constant)

    try:
        page = json.loads(payload or "", parse_constant=refuse)
    except ValueError:
        return []
    return [e["text"] for e in page if isinstance(e, dict) and isinstance(e.get("text"), str)] if isinstance(page, list) else []


def test_feed_reconciliation(spark, sf001, scratch):
    pages, log = read_table(spark, sf001, "feed_pages"), read_table(spark, sf001, "tweets")
    crawled, logged = defaultdict(set), defaultdict(set)
    for p in pages.collect():
        crawled[p.site].update(strict_texts(p.payload))
    for t in log.collect():
        logged[t.site].update([] if t.text is None else [t.text])
    all_crawled, all_logged = set().union(*crawled.values()), set().union(*logged.values())
    want = {
        (s, len(crawled[s]), len(crawled[s] - all_logged), len(logged[s]), len(logged[s] - all_crawled))
        for s in crawled.keys() | logged.keys()
    }
    assert {tuple(r) for r in feeds.reconcile_feeds(pages, log, scratch + "/out").collect()} == want
    missing = [tuple(r) for r in spark.read.parquet(f"{scratch}/out/not_logged").collect()]
    assert sorted(missing) == sorted((s, text) for s in crawled for text in crawled[s] - all_logged)


def test_survey_weights(spark, sf001, scratch):
    table = read_table(spark, sf001, "survey_responses")
    got = survey.reweight_survey(table, scratch + "/out").collect()
    acts = [c for c in table.columns if len(c) == 7 and c[1:].isdigit()]
    rows = []
    for r in table.where("tufnwgtp > 0").collect():
        telfs, age = r.telfs or 0, r.teage or 0
        labels = ("working" if 1 <= telfs < 3 else "not working", "male" if r.tesex == 1 else "female",
                  "young" if 15 <= age <= 22 else "active" if 23 <= age <= 55 else "elder")
        rows.append((labels, r.tufnwgtp, sum(r[c] or 0 for c in acts) == 1440))
    weights = [w if complete else 0.0 for _, w, complete in rows]
    for _ in range(20):
        for i in range(3):
            target, now = defaultdict(float), defaultdict(float)
            for (labels, w, _), current in zip(rows, weights):
                target[labels[i]] += w
                now[labels[i]] += current
            weights = [c and c * target[labels[i]] / now[labels[i]] for (labels, _, _), c in zip(rows, weights)]
    total, n = defaultdict(float), defaultdict(int)
    for (labels, _, complete), w in zip(rows, weights):
        if complete:
            total[labels] += w
            n[labels] += 1
    assert {(r.working, r.sex, r.age): r.n_rows for r in got} == dict(n)
    for r in got:
        assert r.total_weight == pytest.approx(total[r.working, r.sex, r.age])
    written = [r.weight for r in spark.read.parquet(f"{scratch}/out/weights").collect()]
    assert sorted(written) == pytest.approx(sorted(w for w, (_, _, complete) in zip(weights, rows) if complete))
