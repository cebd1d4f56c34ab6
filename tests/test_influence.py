"""Influence of accounts and daily interest in topics: brute force and the reference SQL."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from comparing import assert_same

from sparktally.operators import posts
from sparktally.operators.influence import account_influence
from sparktally.plans import posts as plans
from sparktally.plans.sql import reference_sql

LOG = "tweet_id long, site string, user string, text string, retweets double, arrived_at timestamp"
T0 = dt.datetime(2024, 3, 1, 23)


def log(spark, rows):
    """Made-up posts, one row for each (user, text), an hour apart."""
    return spark.createDataFrame([(i, "s", u, t, 1.5, T0 + dt.timedelta(hours=i)) for i, (u, t) in enumerate(rows)], LOG)


def influence_by_hand(rows, rounds=30):
    owner, repeated = {}, {}
    for user, text in rows:
        if text is not None:
            owner.setdefault(text, user)
            if owner[text] != user:
                repeated.setdefault(user, set()).add(text)
    users = {user for user, _ in rows}
    now = dict.fromkeys(users, 1 / len(users))
    for _ in range(rounds):
        idle = sum(now[u] for u in users if u not in repeated)
        after = dict.fromkeys(users, (0.15 + 0.85 * idle) / len(users))
        for user, texts in repeated.items():
            for text in texts:
                after[owner[text]] += 0.85 * now[user] / len(texts)
        now = after
    n = Counter(owner[t] for texts in repeated.values() for t in texts)
    return {u: (n[u], pytest.approx(now[u])) for u in users}


def test_influence_follows_repeats(spark):
    rows = [("ann", "a"), ("bob", "a"), ("bob", "a"), ("cat", "b"), ("bob", "b"), ("ann", "b"), ("dan", None), ("cat", "a"), ("Ann", "A")]
    got = {r.user: (r.n_repeated, r.influence) for r in account_influence(log(spark, rows)).collect()}
    assert got == influence_by_hand(rows)
    assert sum(i for _, i in got.values()) == pytest.approx(1)


def test_influence_of_nobody(spark):
    assert account_influence(log(spark, []), rounds=2).count() == 0


def test_days_without_posts_appear(spark):
    rows = [("u", "a kite"), ("u", "a boat and a kite"), *[("u", None)] * 50, ("v", "a kite"), ("v", "boats")]
    got = posts.daily_interest(log(spark, rows), {"air": ["kite"], "water": ["boat"]}, days=2)
    found = {(r.platform, r.day.day): tuple(r)[2:] for r in got.collect()}
    assert found == {
        ("air", 1): (1, 1, 1, 1), ("air", 2): (1, 1, 2, 2), ("air", 3): (0, 0, 1, 1), ("air", 4): (0, 0, 0, 0),
        ("water", 1): (0, 0, 0, 0), ("water", 2): (1, 1, 1, 1), ("water", 3): (0, 0, 1, 1), ("water", 4): (1, 1, 1, 1),
    }


def test_agreement_with_reference_sql(spark, sf001, duck):
    assert_same(plans.platform_interest_job(spark, sf001), duck, reference_sql("platform_interest"))
