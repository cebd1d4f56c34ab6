"""Feed pages: strict parsing checked against a plain-Python reading of the same pages."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import pytest

from sparktally.plans import feeds as plans
from sparktally.sources.feeds import feed_posts, json_objects_to_maps, quarantine_report, stage_feed_posts

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
PAGE_SCHEMA = "page_id long, site string, page_no int, format string, fetched_at timestamp, payload string"


def _reject_constant(name):
    raise ValueError(name)


def strict_array(payload):
    if payload is None:
        return None
    try:
        value = json.loads(payload, parse_constant=_reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def read_score(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        if not NUMBER.fullmatch(value):
            return None
        value = float(value)
    if isinstance(value, float) and not math.isfinite(value):
        return None
    score = math.trunc(value)
    return score if -(2**31) <= score < 2**31 else None


def brute_posts(rows, field=None):
    out = []
    for r in rows:
        arr = strict_array(r.payload)
        if arr is None:
            continue
        name = field or {"data": "retweets", "api": "retweet_count"}[r.format]
        for pos, e in enumerate(arr):
            if not isinstance(e, dict) or not isinstance(e.get("text"), str):
                continue
            score = read_score(e.get(name))
            if score is not None:
                out.append((r.page_id, pos, r.site, e["text"], score))
    return sorted(out)


def dirty_pages(spark):
    # Made-up pages for the test: trailing comma, truncation, NaN, single quotes, trailing text,
    # an object payload, string and fractional scores, non-objects and escapes.
    t = dt.datetime(2024, 3, 1)
    payloads = [
        '[{"user": "x", "text": "a \\"q\\" \\\\ \\u00e9", "retweets": 51.0}, {"text": "b", "retweets": "7"}, {"text": "c", "retweets": 12.9}]',
        '[{"text": "a", "retweets": 1},]',
        '[{"text": "a", "retweets": 1}',
        '[{"text": "a", "retweets": NaN}]',
        "[{'text': 'a', 'retweets': 1}]",
        '[{"text": "a", "retweets": 1}] tail',
        '{"text": "a", "retweets": 1}',
        None,
        '[]',
        '[5, "str", null, {"text": 3, "retweets": 1}, {"text": "n"}, {"text": "m", "retweets": null}, {"text": "t", "retweets": true}, {"text": "s", "retweets": "x7"}, {"text": "neg", "retweets": -3.7}, {"text": "nest", "retweets": 2, "user": {"screen_name": "u"}, "tags": [1, 2]}]',
    ]
    rows = [(i, f"site{i % 3}", i, "data", t + dt.timedelta(minutes=i), p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def spark_posts(parsed):
    return sorted(tuple(r) for r in parsed.posts.select("page_id", "pos", "author", "text", "score").collect())


def test_dirty_pages(spark):
    df = dirty_pages(spark)
    parsed = feed_posts(df, "retweets")
    assert spark_posts(parsed) == brute_posts(df.collect(), "retweets")
    bad = {r.page_id: r.reason for r in parsed.bad_pages.collect()}
    assert bad == {1: "not strict JSON", 2: "not strict JSON", 3: "not strict JSON",
                   4: "not strict JSON", 5: "not strict JSON", 6: "not an array", 7: "null payload"}
    reasons = {(r.page_id, r.pos): r.reason for r in parsed.bad_posts.collect()}
    assert reasons[(9, 0)] == "not an object" and reasons[(9, 3)] == "text missing or not a string"
    assert reasons[(9, 6)] == "score missing or unreadable"
    maps = {(r.page_id, r.pos): r.fields for r in json_objects_to_maps(df).collect()}
    assert maps[(0, 0)]["retweets"] == "51.0" and maps[(0, 2)]["retweets"] == "12.9"
    assert maps[(0, 0)]["text"] == 'a "q" \\ é'
    assert maps[(9, 5)]["retweets"] is None
    assert json.loads(maps[(9, 9)]["user"]) == {"screen_name": "u"}
    assert json.loads(maps[(9, 9)]["tags"]) == [1, 2]


def test_maps_keep_numbers_as_written(spark):
    # Made-up posts whose strings look like numbers, fields and ends of strings.
    payload = r"""[{"a": 1.10, "b": -1e3, "c": "7, \"d\": 5.50", "e": "\\", "f": 12345678901234567890.0, "g": {"h": 2.50},
        "i": "[1.50]", "j": true, "1.0": null, "k": "3.0 \\\" 4.0"}, 5.0, "6.0", {}]"""
    page = [(1, "s", 1, "data", dt.datetime(2024, 3, 1), payload)]
    maps = {r.pos: r.fields for r in json_objects_to_maps(spark.createDataFrame(page, PAGE_SCHEMA)).collect()}
    want = {k: v for k, v in json.loads(payload)[0].items() if isinstance(v, str)}
    want |= {"a": "1.10", "b": "-1e3", "f": "12345678901234567890.0", "j": "true", "1.0": None}
    assert json.loads(maps[0].pop("g")) == {"h": 2.5}
    assert maps == {0: want, 3: {}}


def test_staged_parse_matches_lazy_parse(spark, scratch):
    df = dirty_pages(spark)
    lazy, staged = feed_posts(df), stage_feed_posts(df, f"{scratch}/staging")
    for part in ("posts", "bad_pages", "bad_posts"):
        want = sorted(map(tuple, getattr(lazy, part).collect()), key=repr)
        assert sorted(map(tuple, getattr(staged, part).collect()), key=repr) == want


@pytest.mark.parametrize("fmt,query", [("data", "read_json_feed"), ("api", "read_api_feed")])
def test_readers_match_brute_force(spark, sf001, fmt, query):
    rows = [r for r in plans.pages(spark, sf001).collect() if r.format == fmt]
    got = sorted(tuple(r) for r in getattr(plans, query)(spark, sf001).collect())
    assert got == brute_posts(rows)


def test_json_to_map_matches_brute_force(spark, sf001):
    want = {}
    for r in plans.pages(spark, sf001).collect():
        for pos, e in enumerate(strict_array(r.payload) or []):
            if isinstance(e, dict):
                want[(r.page_id, pos)] = e
    got = {(r.page_id, r.pos): r.fields for r in plans.json_to_map(spark, sf001).collect()}
    assert set(got) == set(want)
    for key, fields in got.items():
        assert set(fields) == set(want[key])
        for k, v in fields.items():
            w = want[key][k]
            if w is None or isinstance(w, str):
                assert v == w
            else:
                assert json.loads(v) == w


def brute_trending(rows, keywords):
    posts = []
    for r in rows:
        if r.format != "data":
            continue
        for pos, e in enumerate(strict_array(r.payload) or []):
            if isinstance(e, dict) and isinstance(e.get("text"), str):
                s = read_score(e.get("retweets"))
                if s is not None:
                    posts.append((r.site, r.fetched_at, r.page_id, pos, e["text"], s))
    best = {}
    for p in sorted(posts, key=lambda p: (p[0], p[1], p[2], p[3])):
        best.setdefault(p[4], p)
    kept = [p for p in best.values() if any(k in p[4] for k in keywords)]
    kept.sort(key=lambda p: (-p[5], p[4]))
    return [(i + 1, p[0], p[4], p[5]) for i, p in enumerate(kept)]


def test_ingest_is_idempotent(spark, sf001, scratch):
    pages = plans.pages(spark, sf001)
    store = f"{scratch}/store"
    first = sorted(tuple(r) for r in plans.ingest_feed_pages(pages, store).collect())
    again = sorted(tuple(r) for r in plans.ingest_feed_pages(pages, store).collect())
    assert first == again
    assert spark.read.parquet(f"{store}/posts").count() == len(brute_posts(pages.collect()))
    texts = [r[0] for r in first]
    assert len(texts) == len(set(texts))
    quarantined = spark.read.parquet(f"{store}/quarantine_pages").count()
    assert quarantined == sum(1 for r in pages.collect() if strict_array(r.payload) is None)


def test_strict_pages(spark):
    """Made-up payloads: strings that look like posts are none, and a page is one JSON value."""
    post = '{"text":"x","retweets":1}'
    payloads = [f"[{post}]", '["{\\"text\\":\\"x\\",\\"retweets\\":1}"]', f"[{post}] [2]", f"[{post}],[2]", f"[{post},]", "{}", "", None, " [] ", "[1]],[[2]"]
    rows = [(i, "s", "data", p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id long, site string, format string, payload string")
    parsed = feed_posts(pages.selectExpr("*", "timestamp'2024-03-01' AS fetched_at"))
    assert [r.page_id for r in parsed.posts.collect()] == [0]
    assert [(r.page_id, r.reason) for r in parsed.bad_posts.collect()] == [(1, "not an object")]
    assert sorted(r.page_id for r in parsed.bad_pages.collect()) == [2, 3, 4, 5, 6, 7, 9]
    report = {r.problem: (r.n_pages, r.example_page_id) for r in quarantine_report(pages).collect()}
    assert report == {"missing": (1, 7), "not_json": (5, 2), "not_array": (1, 5)}
