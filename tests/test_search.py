"""Search over a stored index and token pairs: brute force, edge cases and the reference SQL."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import pytest
from comparing import assert_same

from sparktally.operators import corpus, search
from sparktally.plans import corpus as plans
from sparktally.plans.sql import reference_sql

TEXTS = ["rail rail bridge", "bridge over the ford", "", None, "rail  tunnel\tx", "bridge over the ford", "ford " * 30]
ARTICLES = "line_no long, text string"


def test_answers_come_from_the_written_index(spark, scratch):
    search.write_index(spark.createDataFrame([*enumerate(TEXTS)], ARTICLES), scratch)
    words = {i: [w for w in (t or "").split(" ") if w] for i, t in enumerate(TEXTS)}
    postings = {(r.token, r.line_no): r.n_hits for r in spark.read.parquet(f"{scratch}/postings").collect()}
    assert postings == {(w, i): n for i, ws in words.items() for w, n in Counter(ws).items()}

    def score(i, terms):
        total, mean = 0.0, sum(map(len, words.values())) / len(words)
        for term in terms & {*words[i]}:
            holding = sum(term in ws for ws in words.values())
            hits = words[i].count(term)
            rare = math.log(1 + (len(words) - holding + 0.5) / (holding + 0.5))
            total += rare * 2.2 * hits / (hits + 0.3 + 0.9 * len(words[i]) / mean)
        return total

    asked = {"roads": {"rail", "ford"}, "crossings": {"bridge"}, "nowhere": {"plane"}}
    rows = [(name, term) for name, terms in asked.items() for term in [*terms, *terms]]
    queries = spark.createDataFrame(rows, "list_name string, term string")
    got = search.search(spark, scratch, queries, k=2).orderBy("list_name", "position").collect()
    want = []
    for name in sorted(asked):
        ranked = sorted((-round(score(i, asked[name]), 9), i) for i in words if asked[name] & {*words[i]})
        want += [(name, n, i, pytest.approx(-s)) for n, (s, i) in enumerate(ranked[:2], 1)]
    assert [tuple(r) for r in got] == want
    # Articles 1 and 5 are equal, so the earlier one comes first.
    assert [r.line_no for r in got if r.list_name == "crossings"] == [0, 1]


def test_search_without_articles(spark, scratch):
    search.write_index(spark.createDataFrame([], ARTICLES), scratch)
    assert search.search(spark, scratch, spark.createDataFrame([("a", "x")], "list_name string, term string")).count() == 0


@pytest.mark.parametrize("one_in", [1, 2, 4])
def test_frequent_token_pairs(spark, one_in):
    got = corpus.token_cooccurrence(spark.createDataFrame([*enumerate(TEXTS)], ARTICLES), one_in)
    sets = [{w for w in (t or "").split(" ") if w} for t in TEXTS]
    single = Counter(w for s in sets for w in s)
    pairs = Counter(p for s in sets for p in combinations(sorted(s), 2))
    want = {(a, b, n, single[a], single[b]) for (a, b), n in pairs.items() if one_in * n >= len(TEXTS)}
    assert {tuple(r) for r in got.collect()} == want


def test_pairs_of_articles_that_share_a_line_number(spark):
    """Such rows count as one article that holds a token once for each of them."""
    rows = [(1, "ford rail"), (1, "ford  bridge"), (None, "rail ford"), (None, "rail"), (2, None), (3, "")]
    got = corpus.token_cooccurrence(spark.createDataFrame(rows, ARTICLES), 6)
    words = {}
    for line, text in rows:
        words.setdefault(line, []).extend({*(text or "").split()})
    single = Counter(w for ws in words.values() for w in ws)
    pairs = Counter(p for ws in words.values() for p in combinations(sorted(ws), 2))
    assert {tuple(r) for r in got.collect()} == {(a, b, n, single[a], single[b]) for (a, b), n in pairs.items()}


def test_token_pairs_are_counted_by_number(spark):
    plan = corpus.token_cooccurrence(spark.createDataFrame([*enumerate(TEXTS)], ARTICLES))._jdf.queryExecution().analyzed()
    assert "Aggregate [a#" in plan.toString() and "Aggregate [token_a#" not in plan.toString()


def test_agreement_with_reference_sql(spark, sf001, duck):
    assert_same(plans.article_search_job(spark, sf001), duck, reference_sql("article_search"))
    assert_same(plans.term_cooccurrence_tokens(spark, sf001), duck, reference_sql("term_cooccurrence_tokens"))
