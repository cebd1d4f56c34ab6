"""Corpus operators: worked examples, edge cases and agreement with the reference SQL."""

from __future__ import annotations

import pytest

from sparktally.operators import corpus, quality
from sparktally.plans import corpus as plans
from sparktally.sources.articles import parse_articles, read_articles, stage_parse

EXAMPLES = [
    (11, "trains", "rail rail tunnel and bridge"),
    (12, "rivers", "a bridge over the ford, no tunnel"),
    (13, "blank", ""),
    (14, "roads", "Bridge bridges rail"),
    (15, "unread", None),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, "line_no long, title string, text string")


def line(title, text):
    return "<page> <title>" + title + "</title><text>" + text + "</text></page>  "


def test_parse_framing(spark):
    lines = spark.createDataFrame(
        [
            (0, line("A", "x &amp; y")),
            (1, line("B", "one</title><text>two")),
            (2, ""),
            (3, "<page> <title>no separator here</text></page>  "),
            (4, "</title><text>" + "x" * 30),
            (5, line("", "")),
        ],
        "line_no long, line string",
    )
    parsed = parse_articles(lines)
    rows = {r.line_no: (r.title, r.text) for r in parsed.rows.collect()}
    assert rows == {0: ("A", "x &amp; y"), 1: ("B", "one</title><text>two"), 5: ("", "")}
    assert sorted(r.line_no for r in parsed.rejects.collect()) == [2, 3, 4]


def test_read_articles_missing_file(spark, scratch):
    with pytest.raises(Exception):
        read_articles(spark, f"{scratch}/absent.txt")


def test_read_articles_file(spark, scratch):
    path = f"{scratch}/dump.txt"
    with open(path, "w") as f:
        f.write(line("T1", "Java (x)") + "\n" + "junk\n" + line("T1", "Java (x)") + "\n")
    parsed = read_articles(spark, path)
    assert sorted(tuple(r) for r in parsed.rows.collect()) == [("T1", "Java (x)")] * 2
    assert [r.line for r in parsed.rejects.collect()] == ["junk"]


def test_three_rankings_agree_on_ties(spark):
    arts = frame(spark, EXAMPLES)
    terms = ["tunnel", "rail", "ford", "bridge"]  # "ford," and "bridges" are other tokens
    tied = [("bridge", 2), ("rail", 2), ("tunnel", 2)]
    assert [tuple(r) for r in corpus.rank_terms(arts, terms).collect()] == [*tied, ("ford", 0)]
    assert [tuple(r) for r in corpus.rank_mentioned_terms(arts, terms).collect()] == tied
    index = corpus.inverted_index(arts, terms)
    assert {r.term: [p.line_no for p in r.postings] for r in index.collect()}["rail"] == [11, 14]
    assert [tuple(r) for r in corpus.rank_terms_from_index(index).collect()] == tied
    flat = corpus.term_doc_pairs(arts, terms)
    assert [tuple(r) for r in corpus.rank_terms_from_postings(flat).collect()] == tied


def test_token_matching_rules(spark):
    arts = frame(
        spark,
        [
            (1, "a", "Java, java JavaScript"),
            (2, "b", "x Java\nmore"),
            (3, "c", "Java Java"),
            (4, "d", ""),
            (5, "e", None),
            (6, "e", "Java Java"),
        ],
    )
    got = {r.line_no: r.mentions for r in corpus.mentions_term(arts, "Java").collect()}
    assert got == {1: False, 2: False, 3: True, 4: False, 5: False, 6: True}
    ranked = [tuple(r) for r in corpus.rank_terms(arts, ["Java", "Java", "Scala"]).collect()]
    assert ranked == [("Java", 2), ("Scala", 0)]
    assert [tuple(r) for r in corpus.doc_frequency(arts, "Java").collect()] == [(2,)]
    empty = frame(spark, [])
    assert [tuple(r) for r in corpus.doc_frequency(empty, "Java").collect()] == [(0,)]
    with pytest.raises(ValueError):
        corpus.mentions_term(arts, "")


def test_cooccurrence_and_balance(spark):
    arts = frame(
        spark,
        [
            (1, "a", "Java Scala C++ Java"),
            (2, "b", "Scala C++"),
            (3, "c", "one (two (three) four) five"),
            (4, "d", "shut) only"),
            (5, "e", ")a("),
            (6, "f", "(a)((b)"),
            (7, "g", ""),
            (8, "h", None),
            (9, "i", "[ ( ] )"),
        ],
    )
    pairs = {(r.term_a, r.term_b): r.n_docs for r in corpus.term_cooccurrence(arts, ["Java", "Scala", "C++"]).collect()}
    assert pairs == {("C++", "Java"): 1, ("C++", "Scala"): 2, ("Java", "Scala"): 1}
    verdict = {r.line_no: r.balanced for r in quality.paren_balance_audit(arts).collect()}
    assert verdict == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: True, 8: None, 9: True}


def test_approx_top_tokens_bounds(spark):
    rows = []
    for i in range(400):
        words = ["common"] if i % 2 else ["rare%d" % i]
        if i % 10 == 0:
            words.append("tenth")
        if i % 150 == 0:
            words.append("scarce")
        rows.append((i, "t", " ".join(words + ["common"] if i % 3 == 0 else words)))
    arts = frame(spark, rows)
    exact = {r.token: r.n_docs for r in corpus.token_doc_counts(arts).collect()}
    got = {r.token: r.n_docs_est for r in corpus.approx_top_tokens(arts).collect()}
    n = len(rows)
    for tok, f in exact.items():
        if f >= 0.01 * n:
            assert tok in got
        if f < 0.005 * n:
            assert tok not in got
    for tok, est in got.items():
        assert abs(est - exact[tok]) <= 0.002 * n


def test_approx_top_tokens_on_table(spark, sf001):
    arts = plans.articles(spark, sf001)
    n = arts.count()
    exact = {r.token: r.n_docs for r in corpus.token_doc_counts(arts).collect()}
    got = {r.token: r.n_docs_est for r in plans.approx_top_tokens(spark, sf001).collect()}
    assert all(t in got for t, f in exact.items() if f >= 0.01 * n)
    assert all(exact[t] >= 0.005 * n and abs(e - exact[t]) <= 0.002 * n for t, e in got.items())


def test_staged_parse_matches_lazy_parse(spark, scratch):
    # Made-up dump lines for the test: framed, unframed, blank, null and too-short framing.
    lines = spark.createDataFrame(
        [
            (1, "<page><title>A</title><text>x y z</text></page>"),
            (2, "no framing at all"),
            (3, ""),
            (4, None),
            (5, "<t></title><text>"),
            (6, "<page><title>B</title><text>a </title><text> b</text></page>"),
        ],
        "line_no bigint, line string",
    )
    lazy, staged = parse_articles(lines), stage_parse(lines, f"{scratch}/parsed")
    for part in ("rows", "rejects"):
        want = sorted(map(tuple, getattr(lazy, part).collect()), key=repr)
        assert sorted(map(tuple, getattr(staged, part).collect()), key=repr) == want
    empty = stage_parse(lines.where("line_no < 0"), f"{scratch}/empty")
    assert empty.rows.count() == 0 and empty.rejects.count() == 0
