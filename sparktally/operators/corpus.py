"""Term statistics over an article corpus: hits, postings, rankings, co-occurrence, top tokens.

Articles are DataFrames with ``line_no``, ``title`` and ``text``.  Terms are a short Python list
(a vocabulary of checked size), so matching is one array expression per article inside the scan
stage: no cross product, no per-term pass over the corpus, and aggregation is partial before
every shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.text import mentioned_terms, mentions, nonempty_tokens
from sparktally.session import run_dir


def _check_terms(terms: Sequence[str]) -> list[str]:
    if any(t == "" for t in terms):
        raise ValueError("the empty string is not a term")
    return sorted(set(terms))


def mentions_term(articles: DataFrame, term: str, id_col: str = "line_no") -> DataFrame:
    """One row per article: ``id_col`` and whether its text mentions ``term`` as a token."""
    return articles.select(F.col(id_col), mentions("text", term).alias("mentions"))


def term_hits(articles: DataFrame, terms: Sequence[str], id_col: str = "line_no") -> DataFrame:
    """One ``(id_col, term)`` row per article and mentioned term, however often it repeats."""
    terms = _check_terms(terms)
    return articles.select(
        F.col(id_col), F.explode(mentioned_terms("text", terms)).alias("term")
    )


def term_doc_pairs(
    articles: DataFrame, terms: Sequence[str], cols: Sequence[str] = ("line_no", "title")
) -> DataFrame:
    """The theta join "article mentions term" as flat ``(term, *cols)`` pairs.

    This flat form is the scalable inverted index: it can be written partitioned by term and
    never holds a whole posting list in one row.
    """
    terms = _check_terms(terms)
    return articles.select(
        F.explode(mentioned_terms("text", terms)).alias("term"), *[F.col(c) for c in cols]
    )


def doc_frequency(articles: DataFrame, term: str) -> DataFrame:
    """One row: ``n_docs``, the number of articles mentioning ``term`` (0 on no articles)."""
    return articles.agg(F.count_if(mentions("text", term)).cast("long").alias("n_docs"))


def inverted_index(
    articles: DataFrame, terms: Sequence[str], cols: Sequence[str] = ("line_no", "title")
) -> DataFrame:
    """One row per mentioned term with ``postings``: its articles as structs sorted by ``cols``.

    A posting list lives in one row, so its size grows with the term's document count; store
    :func:`term_doc_pairs` instead when that is unbounded.
    """
    pairs = term_doc_pairs(articles, terms, cols)
    return pairs.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in cols]))).alias("postings")
    )


def _ranked(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.col("n_docs").desc(), F.col("term").asc())


def rank_mentioned_terms(
    articles: DataFrame, terms: Sequence[str], id_col: str = "line_no"
) -> DataFrame:
    """Terms mentioned at least once, with their article counts, most frequent first.

    One pass: hits are exploded and counted with partial aggregation before the shuffle.
    """
    counts = term_hits(articles, terms, id_col).groupBy("term").agg(
        F.count(F.lit(1)).cast("long").alias("n_docs")
    )
    return _ranked(counts)


def rank_terms(articles: DataFrame, terms: Sequence[str], id_col: str = "line_no") -> DataFrame:
    """Every term with its article count, zero counts included, most frequent first."""
    terms = _check_terms(terms)
    spark = articles.sparkSession
    vocab = spark.createDataFrame([(t,) for t in terms], "term string")
    counts = term_hits(articles, terms, id_col).groupBy("term").agg(
        F.count(F.lit(1)).cast("long").alias("n_docs")
    )
    joined = vocab.join(counts, "term", "left").select(
        "term", F.coalesce(F.col("n_docs"), F.lit(0).cast("long")).alias("n_docs")
    )
    return _ranked(joined)


def rank_terms_from_index(index: DataFrame) -> DataFrame:
    """Rank the terms of an inverted index by posting count; absent terms do not appear."""
    return _ranked(index.select("term", F.size("postings").cast("long").alias("n_docs")))


def rank_terms_from_postings(pairs: DataFrame) -> DataFrame:
    """Rank the terms of a flat posting table (:func:`term_doc_pairs`) by posting count.

    A count per term, combined map-side, so a term posted by most articles costs one partial
    row per task; terms without postings do not appear.
    """
    return _ranked(pairs.groupBy("term").agg(F.count(F.lit(1)).alias("n_docs")))


def term_cooccurrence(articles: DataFrame, terms: Sequence[str]) -> DataFrame:
    """For each pair ``term_a < term_b`` mentioned together, the number of such articles.

    Pairs are formed inside each article from its mentioned terms, so the fan-out per article
    is bounded by the vocabulary, not by the data.
    """
    terms = _check_terms(terms)
    hits = mentioned_terms("text", terms)
    pairs = F.flatten(
        F.transform(
            hits,
            lambda a: F.transform(
                F.filter(hits, lambda b: b > a),
                lambda b: F.struct(a.alias("term_a"), b.alias("term_b")),
            ),
        )
    )
    return (
        articles.select(F.explode(pairs).alias("p"))
        .groupBy(F.col("p.term_a").alias("term_a"), F.col("p.term_b").alias("term_b"))
        .agg(F.count(F.lit(1)).cast("long").alias("n_docs"))
    )


def token_doc_counts(articles: DataFrame) -> DataFrame:
    """Every non-empty token with ``n_docs``, the number of articles containing it."""
    return (
        articles.select(F.explode(nonempty_tokens("text")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).cast("long").alias("n_docs"))
    )


def token_cooccurrence(articles: DataFrame, one_in: int = 10) -> DataFrame:
    """Pairs of tokens that at least one article in ``one_in`` mentions together.

    Returns ``token_a`` < ``token_b``, ``n_docs`` with both, and ``n_a`` and ``n_b`` with either.
    A pair is no more frequent than its rarer token, so tokens below the threshold are dropped
    before pairs are formed.  The tokens left are written first: their number is at most ``one_in``
    times the mean number of tokens in an article, and Spark picks the join by their size.  They are
    numbered in their order, as pairs of numbers are much cheaper to count than pairs of strings.
    """
    spark = articles.sparkSession
    least = articles.count() / one_in
    path = f"{run_dir(spark, 'token_cooccurrence')}/frequent"
    number = F.row_number().over(Window.orderBy("token")).alias("number")
    token_doc_counts(articles).where(F.col("n_docs") >= least).select("token", "n_docs", number).write.parquet(path)
    frequent = spark.read.parquet(path)
    mentioned = articles.select("line_no", F.explode(nonempty_tokens("text")).alias("token"))
    together = mentioned.join(frequent, "token").groupBy("line_no").agg(
        F.sort_array(F.collect_list("number")).alias("numbers")
    )
    pairs = (
        together.select("numbers", F.posexplode("numbers").alias("i", "a"))
        .select("a", F.explode(F.expr("slice(numbers, i + 2, size(numbers))")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("n_docs"))
        .where(F.col("n_docs") >= least)
    )
    n = {side: frequent.select(F.col("number").alias(side), F.col("token").alias(f"token_{side}"), F.col("n_docs").alias(f"n_{side}")) for side in "ab"}
    return pairs.join(n["a"], "a").join(n["b"], "b").select("token_a", "token_b", "n_docs", "n_a", "n_b")


def top_tokens(articles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` tokens in the most articles, ties by token, with ``rank`` 1..k.

    The limit runs as a per-partition top-k before a single small merge.
    """
    top = token_doc_counts(articles).orderBy(F.col("n_docs").desc(), F.col("token").asc()).limit(k)
    w = Window.orderBy(F.col("n_docs").desc(), F.col("token").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "token", "n_docs")


def approx_top_tokens(articles: DataFrame, support: float = 0.01) -> DataFrame:
    """Tokens in at least ``support`` of the articles, with ``n_docs_est`` articles each.

    Spark counts in bounded memory: each task combines the tokens it has room for before the
    shuffle and spills the rest, so the counts need not be rough.
    """
    least = articles.count() * support
    return token_doc_counts(articles).where(F.col("n_docs") >= least).withColumnRenamed("n_docs", "n_docs_est")
