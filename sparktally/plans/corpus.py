"""Corpus queries over the ``article_lines`` and ``term_lists`` tables of one folder.

Each function takes ``(spark, folder)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import corpus, quality, search
from sparktally.session import read_table, run_dir
from sparktally.sources.articles import parse_articles as parse_articles_op
from sparktally.sources.terms import load_terms

RANKING_LIST = "langs"
EXAMPLE_TERM = "Java"


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles (``line_no``, ``title``, ``text``) of the dump table; malformed lines skipped."""
    return parse_articles_op(read_table(spark, folder, "article_lines")).rows


def ranking_terms(spark: SparkSession, folder: str) -> list[str]:
    return load_terms(read_table(spark, folder, "term_lists"), RANKING_LIST)


def mentions_term(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.mentions_term(articles(spark, folder), EXAMPLE_TERM)


def term_hits(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.term_hits(articles(spark, folder), ranking_terms(spark, folder))


def term_doc_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.term_doc_pairs(articles(spark, folder), ranking_terms(spark, folder))


def doc_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.doc_frequency(articles(spark, folder), EXAMPLE_TERM)


def inverted_index(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.inverted_index(articles(spark, folder), ranking_terms(spark, folder))


def rank_terms(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.rank_terms(articles(spark, folder), ranking_terms(spark, folder))


def rank_terms_from_index(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.rank_terms_from_postings(term_doc_pairs(spark, folder))


def rank_mentioned_terms(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.rank_mentioned_terms(articles(spark, folder), ranking_terms(spark, folder))


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.term_cooccurrence(articles(spark, folder), ranking_terms(spark, folder))


def term_cooccurrence_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of tokens that a tenth of the articles mention together."""
    return corpus.token_cooccurrence(articles(spark, folder))


def article_search_job(spark: SparkSession, folder: str) -> DataFrame:
    """Index the dump, then answer each term list with its ten most relevant articles."""
    index = f"{run_dir(spark, 'article_search_job')}/index"
    search.write_index(articles(spark, folder), index)
    return search.search(spark, index, read_table(spark, folder, "term_lists"))


def top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.top_tokens(articles(spark, folder), 100)


def approx_top_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return corpus.approx_top_tokens(articles(spark, folder))


def paren_balance_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.paren_balance_audit(articles(spark, folder))


def parse_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Article rows of the dump table; malformed lines are written to a quarantine table."""
    parsed = parse_articles_op(read_table(spark, folder, "article_lines"))
    parsed.rejects.write.parquet(f"{run_dir(spark, 'parse_articles')}/quarantine")
    return parsed.rows
