"""Whole jobs that start from files: the term ranking job and the cohort report job."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import corpus, survey
from sparktally.sources.articles import read_article_lines, stage_parse
from sparktally.sources.survey_csv import stage_wide_csv
from sparktally.sources.terms import load_terms

log = logging.getLogger(__name__)


class RankingsDisagree(RuntimeError):
    """The three ranking strategies gave different counts for some mentioned term."""


def _timed(df: DataFrame) -> tuple[list[tuple[str, int]], float]:
    start = time.perf_counter()
    rows = [(r["term"], r["n_docs"]) for r in df.collect()]
    return rows, time.perf_counter() - start


def term_ranking_job(
    spark: SparkSession, dump_path: str, term_lists: DataFrame, out: str, list_name: str = "langs"
) -> DataFrame:
    """Rank the terms of ``list_name`` over the line-per-article file at ``dump_path``.

    The dump is scanned once: every line is written to ``out``/parsed, articles under
    ``kind=article`` and malformed lines with their reason under ``kind=reject``, so the three
    rankings read Parquet (only the text column) instead of re-parsing the dump, and a lost
    executor recomputes from that copy.  The
    inverted index is written to ``out``/index as flat ``(term, line_no, title)`` postings
    partitioned by term, so no posting list has to fit in one row.  The ranking is computed
    three ways (per-term counts with zeros, from the stored index, and in one pass); their
    non-zero counts must agree, and each one's elapsed seconds are written to
    ``out``/timings.  Returns the ranking with zeros, read from
    ``out``/ranking.  Each ranking holds one row per term, so collecting it is bounded by the
    vocabulary.
    """
    terms = load_terms(term_lists, list_name)
    lines = read_article_lines(spark, dump_path).withColumn(
        "line_no", F.monotonically_increasing_id()
    )
    articles = stage_parse(lines, f"{out}/parsed").rows
    # Few files per term, and several tasks for a term that most articles mention.
    postings = corpus.term_doc_pairs(articles, terms).hint("rebalance", "term")
    postings.write.partitionBy("term").parquet(f"{out}/index")
    # With its types given, numeric terms stay text and an index without postings can be read.
    index = spark.read.schema("line_no long, title string, term string").parquet(f"{out}/index")

    with_zeros, t_counts = _timed(corpus.rank_terms(articles, terms))
    from_index, t_index = _timed(corpus.rank_terms_from_postings(index))
    one_pass, t_pass = _timed(corpus.rank_mentioned_terms(articles, terms))
    nonzero = [r for r in with_zeros if r[1] > 0]
    if not (nonzero == from_index == one_pass):
        raise RankingsDisagree(f"{nonzero} / {from_index} / {one_pass}")
    timings = [("per_term_counts", t_counts), ("from_index", t_index), ("one_pass", t_pass)]
    for name, secs in timings:
        log.info("ranking %s took %.3f s", name, secs)
    spark.createDataFrame(timings, "strategy string, seconds double").write.parquet(
        f"{out}/timings"
    )
    spark.createDataFrame(with_zeros, "term string, n_docs bigint").write.parquet(f"{out}/ranking")
    ranking = spark.read.parquet(f"{out}/ranking")
    return ranking.orderBy(F.col("n_docs").desc(), F.col("term").asc())


def cohort_report_job(spark: SparkSession, csv_path: str, out: str, show: bool = True) -> DataFrame:
    """Average daily hours per cohort from the wide survey CSV at ``csv_path``.

    Every field is parsed once into a Parquet copy under ``out`` (a non-numeric field fails
    the job); the columns are classed by prefix, eligible respondents summarised, and the
    per-cohort means shown in (working, sex, age) order.
    """
    typed = stage_wide_csv(spark, csv_path, f"{out}/typed")
    result = survey.cohort_averages(survey.survey_summary(typed))
    result.write.parquet(f"{out}/report")
    report = spark.read.parquet(f"{out}/report").orderBy(*survey.KEYS)
    if show:
        report.show(truncate=False)
    return report
