"""Turns a document table into token ids for training; each stage works on what the last one kept.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` below ``folder``.  Between
stages the documents are written below the shared folder, so a lost executor repeats one stage at
most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.llm import bpe, decontamination, line_dedup, ngram_join, toxicity
from sparktally.llm.common import staged
from sparktally.llm.queries import default_tokenizer
from sparktally.session import read_table


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose id is among ``ids``; rows that lack an id stay."""
    return docs.join(ids.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model of the labelled ones does not take for toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    # All columns travel in one, so a column that is also called score keeps its values.
    scored = toxicity.score_toxicity(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.where("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without line runs that an earlier one holds.

    Documents of which nothing is left go, as others hold all they said.  Those that were empty
    before stay.  ``n_chars`` follows the text.
    """
    left = line_dedup.dedup_lines(docs).where(F.expr("n_lines_removed = 0") | F.col("text").rlike(r"\S"))
    changed = F.when(F.col("n_lines_removed") > 0, F.length("text").cast("long"))
    return left.withColumn("n_chars", F.coalesce(changed, "n_chars")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    groups = ngram_join.near_duplicates(docs)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no item of the benchmark."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and token ``ids`` of each document."""
    tokenized = bpe.encode(docs.select("doc_id", "text"), bpe.read_tokenizer(default_tokenizer()))
    return tokenized.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
