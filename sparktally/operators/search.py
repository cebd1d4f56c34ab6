"""Full-text search: a stored index of token counts, and articles ranked by relevance from it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import tokens
from sparktally.operators.ordering import top_per_group

#: Folders of the index.  A query reads only those that may hold its terms.
BUCKETS = 64
#: How fast repeats of a term stop adding to a score, and how much long articles are held back.
SATURATION = 1.2
LENGTH_SHARE = 0.75
#: Scores that agree to this many decimals are equal.
SCORE_DECIMALS = 9

POSTINGS = "token string, line_no bigint, n_hits bigint, n_tokens int, bucket int"
TOTALS = "n_articles bigint, mean_tokens double"


def _bucket(token: str) -> Column:
    return F.pmod(F.xxhash64(token), F.lit(BUCKETS)).cast("int")


def write_index(articles: DataFrame, path: str) -> None:
    """Index every token of ``articles`` (``line_no``, ``text``) below ``path``.

    ``path``/postings has one row per token and article: how often it occurs there and how many
    tokens the article has.  It is partitioned by a hash of the token and sorted by token, so a term
    is found by reading a small part; a token that most articles hold spreads over several files.
    ``path``/totals has the number of articles and their mean length, those without tokens included.
    """
    words = F.filter(F.coalesce(tokens("text"), F.array().cast("array<string>")), lambda t: t != "")
    split = articles.select("line_no", words.alias("words")).withColumn("n_tokens", F.size("words"))
    split.agg(F.count("*").alias("n_articles"), F.avg("n_tokens").alias("mean_tokens")).write.parquet(f"{path}/totals")
    postings = (
        split.select("line_no", "n_tokens", F.explode("words").alias("token"))
        .groupBy("token", "line_no", "n_tokens")
        .agg(F.count("*").alias("n_hits"))
        .withColumn("bucket", _bucket("token"))
    )
    postings.hint("rebalance", "bucket").sortWithinPartitions("bucket", "token").write.partitionBy("bucket").parquet(
        f"{path}/postings"
    )


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most relevant articles of each query, from the index below ``path``.

    ``queries`` holds rows of ``list_name`` and ``term``; a repeated term counts once.  An article
    scores for each term it holds: more for rare terms, for more hits and for a shorter article
    (BM25).  Returns ``list_name``, ``position``, ``line_no`` and ``score``; equal scores go by
    ``line_no``, and articles without any of the terms never appear.
    """
    queries = queries.select("list_name", F.col("term").alias("token")).distinct()
    buckets = [r.bucket for r in queries.select(_bucket("token").alias("bucket")).distinct().collect()]
    postings = spark.read.schema(POSTINGS).parquet(f"{path}/postings").where(F.col("bucket").isin(buckets))
    found = postings.join(queries.select("token").distinct(), "token", "left_semi")
    holding = found.groupBy("token").agg(F.count("*").alias("n_holding"))
    totals = spark.read.schema(TOTALS).parquet(f"{path}/totals").first()
    rarity = F.log(1 + (totals.n_articles - F.col("n_holding") + 0.5) / (F.col("n_holding") + 0.5))
    length = F.col("n_tokens") / F.lit(totals.mean_tokens)
    hits = F.col("n_hits") * (SATURATION + 1) / (
        F.col("n_hits") + SATURATION * (1 - LENGTH_SHARE) + SATURATION * LENGTH_SHARE * length
    )
    # Terms and their weights are few; joined first, they are one small side for the postings.
    weights = queries.join(holding, "token").select("list_name", "token", rarity.alias("rarity"))
    scores = found.join(weights, "token").groupBy("list_name", "line_no").agg(F.sum(F.col("rarity") * hits).alias("score"))
    order = [F.round("score", SCORE_DECIMALS).desc(), F.col("line_no").asc()]
    return top_per_group(scores, ["list_name"], order, k).select("list_name", "position", "line_no", "score")
