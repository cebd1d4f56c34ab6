"""Influence of accounts: an account matters more when accounts that matter repeat its posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.operators.ordering import first_per_key
from sparktally.operators.posts import arrival
from sparktally.session import run_dir, shared_dir


def repeats(tweets: DataFrame) -> DataFrame:
    """How many texts of each account ``owner`` another account ``user`` has repeated.

    A text belongs to the account of its first row.  Columns ``user``, ``owner``, ``n_texts``.
    """
    texts = tweets.where("text is not null").select("text", "user", "arrived_at", "tweet_id")
    owners = first_per_key(texts, ["text"], arrival()).select("text", F.col("user").alias("owner"))
    repeated = texts.select("text", "user").distinct().join(owners, "text").where("user <> owner")
    return repeated.groupBy("user", "owner").agg(F.count("*").alias("n_texts"))


def account_influence(tweets: DataFrame, rounds: int = 30, damping: float = 0.85) -> DataFrame:
    """Each account of ``tweets`` with the repeats of its texts and its share of all influence.

    In each round an account hands on ``damping`` of its influence to the accounts whose texts it
    repeated, by their numbers, or to all accounts alike if it repeated none; the rest goes to all
    alike.  Influences sum to 1.  Returns ``user``, ``n_repeated``, ``influence``.

    The graph is written once.  Each round joins it with one row per account, adds up, and ends with
    a checkpoint in the shared folder, so a lost executor repeats one round at most.
    """
    spark = tweets.sparkSession
    shared_dir(spark)
    out = run_dir(spark, "account_influence")
    links = repeats(tweets)
    links.write.parquet(f"{out}/repeats")
    links = spark.read.schema(links.schema).parquet(f"{out}/repeats")
    totals = links.groupBy("user").agg(F.sum("n_texts").alias("all_texts"))
    repeated = links.groupBy(F.col("owner").alias("user")).agg(F.sum("n_texts").alias("n_repeated"))
    accounts = tweets.select("user").distinct().join(repeated, "user", "left").join(totals, "user", "left")
    accounts.fillna(0, ["n_repeated"]).write.parquet(f"{out}/accounts")
    accounts = spark.read.parquet(f"{out}/accounts")
    n = max(accounts.count(), 1)
    now = accounts.withColumn("influence", F.lit(1.0) / n)
    for _ in range(rounds):
        # One row: what accounts that repeated nothing hand to all.
        idle = now.agg(F.coalesce(F.sum(F.when(F.col("all_texts").isNull(), F.col("influence"))), F.lit(0.0)).alias("idle"))
        handed = now.join(links, "user").groupBy(F.col("owner").alias("user")).agg(
            F.sum(F.col("influence") * F.col("n_texts") / F.col("all_texts")).alias("handed")
        )
        everyone = (1 - damping) / n + damping * F.col("idle") / n
        after = accounts.join(handed, "user", "left").crossJoin(F.broadcast(idle)).select(
            *accounts.columns, (everyone + damping * F.coalesce("handed", F.lit(0.0))).alias("influence")
        )
        now = after.checkpoint()
    return now.select("user", "n_repeated", "influence")
