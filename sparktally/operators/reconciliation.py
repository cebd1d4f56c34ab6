"""Compares the posts that were crawled with those that the post log received."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CRAWLED, _LOGGED = 1, 2


def text_holders(crawled: DataFrame, logged: DataFrame) -> DataFrame:
    """Each distinct ``site`` and ``text`` of both tables with who holds it.

    ``here`` says so for the site and ``anywhere`` for all sites: 1 crawled, 2 logged, 3 both.
    """
    sides = [df.where("text is not null").select("site", "text", F.lit(side).alias("here")) for df, side in ((crawled, _CRAWLED), (logged, _LOGGED))]
    pairs = sides[0].unionAll(sides[1]).groupBy("site", "text").agg(F.bit_or("here").alias("here"))
    return pairs.join(pairs.groupBy("text").agg(F.bit_or("here").alias("anywhere")), "text")


def missing_from_log(holders: DataFrame) -> DataFrame:
    """The crawled texts of each site that no row of the log holds."""
    return holders.where(F.col("anywhere") == _CRAWLED).select("site", "text")


def reconcile(holders: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site of ``sites`` the number of distinct texts on each side, and of those that the other
    side lacks on every site."""
    held = lambda side: F.col("here").bitwiseAND(side) > 0
    only = lambda side: F.col("anywhere") == side
    counts = holders.groupBy("site").agg(
        F.count_if(held(_CRAWLED)).alias("n_crawled"),
        F.count_if(only(_CRAWLED)).alias("n_not_logged"),
        F.count_if(held(_LOGGED)).alias("n_logged"),
        F.count_if(only(_LOGGED)).alias("n_not_crawled"),
    )
    return sites.select("site").distinct().join(counts, "site", "left").fillna(0)
