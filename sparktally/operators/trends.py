"""Words that set a day's posts apart from those of the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktally.functions.posts import utc_day
from sparktally.operators.ordering import top_per_group


def daily_trends(tweets: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` words of each day that are used more than the ``days`` days before suggest.

    A post is a distinct text on the UTC day of its first arrival; its words lie between single
    spaces and count once.  ``score`` is the surplus of posts over the daily mean (``n_week`` /
    ``days``), divided by the root of that mean plus one, so that neither rare nor common words
    lead by chance.  Days that lack a full past are left out.

    Counts are kept per day and word, so a word that most posts use has one row a day.
    """
    used = F.array_distinct(F.filter(F.split("text", " "), lambda word: word != ""))
    posts = tweets.where("text is not null")
    daily = (
        posts.groupBy("text")
        .agg(F.unix_date(utc_day(F.min("arrived_at"))).alias("at"))
        .select("at", F.explode(used).alias("word"))
        .groupBy("at", "word")
        .agg(F.count("*").alias("n_posts"))
    )
    past = Window.partitionBy("word").orderBy("at").rangeBetween(-days, -1)
    counted = daily.withColumn("n_week", F.coalesce(F.sum("n_posts").over(past), F.lit(0)))
    mean = F.col("n_week") / days
    start = posts.agg(F.unix_date(utc_day(F.min("arrived_at"))) + days).scalar()
    scored = counted.where(F.col("at") >= start).withColumn("score", (F.col("n_posts") - mean) / F.sqrt(mean + 1))
    # Sums of fractions may differ in their last digits, which must not decide a tie.
    order = [F.round("score", 9).desc(), F.col("word").asc()]
    return top_per_group(scored, ["at"], order, k).select(
        F.date_from_unix_date("at").alias("day"), F.col("position").cast("int").alias("position"), "word", "n_posts", "n_week", "score"
    )
