"""Typical days: survey diaries grouped by how their minutes spread over major activity groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.functions.survey import activity_columns, total_minutes

#: One type for each labor force status; its first centre is the mean day of those people.
TYPES = range(1, 6)


def profiles(survey: DataFrame) -> tuple[DataFrame, list[str]]:
    """Each diary's minutes per major group as array ``minutes``, and the groups in its order.

    The first two digits of an activity column name its group.  A null value counts as 0.
    """
    columns = activity_columns(survey.columns)
    groups = sorted({c[1:3] for c in columns})
    sums = [total_minutes([c for c in columns if c[1:3] == g]) for g in groups]
    return survey.select("tucaseid", "telfs", F.array(*sums).alias("minutes")), groups


def nearest(centres: dict[int, Sequence[float]]) -> Column:
    """The type whose centre is nearest to ``minutes``; of equally near ones the lowest."""
    distances = [
        f"struct(aggregate(zip_with(minutes, array({', '.join(f'{x!r}D' for x in centre)}), (a, b) -> (a - b) * (a - b)),"
        f" 0D, (sum, x) -> sum + x) AS distance, {day_type} AS day_type)"
        for day_type, centre in sorted(centres.items())
    ]
    return F.expr(f"array_min(array({', '.join(distances)})).day_type")


def _means(rows: DataFrame, n_groups: int) -> dict[int, tuple[list[float], int]]:
    """Mean profile and number of the rows of each type: a few numbers, whatever the survey's size."""
    means = [F.avg(F.col("minutes")[i]).alias(f"m{i}") for i in range(n_groups)]
    found = rows.where(F.col("day_type").isin(*TYPES)).groupBy("day_type").agg(F.count("*").alias("n"), *means)
    return {int(day_type): (means, n) for day_type, n, *means in found.collect()}


def day_types(survey: DataFrame, out: str, rounds: int = 20) -> DataFrame:
    """The typical days of ``survey``: ``day_type``, ``major_group``, ``mean_minutes``, ``n_rows``.

    In each round every diary joins the nearest type and each centre moves to the mean of its
    diaries; a type that nobody joins keeps its centre and has no rows.  A type without people of
    its labor force status doesn't exist.  Profiles are written once below ``out`` and stay on the
    executors; only centres travel.  ``out``/labels gets the type that each diary joined last.
    """
    spark = survey.sparkSession
    days, groups = profiles(survey)
    days.write.parquet(f"{out}/profiles")
    days = spark.read.schema(days.schema).parquet(f"{out}/profiles")
    centres = {t: means for t, (means, _) in _means(days.withColumn("day_type", F.col("telfs")), len(groups)).items()}
    schema, joined, labels = "day_type int, major_group string, mean_minutes double, n_rows bigint", {}, F.lit(None).cast("int")
    for _ in range(rounds if centres else 0):
        labels = nearest(centres)
        joined = _means(days.withColumn("day_type", labels), len(groups))
        centres |= {t: means for t, (means, _) in joined.items()}
    days.select("tucaseid", labels.alias("day_type")).write.parquet(f"{out}/labels")
    rows = [(t, g, m, joined.get(t, ((), 0))[1]) for t, centre in sorted(centres.items()) for g, m in zip(groups, centre)]
    return spark.createDataFrame(rows, schema)
