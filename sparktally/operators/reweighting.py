"""Survey weights for the complete diaries, so that they stand for everyone who was surveyed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.survey import activity_columns, age_band, sex_label, total_minutes, working_status
from sparktally.operators.survey import KEYS, MINUTES_PER_DAY


def weighted_sample(survey: DataFrame, weight: str = "tufnwgtp") -> DataFrame:
    """The rows with a positive weight: id, labels, ``weight`` and whether they cover one day."""
    return survey.where(F.col(weight) > 0).select(
        "tucaseid",
        working_status("telfs").alias("working"),
        sex_label("tesex").alias("sex"),
        age_band("teage").alias("age"),
        F.col(weight).alias("weight"),
        (total_minutes(activity_columns(survey.columns)) == MINUTES_PER_DAY).alias("complete"),
    )


def raking_factors(cells: Sequence[tuple], rounds: int = 20) -> list[float]:
    """What to multiply the weights of each cell by, so that its complete rows meet all totals.

    A cell is (labels, target weight, complete weight).  Each round takes one label after the other
    and scales the complete rows of each of its values to the target of that value.
    """
    factors = [1.0] * len(cells)
    for _ in range(rounds):
        for label in range(len(KEYS)):
            for value in {labels[label] for labels, _, _ in cells}:
                at = [i for i, (labels, _, _) in enumerate(cells) if labels[label] == value]
                now = sum(factors[i] * cells[i][2] for i in at)
                if now:
                    scale = sum(cells[i][1] for i in at) / now
                    for i in at:
                        factors[i] *= scale
    return factors


def reweight(sample: DataFrame, rounds: int = 20) -> DataFrame:
    """Per cohort of complete rows their number (``n_rows``), the ``factor`` of their weights and the
    ``total_weight`` that results.

    Rows of one cohort always share a factor, so the rounds need only the sums of the twelve cohorts.
    """
    complete = F.when(F.col("complete"), F.col("weight"))
    cells = sample.groupBy(*KEYS).agg(
        F.sum("weight").alias("target"), F.coalesce(F.sum(complete), F.lit(0.0)).alias("now"), F.count(complete).alias("n_rows")
    ).orderBy(*KEYS).collect()
    factors = raking_factors([(tuple(c[k] for k in KEYS), c.target, c.now) for c in cells], rounds)
    rows = [(*[c[k] for k in KEYS], c.n_rows, f, f * c.now) for c, f in zip(cells, factors) if c.n_rows]
    return sample.sparkSession.createDataFrame(
        rows, "working string, sex string, age string, n_rows long, factor double, total_weight double"
    )


def final_weights(sample: DataFrame, cohorts: DataFrame) -> DataFrame:
    """``tucaseid`` and the final ``weight`` of each complete row; ``cohorts`` has twelve rows at most."""
    return sample.where("complete").join(F.broadcast(cohorts), KEYS).select("tucaseid", (F.col("weight") * F.col("factor")).alias("weight"))
