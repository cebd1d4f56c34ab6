"""Survey roll-ups: activity classes, per-respondent summaries and cohort statistics.

The summary record has six fields (working, sex, age, primaryNeeds, work, other); the DataFrame,
SQL and typed front ends all produce and consume exactly that record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparktally.functions.survey import (
    activity_class,
    activity_columns,
    age_band,
    any_null,
    balanced_sum,
    classify,
    hours,
    in_labor_force,
    sex_label,
    working_status,
)
from sparktally.functions.sqltext import quoted

KEYS = ["working", "sex", "age"]
MEASURES = ["primaryNeeds", "work", "other"]
SUMMARY_SCHEMA = StructType(
    [StructField(k, StringType(), True) for k in KEYS]
    + [StructField(m, DoubleType(), True) for m in MEASURES]
)
MINUTES_PER_DAY = 1440


def classify_columns(survey: DataFrame) -> DataFrame:
    """One row per activity column of ``survey``: ``column_name`` and its ``class``."""
    rows = [(c, activity_class(c)) for c in activity_columns(survey.columns)]
    return survey.sparkSession.createDataFrame(rows, "column_name string, class string")


def labor_force_filter(survey: DataFrame) -> DataFrame:
    """Rows of people in the labor force (``telfs`` <= 4), all columns unchanged."""
    return survey.where(in_labor_force("telfs"))


def activity_hours(survey: DataFrame, keep: tuple[str, ...] = ("tucaseid",)) -> DataFrame:
    """Hours per class for every row; a null minute value makes its class null."""
    classes = classify(survey.columns)
    return survey.select(
        *keep,
        hours(classes["primary"]).alias("primaryNeeds"),
        hours(classes["work"]).alias("work"),
        hours(classes["other"]).alias("other"),
    )


def survey_summary(survey: DataFrame, *more: str) -> DataFrame:
    """The six-field summary of every eligible row, followed by the columns ``more``."""
    classes = classify(survey.columns)
    return labor_force_filter(survey).select(
        working_status("telfs").alias("working"),
        sex_label("tesex").alias("sex"),
        age_band("teage").alias("age"),
        hours(classes["primary"]).alias("primaryNeeds"),
        hours(classes["work"]).alias("work"),
        hours(classes["other"]).alias("other"),
        *more,
    )


def typed_summary(summary: DataFrame) -> DataFrame:
    """Bind ``summary`` to the six-field record by name.

    Raises when a field is missing or has another type instead of filling nulls.
    """
    have = {f.name: f.dataType for f in summary.schema.fields}
    for f in SUMMARY_SCHEMA.fields:
        if f.name not in have:
            raise ValueError(f"summary lacks field {f.name!r}")
        if have[f.name] != f.dataType:
            raise TypeError(f"field {f.name!r} is {have[f.name].simpleString()}, "
                            f"not {f.dataType.simpleString()}")
    return summary.to(SUMMARY_SCHEMA)


def cohort_averages(summary: DataFrame) -> DataFrame:
    """Mean of each measure per (working, sex, age), rounded half up to one decimal."""
    return (
        summary.groupBy(*KEYS)
        .agg(*[F.round(F.avg(m), 1).alias(m) for m in MEASURES])
        .orderBy(*KEYS)
    )


def weighted_cohort_averages(survey: DataFrame, weight: str) -> DataFrame:
    """Mean of each measure per cohort, each row counting by its ``weight``; not rounded.

    Rows without a positive weight are left out, and a measure's nulls count in neither sum.
    """
    w = F.col(weight)
    means = [F.sum(w * F.col(m)) / F.sum(F.when(F.col(m).isNotNull(), w)) for m in MEASURES]
    return (
        survey_summary(survey.where(w > 0), weight)
        .groupBy(*KEYS)
        .agg(*[mean.alias(m) for mean, m in zip(means, MEASURES)])
    )


COHORT_AVERAGES_SQL = """
SELECT working, sex, age,
       ROUND(AVG(primaryNeeds), 1) AS primaryNeeds,
       ROUND(AVG(work), 1) AS work,
       ROUND(AVG(other), 1) AS other
FROM {summary}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def cohort_averages_sql(summary: DataFrame) -> DataFrame:
    """The cohort averages as one SQL statement; the summary is bound without a named view."""
    return summary.sparkSession.sql(COHORT_AVERAGES_SQL, summary=summary)


def cohort_averages_typed(summary: DataFrame) -> DataFrame:
    """Cohort averages from typed summary records, returned as the same record type."""
    return typed_summary(cohort_averages(typed_summary(summary)))


def group_comparison(summary: DataFrame) -> DataFrame:
    """Mean hours of each measure for all respondents and for each working status, sex and age.

    Returns ``dimension``, ``group_name``, ``measure``, ``n`` (values that aren't null),
    ``mean_hours`` and ``std_error``, the standard error of the mean (null below two values).  Two
    groups differ by more than chance if their means lie several standard errors apart.  All
    groupings are made in one pass.
    """
    stats = summary.groupingSets([[], *[[k] for k in KEYS]], *KEYS).agg(
        *[F.grouping(k).alias(f"not_{k}") for k in KEYS],
        F.array(
            *[
                F.struct(
                    F.lit(m).alias("measure"),
                    F.count(m).alias("n"),
                    F.avg(m).alias("mean_hours"),
                    F.when(F.count(m) > 1, F.stddev_samp(m) / F.sqrt(F.count(m))).alias("std_error"),
                )
                for m in MEASURES
            ]
        ).alias("stats"),
    )
    dimension = F.coalesce(*[F.when(F.col(f"not_{k}") == 0, k) for k in KEYS], F.lit("all"))
    return stats.select(
        dimension.alias("dimension"), F.coalesce(*KEYS, F.lit("all")).alias("group_name"), F.inline("stats")
    )


def approx_cohort_medians(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median of each measure per cohort from a bounded quantile sketch.

    The rank error is at most n / ``accuracy`` for a cohort of n values; each result is one of
    the cohort's values.
    """
    return (
        summary.groupBy(*KEYS)
        .agg(*[F.percentile_approx(m, 0.5, accuracy).alias(m) for m in MEASURES])
        .orderBy(*KEYS)
    )


def activity_column_means(survey: DataFrame) -> DataFrame:
    """Per activity column: its class, mean minutes among eligible rows and how many spent
    time on it.

    Each eligible row's activity values are exploded with their position from one array (a
    single generator, where an unpivot of hundreds of columns would compile one projection per
    column), averaged per position with partial aggregation, so the shuffle carries one row per
    column and input partition, and joined to the small table naming each position.
    """
    cols = activity_columns(survey.columns)
    spark = survey.sparkSession
    classes = spark.createDataFrame(
        [(i, c, activity_class(c)) for i, c in enumerate(cols)],
        "pos int, column_name string, class string",
    )
    values = "array(" + ", ".join(quoted(c) for c in cols) + ")"
    long = labor_force_filter(survey).selectExpr(f"posexplode({values}) AS (pos, minutes)")
    stats = long.groupBy("pos").agg(
        F.avg("minutes").alias("mean_minutes"),
        F.count_if(F.col("minutes") > 0).cast("long").alias("n_positive"),
    )
    out = classes.join(stats, "pos", "left")
    return out.select(
        "column_name", "class", "mean_minutes",
        F.coalesce(F.col("n_positive"), F.lit(0).cast("long")).alias("n_positive"),
    )


def _row_value(survey: DataFrame, id_col: str) -> F.Column:
    """All fields but the id as one value: an array when they share a type (the typed survey is
    all doubles), else a struct.  Grouping on it compares every field, nulls equal, and hashes
    one column instead of hundreds."""
    others = [c for c in survey.columns if c != id_col]
    if len({survey.schema[c].dataType for c in others}) == 1:
        return F.array(*others)
    return F.struct(*others)


def unpack_row(versions: DataFrame, like: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Turn the ``__row`` value of :func:`survey_versions` back into the columns of ``like``."""
    others = [c for c in like.columns if c != id_col]
    by_name = isinstance(versions.schema["__row"].dataType, StructType)
    field = {
        c: f"__row.{quoted(c)}" if by_name else f"__row[{i}]" for i, c in enumerate(others)
    }
    return versions.selectExpr(
        *[quoted(c) if c == id_col else f"{field[c]} AS {quoted(c)}" for c in like.columns]
    )


def survey_versions(survey: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """One row per distinct survey row: the id, the other fields as ``__row``, how many copies
    there are (``__copies``), whether any field is null (``__null``) and whether its activity
    values are all present and sum to exactly 1,440 minutes (``__ok``).

    The flags are computed per input row in a projection ahead of the grouping (inside the
    aggregate, hundreds-of-terms expressions defeat code generation), and travel through the
    map-side combine: identical copies collapse before the shuffle, and a respondent with many distinct
    versions still spreads over tasks because the grouping key includes the whole row.
    """
    acts = activity_columns(survey.columns)
    row_null = any_null(survey.columns)
    acts_null = any_null(acts)
    minutes_ok = ~acts_null & F.coalesce(balanced_sum(acts) == MINUTES_PER_DAY, F.lit(False))
    flagged = survey.select(
        id_col,
        _row_value(survey, id_col).alias("__row"),
        row_null.alias("__null"),
        minutes_ok.alias("__ok"),
    )
    return flagged.groupBy(id_col, "__row").agg(
        F.count(F.lit(1)).alias("__copies"),
        F.bool_or("__null").alias("__null"),
        F.bool_and("__ok").alias("__ok"),
    )


def audit_versions(versions: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Per id, from :func:`survey_versions`: ``n_rows``, ``n_versions``, ``has_null`` and
    ``minutes_ok``.  Only narrow rows (id, counts, flags) reach this shuffle."""
    return versions.groupBy(id_col).agg(
        F.sum("__copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).cast("long").alias("n_versions"),
        F.bool_or("__null").alias("has_null"),
        F.bool_and("__ok").alias("minutes_ok"),
    )


def survey_quality_audit(survey: DataFrame, id_col: str = "tucaseid") -> DataFrame:
    """Per respondent id: rows, distinct versions, whether any field is null and whether every
    diary has all activity values summing to exactly 1,440 minutes."""
    return audit_versions(survey_versions(survey, id_col), id_col)


def passes_audit() -> F.Column:
    """The audit verdict: one version, no null field and a full day of minutes."""
    return (F.col("n_versions") == 1) & ~F.col("has_null") & F.col("minutes_ok")
