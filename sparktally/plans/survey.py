"""Survey queries over the ``survey_responses`` table of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktally.operators import survey as ops
from sparktally.operators import reweighting
from sparktally.operators.day_types import day_types
from sparktally.session import read_table, run_dir
from sparktally.functions.survey import age_band, sex_label, working_status


def responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def classify_columns(spark: SparkSession, folder: str) -> DataFrame:
    return ops.classify_columns(responses(spark, folder))


def working_status_query(spark: SparkSession, folder: str) -> DataFrame:
    return responses(spark, folder).select("tucaseid", working_status("telfs").alias("working"))


def sex_label_query(spark: SparkSession, folder: str) -> DataFrame:
    return responses(spark, folder).select("tucaseid", sex_label("tesex").alias("sex"))


def age_band_query(spark: SparkSession, folder: str) -> DataFrame:
    return responses(spark, folder).select("tucaseid", age_band("teage").alias("age"))


def activity_hours(spark: SparkSession, folder: str) -> DataFrame:
    return ops.activity_hours(responses(spark, folder))


def labor_force_filter(spark: SparkSession, folder: str) -> DataFrame:
    return ops.labor_force_filter(responses(spark, folder))


def survey_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.survey_summary(responses(spark, folder))


def typed_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ops.typed_summary(survey_summary(spark, folder))


def cohort_averages(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cohort_averages(survey_summary(spark, folder))


def cohort_averages_sql(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cohort_averages_sql(survey_summary(spark, folder))


def cohort_averages_typed(spark: SparkSession, folder: str) -> DataFrame:
    return ops.cohort_averages_typed(survey_summary(spark, folder))


def approx_cohort_medians(spark: SparkSession, folder: str) -> DataFrame:
    return ops.approx_cohort_medians(survey_summary(spark, folder))


def activity_column_means(spark: SparkSession, folder: str) -> DataFrame:
    return ops.activity_column_means(responses(spark, folder))


def survey_weighted_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Average daily hours per cohort as time-use estimates are published: by the final weight."""
    return ops.weighted_cohort_averages(responses(spark, folder), "tufnwgtp")


def time_use_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Daily hours of women and men, working or not, and of age bands, with standard errors."""
    return ops.group_comparison(survey_summary(spark, folder))


def diary_day_types(spark: SparkSession, folder: str) -> DataFrame:
    """Five typical days; each diary's type is written beside them."""
    return day_types(responses(spark, folder), run_dir(spark, "diary_day_types"))


def survey_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the survey; rows of failing ids go to a quarantine table, passing ids to a clean
    table with their single version.
    """
    return audit_survey(responses(spark, folder), run_dir(spark, "survey_quality_audit"))


def audit_survey(survey: DataFrame, out: str) -> DataFrame:
    """Write ``out``/versions, ``out``/audit, ``out``/quarantine and ``out``/clean for
    ``survey`` and return the audit table.

    The distinct rows are grouped once and written, so the audit and the clean table read them
    back instead of grouping the wide rows again.  The quarantine is a semi-join of the survey
    with the failing ids and the clean table an anti-join.  Those ids are written first, so Spark
    knows how many there are and shuffles the wide rows only when the ids are too many to broadcast.
    """
    spark = survey.sparkSession
    ops.survey_versions(survey).write.parquet(f"{out}/versions")
    versions = spark.read.parquet(f"{out}/versions")
    ops.audit_versions(versions).write.parquet(f"{out}/audit")
    audit = spark.read.parquet(f"{out}/audit")
    audit.where(~ops.passes_audit()).select("tucaseid").write.parquet(f"{out}/failing")
    failing = spark.read.parquet(f"{out}/failing")
    # A missing id fails like others, so it has to find itself among the failing ones.
    fails = lambda rows: rows["tucaseid"].eqNullSafe(failing["tucaseid"])
    survey.join(failing, fails(survey), "left_semi").write.parquet(f"{out}/quarantine")
    ops.unpack_row(versions.join(failing, fails(versions), "left_anti"), survey).write.parquet(
        f"{out}/clean"
    )
    return audit


def reweight_survey(survey: DataFrame, out: str) -> DataFrame:
    """Weights that let the complete diaries stand for all; each row's is written to ``out``/weights."""
    spark = survey.sparkSession
    reweighting.weighted_sample(survey).write.parquet(f"{out}/sample")
    sample = spark.read.parquet(f"{out}/sample")
    cohorts = reweighting.reweight(sample)
    reweighting.final_weights(sample, cohorts).write.parquet(f"{out}/weights")
    return cohorts


def survey_reweighting_job(spark: SparkSession, folder: str) -> DataFrame:
    """Leave out diaries that don't cover one day and reweight the others."""
    return reweight_survey(responses(spark, folder), run_dir(spark, "survey_reweighting_job"))
