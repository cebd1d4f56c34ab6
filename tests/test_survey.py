"""Survey roll-ups: prefix classes, labels, strict reading, front ends and reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktally.functions.survey import (
    activity_class,
    age_band,
    any_null,
    balanced_sum,
    classify,
    working_status,
)
from sparktally.operators import survey as ops
from sparktally.plans import survey as plans
from sparktally.sources.survey_csv import cast_fields, read_wide_csv, stage_wide_csv

SAMPLE_SCHEMA = (
    "tucaseid string, teage double, telfs double, tesex double, weight double,"
    " t010101 double, t050101 double, t120303 double, t180501 double, t500101 double"
)


def sample(spark):
    rows = [
        ("a1", 19.0, 1.0, 1.0, 1.0, 600.0, 120.0, 60.0, 60.0, 600.0),
        ("a2", 21.0, 2.0, 1.0, 3.0, 480.0, 0.0, 300.0, 0.0, 660.0),
        ("a3", 70.0, 3.0, 2.0, 0.0, 720.0, 0.0, 0.0, 0.0, 720.0),
        ("a4", 30.0, 5.0, 2.0, 2.0, 60.0, 0.0, 0.0, 0.0, 0.0),
        ("a5", 22.0, 1.0, 1.0, 2.0, 540.0, None, 0.0, 0.0, 0.0),
    ]
    return spark.createDataFrame(rows, SAMPLE_SCHEMA)


def test_prefix_rule():
    got = {c: activity_class(c) for c in ["t010101", "t180101", "t180501", "t100101", "t181201", "t500101", "t180381", "t050101"]}
    assert got == {"t010101": "primary", "t180101": "primary", "t180501": "work", "t100101": "other",
                   "t181201": "other", "t500101": "none", "t180381": "primary", "t050101": "work"}
    classes = classify(["tucaseid", "teage", "t010101", "t1", "t0101011"])
    assert classes["primary"] == ["t010101"] and sum(map(len, classes.values())) == 1


def test_sample_rows(spark):
    hours = {r.tucaseid: (r.primaryNeeds, r.work, r.other) for r in ops.activity_hours(sample(spark)).collect()}
    assert hours["a1"] == (10, 3, 1) and hours["a5"] == (9, None, 0)
    got = [tuple(r) for r in ops.cohort_averages(ops.survey_summary(sample(spark))).collect()]
    assert got == [("not working", "female", "elder", 12, 0, 0), ("working", "male", "young", 9, 1.5, 2)]


def test_weighted_averages(spark):
    (row,) = ops.weighted_cohort_averages(sample(spark), "weight").collect()  # a3 has no weight
    assert tuple(row)[:3] == ("working", "male", "young")
    assert tuple(row)[3:] == pytest.approx(((10 + 3 * 8 + 2 * 9) / 6, 3 / 4, (1 + 3 * 5) / 6))


def test_labels_and_eligibility(spark):
    ages = [14.0, 15.0, 22.0, 22.5, 23.0, 55.0, 56.0, None]
    df = spark.createDataFrame([(str(i), a, float(i % 5 + 1), 1.0 if i % 2 else None, 0.0) for i, a in enumerate(ages)],
                               "tucaseid string, teage double, telfs double, tesex double, t010101 double")
    banded = df.select("tucaseid", age_band("teage").alias("age"))
    bands = [r.age for r in banded.orderBy(F.col("tucaseid").cast("int")).collect()]
    assert bands == ["elder", "young", "young", "elder", "active", "active", "elder", "elder"]
    summary = ops.survey_summary(df).collect()
    assert len(summary) == 7
    codes = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4, 5]] + [(None,)], "telfs double")
    labels = [r.w for r in codes.select(working_status("telfs").alias("w")).collect()]
    assert labels == ["working", "working", "not working", "not working", "not working", "not working"]


def test_null_minutes_make_class_null(spark):
    df = spark.createDataFrame([("a", 30.0, 1.0, 1.0, None, 60.0), ("b", 30.0, 1.0, 1.0, 120.0, 60.0)],
                               "tucaseid string, teage double, telfs double, tesex double, t010101 double, t050101 double")
    rows = {r.tucaseid: (r.primaryNeeds, r.work) for r in ops.activity_hours(df).collect()}
    assert rows == {"a": (None, 1.0), "b": (2.0, 1.0)}
    avg = ops.cohort_averages(ops.survey_summary(df)).collect()[0]
    assert avg.primaryNeeds == 2.0 and avg.work == 1.0


def test_front_ends_agree(spark):
    s = ops.survey_summary(sample(spark))
    a, b, c = ops.cohort_averages(s), ops.cohort_averages_sql(s), ops.cohort_averages_typed(s)
    assert a.schema == b.schema == c.schema
    assert a.collect() == b.collect() == c.collect()
    assert not [t for t in spark.catalog.listTables() if t.isTemporary]


def test_typed_summary_rejects(spark):
    s = ops.survey_summary(sample(spark))
    with pytest.raises(ValueError):
        ops.typed_summary(s.drop("work"))
    with pytest.raises(TypeError):
        ops.typed_summary(s.withColumn("work", F.col("work").cast("string")))


def test_any_null_over_odd_names(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 3.0), (1.0, None, 3.0), (None, None, None)], "a double, `b c` double, `d``e` double"
    )
    got = [r.n for r in df.select(any_null(df.columns).alias("n")).collect()]
    assert got == [False, True, True]
    assert df.select(any_null([]).alias("n")).first().n is False


def test_balanced_sum_is_shallow(spark):
    cols = [f"c{i}" for i in range(3000)]
    df = spark.createDataFrame([tuple(float(i) for i in range(3000))], ", ".join(f"{c} double" for c in cols))
    assert df.select(balanced_sum(cols).alias("s")).first().s == sum(range(3000))


def test_csv_reading(spark, scratch):
    path = f"{scratch}/survey.csv"
    with open(path, "w") as f:
        f.write('tucaseid,teage,t010101\n"0001",30,60\n"0002",,90\n')
    rows = sorted(tuple(r) for r in read_wide_csv(spark, path).collect())
    assert rows == [("0001", 30.0, 60.0), ("0002", None, 90.0)]
    bad = f"{scratch}/bad.csv"
    with open(bad, "w") as f:
        f.write('tucaseid,teage,t010101\n"0001",30,x\n')
    with pytest.raises(Exception):
        stage_wide_csv(spark, bad, f"{scratch}/staged")
    with pytest.raises(Exception):
        read_wide_csv(spark, f"{scratch}/missing.csv")
    raw = spark.createDataFrame([("1", "2.5", None), ("2", "oops", "3")], "a string, b string, c string")
    with pytest.raises(Exception):
        cast_fields(raw).collect()
    ok = cast_fields(raw.where("a = '1'")).collect()
    assert [tuple(r) for r in ok] == [("1", 2.5, None)]


def test_classify_columns_table(spark, sf001, duck):
    got = {r.column_name: r["class"] for r in plans.classify_columns(spark, sf001).collect()}
    assert len(got) == 431
    assert got["t010101"] == "primary" and got["t180501"] == "work" and got["t500101"] == "none"


def test_medians_within_rank_bounds(spark, sf001):
    summary = plans.survey_summary(spark, sf001).collect()
    med = {(r.working, r.sex, r.age): r for r in plans.approx_cohort_medians(spark, sf001).collect()}
    for key, row in med.items():
        for m in ("primaryNeeds", "work", "other"):
            vals = sorted(getattr(s, m) for s in summary if (s.working, s.sex, s.age) == key and getattr(s, m) is not None)
            got = getattr(row, m)
            if not vals:
                assert got is None
                continue
            n, tol = len(vals), max(1, 0.01 * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and any(abs(r - n / 2) <= tol for r in range(ranks[0], ranks[-1] + 1))


def test_audit_splits_quarantine_and_clean(spark, scratch):
    cols = "tucaseid string, teage double, t010101 double, t050101 double"
    rows = [
        ("a", 30.0, 1000.0, 440.0),  # passes
        ("b", 40.0, 1000.0, 440.0),  # two identical copies: one version, passes
        ("b", 40.0, 1000.0, 440.0),
        ("c", 50.0, 1000.0, 440.0),  # two versions
        ("c", 51.0, 1000.0, 440.0),
        ("d", None, 1000.0, 440.0),  # null outside the diary
        ("e", 20.0, None, 1440.0),  # null inside the diary
        ("f", 20.0, 1000.0, 400.0),  # 1,400 minutes
        ("g", -0.0, 1000.0, 440.0),  # -0.0 and 0.0 are the same value
        ("g", 0.0, 1000.0, 440.0),
    ]
    survey = spark.createDataFrame(rows, cols)
    audit = {r.tucaseid: tuple(r)[1:] for r in plans.audit_survey(survey, scratch).collect()}
    assert audit == {
        "a": (1, 1, False, True),
        "b": (2, 1, False, True),
        "c": (2, 2, False, True),
        "d": (1, 1, True, True),
        "e": (1, 1, True, False),
        "f": (1, 1, False, False),
        "g": (2, 1, False, True),
    }
    clean = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/clean").collect())
    assert clean == [
        ("a", 30.0, 1000.0, 440.0),
        ("b", 40.0, 1000.0, 440.0),
        ("g", 0.0, 1000.0, 440.0),
    ]
    quarantine = spark.read.parquet(f"{scratch}/quarantine")
    assert quarantine.columns == survey.columns

    def key(row):
        return tuple((v is None, v or 0) for v in row)

    expected = sorted((r for r in rows if r[0] in "cdef"), key=key)
    assert sorted((tuple(r) for r in quarantine.collect()), key=key) == expected


def test_audit_struct_rows_keep_types(spark):
    survey = spark.createDataFrame(
        [("a", 1, 1440.0), ("a", 2, 1440.0), ("b", 3, 1440.0)],
        "tucaseid string, tesex int, t010101 double",
    )
    got = {r.tucaseid: (r.n_rows, r.n_versions) for r in ops.survey_quality_audit(survey).collect()}
    assert got == {"a": (2, 2), "b": (1, 1)}


@pytest.mark.parametrize("value", ["12d", "1F", "x", "12d\t", "NaN", "Infinity", "0x1p3", ".", "1e"])
def test_cast_fields_rejects_what_is_no_decimal_number(spark, value):
    raw = spark.createDataFrame([("1", value)], "id string, a string")
    with pytest.raises(Exception, match="not a number in column a"):
        cast_fields(raw).collect()


def test_cast_fields_accepts_decimal_numbers(spark):
    values = {"7": 7.0, " -1.50 ": -1.5, ".5": 0.5, "3.": 3.0, "1e3": 1000.0, "+2E-1": 0.2, None: None}
    raw = spark.createDataFrame([("id", v) for v in values], "tucaseid string, a string")
    assert [r.a for r in cast_fields(raw).collect()] == [*values.values()]
