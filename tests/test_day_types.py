"""Typical days and group comparisons of the survey: brute force, ties, empty types, few values."""

from __future__ import annotations

import statistics

import pytest

from sparktally.operators import survey as ops
from sparktally.operators.day_types import day_types
from sparktally.plans import survey as plans

DIARY = "tucaseid string, telfs double, t010101 double, t010102 double, t050101 double"


def types_by_hand(rows, rounds=20):
    days = [((a or 0) + (b or 0), c or 0) for _, _, a, b, c in rows]
    mean = lambda group: tuple(statistics.fmean(x) for x in zip(*group))
    centres = {t: mean([d for d, r in zip(days, rows) if r[1] == t]) for t in range(1, 6) if any(r[1] == t for r in rows)}
    for _ in range(rounds):
        joined = [min(centres, key=lambda t: (sum((x - y) ** 2 for x, y in zip(d, centres[t])), t)) for d in days]
        centres |= {t: mean([d for d, j in zip(days, joined) if j == t]) for t in centres if t in joined}
    return {(t, g): (pytest.approx(m), joined.count(t)) for t, c in centres.items() for g, m in zip(("01", "05"), c)}, joined


def test_ties_and_empty_types(spark, scratch):
    # Types 1 and 2 start at the same place, so nobody joins 2; type 4 has no people at all.
    rows = [("a", 1.0, 600.0, 0.0, 0.0), ("b", 2.0, 300.0, 300.0, None), ("c", 3.0, 0.0, 0.0, 500.0), ("c", 3.0, 0.0, 0.0, 500.0),
            ("d", 5.0, 300.0, 0.0, 200.0), ("e", None, None, 10.0, 480.0), ("f", 9.0, 450.0, 0.0, 250.0)]
    got = {(r.day_type, r.major_group): (r.mean_minutes, r.n_rows) for r in day_types(spark.createDataFrame(rows, DIARY), scratch).collect()}
    want, joined = types_by_hand(rows)
    assert got == want and got[2, "01"] == (600.0, 0) and (4, "01") not in got
    labels = [tuple(r) for r in spark.read.parquet(f"{scratch}/labels").collect()]
    assert sorted(labels) == sorted((r[0], t) for r, t in zip(rows, joined))


def test_no_diaries(spark, scratch):
    assert day_types(spark.createDataFrame([], DIARY), scratch).count() == 0


def test_groups_of_no_and_one_value(spark):
    rows = [("working", "male", "young", 8.0, None, 1.0), ("working", "male", "elder", 10.0, None, 2.0), ("not working", "male", "elder", 9.0, 5.0, 3.0)]
    got = ops.group_comparison(spark.createDataFrame(rows, ops.SUMMARY_SCHEMA))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in got.collect()}
    assert len(found) == (1 + 2 + 1 + 2) * 3
    assert found["working", "working", "work"] == (0, None, None)
    assert found["age", "elder", "work"] == (1, 5.0, None)
    assert found["all", "all", "primaryNeeds"] == (3, 9.0, pytest.approx(1 / 3**0.5))


def test_rows_without_an_id_are_quarantined(spark, scratch):
    rows = [("a", 1.0, 1440.0, 0.0, 0.0), (None, 1.0, 1440.0, 0.0, 0.0)]
    plans.audit_survey(spark.createDataFrame(rows, DIARY), scratch)
    assert [r.tucaseid for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [None]
    assert [r.tucaseid for r in spark.read.parquet(f"{scratch}/clean").collect()] == ["a"]
