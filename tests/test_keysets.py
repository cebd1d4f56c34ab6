"""Key-set algebra: worked examples, edge keys and agreement with the reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktally.operators import keysets as ks
from sparktally.plans import keysets as plans

MEMBERS = "member_id long, set_name string, k long"


def keys(spark, *ks_):
    return spark.createDataFrame([(k,) for k in ks_], "k long")


def values(df):
    return sorted(r.k for r in df.collect())


def test_reference_examples(spark):
    s1, s2, s3 = keys(spark, 1), keys(spark, 2), keys(spark, 3)
    assert values(ks.keys_union(s1, s2)) == [1, 2]
    assert values(ks.keys_intersect(ks.keys_union(s1, s2), ks.keys_union(s2, s3))) == [2]
    s123 = ks.keys_union(ks.keys_union(s1, s2), s3)
    assert values(ks.keys_diff(s123, ks.keys_union(s2, s3))) == [1]
    assert values(ks.keys_filter(s123, lambda k: k % 2 == 0)) == [2]
    assert values(ks.keys_map(ks.keys_union(s1, s2), lambda k: k * k)) == [1, 4]
    assert values(ks.keys_map(s123, lambda k: k * 2)) == [2, 4, 6]
    flags = {r.k: r.in_set for r in ks.keys_singleton(keys(spark, 1, 5), 1).collect()}
    assert flags == {1: True, 5: False}


def test_quantifiers_and_render(spark):
    m = spark.createDataFrame(
        [
            (1, "a", 1), (2, "a", 2), (3, "a", 2),
            (4, "empty", None),
            (5, "edge", -1001), (6, "edge", -1000), (7, "edge", 1000), (8, "edge", 1001),
            (9, "big", -9223372036854775808), (10, "big", 9223372036854775807),
        ],
        MEMBERS,
    )
    fa = {r.set_name: r.forall for r in ks.keys_forall(m, lambda k: k > 0).collect()}
    assert fa == {"a": True, "empty": True, "edge": False, "big": False}
    ex2 = {r.set_name: r.exists for r in ks.keys_exists(m, lambda k: k == 2).collect()}
    assert ex2 == {"a": True, "empty": False, "edge": False, "big": False}
    for p in (lambda k: k > 0, lambda k: k == 2):
        fa = {r.set_name: r.forall for r in ks.keys_forall(m, lambda k: ~p(k)).collect()}
        ex = {r.set_name: r.exists for r in ks.keys_exists(m, p).collect()}
        assert ex == {s: not v for s, v in fa.items()}
    full = {r.set_name: r.rendered for r in ks.keys_render(m).collect()}
    assert full["a"] == "{1,2}" and full["empty"] == "{}"
    assert full["edge"] == "{-1001,-1000,1000,1001}"
    assert full["big"] == "{-9223372036854775808,9223372036854775807}"
    bounded = {r.set_name: r.rendered for r in ks.keys_render(m, ks.REFERENCE_BOUNDS).collect()}
    assert bounded["edge"] == "{-1000,1000}" and bounded["big"] == "{}"
    image = values(ks.keys_map(ks.key_set(m, "big"), lambda k: ks.floor_divide(k, 10)))
    assert image == [-922337203685477581, 922337203685477580]
    assert values(ks.keys_map(keys(spark, -15, 15), lambda k: ks.floor_divide(k, 10))) == [-2, 1]


def test_contains_with_null_key(spark):
    rows = spark.createDataFrame([(1, "f", 3), (2, "f", None), (3, "f", 4)], MEMBERS)
    got = {r.member_id: r.in_set for r in ks.keys_contains(rows, keys(spark, 3)).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_overlap_matrix_shape(spark, sf001):
    df = plans.set_overlap_matrix(spark, sf001)
    assert df.count() == 66
    assert df.where(F.col("set_a") >= F.col("set_b")).count() == 0


def test_overlaps_of_many_sets(spark):
    names = [f"s{i:02}" for i in range(70)]
    rows = [(name, k) for i, name in enumerate(names) for k in (i, i + 1, i + 1, None)]
    members = spark.createDataFrame(rows, "set_name string, k long")
    got = {(r.set_a, r.set_b): tuple(r)[2:] for r in ks.set_overlap_matrix(members, [*names, "none"]).collect()}
    assert len(got) == 71 * 70 // 2
    assert got["s68", "s69"] == (2, 2, 1, 3) and got["s00", "s69"] == (2, 2, 0, 4) and got["none", "s05"] == (0, 2, 0, 2)


def test_symmetric_difference(spark):
    a, b = (spark.createDataFrame([(k,) for k in keys], "k long") for keys in ((1, 2, 2, 3), (3, 4)))
    assert sorted(r.k for r in ks.keys_symmetric_diff(a, b).collect()) == [1, 2, 4]
