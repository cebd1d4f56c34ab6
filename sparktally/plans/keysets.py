"""Key-set queries over the ``key_members`` table of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.operators import keysets as ks
from sparktally.session import read_table

SHARED_SETS = (
    "active", "flagged", "evens_seen", "vip", "churned", "trial",
    "region_north", "audited", "legacy", "beta_testers", "blocked", "referrers",
)


def members(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_members")


def keys_where(spark: SparkSession, folder: str) -> DataFrame:
    """Domain keys that are multiples of 7."""
    return ks.keys_where(ks.key_domain(members(spark, folder)), lambda k: k % 7 == 0)


def keys_singleton(spark: SparkSession, folder: str) -> DataFrame:
    return ks.keys_singleton(ks.key_domain(members(spark, folder)), 1000)


def keys_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Even members of the 'active' set."""
    return ks.keys_filter(ks.key_set(members(spark, folder), "active"), lambda k: k % 2 == 0)


def keys_map(spark: SparkSession, folder: str) -> DataFrame:
    """The 'active' set under floor division by 10."""
    return ks.keys_map(ks.key_set(members(spark, folder), "active"), lambda k: ks.floor_divide(k, 10))


def keys_contains(spark: SparkSession, folder: str) -> DataFrame:
    m = members(spark, folder)
    flagged_rows = m.where(F.col("set_name") == "flagged")
    flags = ks.keys_contains(flagged_rows, ks.key_set(m, "active"), "in_active")
    return flags.select("member_id", "in_active")


def keys_forall(spark: SparkSession, folder: str) -> DataFrame:
    return ks.keys_forall(members(spark, folder), lambda k: k > 0, "all_positive")


def keys_exists(spark: SparkSession, folder: str) -> DataFrame:
    return ks.keys_exists(members(spark, folder), lambda k: k % 1000 == 0, "any_thousand")


def keys_bounded_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The tests of :func:`keys_forall` and :func:`keys_exists`, and the size of each set's image,
    as a look at keys from -1000 to 1000 alone gives them."""
    return ks.keys_bounded_checks(
        members(spark, folder),
        lambda k: k > 0,
        lambda k: k % 1000 == 0,
        lambda k: ks.floor_divide(k, 10),
        ("all_positive", "any_thousand", "n_images"),
    )


def keys_union(spark: SparkSession, folder: str) -> DataFrame:
    m = members(spark, folder)
    return ks.keys_union(ks.key_set(m, "active"), ks.key_set(m, "flagged"))


def keys_intersect(spark: SparkSession, folder: str) -> DataFrame:
    m = members(spark, folder)
    return ks.keys_intersect(ks.key_set(m, "active"), ks.key_set(m, "flagged"))


def keys_diff(spark: SparkSession, folder: str) -> DataFrame:
    m = members(spark, folder)
    return ks.keys_diff(ks.key_set(m, "active"), ks.key_set(m, "flagged"))


def keys_symmetric_diff(spark: SparkSession, folder: str) -> DataFrame:
    m = members(spark, folder)
    return ks.keys_symmetric_diff(ks.key_set(m, "active"), ks.key_set(m, "flagged"))


def keys_render(spark: SparkSession, folder: str) -> DataFrame:
    return ks.keys_render(members(spark, folder))


def keys_render_bounded(spark: SparkSession, folder: str) -> DataFrame:
    return ks.keys_render(members(spark, folder), ks.REFERENCE_BOUNDS)


def set_overlap_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return ks.set_overlap_matrix(members(spark, folder), SHARED_SETS)
