"""Set algebra over integer key sets held in a membership table.

A membership table has one row per (set, key) listing, possibly repeated and possibly with a
null key.  A set is the distinct non-null keys of its rows; a predicate or a key function is a
``Callable[[Column], Column]``, so membership tests stay Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


KeyPredicate = Callable[[Column], Column]

# The inclusive window of keys that enumerating a predicate-defined set looks at.
REFERENCE_BOUNDS = (-1000, 1000)


def key_set(members: DataFrame, name: str, set_col: str = "set_name") -> DataFrame:
    """The distinct non-null keys ``k`` of set ``name``."""
    return members.where((F.col(set_col) == name) & F.col("k").isNotNull()).select("k").distinct()


def key_domain(members: DataFrame) -> DataFrame:
    """The distinct non-null keys over all sets."""
    return members.where(F.col("k").isNotNull()).select("k").distinct()


def keys_where(domain: DataFrame, predicate: KeyPredicate) -> DataFrame:
    """The keys of ``domain`` satisfying ``predicate`` (a null verdict is false)."""
    return domain.where(F.coalesce(predicate(F.col("k")), F.lit(False)))


def keys_filter(keys: DataFrame, predicate: KeyPredicate) -> DataFrame:
    """Members of ``keys`` satisfying ``predicate``."""
    return keys_where(keys, predicate)


def keys_singleton(domain: DataFrame, key: int, name: str = "in_set") -> DataFrame:
    """Each domain key flagged by membership in the set holding exactly ``key``."""
    return domain.select("k", (F.col("k") == F.lit(key).cast("long")).alias(name))


def keys_map(keys: DataFrame, fn: Callable[[Column], Column]) -> DataFrame:
    """The image of ``keys`` under ``fn``; colliding images collapse to one key."""
    return keys.select(fn(F.col("k")).cast("long").alias("k")).distinct()


def floor_divide(k: Column, d: int) -> Column:
    """``k`` divided by a positive ``d``, rounded toward negative infinity, exactly.

    The division runs in decimals, so 64-bit keys lose no precision and cannot overflow.
    """
    if d <= 0:
        raise ValueError("divisor must be positive")
    return F.floor(k.cast("decimal(20,0)") / F.lit(d).cast("decimal(20,0)")).cast("long")


def keys_contains(rows: DataFrame, keys: DataFrame, name: str = "in_set") -> DataFrame:
    """``rows`` flagged by whether their ``k`` belongs to ``keys``; a null key is not a member."""
    marked = keys.select("k").distinct().withColumn("__hit", F.lit(True))
    return rows.join(marked, "k", "left").withColumn(name, F.col("__hit").isNotNull()).drop("__hit")


def _members_only(predicate: KeyPredicate) -> Column:
    k = F.col("k")
    return F.when(k.isNotNull(), F.coalesce(predicate(k), F.lit(False)))


def keys_forall(members: DataFrame, predicate: KeyPredicate, name: str = "forall",
                set_col: str = "set_name") -> DataFrame:
    """Per set, whether every member satisfies ``predicate``; true for a set with no members."""
    return members.groupBy(set_col).agg(
        F.coalesce(F.bool_and(_members_only(predicate)), F.lit(True)).alias(name)
    )


def keys_exists(members: DataFrame, predicate: KeyPredicate, name: str = "exists",
                set_col: str = "set_name") -> DataFrame:
    """Per set, whether some member satisfies ``predicate``; false for a set with no members."""
    return members.groupBy(set_col).agg(
        F.coalesce(F.bool_or(_members_only(predicate)), F.lit(False)).alias(name)
    )


def keys_bounded_checks(
    members: DataFrame,
    every: KeyPredicate,
    some: KeyPredicate,
    image: Callable[[Column], Column],
    names: tuple[str, str, str] = ("forall", "exists", "n_images"),
    bounds: tuple[int, int] = REFERENCE_BOUNDS,
    set_col: str = "set_name",
) -> DataFrame:
    """Per set, looking only at members within ``bounds``: whether all satisfy ``every``, whether one
    satisfies ``some``, and the number of distinct results of ``image``.

    Listings are reduced to distinct keys before the shuffle, of which the window allows only so many
    per set.  A set without members in the window has a row too.
    """
    k = F.when(F.col("k").between(*bounds), F.col("k"))
    seen = members.select(set_col, k.alias("k")).distinct()
    return seen.groupBy(set_col).agg(
        F.coalesce(F.bool_and(_members_only(every)), F.lit(True)).alias(names[0]),
        F.coalesce(F.bool_or(_members_only(some)), F.lit(False)).alias(names[1]),
        F.count_distinct(image(F.col("k"))).alias(names[2]),
    )


def keys_union(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys in either set."""
    return a.select("k").union(b.select("k")).distinct()


def keys_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys in both sets."""
    return a.select("k").intersect(b.select("k"))


def keys_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys of ``a`` not in ``b``."""
    return a.select("k").subtract(b.select("k"))


def keys_symmetric_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Keys in exactly one of the sets."""
    both = a.select("k", F.lit(1).alias("side")).union(b.select("k", F.lit(2)))
    return both.groupBy("k").agg(F.bit_or("side").alias("sides")).where("sides <> 3").select("k")


def keys_render(members: DataFrame, bounds: tuple[int, int] | None = None,
                set_col: str = "set_name") -> DataFrame:
    """Per set, its members as ``{m1,m2,...}`` in ascending order; ``{}`` when empty.

    With ``bounds`` only keys inside the inclusive window are shown.  Listings are made
    distinct before the shuffle to the set, so a set's string is built from its distinct keys.
    """
    k = F.col("k")
    if bounds is not None:
        lo, hi = bounds
        k = F.when(k.between(lo, hi), k)
    listed = members.select(set_col, k.alias("k")).distinct()
    body = F.array_join(F.sort_array(F.collect_list("k")).cast("array<string>"), ",")
    return listed.groupBy(set_col).agg(F.concat(F.lit("{"), body, F.lit("}")).alias("rendered"))


def set_overlap_matrix(members: DataFrame, names: Sequence[str],
                       set_col: str = "set_name") -> DataFrame:
    """Sizes, intersections and unions for every pair ``set_a < set_b`` of ``names``.

    Keys are counted by the list of named sets that hold them, and all figures are sums over those
    lists, so no pairs of keys are formed.
    """
    names = sorted(set(names))
    spark = members.sparkSession
    held = (
        members.where(F.col(set_col).isin(names) & F.col("k").isNotNull())
        .groupBy("k")
        .agg(F.sort_array(F.collect_set(set_col)).alias("held"))
        .groupBy("held")
        .agg(F.count("*").alias("n"))
    )
    first = held.select("held", "n", F.explode("held").alias("set_a"))
    # A set paired with itself gives its own size.
    sums = (
        first.select("set_a", F.explode(F.filter("held", lambda x: x >= F.col("set_a"))).alias("set_b"), "n")
        .groupBy("set_a", "set_b")
        .agg(F.sum("n").alias("n"))
    )
    sizes = sums.where("set_a = set_b")
    pairs = spark.createDataFrame(list(combinations(names, 2)), "set_a string, set_b string")
    n = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    return (
        pairs.join(sizes.select("set_a", F.col("n").alias("n_a")), "set_a", "left")
        .join(sizes.select("set_b", F.col("n").alias("n_b")), "set_b", "left")
        .join(sums.withColumnRenamed("n", "n_both"), ["set_a", "set_b"], "left")
        .select("set_a", "set_b", n("n_a"), n("n_b"), n("n_both"))
        .withColumn("n_either", F.col("n_a") + F.col("n_b") - F.col("n_both"))
    )
