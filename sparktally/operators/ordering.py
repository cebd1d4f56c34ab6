"""Ordering helpers: first row per key, top rows per group and global positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The first row of each ``keys`` group under ``order``; ``order`` must break all ties.

    Planned as a row-number filter, which Spark turns into a per-partition group limit before
    the shuffle, so a hot key sends at most one row per input partition across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).drop("__rn")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in column ``name``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number all rows 1.. under ``order`` (which must be total) without a one-task sort."""
    return number_rows_within(df, [], order, name)


def number_rows_within(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Number the rows of each ``keys`` group 1.. under ``order``, without a one-task sort.

    Rows are range-partitioned on (keys, order) and sorted within partitions, so a hot group
    spreads over many partitions instead of landing in one.  The sorted form is checkpointed to
    the shared folder so every later read sees the same partitions.  Counting rows per partition
    and group gives each (group, partition) piece its offset: the rows of the same group in
    earlier partitions.  That count table holds at most one row per group plus one per
    partition.  A row's number is its piece's offset plus its index within the piece.  Rows that
    tie under ``order`` get distinct, arbitrary numbers among themselves.
    """
    spark = df.sparkSession
    from sparktally.session import shared_dir

    shared_dir(spark)
    key_cols = [F.col(k) for k in keys]
    ranged = (
        df.repartitionByRange(*key_cols, *order)
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__idx", F.monotonically_increasing_id())
    )
    ranged = ranged.withColumn(
        "__idx", F.col("__idx") - F.shiftleft(F.col("__pid").cast("long"), 33)
    ).checkpoint(eager=True)
    pieces = ranged.groupBy("__pid", *keys).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__idx").alias("__start")
    )
    earlier = Window.partitionBy(*key_cols) if keys else Window.partitionBy()
    offsets = pieces.select(
        "__pid",
        *[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)],
        "__start",
        (F.sum("__n").over(earlier.orderBy("__pid")) - F.col("__n")).alias("__offset"),
    )
    on = ranged["__pid"] == offsets["__pid"]
    for i, k in enumerate(keys):
        on = on & ranged[k].eqNullSafe(offsets[f"__key{i}"])
    if not keys:
        offsets = F.broadcast(offsets)
    return (
        ranged.join(offsets, on)
        .withColumn(name, (F.col("__offset") + F.col("__idx") - F.col("__start") + 1).cast("long"))
        .drop("__pid", "__idx", "__start", "__offset", *[f"__key{i}" for i in range(len(keys))])
    )
