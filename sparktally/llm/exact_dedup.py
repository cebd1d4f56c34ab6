"""Exact deduplication by progressive refinement: length, then a prefix hash, then a full digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters of the normalised text that the prefix hash covers.
PREFIX_CHARS = 256


def normalised(text: str | Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty.

    Plain replacements do most of it; only texts with two spaces in a row need a pattern.
    """
    plain = F.coalesce(text, F.lit(""))
    for space in "\t\n\v\f\r":
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    return F.when(F.contains(plain, F.lit("  ")), F.regexp_replace(plain, " {2,}", " ")).otherwise(plain)


def digest(text: str | Column) -> Column:
    """The SHA-256 of the normalised text in UTF-8, as lower-case hex."""
    return F.sha2(normalised(text), 256)


def repeated_texts(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The texts that several rows of ``docs`` hold.

    Returns one row per repeated text: ``text_sha256``, ``keep_id`` (the smallest id among its
    rows, null when none has an id) and ``group_size`` (its rows, repeated rows counted).

    The first pass keeps only each text's length and the hash of its start, combined per
    partition before any shuffle.  Only rows whose length and start occur again are compared by
    their full digest.  It is taken before the join, so that no text is shuffled; on large inputs
    Spark's runtime Bloom filter drops the other rows before the join.  A text repeated by many
    rows meets in one small row per partition.
    """
    plain = docs.select(F.col(doc_id).alias("doc_id"), normalised(text).alias("text"))
    keyed = plain.select(
        "doc_id",
        F.octet_length("text").alias("length"),
        F.xxhash64(F.substring("text", 1, PREFIX_CHARS)).alias("start"),
        # Never null; unless this says so, Spark hashes each text once more to check it before the join.
        F.coalesce(F.sha2("text", 256), F.lit("")).alias("text_sha256"),
    )
    again = keyed.groupBy("length", "start").count().where("count > 1").drop("count")
    return (
        keyed.join(again, ["length", "start"], "left_semi")
        .groupBy("length", "start", "text_sha256")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("text_sha256", "keep_id", "group_size")
    )


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Each row of ``docs`` with the row that stands for its text.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts), ``group_size``, ``kept``
    and ``text_sha256``.  Null, empty and all-blank texts are texts like others (a null equals an
    empty one).  Repeated rows of one id are all kept or all dropped; a row without an id is kept
    only if no equal text has an id.  Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), digest(text).alias("text_sha256"))
    groups = repeated_texts(docs, text, doc_id)
    return rows.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.coalesce("keep_id", "doc_id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(F.coalesce("keep_id", "doc_id")).alias("kept"),
        "text_sha256",
    )
