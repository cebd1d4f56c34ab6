"""Article dump lines: reading the line-per-article file and cutting lines into title and text."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.functions.text import (
    HEADER_WIDTH,
    TRAILER_WIDTH,
    article_text,
    article_title,
    is_article_line,
)


class Parsed(NamedTuple):
    """Good rows and quarantined rows of one parse; both lazy."""

    rows: DataFrame
    rejects: DataFrame


def parse_articles(
    lines: DataFrame,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_no",),
    header: int = HEADER_WIDTH,
    trailer: int = TRAILER_WIDTH,
) -> Parsed:
    """Cut dump lines into ``title`` and ``text``.

    A line is an article when its first ``</title><text>`` starts after the header and ends
    before the trailer.  A second separator stays in the text and entities stay as written.
    Every other line (blank, unframed, null) goes to ``rejects`` with the columns in ``keep``,
    the line itself and a reason.  Copies of an article are kept as separate rows.
    """
    ok = is_article_line(line_col, header, trailer)
    keep_cols = [F.col(c) for c in keep]
    rows = lines.where(ok).select(
        *keep_cols,
        article_title(line_col, header).alias("title"),
        article_text(line_col, trailer).alias("text"),
    )
    rejects = lines.where(~F.coalesce(ok, F.lit(False))).select(
        *keep_cols, F.col(line_col).alias("line"), _reject_reason(line_col).alias("reason")
    )
    return Parsed(rows, rejects)


def _reject_reason(line_col: str) -> Column:
    line = F.col(line_col)
    return (
        F.when(line.isNull(), F.lit("null line"))
        .when(F.instr(line, "</title><text>") == 0, F.lit("no separator"))
        .otherwise(F.lit("framing too short"))
    )


def stage_parse(
    lines: DataFrame,
    out: str,
    line_col: str = "line",
    keep: tuple[str, ...] = ("line_no",),
    header: int = HEADER_WIDTH,
    trailer: int = TRAILER_WIDTH,
) -> Parsed:
    """As :func:`parse_articles`, in one pass over ``lines``.

    Every line is written once under ``out``, partitioned by ``kind`` (``article`` or
    ``reject``); articles keep only their title and text, rejects only their line and reason.
    Both results read their own partition back, so the dump is scanned once however many
    times the articles are used, and a lost executor recomputes from the written copy.
    """
    ok = F.coalesce(is_article_line(line_col, header, trailer), F.lit(False))
    staged = lines.select(
        *[F.col(c) for c in keep],
        F.when(ok, article_title(line_col, header)).alias("title"),
        F.when(ok, article_text(line_col, trailer)).alias("text"),
        F.when(~ok, F.col(line_col)).alias("line"),
        F.when(~ok, _reject_reason(line_col)).alias("reason"),
        F.when(ok, F.lit("article")).otherwise(F.lit("reject")).alias("kind"),
    )
    staged.write.partitionBy("kind").parquet(out)
    back = lines.sparkSession.read.schema(staged.schema).parquet(out)
    return Parsed(
        back.where(F.col("kind") == "article").select(*keep, "title", "text"),
        back.where(F.col("kind") == "reject").select(*keep, "line", "reason"),
    )


def read_article_lines(spark: SparkSession, path: str) -> DataFrame:
    """Scan a text file of dump lines, one article per line, into a ``line`` column.

    Only a newline ends a line; a carriage return belongs to the text.

    A missing path fails at once, when the DataFrame is created.
    """
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def read_articles(spark: SparkSession, path: str) -> Parsed:
    """Scan a line-per-article file into ``title``/``text`` rows plus quarantined lines."""
    return parse_articles(read_article_lines(spark, path), keep=())


def write_article_lines(lines: DataFrame, path: str, line_col: str = "line") -> None:
    """Write dump lines as a text file, one per line; lines must not hold newlines."""
    lines.select(F.col(line_col).alias("value")).write.mode("errorifexists").text(path)
