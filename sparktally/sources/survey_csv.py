"""The wide survey as CSV: header-named columns, first a string id, every other a double."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from sparktally.functions.sqltext import quoted, sql_string

#: Digits with an optional sign, point and exponent; spaces around them don't matter.
DECIMAL_NUMBER = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$"


def wide_schema(columns: list[str]) -> StructType:
    """First column string, the rest double; all nullable, since empty fields read as null."""
    if not columns:
        raise ValueError("a wide table needs at least one column")
    fields = [StructField(columns[0], StringType(), True)]
    fields += [StructField(c, DoubleType(), True) for c in columns[1:]]
    return StructType(fields)


def header_columns(spark: SparkSession, path: str) -> list[str]:
    """Column names from the CSV header; reads only the first line."""
    return spark.read.option("header", True).csv(path).columns


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a wide CSV into typed columns named by its header.

    Quotes are stripped, empty fields are null and a non-numeric value in any column that the
    plan reads fails the job.  A missing path fails at once.  Spark parses only the
    columns a plan uses; :func:`stage_wide_csv` checks every field.
    """
    names = [field.name for field in wide_schema(header_columns(spark, path))]
    fields = (
        spark.read.schema(StructType([StructField(name, StringType()) for name in names]))
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("nullValue", "")
        .csv(path)
    )
    return cast_fields(fields)


def stage_wide_csv(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Parse every field of the CSV once and store the typed rows as Parquet.

    Writing all columns makes the reader check each field, so one bad value anywhere fails
    the job; later stages then read only the Parquet columns they need.
    """
    read_wide_csv(spark, path).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def cast_fields(raw: DataFrame) -> DataFrame:
    """Keep the first column as text and turn every other string column into a double.

    A value that is not a decimal number raises an error naming the column; null stays null.
    ``12d``, ``0x1p3`` and ``NaN``, which a cast would take for numbers, are none.
    """
    first, rest = raw.columns[0], raw.columns[1:]
    typed = [f"CAST({quoted(first)} AS STRING) AS {quoted(first)}"]
    for c in rest:
        col = quoted(c)
        message = sql_string(f"not a number in column {c}: ")
        typed.append(
            f"CASE WHEN {col} NOT RLIKE {sql_string(DECIMAL_NUMBER)}"
            f" THEN CAST(raise_error(concat({message}, {col})) AS DOUBLE)"
            f" ELSE CAST({col} AS DOUBLE) END AS {col}"
        )
    return raw.selectExpr(*typed)
