"""Text quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.functions.text import paren_balanced


def paren_balance_audit(articles: DataFrame, id_col: str = "line_no") -> DataFrame:
    """One row per article: ``id_col`` and whether its round brackets balance.

    Null text gives a null verdict; empty text is balanced.
    """
    return articles.select(F.col(id_col), paren_balanced("text").alias("balanced"))
