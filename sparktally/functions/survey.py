"""Column expressions for the time-use survey: activity classes, cohort labels, hour sums."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparktally.functions.sqltext import quoted

ACTIVITY_COLUMN = re.compile(r"^t\d{6}$")

# Activity classes by code prefix, tried in this order; the first matching prefix wins.
# Primary needs: personal care, caring for household members, eating, and travel for those.
# Work: working and travel for work.  Other: the remaining listed activity groups and travel.
CLASS_PREFIXES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("primary", ("t01", "t03", "t11", "t1801", "t1803")),
    ("work", ("t05", "t1805")),
    (
        "other",
        ("t02", "t04", "t06", "t07", "t08", "t09", "t10",
         "t12", "t13", "t14", "t15", "t16", "t18"),
    ),
)
CLASSES = ("primary", "work", "other")
NO_CLASS = "none"


def activity_columns(columns: Sequence[str]) -> list[str]:
    """Names of the form ``t`` plus six digits, in schema order."""
    return [c for c in columns if ACTIVITY_COLUMN.match(c)]


def activity_class(name: str) -> str:
    """The class of one activity column by the ordered prefix rules, or ``none``."""
    for label, prefixes in CLASS_PREFIXES:
        if name.startswith(prefixes):
            return label
    return NO_CLASS


def classify(columns: Sequence[str]) -> dict[str, list[str]]:
    """Activity columns grouped by class (``primary``, ``work``, ``other``, ``none``)."""
    out: dict[str, list[str]] = {c: [] for c in (*CLASSES, NO_CLASS)}
    for c in activity_columns(columns):
        out[activity_class(c)].append(c)
    return out


def _balanced(terms: list[str], op: str) -> str:
    """SQL text joining ``terms`` with ``op`` as a balanced, fully parenthesised tree."""
    while len(terms) > 1:
        nxt = [f"({terms[i]} {op} {terms[i + 1]})" for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            nxt.append(terms[-1])
        terms = nxt
    return terms[0]


def balanced_sum(cols: Sequence[str]) -> Column:
    """Sum of many columns as a balanced tree of ``+``; any null makes it null.

    A left-deep chain of thousands of additions overflows the JVM stack when planned; a
    balanced tree keeps the depth logarithmic.  The tree is written as one SQL expression, so
    it is built in a single call to the JVM rather than one per column and operator (for the
    survey's hundreds of columns that is seconds of planning saved per query).
    """
    if not cols:
        return F.lit(0.0)
    return F.expr(_balanced([quoted(c) for c in cols], "+"))


def total_minutes(cols: Sequence[str]) -> Column:
    """Sum of many columns in which a null counts as 0."""
    return F.expr(_balanced([f"coalesce({quoted(c)}, 0D)" for c in cols] or ["0D"], "+"))


def any_null(cols: Sequence[str]) -> Column:
    """True when any of ``cols`` is null, as one balanced OR built in a single JVM call."""
    if not cols:
        return F.lit(False)
    return F.expr(_balanced([f"{quoted(c)} IS NULL" for c in cols], "OR"))


def hours(cols: Sequence[str]) -> Column:
    """Total minutes of ``cols`` in hours."""
    return balanced_sum(cols) / F.lit(60.0)


def working_status(telfs: Column | str = "telfs") -> Column:
    """'working' for labor force codes in [1, 3), else 'not working' (null included)."""
    c = F.col(telfs) if isinstance(telfs, str) else telfs
    return F.when((c >= 1) & (c < 3), F.lit("working")).otherwise(F.lit("not working"))


def sex_label(tesex: Column | str = "tesex") -> Column:
    """'male' for code 1, else 'female' (null included)."""
    c = F.col(tesex) if isinstance(tesex, str) else tesex
    return F.when(c == 1, F.lit("male")).otherwise(F.lit("female"))


def age_band(teage: Column | str = "teage") -> Column:
    """'young' for 15..22, 'active' for 23..55, else 'elder' (null and fractions between
    bands included)."""
    c = F.col(teage) if isinstance(teage, str) else teage
    return (
        F.when(c.between(15, 22), F.lit("young"))
        .when(c.between(23, 55), F.lit("active"))
        .otherwise(F.lit("elder"))
    )


def in_labor_force(telfs: Column | str = "telfs") -> Column:
    """Labor force codes up to 4; null is not in the labor force."""
    c = F.col(telfs) if isinstance(telfs, str) else telfs
    return F.coalesce(c <= 4, F.lit(False))
