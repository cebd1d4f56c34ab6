"""Column expressions over posts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_score(value: Column | str) -> Column:
    """A share count truncated toward zero to an int; null (or out of int range) gives null."""
    return _col(value).try_cast("int")


def truncated_double(value: Column | str) -> Column:
    """A double truncated toward zero, still a double."""
    v = _col(value)
    return F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double")


def utc_day(time: Column | str) -> Column:
    """The date of a timestamp in UTC, whatever the session's time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(time)) / 86_400_000_000).cast("int"))


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """True when ``text`` holds any keyword as a case-sensitive substring; null text gives false.

    Keywords are literals, never patterns.  The test is a balanced OR of ``contains`` calls, so it
    stays inside generated code.
    """
    words = sorted(set(keywords))
    if any(k == "" for k in words):
        raise ValueError("the empty string is not a keyword")
    if not words:
        return F.lit(False)
    tests = [_col(text).contains(F.lit(k)) for k in words]
    while len(tests) > 1:
        tests = [reduce(lambda a, b: a | b, tests[i : i + 2]) for i in range(0, len(tests), 2)]
    return F.coalesce(tests[0], F.lit(False))


def display_line(user: Column | str, text: Column | str, score: Column | str) -> Column:
    """'User: <user>' newline 'Text: <text> [<score>]', text neither escaped nor trimmed."""
    return F.concat(
        F.lit("User: "), _col(user), F.lit("\nText: "), _col(text),
        F.lit(" ["), _col(score).cast("string"), F.lit("]"),
    )
