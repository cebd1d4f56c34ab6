"""Quoting for expressions written as SQL text.

An expression over hundreds of columns or pairs, built from ``Column`` objects, costs one call
into the JVM per node; written as SQL text it is parsed there in one call.
"""

from __future__ import annotations


def quoted(name: str) -> str:
    """``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
