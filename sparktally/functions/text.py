"""Column expressions over article dump lines and article texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Framing of one dump line: a 14-character header, the title, the separator below, the text,
# then a 16-character trailer.  Widths count code points, as Spark's string functions do.
HEADER_WIDTH = 14
TRAILER_WIDTH = 16
TITLE_TEXT_SEPARATOR = "</title><text>"

# Tokens are what lies between single U+0020 spaces; tabs and newlines stay inside a token.
TOKEN_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separator_position(line: Column | str) -> Column:
    """1-based position of the first separator in ``line``; 0 when it is absent."""
    return F.instr(_col(line), TITLE_TEXT_SEPARATOR)


def is_article_line(
    line: Column | str, header: int = HEADER_WIDTH, trailer: int = TRAILER_WIDTH
) -> Column:
    """True when the first separator starts after the header and ends before the trailer."""
    pos = separator_position(line)
    sep = len(TITLE_TEXT_SEPARATOR)
    return (
        _col(line).isNotNull()
        & (pos >= header + 1)
        & (pos + sep - 1 <= F.length(_col(line)) - trailer)
    )


def article_title(line: Column | str, header: int = HEADER_WIDTH) -> Column:
    """Characters between the header and the first separator; meaningful for article lines only."""
    pos = separator_position(line)
    return F.substring(_col(line), F.lit(header + 1), pos - (header + 1))


def article_text(line: Column | str, trailer: int = TRAILER_WIDTH) -> Column:
    """Characters after the first separator, without the trailer; not decoded or trimmed."""
    pos = separator_position(line)
    start = pos + len(TITLE_TEXT_SEPARATOR)
    return F.substring(_col(line), start, F.length(_col(line)) - trailer - start + 1)


def tokens(text: Column | str) -> Column:
    """All tokens of ``text``, empty ones included, in order."""
    return F.split(_col(text), TOKEN_SEPARATOR, -1)


def nonempty_tokens(text: Column | str) -> Column:
    """Distinct non-empty tokens of ``text``."""
    return F.array_distinct(F.filter(tokens(text), lambda t: t != F.lit("")))


def term_array(terms: Sequence[str]) -> Column:
    """A literal array of terms; an empty vocabulary gives an empty string array."""
    if not terms:
        return F.array().cast("array<string>")
    return F.array(*[F.lit(t) for t in terms])


def mentions(text: Column | str, term: str) -> Column:
    """True when ``term`` equals some token of ``text``; null text mentions nothing."""
    if term == "":
        raise ValueError("the empty string is not a term")
    return F.coalesce(F.array_contains(tokens(text), F.lit(term)), F.lit(False))


def mentioned_terms(text: Column | str, terms: Sequence[str]) -> Column:
    """The distinct terms of ``terms`` that ``text`` mentions, in code point order."""
    return F.array_sort(F.array_intersect(tokens(text), term_array(terms)))


def paren_balanced(text: Column | str) -> Column:
    """True when round brackets in ``text`` never close below depth 0 and end at depth 0.

    Only '(' and ')' count.  The running depth sticks once it goes negative, so the final depth
    is 0 exactly for balanced text.  Null text gives null.
    """
    brackets = F.regexp_extract_all(_col(text), F.lit(r"[()]"), 0)
    depth = F.aggregate(
        brackets,
        F.lit(0),
        lambda acc, c: F.when(acc < 0, acc).when(c == "(", acc + 1).otherwise(acc - 1),
    )
    return depth == 0
