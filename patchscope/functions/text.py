"""Text cleaning and matching expressions.

Spreadsheet cells arrive untrimmed (tabs, newlines, NBSP, ideographic spaces),
so ``trim`` is not enough: it only removes ASCII spaces. Stripping here removes
exactly the characters Python's ``str.strip()`` removes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every Unicode white-space character (the set str.isspace() accepts), which
# includes the information separators U+001C to U+001F.
WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def clean(c: Column | str) -> Column:
    """Stripped text with NULL as ''."""
    return F.coalesce(strip(c), F.lit(""))


def raw(c: Column | str) -> Column:
    """Unstripped text with NULL as ''."""
    return F.coalesce(col_(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """NULL or exactly '' (no stripping)."""
    c = col_(c)
    return c.isNull() | (c == "")


def non_blank(c: Column | str) -> Column:
    return ~is_blank(c)


def blank_to_null(c: Column | str) -> Column:
    c = col_(c)
    return F.when(non_blank(c), c)


def first_non_blank(*cols: Column | str) -> Column:
    """First argument that is neither NULL nor '', else ''."""
    return F.coalesce(*[blank_to_null(c) for c in cols], F.lit(""))


def fold(c: Column | str) -> Column:
    """Case folding through upper then lower case, so letters with accents compare alike."""
    return F.lower(F.upper(col_(c)))


def contains_folded(c: Column | str, term: str) -> Column:
    """Literal, case-insensitive substring test; NULL text never matches."""
    c = col_(c)
    return c.isNotNull() & fold(c).contains(fold(F.lit(term)))


def search_any(cols: list[Column | str], term: str | None) -> Column:
    """OR of literal case-insensitive substring tests; an empty term keeps all."""
    if not term:
        return F.lit(True)
    return reduce(lambda a, b: a | b, [F.coalesce(contains_folded(c, term), F.lit(False)) for c in cols])


def equals_optional(filters: dict[str, object]) -> Column:
    """AND of equality filters; a value of None, '' or 0 applies no filter."""
    conds = [F.col(name) == F.lit(value) for name, value in filters.items() if value not in (None, "", 0)]
    return reduce(lambda a, b: a & b, conds, F.lit(True))
