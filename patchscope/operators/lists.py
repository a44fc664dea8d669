"""Ordered, paged lists.

A page is ``orderBy().offset().limit()``, which Spark plans as a top-k
(``TakeOrderedAndProject``): every partition keeps only its best
``page * per_page`` rows, so the full list is never sorted in one task. Given the
last row of the page before, a page starts behind that row instead, and then the
hundredth page costs as much as the first. The filtered total is a scalar subquery
over the same filtered rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from patchscope.operators.ranking import row_numbers


def sort_columns(order: list[str]) -> list[Column]:
    """Sort expressions of column names; a leading ``-`` means descending. Nulls count as least."""
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in order]


def is_after(order: list[str], last: Row) -> Column:
    """Whether a row comes after ``last``, which has all columns of ``order``."""
    after, equal = F.lit(False), F.lit(True)
    for c in order:
        name = c.lstrip("-")
        value, seen = F.col(name), last[name]
        if c.startswith("-"):
            beyond = F.lit(False) if seen is None else value.isNull() | (value < F.lit(seen))
        else:
            beyond = value.isNotNull() if seen is None else value > F.lit(seen)
        after = after | (equal & F.coalesce(beyond, F.lit(False)))
        equal = equal & value.eqNullSafe(F.lit(seen))
    return after


def paginate(df: DataFrame, order: list[str], page: int = 1, per_page: int = 50, last: Row | None = None) -> DataFrame:
    """Rows at positions (page-1)*per_page+1 … page*per_page with position, total and pages.

    With ``last``, the last row of an earlier page, the page begins behind it and
    ``page`` isn't used. ``order`` must tell all rows apart, else equal ones are skipped.
    """
    page = max(int(page or 1), 1)
    per_page = max(int(per_page or 50), 1)
    offset = last["position"] if last else (page - 1) * per_page
    order_cols = sort_columns(order)
    total = df.agg(F.count(F.lit(1)).alias("total")).scalar()
    rows = df.where(is_after(order, last)).orderBy(*order_cols) if last else df.orderBy(*order_cols).offset(offset)
    rows = rows.limit(per_page)
    # Numbering runs over one page of rows.
    position = (F.row_number().over(Window.orderBy(*order_cols)) + F.lit(offset)).cast("bigint")
    pages = F.when(total == 0, F.lit(0)).otherwise(F.ceil(total / F.lit(per_page))).cast("bigint")
    return rows.select("*", position.alias("position"), total.cast("bigint").alias("total"), pages.alias("pages"))


def number_all(df: DataFrame, order: list[Column | str]) -> DataFrame:
    """The whole list with a 1-based position, numbered without a single-task window."""
    return row_numbers(df, order, name="position")


def facet_values(df: DataFrame, facets: dict[str, str]) -> DataFrame:
    """The distinct non-blank values of several columns in one pass: ``facet`` and ``value``, columns named by facet."""
    values = F.array(*[F.struct(F.lit(name).alias("facet"), F.col(c).cast("string").alias("value")) for name, c in facets.items()])
    return df.select(F.explode(values).alias("f")).select("f.*").where("value <> ''").distinct()
