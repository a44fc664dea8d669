"""Date and calendar expressions for change sheets and forms.

Dates in the sheets are text; a value counts as a date-time only when it has the
exact shape and names a real calendar instant, so ``31/02/2025``, ``TBD`` and
``a definir`` pass through as text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patchscope.functions.text import col_, strip

# Portuguese month names in capitals, as used in monthly sheet names (January first).
MONTH_NAMES = ["JANEIRO", "FEVEREIRO", "MARÇO", "ABRIL", "MAIO", "JUNHO", "JULHO",
               "AGOSTO", "SETEMBRO", "OUTUBRO", "NOVEMBRO", "DEZEMBRO"]
# Short Portuguese month labels for reports (January first).
MONTH_LABELS = ["Jan", "Fev", "Mar", "Abr", "Mai", "Jun", "Jul", "Ago", "Set", "Out", "Nov", "Dez"]
# Portuguese weekday names, Monday first.
WEEKDAY_NAMES = ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira",
                 "Sexta-feira", "Sábado", "Domingo"]

SHEET_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"
FORM_DATETIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2})$"
MONTH_SHEET = r"^(" + "|".join(MONTH_NAMES) + r")-([0-9]{2})$"


def _parse(c: Column, pattern: str, with_seconds: bool) -> Column:
    parts = [F.regexp_extract(c, pattern, i).cast("int") for i in range(1, 6)]
    secs = F.regexp_extract(c, pattern, 6).cast("decimal(8,6)") if with_seconds else F.lit(0).cast("decimal(8,6)")
    return F.when(c.rlike(pattern), F.try_make_timestamp_ntz(*parts, secs))


def parse_sheet_datetime(c: Column | str) -> Column:
    """Stripped ``yyyy-MM-dd HH:mm:ss`` text → TIMESTAMP_NTZ, else NULL."""
    return _parse(strip(col_(c)), SHEET_DATETIME, True)


def parse_form_datetime(c: Column | str) -> Column:
    """Stripped ``yyyy-MM-ddTHH:mm`` text → TIMESTAMP_NTZ, else NULL."""
    return _parse(strip(col_(c)), FORM_DATETIME, False)


def format_sheet_datetime(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def _pick(names: list[str], index_from_1: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), index_from_1)


def weekday_name(ts: Column) -> Column:
    """Portuguese weekday name; ``weekday`` counts Monday as 0."""
    return _pick(WEEKDAY_NAMES, F.weekday(ts) + 1)


def month_sheet_name(ts: Column) -> Column:
    """Monthly sheet holding a date, such as ``MARÇO-25``."""
    return F.concat(_pick(MONTH_NAMES, F.month(ts)), F.lit("-"), F.lpad((F.year(ts) % 100).cast("string"), 2, "0"))


def sheet_month(sheet: Column | str) -> Column:
    """Month number 1..12 of a monthly sheet name, else NULL."""
    s = col_(sheet)
    name = F.regexp_extract(s, MONTH_SHEET, 1)
    idx = F.array_position(F.array(*[F.lit(n) for n in MONTH_NAMES]), name).cast("int")
    return F.when(s.rlike(MONTH_SHEET), idx)


def sheet_year(sheet: Column | str) -> Column:
    s = col_(sheet)
    return F.when(s.rlike(MONTH_SHEET), F.regexp_extract(s, MONTH_SHEET, 2).cast("int") + 2000)


def month_label(year: Column | str, month: Column | str) -> Column:
    """``Fev/25`` style label."""
    y = col_(year)
    return F.concat(_pick(MONTH_LABELS, col_(month)), F.lit("/"), F.lpad((y % 100).cast("string"), 2, "0"))
