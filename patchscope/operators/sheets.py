"""Positional sheet rows → named tables.

Raw rows carry ``cells`` (cell text) and ``kinds`` (per cell ``s`` text, ``n``
number, ``b`` boolean, ``d`` date-time, ``t`` time, ``e`` error, NULL when
empty). Row 1 is the header. A row is blank when its leading cells are all blank
in the spreadsheet sense: empty, or a numeric zero or a false boolean; a lone
space and the text ``0`` are not blank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.functions.text import clean, strip

# Sheet layouts: position → column name.
OLD_CMDB_SHEET = "GetNet CMDB - Databases"
OLD_CMDB_COLUMNS = [
    "environment", "name", "contingency_name", "db_type", "db_version", "db_version_detail", "status",
    "application_day", "week_month", "start_time", "end_time", "system", "system_product", "type", "os",
    "primary_contact", "function", "description", "os_type", "responsible_team", "manager", "team_email",
    "validation_contact", "ip_address",
]
PLANNING_SHEET = "Planejamento oracle"
PLANNING_COLUMNS = [
    "hostname", "contingency_name", "application_day", "week_month", "start_time", "end_time",
    "primary_contact", "db_version", "bank_version", "system", "system_product", "os", "function",
    "description", "responsible_team", "validation_contact",
]
TENANT_DB_SHEET = "PagoNxt - Databases"
TENANT_DB_COLUMNS = [
    "environment", "name", "contingent", "psu_version", "contact", "zone", "product", "description",
    "channel", "service", "observation", "ip", "instance", "status", "os",
]
LEADING_CELLS = 5
HEADER_SCAN_ROWS = 10
HEADER_MIN_CELLS = 3


def blank_cell(cell: Column, kind: Column) -> Column:
    """Empty text, or a number equal to zero, or a false boolean."""
    zero_number = (kind == "n") & (cell.try_cast("double") == 0)
    false_bool = (kind == "b") & F.lower(cell).isin("false", "0")
    return cell.isNull() | (cell == "") | F.coalesce(zero_number | false_bool, F.lit(False))


def has_content(width: int = LEADING_CELLS) -> Column:
    """At least one of the first ``width`` cells is not blank (past the end is blank)."""
    checks = [~blank_cell(F.get("cells", i), F.get("kinds", i)) for i in range(width)]
    return reduce(lambda a, b: a | b, checks)


def drop_blank_rows(rows: DataFrame, width: int = LEADING_CELLS) -> DataFrame:
    return rows.where((F.col("row_no") > 1) & has_content(width))


def bind_layout(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Name positional cells; short rows pad with '', extra cells are ignored."""
    return rows.select("file", "sheet", "row_no", *[clean(F.get("cells", i)).alias(name)
                                                    for i, name in enumerate(columns)])


def load_sheet(sheet_rows: DataFrame, sheet: str, columns: list[str]) -> DataFrame:
    return bind_layout(drop_blank_rows(sheet_rows.where(F.col("sheet") == sheet)), columns)


def load_old_cmdb(sheet_rows: DataFrame) -> DataFrame:
    return load_sheet(sheet_rows, OLD_CMDB_SHEET, OLD_CMDB_COLUMNS)


def load_planning(sheet_rows: DataFrame) -> DataFrame:
    return load_sheet(sheet_rows, PLANNING_SHEET, PLANNING_COLUMNS)


def load_tenant_databases(sheet_rows: DataFrame) -> DataFrame:
    return load_sheet(sheet_rows, TENANT_DB_SHEET, TENANT_DB_COLUMNS)


def profile_headers(sheet_rows: DataFrame) -> DataFrame:
    """Per (file, sheet), the first of rows 1..10 with more than three non-blank cells."""
    present = F.filter("cells", lambda x: x.isNotNull() & (strip(x) != ""))
    top = (sheet_rows.where(F.col("row_no").between(1, HEADER_SCAN_ROWS))
           .select("file", "sheet", "row_no", present.alias("headers"))
           .where(F.size("headers") > HEADER_MIN_CELLS))
    first = top.groupBy("file", "sheet").agg(F.min(F.struct("row_no", "headers")).alias("first"))
    # Every sheet gets a row; listing them reads only the two key columns.
    sheets = sheet_rows.select("file", "sheet").distinct()
    return (sheets.join(first, ["file", "sheet"], "left")
            .select("file", "sheet", F.col("first.row_no").alias("header_row"),
                    F.coalesce(F.col("first.headers"), F.array().cast("array<string>")).alias("headers")))
