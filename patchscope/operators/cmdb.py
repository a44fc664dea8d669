"""Full CMDB of both regions: database hosts with tenant, type and status.

Each regional sheet names its tenant. Only rows whose type cell describes a
database host load; text is stripped, the type and status are normalised.
Repeated hosts stay separate rows; consumers that need one row per host use
``dedupe_hosts_last_wins`` after scoping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.functions.rules import is_database_host, normalize_cmdb_status, normalize_db_type
from patchscope.functions.text import clean

BRAZIL_SHEET = "CMDB Geral GETNET Brasil"
LATAM_SHEET = "CMDB Geral LATAM"
# Regional CMDB sheet → tenant, in load order (Brazil first).
CMDB_SHEET_TENANTS = {BRAZIL_SHEET: "GetNet", LATAM_SHEET: "PagoNxt"}
ALL_TENANTS = ("", "none", "Todos")
# Changes and table totals know no tenant group: there, "Todos" is a client like any other.
NO_TENANT = ("", "none")

CMDB_TEXT_COLUMNS = [
    "hostname", "contingency", "db_type", "db_version", "zone", "country", "status", "server_type",
    "environment", "os", "responsible_team", "manager", "primary_contact", "system_product",
    "function", "description", "validation_contact", "team_email", "shutdown_procedure",
    "affinity", "week_month", "application_day", "start_time", "end_time", "importance_level",
    "criticality", "scope_pci", "scope_sox", "scope_pagonxt", "ip_service", "ip_backup", "ip_branca",
]


def sheet_rank(sheet_col="sheet"):
    """Position of a regional sheet in load order."""
    expr = None
    for i, name in enumerate(CMDB_SHEET_TENANTS):
        cond = F.col(sheet_col) == name
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr.otherwise(F.lit(len(CMDB_SHEET_TENANTS)))


def sheet_tenant(sheet_col="sheet"):
    expr = None
    for name, tenant in CMDB_SHEET_TENANTS.items():
        cond = F.col(sheet_col) == name
        expr = F.when(cond, F.lit(tenant)) if expr is None else expr.when(cond, F.lit(tenant))
    return expr


def database_hosts(cmdb_rows: DataFrame) -> DataFrame:
    """Rows whose type cell describes a database host; ``db_type`` normalised."""
    return (cmdb_rows.where(is_database_host("db_type"))
            .withColumn("db_type", normalize_db_type("db_type")))


def cmdb_full(cmdb_rows: DataFrame) -> DataFrame:
    """The full CMDB table: one row per database-host row of a regional sheet."""
    rows = cmdb_rows.where(F.col("sheet").isin(*CMDB_SHEET_TENANTS) & is_database_host("db_type"))
    brazil = F.col("sheet") == BRAZIL_SHEET
    cols = []
    for c in CMDB_TEXT_COLUMNS:
        if c == "db_type":
            cols.append(normalize_db_type(c).alias(c))
        elif c == "status":
            cols.append(normalize_cmdb_status(c).alias(c))
        elif c in ("zone", "country"):
            cols.append(F.when(~brazil, clean(c)).alias(c))
        else:
            cols.append(clean(c).alias(c))
    return rows.select(
        "file", F.col("sheet").alias("source_sheet"), "row_no",
        sheet_tenant().alias("client"), *cols,
        sheet_rank().alias("sheet_rank"),
    )


def region_rows(full: DataFrame, sheet: str) -> DataFrame:
    return full.where(F.col("source_sheet") == sheet)


def scope_client(df: DataFrame, client: str | None, column: str = "client",
                 everything: tuple[str, ...] = ALL_TENANTS) -> DataFrame:
    """Rows of one tenant; null or a value of ``everything`` keeps all."""
    if client is None or client in everything:
        return df
    return df.where(F.col(column) == F.lit(client))


def dedupe_hosts_last_wins(full: DataFrame, more: tuple[str, ...] = ()) -> DataFrame:
    """One row per lower-cased non-empty hostname: the last in load order, with the columns of ``more`` too.

    Load order is file, Brazil before LATAM, row number. The maximum of a struct
    led by that order picks the winner in one hash aggregation.
    """
    last = F.max(F.struct("file", "sheet_rank", "row_no", "source_sheet", "client", "db_type",
                          "status", "environment", "hostname", *more)).alias("last")
    return (full.where(F.col("hostname") != "")
            .groupBy(F.lower("hostname").alias("host_key"))
            .agg(last)
            .select("last.file", "host_key", "last.source_sheet", "last.row_no", "last.client",
                    "last.db_type", "last.status", "last.environment", "last.hostname",
                    "last.sheet_rank", *[f"last.{c}" for c in more]))


