"""Oracle server inventory: cleaned rows with topology and patch level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.functions.text import clean, is_blank

SERVER_SHEET = "GetNet - Oracle Databases"
SERVER_COLUMNS = [
    "environment", "primary_hostname", "standby_hostname", "psu_version", "email_sent", "alignment",
    "ggs_version", "primary_contact", "responsible_team", "system_product", "application_day",
    "start_time", "end_time", "observation",
]
# A row is blank when these leading cells are all NULL or ''.
SERVER_KEY_CELLS = SERVER_COLUMNS[:5]
# Standby cells meaning "no standby" (exact text after stripping).
NO_STANDBY = ["", "N/A", "None"]
REPLICATION_MARK = "(G)"
DISCONTINUED = "descontinuado"


def clean_patch_level(psu):
    p = clean(psu)
    return F.when(F.lower(p) == DISCONTINUED, F.lit("")).otherwise(p)


def clean_server_text(server_rows: DataFrame) -> DataFrame:
    """Every text cell stripped of Unicode white space, NULL as ''; no row dropped."""
    return server_rows.select("file", "sheet", "row_no", *[clean(c).alias(c) for c in SERVER_COLUMNS])


def topology(primary, standby):
    """(has_standby, total_servers, has_ggs) for stripped primary and standby names."""
    has_standby = F.when(standby.isin(*NO_STANDBY), F.lit(0)).otherwise(F.lit(1))
    has_ggs = F.when(primary.contains(REPLICATION_MARK) | standby.contains(REPLICATION_MARK),
                     F.lit(1)).otherwise(F.lit(0))
    return has_standby, has_standby + 1, has_ggs


def load_servers(server_rows: DataFrame) -> DataFrame:
    """The servers table: non-blank inventory rows, cleaned, with derived topology."""
    blank = reduce(lambda a, b: a & b, [is_blank(c) for c in SERVER_KEY_CELLS])
    rows = server_rows.where((F.col("sheet") == SERVER_SHEET) & ~blank)
    cleaned = rows.select("file", "row_no", *[
        (clean_patch_level(c) if c == "psu_version" else clean(c)).alias(c) for c in SERVER_COLUMNS])
    has_standby, total, has_ggs = topology(F.col("primary_hostname"), F.col("standby_hostname"))
    return cleaned.select("*", total.cast("int").alias("total_servers"),
                          has_standby.cast("int").alias("has_standby"), has_ggs.cast("int").alias("has_ggs"))
