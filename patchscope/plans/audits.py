"""Data quality: what scan imports drop, and where the inventories disagree."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.operators import scans as sc
from patchscope.operators import sheets as sh
from patchscope.plans import inventory as pinv
from patchscope.plans import sql_parts as _q
from patchscope.session import work_dir
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table

REASONS = ["header", "asset", "qid"]


def quarantine_scan_rows(spark, data_dir, target_root=None):
    """Set aside the scan rows that an import drops; per file, its valid rows and those dropped for each reason.

    The table ``quarantine`` holds every dropped row once, unchanged, with its
    reason. Rows of a file that was received again count as copies only.
    """
    scans = read_table(spark, data_dir, "scan_rows").withColumn("reason", sc.rejection(F.col("sheet")))
    dropped = scans.where("reason is not null").dropDuplicates(["file", "row_no"])
    vs.change_tables(spark, target_root or work_dir(spark, "quarantine"), {"quarantine": (dropped, ["reason"])}, vs.WHOLE)
    rows = scans.groupBy("file", "row_no", "reason").agg(F.count(F.lit(1)).alias("n"))
    return rows.groupBy("file").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("n") - 1).alias("copies"), F.count_if(F.col("reason").isNull()).alias("valid"),
        *[F.coalesce(F.count_if(F.col("reason") == reason), F.lit(0)).alias(reason) for reason in REASONS])


def _named(rows: DataFrame, source: str, column: str, environment: str | None = None) -> DataFrame:
    """Rows of a source per host name and environment."""
    env = F.lit(None).cast("string") if environment is None else F.nullif(environment, F.lit(""))
    return (rows.where(F.col(column) != "").groupBy(F.lower(column).alias("host_key"), env.alias("environment"))
            .agg(F.count(F.lit(1)).alias("n")).withColumn("source", F.lit(source)))


def reconcile_inventories(spark, data_dir):
    """For every host name, how often each inventory and the scans hold it, and how many environments they give it."""
    scans = sc.valid_source_rows(read_table(spark, data_dir, "scan_rows"))
    sources = [_named(pinv.full_cmdb(spark, data_dir), "cmdb_full", "hostname", "environment"),
               _named(pinv.servers(spark, data_dir), "servers", "primary_hostname", "environment"),
               _named(pinv.old_cmdb(spark, data_dir), "cmdb", "name", "environment"),
               _named(pinv.tenant_databases(spark, data_dir), "tenant_databases", "name", "environment"),
               _named(pinv.planning(spark, data_dir), "planning", "hostname"),
               _named(scans, "detections", "asset_name")]
    names = ["cmdb_full", "servers", "cmdb", "tenant_databases", "planning", "detections"]
    return reduce(DataFrame.unionByName, sources).groupBy("host_key").agg(
        *[F.sum(F.when(F.col("source") == name, F.col("n")).otherwise(0)).alias(name) for name in names],
        F.count_distinct("environment").alias("environments"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

QUARANTINE_SCAN_ROWS_SQL = f"""WITH {_q.VALID_SCANS}, good AS (SELECT DISTINCT file, row_no FROM valid), kinds AS (
    SELECT s.file, s.row_no, count(*) - 1 AS copies,
           CASE WHEN any_value(g.file) IS NOT NULL THEN 'valid' WHEN any_value(asset_name) = 'Asset Name' THEN 'header'
                WHEN coalesce(any_value(asset_name), '') = '' OR (any_value(sheet) = 'PROCV' AND any_value(asset_name) = '#N/D')
                THEN 'asset' ELSE 'qid' END AS kind
    FROM scan_rows s LEFT JOIN good g USING (file, row_no) GROUP BY s.file, s.row_no)
SELECT file, count(*) AS rows, sum(copies)::BIGINT AS copies, {", ".join(
    f"count(*) FILTER (WHERE kind = '{k}') AS {k}" for k in ["valid", *REASONS])} FROM kinds GROUP BY file"""

_NAMES = [("cmdb_full", "cmdb", "hostname", "environment"), ("servers", "servers", "primary_hostname", "environment"),
          ("cmdb", "old", "name", "environment"), ("tenant_databases", "tenant", "name", "environment"),
          ("planning", "plan", "hostname", "NULL"), ("detections", "det", "asset_name", "NULL")]
RECONCILE_INVENTORIES_SQL = f"""WITH {_q.VALID_SCANS}, {_q.DETECTIONS}, {_q.CMDB_FULL}, {_q.SERVERS}, {_q.OLD_CMDB},
plan AS ({_q.sheet_layout(sh.PLANNING_SHEET, sh.PLANNING_COLUMNS)}), tenant AS ({_q.sheet_layout(sh.TENANT_DB_SHEET, sh.TENANT_DB_COLUMNS)}),
names AS ({" UNION ALL ".join(f"SELECT '{s}' AS source, lower({n}) AS host_key, {e} AS environment FROM {t} WHERE {n} <> ''" for s, t, n, e in _NAMES)})
SELECT host_key, {", ".join(f"count(*) FILTER (WHERE source = '{s}') AS {s}" for s, *_ in _NAMES)},
       count(DISTINCT environment) FILTER (WHERE environment <> '') AS environments
FROM names GROUP BY host_key"""
