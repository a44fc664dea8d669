"""Per-login scope jobs."""

from __future__ import annotations

from pyspark.sql import functions as F

from patchscope.operators import findings as fd
from patchscope.operators import scans as sc
from patchscope.operators import scope as sp
from patchscope.plans import sql_parts as _q
from patchscope.plans.findings import catalog
from patchscope.plans.inventory import full_cmdb
from patchscope.sources.tables import read_table


def filter_tenant_scope(spark, data_dir, requested=""):
    """The CMDB rows each login may see under its tenant restriction."""
    scopes = sp.user_scopes(read_table(spark, data_dir, "user_scopes"), requested)
    return sp.scoped_rows(scopes, full_cmdb(spark, data_dir)).select(
        "file", "username", "effective_client", "source_sheet", "row_no", "client", "hostname")


def scoped_hosts(full):
    """Last-wins host rows per scope: deduplication happens after scoping."""
    expanded = sp.expand_scopes(full).where(F.col("hostname") != "")
    last = F.max(F.struct("file", "sheet_rank", "row_no", "client", "db_type", "status", "environment")).alias("last")
    return (expanded.groupBy("scope_key", F.lower("hostname").alias("host_key")).agg(last)
            .select("scope_key", "host_key", "last.client", "last.db_type", F.col("last.status").alias("status"),
                    "last.environment"))


def findings_by_user_scope(spark, data_dir):
    """Vulnerable hosts and critical findings visible to each login, in one pass.

    Detections join the per-scope host rows (each host appears under the
    all-tenant scope and its own tenant) once they are counted per host; the
    logins then pick their scope's figures by an equi-join.
    """
    det = sc.detection_counts(read_table(spark, data_dir, "scan_rows"))
    cat = catalog(spark, data_dir).select("qid", "severity")
    hosts = scoped_hosts(full_cmdb(spark, data_dir)).select("scope_key", "host_key")
    found = det.select("qid", F.lower("asset_name").alias("host_key"), "detections").join(cat, "qid")
    critical = F.sum(F.when(fd.is_critical(), F.col("detections")).otherwise(0)).alias("critical")
    per_host = found.groupBy("host_key").agg(critical).join(hosts.distinct(), "host_key")
    per_scope = per_host.groupBy("scope_key").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("critical").cast("bigint").alias("critical"))
    users = sp.user_scopes(read_table(spark, data_dir, "user_scopes"))
    return (users.join(per_scope, "scope_key", "left")
            .select("username", "effective_client", F.coalesce("hosts", F.lit(0)).cast("bigint").alias("hosts"),
                    F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical")))




# --- reference SQL (DuckDB) -------------------------------------------------------------

_EFFECTIVE = """CASE WHEN client_restriction IS NOT NULL AND client_restriction NOT IN ('', 'none')
                     THEN client_restriction ELSE '' END"""

FILTER_TENANT_SCOPE_SQL = f"""WITH {_q.CMDB_FULL},
u AS (SELECT username, {_EFFECTIVE} AS eff FROM user_scopes)
SELECT c.file, u.username, u.eff AS effective_client, c.source_sheet, c.row_no, c.client, c.hostname
FROM u JOIN cmdb c ON u.eff IN ('', 'none', 'Todos') OR c.client = u.eff"""

FINDINGS_BY_USER_SCOPE_SQL = f"""WITH {_q.VALID_SCANS}, {_q.DETECTIONS}, {_q.FIRST_DEFINITIONS}, {_q.CATALOG},
{_q.CMDB_FULL},
u AS (SELECT username, {_EFFECTIVE} AS eff FROM user_scopes),
scoped AS (
    SELECT u.username, u.eff, c.* FROM u JOIN cmdb c ON u.eff IN ('', 'none', 'Todos') OR c.client = u.eff),
hosts AS (
    SELECT * FROM (SELECT *, lower(hostname) AS host_key, row_number() OVER (
        PARTITION BY username, lower(hostname) ORDER BY file DESC, sheet_rank DESC, row_no DESC) AS rn
        FROM scoped WHERE hostname <> '') WHERE rn = 1),
f AS (SELECT h.username, h.host_key, c.severity FROM det d JOIN catalog c USING (qid)
      JOIN hosts h ON lower(d.asset_name) = h.host_key)
SELECT u.username, u.eff AS effective_client, count(DISTINCT f.host_key) AS hosts,
       CAST(count(f.severity) FILTER (WHERE f.severity IN ('4', '5')) AS BIGINT) AS critical
FROM u LEFT JOIN f USING (username) GROUP BY u.username, u.eff"""
