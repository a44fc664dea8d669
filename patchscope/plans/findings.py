"""Vulnerability findings jobs: detections, catalog, findings and their statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions.dates import parse_sheet_datetime
from patchscope.operators import cmdb as cm
from patchscope.operators import findings as fd
from patchscope.operators import scans as sc
from patchscope.plans import sql_parts as _q
from patchscope.session import checkpoint_root
from patchscope.sources.tables import read_table


def _scans(spark, data_dir):
    return read_table(spark, data_dir, "scan_rows")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held vulnerability catalog extended with first-seen definitions of unseen qids."""
    return sc.merge_catalog(read_table(spark, data_dir, "vuln_defs"), _scans(spark, data_dir))


def hosts(spark: SparkSession, data_dir: str, client: str | None = None) -> DataFrame:
    """One CMDB row per host (last loaded), after tenant scoping."""
    full = cm.cmdb_full(read_table(spark, data_dir, "cmdb_rows"))
    return cm.dedupe_hosts_last_wins(cm.scope_client(full, client))


def findings(spark: SparkSession, data_dir: str, client: str | None = None,
             squad: str | None = None) -> DataFrame:
    """Catalogued detections on known hosts, with CMDB fields and squad."""
    det = sc.detections(_scans(spark, data_dir))
    f = fd.findings(det, catalog(spark, data_dir), hosts(spark, data_dir, client))
    return fd.filter_squad(f, squad)


def summary(spark, data_dir, client=None, squad=None, ordered=False) -> DataFrame:
    """The per-host, per-severity, per-squad summary every statistic reads; ``ordered`` adds each first finding."""
    counts = sc.detection_counts(_scans(spark, data_dir), ordered)
    f = fd.findings(counts, catalog(spark, data_dir), hosts(spark, data_dir, client))
    return fd.summarize(fd.filter_squad(f, squad))


# --- scan loading -----------------------------------------------------------

def filter_scan_rows(spark, data_dir):
    """Valid scan rows with their integer qid."""
    return sc.valid_scan_rows(_scans(spark, data_dir)).select(
        "file", "row_no", "asset_name", "qid", "qid_value")


def dedupe_catalog_first_wins(spark, data_dir):
    """The first valid scan row's definition of every qid."""
    return sc.first_definitions(_scans(spark, data_dir)).select(
        "qid", "file", "row_no", "title", "severity", "solution")


def merge_catalog_new_qids(spark, data_dir):
    """The extended catalog, computed without writing it."""
    return catalog(spark, data_dir)


def detections(spark, data_dir):
    """Every valid scan row occurrence as an active detection."""
    return sc.detections(_scans(spark, data_dir))


def _sheet_detections(spark, data_dir, sheet):
    return (detections(spark, data_dir).where(F.col("sheet") == sheet)
            .select("file", "row_no", "qid", "asset_name", "severity", "title", "detection_age", "source"))


def load_scan_demands(spark, data_dir):
    """Detections of the second tenant's scan sheet."""
    return _sheet_detections(spark, data_dir, "DEMANDAS PM")


def load_scan_lookup(spark, data_dir):
    """Detections of the first tenant's lookup scan sheet."""
    return _sheet_detections(spark, data_dir, sc.LOOKUP_SHEET)


def classify_squad(spark, data_dir):
    """The owning squad of every catalogued vulnerability."""
    return fd.classified_catalog(catalog(spark, data_dir)).select("qid", "title", "squad")


def join_detection_catalog(spark, data_dir):
    """Every detection with title, severity and solution from the catalog."""
    det = sc.detections(_scans(spark, data_dir))
    return sc.catalog_detections(det, catalog(spark, data_dir)).select(
        "file", "row_no", "qid", "asset_name", "title", "severity", "solution")


def dedupe_hosts_last_wins(spark, data_dir, client=None):
    """The last loaded CMDB row per lower-cased hostname."""
    return hosts(spark, data_dir, client).select(
        "file", "host_key", "source_sheet", "row_no", "client", "db_type", "status", "environment")


def join_findings_hosts(spark, data_dir, client=None):
    """All findings with their CMDB and squad fields."""
    return findings(spark, data_dir, client).select(
        "file", "row_no", "qid", "asset_name", "host_key", "environment", "title", "severity",
        "client", "db_type", "cmdb_status", "cmdb_environment", "squad")


def filter_findings_by_squad(spark, data_dir, squad=fd.ALL_SQUADS):
    """Findings of one squad (all for Todas)."""
    return findings(spark, data_dir, None, squad).select(
        "file", "row_no", "qid", "host_key", "severity", "squad")


def search_findings(spark, data_dir, term=""):
    """Findings containing the term in any shown field."""
    return fd.search_findings(findings(spark, data_dir), term).select(
        "file", "row_no", "qid", "asset_name", "title", "squad")


# --- statistics ---------------------------------------------------------------

def vulnerable_host_count(spark, data_dir, client=None, squad=None):
    """Distinct hosts with at least one finding."""
    return fd.host_count(summary(spark, data_dir, client, squad))


def approx_vulnerable_host_count(spark, data_dir, client=None, squad=None, rsd=0.01):
    """HyperLogLog++ estimate of the distinct vulnerable hosts.

    The sketch merges partial states from every partition, so its value does
    not depend on how the input is partitioned; a relative standard deviation
    of 1% keeps the estimate well inside 5% of the exact count.
    """
    counts = sc.detection_counts(_scans(spark, data_dir))  # a host and qid once, however often it was reported
    f = fd.filter_squad(fd.findings(counts, catalog(spark, data_dir), hosts(spark, data_dir, client)), squad)
    return f.agg(F.approx_count_distinct("host_key", rsd).cast("double").alias("hosts_estimate"))


def findings_by_severity(spark, data_dir, client=None, squad=None):
    """Finding count per catalog severity, descending text order."""
    return fd.by_severity(summary(spark, data_dir, client, squad))


def findings_by_squad(spark, data_dir, client=None, squad=None):
    """Finding count per squad, largest first."""
    return fd.by_squad(summary(spark, data_dir, client, squad))


def critical_exposure(spark, data_dir, client=None, squad=None):
    """Number of findings of severity 4 or 5."""
    return fd.critical_count(summary(spark, data_dir, client, squad))


def severity_profile(spark, data_dir, client=None, squad=None):
    """Each severity's count as a share of the largest, with a short label."""
    return fd.severity_profile(findings_by_severity(spark, data_dir, client, squad))


def top_vulnerable_hosts(spark, data_dir, client=None, squad=None, k=10):
    """The k hosts with most critical findings."""
    return fd.top_hosts(summary(spark, data_dir, client, squad, ordered=True), k)


def top_risk_environment(spark, data_dir, client=None, squad=None, k=10):
    """The environment with most critical findings among the top hosts."""
    return fd.top_risk_environment(spark, top_vulnerable_hosts(spark, data_dir, client, squad, k))


def list_findings(spark, data_dir, client=None, squad=None, limit=500):
    """The first findings by severity rank, host and load order."""
    return fd.list_findings(findings(spark, data_dir, client, squad), limit).select(
        "position", "file", "row_no", "qid", "asset_name", "severity", "title", "client",
        "db_type", "cmdb_status", "squad")


def vulnerability_stats_report(spark, data_dir, client=None, squad=None, k=10):
    """All findings statistics from one pass, long form (section, name, cnt).

    The per-host summary is computed once and checkpointed to the session's
    checkpoint folder (it is small: hosts × severities × squads); every section
    is then a tiny aggregate over it, and the detections are scanned and
    joined only once.
    """
    checkpoint_root(spark)
    s = summary(spark, data_dir, client, squad, ordered=True).checkpoint(eager=True)
    empty = F.lit("")
    parts = [
        fd.host_count(s).select(F.lit("hosts").alias("section"), empty.alias("name"), F.col("hosts").alias("cnt")),
        fd.by_severity(s).select(F.lit("severity"), F.col("severity"), F.col("cnt")),
        fd.by_squad(s).select(F.lit("squad"), F.col("squad"), F.col("cnt")),
        fd.critical_count(s).select(F.lit("critical"), empty, F.col("critical")),
        fd.top_hosts(s, k).select(F.lit("top"), F.col("host_key"), F.col("count")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.union(p.toDF("section", "name", "cnt"))
    return out.select("section", "name", F.col("cnt").cast("bigint").alias("cnt"))


def stale_detections(spark, data_dir):
    """Vulnerabilities last detected before the day of their tenant's newest scan: they left the reports.

    Detections are reduced to one row for each host and qid before anything is joined.
    """
    scans = read_table(spark, data_dir, "scan_rows")
    source = sc.scan_source(F.col("sheet"))
    day = F.try_to_date(F.regexp_extract("file", "^scan_[^_]*_([0-9]{4}-[0-9]{2}-[0-9]{2})_", 1), "yyyy-MM-dd")
    newest = scans.groupBy(source.alias("source")).agg(F.max(day).alias("newest_scan"))  # a row for each tenant
    last = (sc.valid_scan_rows(scans).groupBy(source.alias("source"), F.lower("asset_name").alias("host_key"), F.col("qid_value").alias("qid"))
            .agg(F.max(parse_sheet_datetime("last_detected")).alias("last_detected")))
    return (last.join(F.broadcast(newest.where("source is not null")), "source")
            .where(F.col("last_detected").cast("date") < F.col("newest_scan"))
            .select("source", "host_key", "qid", "last_detected", "newest_scan"))


# --- reference SQL (DuckDB) -------------------------------------------------------------

FILTER_SCAN_ROWS_SQL = f"""WITH {_q.VALID_SCANS}
SELECT file, row_no, asset_name, qid, qid_value FROM valid"""

MERGE_CATALOG_NEW_QIDS_SQL = f"""WITH {_q.VALID_SCANS}, {_q.FIRST_DEFINITIONS}, {_q.CATALOG}
SELECT qid, title, severity, threat, solution, category, new FROM catalog"""

JOIN_FINDINGS_HOSTS_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT file, row_no, qid, asset_name, host_key, environment, title, severity, client, db_type,
       cmdb_status, cmdb_environment, squad FROM findings"""

VULNERABLE_HOST_COUNT_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT count(DISTINCT host_key) AS hosts FROM findings"""

FINDINGS_BY_SEVERITY_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT severity, CAST(count(*) AS BIGINT) AS cnt FROM findings GROUP BY severity ORDER BY severity DESC"""

FINDINGS_BY_SQUAD_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT squad, CAST(count(*) AS BIGINT) AS cnt FROM findings GROUP BY squad ORDER BY cnt DESC, squad"""

CRITICAL_EXPOSURE_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT CAST(count(*) FILTER (WHERE severity IN ('4', '5')) AS BIGINT) AS critical FROM findings"""

TOP_VULNERABLE_HOSTS_SQL = f"""WITH {_q.FINDINGS_CHAIN},
crit AS (
    SELECT *, row_number() OVER (PARTITION BY host_key ORDER BY received_at, file, row_no) AS rn,
           count(*) OVER (PARTITION BY host_key) AS n
    FROM findings WHERE severity IN ('4', '5')
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, received_at, file, row_no) AS INTEGER) AS rank,
       host_key, asset_name, db_type, cmdb_environment AS environment, squad, CAST(n AS BIGINT) AS count
FROM crit WHERE rn = 1 ORDER BY n DESC, received_at, file, row_no LIMIT 10"""

LIST_FINDINGS_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT CAST(row_number() OVER w AS INTEGER) AS position, file, row_no, qid, asset_name, severity, title,
       client, db_type, cmdb_status, squad
FROM findings
WINDOW w AS (ORDER BY CASE severity WHEN '5' THEN 1 WHEN '4' THEN 2 WHEN '3' THEN 3 ELSE 4 END,
             host_key, received_at, file, row_no)
QUALIFY position <= 500"""

DEDUPE_HOSTS_LAST_WINS_SQL = f"""WITH {_q.CMDB_FULL}, {_q.HOSTS}
SELECT file, host_key, source_sheet, row_no, client, db_type, status, environment FROM hosts"""

LOAD_SCAN_DEMANDS_SQL = f"""WITH {_q.VALID_SCANS}
SELECT file, row_no, qid_value AS qid, asset_name, coalesce(severity, '') AS severity, coalesce(title, '') AS title,
       coalesce(TRY_CAST(CASE WHEN regexp_full_match({_q.strip('detection_age')}, '[+-]?[0-9]+')
                              THEN {_q.strip('detection_age')} END AS INTEGER), 0) AS detection_age,
       'PagoNxt' AS source
FROM valid WHERE sheet = 'DEMANDAS PM'"""

SEVERITY_PROFILE_SQL = f"""WITH {_q.FINDINGS_CHAIN},
s AS (SELECT severity, count(*) AS cnt FROM findings GROUP BY severity)
SELECT severity, cnt, greatest(cnt::DOUBLE / max(cnt) OVER () * 100, 5.0) AS pct,
       CASE severity WHEN '5' THEN 'URG' WHEN '4' THEN 'CRIT' WHEN '3' THEN 'HIGH' WHEN '2' THEN 'MED'
                     WHEN '1' THEN 'INF' ELSE 'S' || severity END AS label
FROM s"""

TOP_RISK_ENVIRONMENT_SQL = f"""WITH {_q.FINDINGS_CHAIN},
crit AS (
    SELECT *, row_number() OVER (PARTITION BY host_key ORDER BY received_at, file, row_no) AS rn,
           count(*) OVER (PARTITION BY host_key) AS n
    FROM findings WHERE severity IN ('4', '5')),
top AS (
    SELECT row_number() OVER (ORDER BY n DESC, received_at, file, row_no) AS rank, cmdb_environment AS env, n
    FROM crit WHERE rn = 1 ORDER BY n DESC, received_at, file, row_no LIMIT 10),
env AS (SELECT env, sum(n) AS total, min(rank) AS best FROM top WHERE coalesce(env, '') <> '' GROUP BY env),
pick AS (SELECT env AS environment, CAST(total AS BIGINT) AS total, 0 AS fb, best FROM env
         UNION ALL SELECT 'NOT FOUND', 0, 1, 0)
SELECT environment, total FROM pick ORDER BY fb, total DESC, best LIMIT 1"""

CLASSIFY_SQUAD_SQL = f"""WITH {_q.VALID_SCANS}, {_q.FIRST_DEFINITIONS}, {_q.CATALOG}
SELECT qid, title, {_q.squad('title')} AS squad FROM catalog"""

DEDUPE_CATALOG_FIRST_WINS_SQL = f"""WITH {_q.VALID_SCANS}, {_q.FIRST_DEFINITIONS}
SELECT qid, file, row_no, title, severity, solution FROM firsts"""

JOIN_DETECTION_CATALOG_SQL = f"""WITH {_q.VALID_SCANS}, {_q.DETECTIONS}, {_q.FIRST_DEFINITIONS}, {_q.CATALOG}
SELECT d.file, d.row_no, d.qid, d.asset_name, c.title, c.severity, c.solution FROM det d JOIN catalog c USING (qid)"""

FILTER_FINDINGS_BY_SQUAD_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT file, row_no, qid, host_key, severity, squad FROM findings"""

SEARCH_FINDINGS_SQL = f"""WITH {_q.FINDINGS_CHAIN}
SELECT file, row_no, qid, asset_name, title, squad FROM findings"""

LOAD_SCAN_LOOKUP_SQL = LOAD_SCAN_DEMANDS_SQL.replace("'PagoNxt' AS source", "'GetNet' AS source").replace(
    "WHERE sheet = 'DEMANDAS PM'", "WHERE sheet = 'PROCV'")

APPEND_DETECTIONS_SQL = f"""WITH {_q.VALID_SCANS}
SELECT file, row_no, qid_value AS qid, coalesce(asset_name, '') AS asset_name, coalesce(asset_ip, '') AS asset_ip,
       coalesce(environment, '') AS environment, 'Active' AS status, coalesce(first_detected, '') AS first_detected,
       coalesce(last_detected, '') AS last_detected,
       coalesce(TRY_CAST(CASE WHEN regexp_full_match({_q.strip('detection_age')}, '[+-]?[0-9]+')
                              THEN {_q.strip('detection_age')} END AS INTEGER), 0) AS detection_age,
       CASE sheet WHEN 'PROCV' THEN 'GetNet' ELSE 'PagoNxt' END AS source
FROM valid WHERE sheet IN ('PROCV', 'DEMANDAS PM')"""

VULNERABILITY_STATS_REPORT_SQL = f"""WITH {_q.FINDINGS_CHAIN},
crit AS (
    SELECT *, row_number() OVER (PARTITION BY host_key ORDER BY received_at, file, row_no) AS rn,
           count(*) OVER (PARTITION BY host_key) AS n
    FROM findings WHERE severity IN ('4', '5')),
top AS (SELECT host_key, n FROM crit WHERE rn = 1 ORDER BY n DESC, received_at, file, row_no LIMIT 10)
SELECT 'hosts' AS section, '' AS name, count(DISTINCT host_key) AS cnt FROM findings
UNION ALL SELECT 'severity', severity, count(*) FROM findings GROUP BY severity
UNION ALL SELECT 'squad', squad, count(*) FROM findings GROUP BY squad
UNION ALL SELECT 'critical', '', count(*) FILTER (WHERE severity IN ('4', '5')) FROM findings
UNION ALL SELECT 'top', host_key, n FROM top"""
