"""How vulnerabilities come and go from scan to scan, and who still has to fix them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchscope.functions.dates import parse_sheet_datetime
from patchscope.functions.rules import classify_status
from patchscope.operators import cmdb as cm
from patchscope.operators import findings as fd
from patchscope.operators import scans as sc
from patchscope.operators import schedule as sd
from patchscope.operators.changes import CHANGE_KEY
from patchscope.plans import changes as pch
from patchscope.plans import findings as pf
from patchscope.plans import planning as pp
from patchscope.plans import sql_parts as _q
from patchscope.session import work_dir
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table

GROUP = ["source", "host_key", "qid"]


def _scan_days(scans: DataFrame) -> DataFrame:
    """The dates on which each source was scanned: one row per scan."""
    days = scans.select(sc.scan_source(F.col("sheet")).alias("source"), "file").distinct()
    return days.select("source", sc.scan_day("file").alias("scan_date")).distinct().where("source is not null and scan_date is not null")


def _seen(scans: DataFrame) -> DataFrame:
    """Each vulnerability of each scan once, however many files and spellings report it."""
    return (sc.valid_source_rows(scans)
            .select(sc.scan_source(F.col("sheet")).alias("source"), sc.scan_day("file").alias("scan_date"),
                    F.lower("asset_name").alias("host_key"), F.col("qid_value").alias("qid"))
            .where("scan_date is not null").distinct())


def vulnerability_trend(spark, data_dir):
    """Scan by scan, how many vulnerabilities are new, back again, still there or gone."""
    scans = read_table(spark, data_dir, "scan_rows")
    # One row per scan of a source, so the windows over scans stay small.
    days = _scan_days(scans).withColumn("nth", F.row_number().over(Window.partitionBy("source").orderBy("scan_date")))
    before = F.lag("nth").over(Window.partitionBy(*GROUP).orderBy("nth"))
    seen = _seen(scans).join(days, ["source", "scan_date"]).withColumn("before", before)
    counts = seen.groupBy("source", "nth").agg(
        F.count(F.lit(1)).alias("detected"), F.count_if(F.col("before").isNull()).alias("appeared"),
        F.count_if(F.col("before") < F.col("nth") - 1).alias("returned"), F.count_if(F.col("before") == F.col("nth") - 1).alias("persisted"))
    counts = days.join(counts, ["source", "nth"], "left").fillna(0)
    earlier = F.lag("detected", 1, 0).over(Window.partitionBy("source").orderBy("nth"))
    return counts.select("source", "scan_date", "detected", "appeared", "returned", "persisted", (earlier - F.col("persisted")).alias("cleared"))


def reported_findings(spark, data_dir) -> DataFrame:
    """Each vulnerability of a known host once per source, with ``first_detected``, ``last_detected`` and whether it is ``gone``.

    Gone means that it was last detected before the day of its source's newest
    scan. Detections are reduced to one row before anything is joined.
    """
    scans = read_table(spark, data_dir, "scan_rows")
    found = (sc.valid_source_rows(scans)
             .groupBy(sc.scan_source(F.col("sheet")).alias("source"), F.lower("asset_name").alias("host_key"), F.col("qid_value").alias("qid"))
             .agg(F.min(parse_sheet_datetime("first_detected")).alias("first_detected"),
                  F.max(parse_sheet_datetime("last_detected")).alias("last_detected")))
    gone = pf.stale_detections(spark, data_dir).select(*GROUP, F.lit(True).alias("gone"))
    catalog = fd.classified_catalog(pf.catalog(spark, data_dir)).select("qid", "title", "severity", "squad")
    hosts = cm.dedupe_hosts_last_wins(cm.cmdb_full(read_table(spark, data_dir, "cmdb_rows")), ("responsible_team",))
    return (found.join(catalog, "qid").join(hosts.select("host_key", F.col("responsible_team").alias("team")), "host_key")
            .join(gone, GROUP, "left").withColumn("gone", F.coalesce("gone", F.lit(False))))


def remediation_times(spark, data_dir):
    """Per squad and severity, the findings that disappeared, those still open, and how many days the former had lasted."""
    days = F.when(F.col("gone"), F.datediff("last_detected", "first_detected"))
    return reported_findings(spark, data_dir).groupBy("squad", "severity").agg(
        F.count_if("gone").alias("gone"), F.count_if(~F.col("gone")).alias("open"), F.median(days).cast("double").alias("median_days"))


def publish_team_worklists(spark, data_dir, target_root=None):
    """Write one worklist per responsible team with what is still open on its hosts; all of them.

    The lists lie under ``worklists``, one folder each, and replace those of an earlier run.
    """
    still = reported_findings(spark, data_dir).where(~F.col("gone")).select(
        "team", *GROUP, "severity", "title", "squad", "first_detected")
    root = target_root or work_dir(spark, "worklists")
    # An empty partition value would read back as NULL, so folders have a name of their own.
    lists = still.withColumn("worklist", F.concat(F.lit("team "), "team"))
    return vs.change_tables(spark, root, {"worklists": (lists, ["worklist"])}, vs.WHOLE)["worklists"].drop("worklist")


def measure_change_effect(spark, data_dir):
    """For each closed change and host it names, the vulnerabilities cleared, remaining and new from the scan before to the one after."""
    scans = read_table(spark, data_dir, "scan_rows")
    changes = pch.changes(spark, data_dir).where(classify_status("status") == "encerrada")
    changes = changes.withColumns({"first": parse_sheet_datetime("start_date"), "last": parse_sheet_datetime("end_date")})
    named = sd.with_title_hosts(changes.where("last >= first").select(*CHANGE_KEY, "title", "first", "last"))
    days = _scan_days(scans).groupBy("source").agg(F.collect_set("scan_date").alias("days"))  # a row for each tenant
    sources = F.explode(F.array(*[F.lit(s) for s in sc.SCAN_SHEET_SOURCES.values()]))
    spans = (named.withColumn("source", sources).join(days, "source")
             .withColumn("before_scan", F.array_max(F.filter("days", lambda d: d < F.col("first").cast("date"))))
             .withColumn("after_scan", F.array_min(F.filter("days", lambda d: d > F.col("last").cast("date"))))
             .where("before_scan is not null and after_scan is not null")
             .select(*CHANGE_KEY, "host_key", "source", "before_scan", "after_scan"))
    # Many changes of a host lie between the same two scans, which are compared once.
    between = ["source", "host_key", "before_scan", "after_scan"]
    sides = F.explode(F.array(F.struct(F.lit(True).alias("before"), F.col("before_scan").alias("scan_date")),
                              F.struct(F.lit(False).alias("before"), F.col("after_scan").alias("scan_date"))))
    sides = spans.select(between).distinct().withColumn("side", sides).select(*between, "side.*")
    each = (sides.join(_seen(scans), ["source", "host_key", "scan_date"]).groupBy(*between, "qid")
            .agg(F.bool_or("before").alias("had"), F.bool_or(~F.col("before")).alias("has")))
    effect = each.groupBy(between).agg(
        F.count_if(F.col("had") & ~F.col("has")).alias("cleared"), F.count_if(F.col("had") & F.col("has")).alias("remaining"),
        F.count_if(~F.col("had")).alias("appeared"))
    return spans.join(effect, between).select(*CHANGE_KEY, "host_key", "source", "before_scan", "after_scan", "cleared", "remaining", "appeared")


# --- reference SQL (DuckDB) -------------------------------------------------------------

_DAY = "TRY_CAST(regexp_extract(file, '^scan_.+_([0-9]{4}-[0-9]{2}-[0-9]{2})_[0-9]+[.]xlsx$', 1) AS DATE)"
_SCAN_DAYS = f"""days AS (
    SELECT DISTINCT CASE sheet WHEN 'PROCV' THEN 'GetNet' ELSE 'PagoNxt' END AS source, {_DAY} AS scan_date
    FROM scan_rows WHERE sheet IN ('PROCV', 'DEMANDAS PM') AND {_DAY} IS NOT NULL),
seen AS (SELECT DISTINCT source, {_DAY} AS scan_date, lower(asset_name) AS host_key, qid FROM det WHERE {_DAY} IS NOT NULL)"""

VULNERABILITY_TREND_SQL = f"""WITH {_q.VALID_SCANS}, {_q.DETECTIONS}, {_SCAN_DAYS},
ordered AS (SELECT *, lag(scan_date) OVER (PARTITION BY source ORDER BY scan_date) AS previous FROM days)
SELECT o.source, o.scan_date, count(s.qid) AS detected,
       count(*) FILTER (WHERE s.qid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM seen e WHERE e.source = s.source AND e.host_key = s.host_key
                        AND e.qid = s.qid AND e.scan_date < o.scan_date)) AS appeared,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen e WHERE e.source = s.source AND e.host_key = s.host_key AND e.qid = s.qid
                        AND e.scan_date < o.previous)
                    AND NOT EXISTS (SELECT 1 FROM seen e WHERE e.source = s.source AND e.host_key = s.host_key AND e.qid = s.qid
                        AND e.scan_date = o.previous)) AS returned,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM seen e WHERE e.source = s.source AND e.host_key = s.host_key AND e.qid = s.qid
                        AND e.scan_date = o.previous)) AS persisted,
       (SELECT count(*) FROM seen e WHERE e.source = o.source AND e.scan_date = o.previous AND NOT EXISTS (
            SELECT 1 FROM seen n WHERE n.source = e.source AND n.host_key = e.host_key AND n.qid = e.qid AND n.scan_date = o.scan_date)) AS cleared
FROM ordered o LEFT JOIN seen s ON s.source = o.source AND s.scan_date = o.scan_date
GROUP BY o.source, o.scan_date, o.previous"""


def _moment(c: str) -> str:
    return (f"CASE WHEN regexp_full_match({_q.strip(c)}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
            f"THEN TRY_STRPTIME({_q.strip(c)}, '%Y-%m-%d %H:%M:%S') END")


_REPORTED = f"""newest AS (SELECT CASE sheet WHEN 'PROCV' THEN 'GetNet' ELSE 'PagoNxt' END AS source, max({_DAY}) AS day
            FROM scan_rows WHERE sheet IN ('PROCV', 'DEMANDAS PM') GROUP BY 1),
teams AS (SELECT h.host_key, {_q.clean('r.responsible_team')} AS team FROM hosts h JOIN cmdb_rows r
          ON r.file = h.file AND r.sheet = h.source_sheet AND r.row_no = h.row_no),
reported AS (
    SELECT f.source, f.host_key, f.qid, any_value(f.severity) AS severity, any_value(f.title) AS title, any_value(f.squad) AS squad,
           min({_moment('v.first_detected')}) AS first_detected, max({_moment('v.last_detected')}) AS last_detected
    FROM findings f JOIN (SELECT DISTINCT file, row_no, first_detected, last_detected FROM valid) v USING (file, row_no) GROUP BY ALL),
groups AS (SELECT r.*, coalesce(last_detected::DATE < n.day, false) AS gone FROM reported r JOIN newest n USING (source))"""

REMEDIATION_TIMES_SQL = f"""WITH {_q.FINDINGS_CHAIN}, {_REPORTED}
SELECT squad, severity, count(*) FILTER (WHERE gone) AS gone, count(*) FILTER (WHERE NOT gone) AS open,
       median(date_diff('day', first_detected::DATE, last_detected::DATE)) FILTER (WHERE gone)::DOUBLE AS median_days
FROM groups GROUP BY squad, severity"""

PUBLISH_TEAM_WORKLISTS_SQL = f"""WITH {_q.FINDINGS_CHAIN}, {_REPORTED}
SELECT team, source, host_key, qid, severity, title, squad, first_detected FROM groups JOIN teams USING (host_key) WHERE NOT gone"""

MEASURE_CHANGE_EFFECT_SQL = f"""WITH {_q.VALID_SCANS}, {_q.DETECTIONS}, {_SCAN_DAYS}, {_q.CHANGES},
{pp._TIMED.replace('start_ts < end_ts', 'start_ts <= end_ts')}, {pp._TITLE_HOSTS},
spans AS (
    SELECT n.file, n.sheet, n.row_no, n.host_key, d.source, max(scan_date) FILTER (WHERE scan_date < start_ts::DATE) AS before_scan,
           min(scan_date) FILTER (WHERE scan_date > end_ts::DATE) AS after_scan
    FROM named n CROSS JOIN days d WHERE regexp_matches(ls, 'encerrada|conclu') GROUP BY ALL),
qids AS (
    SELECT p.*, s.qid, bool_or(s.scan_date = before_scan) AS had, bool_or(s.scan_date = after_scan) AS has
    FROM spans p JOIN seen s ON s.source = p.source AND s.host_key = p.host_key AND s.scan_date IN (before_scan, after_scan)
    WHERE before_scan IS NOT NULL AND after_scan IS NOT NULL GROUP BY ALL)
SELECT file, sheet, row_no, host_key, source, before_scan, after_scan, count(*) FILTER (WHERE NOT has) AS cleared,
       count(*) FILTER (WHERE had AND has) AS remaining, count(*) FILTER (WHERE NOT had) AS appeared
FROM qids GROUP BY ALL"""
