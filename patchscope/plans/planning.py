"""Planning changes: look up hosts, find conflicts, servers nobody plans to patch, and changes outside their windows."""

from __future__ import annotations

from pyspark.sql import functions as F

from patchscope.functions.rules import classify_status, is_accepted_patch
from patchscope.functions.text import fold, strip
from patchscope.operators import hosts as hs
from patchscope.operators import schedule as sd
from patchscope.operators.changes import CHANGE_KEY
from patchscope.plans import changes as pch
from patchscope.plans import inventory as pinv
from patchscope.plans import sql_parts as _q
from patchscope.session import work_dir
from patchscope.sinks import tables as tb


def look_up_hosts(spark, data_dir, hosts=None, target_root=None):
    """Each asked host's profile with all changes that mention it, newest first.

    ``hosts`` is a list of names, by default all hosts that submitted forms name.
    Names that match no host are reported under ``_reports``.
    Both the names and the hosts grow with the fleet, so they are merged, not
    sent whole to every task by way of Spark's driver.
    """
    if hosts is None:
        asked = pch.forms(spark, data_dir).select(F.explode(F.split("hosts", ",")).alias("name"))
    else:
        asked = spark.createDataFrame([(name,) for name in hosts], "name string")
    asked = asked.select(F.lower(strip("name")).alias("host_key")).where("host_key <> ''").distinct()
    profiles = pinv.host_profiles(spark, data_dir).join(asked.hint("merge"), "host_key", "left_semi").select(
        "host_key", "source", "environment", "db_type", "status", "oracle_psu")
    root = target_root or work_dir(spark, "host_lookup")
    tb.write_table(profiles, f"{root}/_reports/found_hosts")
    profiles = tb.read_written(spark, f"{root}/_reports/found_hosts", profiles.schema)
    tb.write_table(asked.join(profiles.hint("merge"), "host_key", "left_anti"), f"{root}/_reports/unknown_hosts")
    named = hs.mentions(pch.changes(spark, data_dir), ["title", "observation"], profiles).select(
        "host_key", *CHANGE_KEY, "start_date", "title", F.col("status").alias("change_status"))
    return profiles.join(hs.rank_history(named).hint("merge"), "host_key", "left").select(
        *profiles.columns, *CHANGE_KEY, "start_date", "title", "change_status", "rank")


def find_change_conflicts(spark, data_dir):
    """Pairs of changes that name the same host at overlapping times."""
    return sd.conflicts(sd.with_title_hosts(sd.timed_changes(pch.changes(spark, data_dir))))


def check_maintenance_windows(spark, data_dir):
    """Changes that run, in part at least, outside the weekly windows of a server that they name."""
    changes = sd.with_title_hosts(sd.timed_changes(pch.changes(spark, data_dir)))
    outside = sd.seconds_outside(sd.seconds("start_ts"), sd.seconds("end_ts"), F.col("hours"))
    return (changes.join(sd.open_hours(pinv.servers(spark, data_dir)), "host_key")
            .select(*CHANGE_KEY, "host_key", "start_ts", "end_ts", outside.alias("seconds_outside")).where("seconds_outside > 0"))


#: What may not stand next to a name in a title, or the title names another host.
NAME_PART = r"[^\pL\pN_-]"


def find_unplanned_servers(spark, data_dir, accepted=None):
    """Servers below the accepted patch levels that no open change names, with the number of closed ones that do."""
    servers = pinv.servers(spark, data_dir).withColumn("host_key", sd.server_key("primary_hostname"))
    behind = servers.where((F.col("host_key") != "") & (F.col("psu_version") != "") & ~is_accepted_patch("psu_version", accepted))
    name = F.concat(F.lit(rf"(^|{NAME_PART})\Q"), fold("host_key"), F.lit(rf"\E($|{NAME_PART})"))
    named = hs.mentions(pch.changes(spark, data_dir).select("title", "status"), ["title"], behind).where(F.rlike(fold("title"), name))
    state = F.coalesce(classify_status("status"), F.lit(""))
    counts = named.groupBy("host_key").agg(F.count_if(state == "encerrada").alias("closed"),
                                           F.count_if(~state.isin("encerrada", "cancelada")).alias("open"))
    return (behind.join(counts, "host_key", "left").where(F.coalesce("open", F.lit(0)) == 0)
            .select("file", "row_no", "host_key", "environment", "psu_version", "responsible_team",
                    F.coalesce("closed", F.lit(0)).cast("bigint").alias("closed")))


# --- reference SQL (DuckDB) -------------------------------------------------------------

_PROFILES = pinv.HOST_PROFILES_SQL.split("WITH ", 1)[1].replace("SELECT * FROM from_cmdb", ", profiles AS (SELECT * FROM from_cmdb") + ")"

LOOK_UP_HOSTS_SQL = f"""WITH {_PROFILES}, {_q.CHANGES},
asked AS (SELECT DISTINCT lower({_q.strip('name')}) AS host_key FROM (SELECT unnest(string_split(hosts, ',')) AS name FROM change_forms)
          WHERE {_q.clean('name')} <> '')
SELECT p.host_key, p.source, p.environment, p.db_type, p.status, p.oracle_psu, c.file, c.sheet, c.row_no, c.start_date, c.title,
       c.status AS change_status,
       CASE WHEN c.file IS NOT NULL THEN CAST(row_number() OVER (
           PARTITION BY p.host_key ORDER BY c.start_date DESC, c.file, c.sheet, c.row_no) AS INTEGER) END AS rank
FROM profiles p JOIN asked USING (host_key)
LEFT JOIN chg c ON contains(lower(c.title), p.host_key) OR contains(lower(c.observation), p.host_key)"""

_TIMED = f"""timed AS (
    SELECT * FROM (
        SELECT *, {", ".join(f"CASE WHEN regexp_full_match({c}_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                             f"THEN TRY_STRPTIME({c}_date, '%Y-%m-%d %H:%M:%S') END AS {c}_ts" for c in ("start", "end"))},
               lower(status) AS ls FROM chg)
    WHERE start_ts < end_ts)"""
_TITLE_HOSTS = f"""named AS (
    SELECT DISTINCT * EXCLUDE (piece), lower({_q.strip('piece')}) AS host_key
    FROM (SELECT *, unnest(string_split(split_part(title, '|', -1), ',')) AS piece FROM timed WHERE contains(title, '|'))
    WHERE {_q.clean('piece')} <> '')"""
# The class "cancelada" comes behind those of the other words.
_CANCELLED = """(contains(ls, 'cancel') AND NOT regexp_matches(ls, 'encerrada|conclu|implementar|em andamento|replanejar|replanejada'))"""

FIND_CHANGE_CONFLICTS_SQL = f"""WITH {_q.CHANGES}, {_TIMED}, {_TITLE_HOSTS}, n AS (SELECT * FROM named WHERE NOT {_CANCELLED})
SELECT a.host_key, a.file, a.sheet, a.row_no, b.file AS other_file, b.sheet AS other_sheet, b.row_no AS other_row_no,
       b.start_ts AS overlap_start, least(a.end_ts, b.end_ts) AS overlap_end
FROM n a JOIN n b ON a.host_key = b.host_key AND b.start_ts < a.end_ts
 AND (a.start_ts, a.file, a.sheet, a.row_no) < (b.start_ts, b.file, b.sheet, b.row_no)"""

FIND_UNPLANNED_SERVERS_SQL = f"""WITH {_q.SERVERS}, {_q.CHANGES},
behind AS (
    SELECT *, lower({_q.strip("regexp_replace(primary_hostname, '[(]G[)]$', '')")}) AS host_key FROM servers
    WHERE psu_version <> '' AND NOT regexp_matches(psu_version, '19[.](28|29|30)')),
names AS (
    SELECT DISTINCT b.host_key, c.file, c.sheet, c.row_no, lower(c.status) AS ls FROM behind b JOIN chg c
    ON regexp_matches(lower(c.title), '(^|[^\\pL\\pN_-])' || regexp_escape(b.host_key) || '($|[^\\pL\\pN_-])')
    WHERE b.host_key <> ''),
classes AS (SELECT *, regexp_matches(ls, 'encerrada|conclu') AS closed, {_CANCELLED} AS cancelled FROM names)
SELECT file, row_no, host_key, environment, psu_version, responsible_team,
       (SELECT count(*) FROM classes c WHERE c.host_key = b.host_key AND closed) AS closed
FROM behind b WHERE host_key <> '' AND NOT EXISTS (SELECT 1 FROM classes c WHERE c.host_key = b.host_key AND NOT closed AND NOT cancelled)"""
