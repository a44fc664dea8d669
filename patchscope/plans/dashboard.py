"""Fleet dashboard: server KPIs, table totals and breakdowns of servers, changes and CMDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchscope.functions import rules as R
from patchscope.plans.changes import changes
from patchscope.plans import sql_parts as _q
from patchscope.plans.inventory import filtered_cmdb_list, full_cmdb, old_cmdb, servers
from patchscope.operators.cmdb import ALL_TENANTS, NO_TENANT, scope_client
from patchscope.session import checkpoint_root
from patchscope.sources.tables import read_table

SECOND_TENANT = "PagoNxt"


def rounded_pct(part, total):
    """floor(part / total * 100 + 0.5) in double precision; 0 when total is 0."""
    return F.when(total == 0, F.lit(0)).otherwise(
        F.floor(part.cast("double") / total.cast("double") * 100 + 0.5)).cast("bigint")


def _count_by(df: DataFrame, key: str, keep_blank: bool = True) -> DataFrame:
    if not keep_blank:
        df = df.where(F.col(key) != "")
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col(key)))


# --- servers --------------------------------------------------------------------------

def server_kpis(spark: SparkSession, data_dir: str, client: str | None = None) -> DataFrame:
    """Weighted server count and row counts; the second tenant sees zero servers and rows."""
    zero_servers = client == SECOND_TENANT
    s = servers(spark, data_dir)
    return s.agg(
        (F.lit(0) if zero_servers else F.coalesce(F.sum("total_servers"), F.lit(0))).cast("bigint").alias("total_servers"),
        (F.lit(0) if zero_servers else F.count(F.lit(1))).cast("bigint").alias("total_rows"),
        F.count_if(F.col("has_ggs") == 1).cast("bigint").alias("total_ggs"),
        F.count_if(F.col("has_standby") == 1).cast("bigint").alias("with_standby"),
        F.count_if(F.col("has_standby") == 0).cast("bigint").alias("standalone"))


def servers_by_environment(spark, data_dir):
    """Weighted server count per environment, blank included, largest first."""
    return (servers(spark, data_dir).groupBy("environment")
            .agg(F.sum("total_servers").cast("bigint").alias("cnt"))
            .orderBy(F.col("cnt").desc(), "environment"))


def servers_by_patch(spark, data_dir):
    """Weighted server count per non-blank patch level, in text order."""
    return (servers(spark, data_dir).where(F.col("psu_version") != "").groupBy("psu_version")
            .agg(F.sum("total_servers").cast("bigint").alias("cnt")).orderBy("psu_version"))


def patch_compliance(spark, data_dir, accepted=None):
    """Weighted servers at accepted and at other levels, with rounded shares."""
    s = servers(spark, data_dir)
    accepted_row = R.is_accepted_patch("psu_version", accepted)
    agg = s.agg(
        F.coalesce(F.sum("total_servers"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.when(accepted_row, F.col("total_servers"))), F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce(F.sum(F.when(~accepted_row & (F.col("psu_version") != ""), F.col("total_servers"))),
                   F.lit(0)).cast("bigint").alias("outdated"))
    return agg.select("total", "updated", "outdated",
                      rounded_pct(F.col("updated"), F.col("total")).alias("updated_pct"),
                      rounded_pct(F.col("outdated"), F.col("total")).alias("outdated_pct"))


def _share(grouped: DataFrame, key: str) -> DataFrame:
    # The window spans one row per group of an aggregate, not the raw rows.
    total = F.sum("cnt").over(Window.partitionBy())
    return (grouped.withColumn("pct", rounded_pct(F.col("cnt"), total))
            .where(F.col(key) != "").orderBy(F.col("cnt").desc(), key).select(key, "cnt", "pct"))


def environment_share(spark, data_dir):
    """Each non-blank environment's rounded share of all weighted servers."""
    return _share(servers_by_environment(spark, data_dir), "environment")


def patch_share(spark, data_dir):
    """Each non-blank patch level's rounded share of all weighted servers."""
    by_level = (servers(spark, data_dir).groupBy("psu_version")
                .agg(F.sum("total_servers").cast("bigint").alias("cnt")))
    return _share(by_level, "psu_version")


# --- changes --------------------------------------------------------------------------

def changes_by_status(spark, data_dir, client=None):
    """Change count per non-blank status, largest first."""
    return _count_by(changes(spark, data_dir, client, NO_TENANT), "status", keep_blank=False)


def changes_by_month(spark, data_dir, client=None):
    """Change count per sheet year and month, oldest first."""
    return (changes(spark, data_dir, client, NO_TENANT).groupBy("year", "month").agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy("year", "month"))


def changes_by_assignee(spark, data_dir, client=None):
    """Change count per non-blank assignee, largest first."""
    return _count_by(changes(spark, data_dir, client, NO_TENANT), "assigned_to", keep_blank=False)


def change_outcomes_by_month(spark, data_dir):
    """Per month of the change sheets, how many changes were closed, cancelled and replanned, and their shares."""
    outcome = {"closed": "encerrada", "cancelled": "cancelada", "replanned": "replanejar"}
    counts = (changes(spark, data_dir).withColumn("outcome", R.classify_status("status"))
              .groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month"))
              .agg(F.count(F.lit(1)).alias("changes"),
                   *(F.count_if(F.col("outcome") == status).alias(name) for name, status in outcome.items())))
    return counts.select("*", *(rounded_pct(F.col(name), F.col("changes")).alias(f"{name}_pct") for name in outcome)
                         ).orderBy("year", "month")


def top_assignees(spark, data_dir, client=None, k=10):
    """The k busiest assignees with their share of the leader's count."""
    top = changes_by_assignee(spark, data_dir, client).limit(k)
    # Both windows run over at most k rows.
    order = Window.orderBy(F.col("cnt").desc(), F.col("assigned_to"))
    leader = F.max("cnt").over(Window.partitionBy())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "assigned_to", "cnt",
                      rounded_pct(F.col("cnt"), leader).alias("pct"))


# --- full CMDB ------------------------------------------------------------------------

def cmdb_by_type(spark, data_dir, client=None):
    """Full-CMDB row count per database type, largest first."""
    return _count_by(full_cmdb(spark, data_dir, client).where(F.col("db_type") != ""), "db_type")


def cmdb_by_environment(spark, data_dir, client=None, keep_blank=True):
    """Full-CMDB row count per environment, with or without blanks."""
    return _count_by(full_cmdb(spark, data_dir, client), "environment", keep_blank)


def cmdb_by_status(spark, data_dir, client=None, keep_blank=True):
    """Full-CMDB row count per normalised status, with or without blanks."""
    return _count_by(full_cmdb(spark, data_dir, client), "status", keep_blank)


def cmdb_active_totals(spark, data_dir, client=None):
    """Full-CMDB total and the rows whose status is Ativo or Running."""
    return full_cmdb(spark, data_dir, client).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(R.is_active_status("status")).cast("bigint").alias("active"))


def cmdb_by_client(spark, data_dir, client=None):
    """Full-CMDB row count per tenant, largest first."""
    return _count_by(full_cmdb(spark, data_dir, client), "client")


def cmdb_type_by_environment(spark, data_dir, client=None):
    """Full-CMDB row count per (type, environment)."""
    return (full_cmdb(spark, data_dir, client).groupBy("db_type", "environment")
            .agg(F.count(F.lit(1)).alias("cnt")).orderBy("db_type", "environment"))


def cmdb_client_by_type(spark, data_dir, client=None):
    """Full-CMDB row count per (tenant, type), tenant then count descending."""
    return (full_cmdb(spark, data_dir, client).groupBy("client", "db_type")
            .agg(F.count(F.lit(1)).alias("cnt")).orderBy("client", F.col("cnt").desc(), "db_type"))


def table_totals(spark, data_dir, client=None):
    """Row counts of the older CMDB, the full CMDB and the changes."""
    old = old_cmdb(spark, data_dir).agg(F.count(F.lit(1)).alias("total"))
    full = scope_client(full_cmdb(spark, data_dir), client, everything=NO_TENANT).agg(F.count(F.lit(1)).alias("total"))
    chg = changes(spark, data_dir, client, NO_TENANT).agg(F.count(F.lit(1)).alias("total"))
    return (old.select(F.lit("cmdb_databases").alias("table_name"), "total")
            .union(full.select(F.lit("cmdb_full"), "total"))
            .union(chg.select(F.lit("gmuds"), "total")))


def headline_counts(spark, data_dir, client=None):
    """Largest closed-status group, Oracle host count and number of types."""
    by_status = changes_by_status(spark, data_dir, client)
    closed = by_status.where(R.fold_contains_closed("status")).agg(
        F.coalesce(F.max("cnt"), F.lit(0)).cast("bigint").alias("closed"))
    types = cmdb_by_type(spark, data_dir, client).agg(
        F.coalesce(F.sum(F.when(F.col("db_type") == "Oracle", F.col("cnt"))), F.lit(0)).cast("bigint").alias("oracle"),
        F.count(F.lit(1)).alias("types"))
    return closed.select("closed", types.select("oracle").scalar().alias("oracle"),
                         types.select("types").scalar().alias("types"))


def cmdb_filtered_summary(spark, data_dir, client=None, db_type=None, status=None, environment=None, search=None):
    """Totals and breakdowns over the whole filtered, inventory-joined list (no row cap)."""
    rows = filtered_cmdb_list(spark, data_dir, client, db_type, status, environment, search)

    def entry(metric, value, cnt):
        return F.struct(F.lit(metric).alias("metric"), value.alias("value"), cnt.cast("bigint").alias("cnt"))

    def counted(df, *entries):
        return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*").groupBy("metric", "value").agg(F.sum("cnt").alias("cnt"))

    none, one = F.lit(""), F.lit(1)
    # One pass over the list counts all; the totals are there even for an empty list.
    counts = counted(rows, entry("total", none, one), entry("active", none, F.coalesce(R.is_active_status("status"), F.lit(False)).cast("int")),
                     entry("type", F.col("db_type"), one), entry("environment", F.col("environment"), one))
    counts = counts.where(F.col("metric").isin("total", "active") | (F.col("value") != ""))
    zeros = spark.range(1).select(F.explode(F.array(*[entry(m, none, F.lit(0)) for m in ("total", "active", "types", "environments")])).alias("e"))
    # Every type and environment adds one to their number.
    kind = F.when(F.col("metric") == "type", "types").when(F.col("metric") == "environment", "environments")
    itself, number = F.struct("metric", "value", "cnt"), F.struct(kind.alias("metric"), none.alias("value"), one.cast("bigint").alias("cnt"))
    return (counts.unionByName(zeros.select("e.*")).select(F.explode(F.array(itself, number)).alias("e")).select("e.*")
            .where("metric is not null").groupBy("metric", "value").agg(F.sum("cnt").alias("cnt")))


# --- audit ----------------------------------------------------------------------------

def latest_import(spark, data_dir):
    """The newest import audit row, whatever its status."""
    return (read_table(spark, data_dir, "import_runs")
            .orderBy(F.col("imported_at").desc(), F.col("run_id").desc()).limit(1)
            .select("run_id", "imported_at", "source_file", "sheets_imported", "total_records", "status", "message"))


def _with_zero(totals: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """The grand-total row of a grouping-sets aggregate, or 0 when the input was empty."""
    zero = spark.range(1).select(F.lit(0).cast("bigint").alias(name))
    return totals.select(F.col(name).cast("bigint").alias(name)).union(zero).agg(F.max(name).alias(name))


def fleet_dashboard(spark, data_dir, client=None):
    """The whole dashboard as long-form (section, name, value) rows.

    Each table is scanned once: one GROUPING SETS aggregate per table (planned
    as Expand + HashAggregate) yields all of that table's breakdowns and its
    total together. Each aggregate has one row per distinct breakdown value and
    is checkpointed (to the session's checkpoint folder) so that the sections
    read it instead of re-planning the scan. Values equal those of the separate
    breakdown jobs.
    """
    checkpoint_root(spark)
    srv = servers(spark, data_dir)
    s_gs = srv.groupingSets([["environment"], ["psu_version"], []], "environment", "psu_version").agg(
        F.grouping_id().alias("g"), F.sum("total_servers").cast("bigint").alias("weight"),
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("has_ggs") == 1).alias("ggs"),
        F.count_if(F.col("has_standby") == 1).alias("standby"), F.count_if(F.col("has_standby") == 0).alias("alone")
    ).checkpoint(eager=True)
    s_tot = s_gs.where(F.col("g") == 3)
    zero_servers = client == SECOND_TENANT
    kpi_cols = {"total_servers": F.lit(0) if zero_servers else F.coalesce(F.col("weight"), F.lit(0)),
                "total_rows": F.lit(0) if zero_servers else F.col("rows"),
                "total_ggs": F.col("ggs"), "with_standby": F.col("standby"), "standalone": F.col("alone")}
    kpis = [_with_zero(s_tot.select(expr.alias(n)), spark, n).select(
        F.lit("kpi").alias("section"), F.lit(n).alias("name"), F.col(n).alias("value")) for n, expr in kpi_cols.items()]

    chg = changes(spark, data_dir, client, NO_TENANT)
    c_gs = chg.groupingSets([["status"], ["year", "month"], ["assigned_to"], []], "status", "year", "month",
                            "assigned_to").agg(F.grouping_id().alias("g"), F.count(F.lit(1)).alias("cnt")
                                               ).checkpoint(eager=True)
    full = full_cmdb(spark, data_dir, client)
    m_gs = full.groupingSets([["db_type"], ["environment"], ["status"], []], "db_type", "environment", "status").agg(
        F.grouping_id().alias("g"), F.count(F.lit(1)).alias("cnt")).checkpoint(eager=True)
    # Breakdowns of the CMDB take "Todos" for all tenants; its total knows no such client.
    cmdb_total = F.lit(0) if client in set(ALL_TENANTS) - set(NO_TENANT) else F.col("cnt")
    old_total = old_cmdb(spark, data_dir).agg(F.count(F.lit(1)).alias("total"))

    def rows(df, section, name_col, value_col):
        return df.select(F.lit(section).alias("section"), name_col.cast("string").alias("name"),
                         F.col(value_col).cast("bigint").alias("value"))

    parts = kpis + [
        rows(old_total, "totals", F.lit("cmdb_databases"), "total"),
        rows(_with_zero(m_gs.where(F.col("g") == 7).select(cmdb_total.alias("cnt")), spark, "cnt"), "totals",
             F.lit("cmdb_full"), "cnt"),
        rows(_with_zero(c_gs.where(F.col("g") == 15).select("cnt"), spark, "cnt"), "totals", F.lit("gmuds"), "cnt"),
        rows(s_gs.where(F.col("g") == 1), "server_env", F.col("environment"), "weight"),
        rows(s_gs.where((F.col("g") == 2) & (F.col("psu_version") != "")), "server_psu", F.col("psu_version"), "weight"),
        rows(c_gs.where((F.col("g") == 7) & (F.col("status") != "")), "change_status", F.col("status"), "cnt"),
        rows(c_gs.where(F.col("g") == 9), "change_month", F.format_string("%04d-%02d", "year", "month"), "cnt"),
        rows(c_gs.where((F.col("g") == 14) & (F.col("assigned_to") != "")), "change_assignee", F.col("assigned_to"), "cnt"),
        rows(m_gs.where((F.col("g") == 3) & (F.col("db_type") != "")), "cmdb_type", F.col("db_type"), "cnt"),
        rows(m_gs.where((F.col("g") == 5) & (F.col("environment") != "")), "cmdb_env", F.col("environment"), "cnt"),
        rows(m_gs.where((F.col("g") == 6) & (F.col("status") != "")), "cmdb_status", F.col("status"), "cnt"),
        rows(latest_import(spark, data_dir), "latest_import", F.lit(""), "run_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- reference SQL (DuckDB) -------------------------------------------------------------

SERVER_KPIS_SQL = f"""WITH {_q.SERVERS}
SELECT CAST(coalesce(sum(total_servers), 0) AS BIGINT) AS total_servers, count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE has_ggs = 1) AS BIGINT) AS total_ggs,
       CAST(count(*) FILTER (WHERE has_standby = 1) AS BIGINT) AS with_standby,
       CAST(count(*) FILTER (WHERE has_standby = 0) AS BIGINT) AS standalone FROM servers"""

SERVERS_BY_ENVIRONMENT_SQL = f"""WITH {_q.SERVERS}
SELECT environment, CAST(sum(total_servers) AS BIGINT) AS cnt FROM servers GROUP BY environment"""

SERVERS_BY_PATCH_SQL = f"""WITH {_q.SERVERS}
SELECT psu_version, CAST(sum(total_servers) AS BIGINT) AS cnt FROM servers WHERE psu_version <> '' GROUP BY 1"""

PATCH_COMPLIANCE_SQL = f"""WITH {_q.SERVERS}, t AS (
    SELECT CAST(coalesce(sum(total_servers), 0) AS BIGINT) AS total,
           CAST(coalesce(sum(total_servers) FILTER (WHERE contains(psu_version, '19.28') OR contains(psu_version, '19.29')
                OR contains(psu_version, '19.30')), 0) AS BIGINT) AS updated,
           CAST(coalesce(sum(total_servers) FILTER (WHERE psu_version <> '' AND NOT (contains(psu_version, '19.28')
                OR contains(psu_version, '19.29') OR contains(psu_version, '19.30'))), 0) AS BIGINT) AS outdated
    FROM servers)
SELECT total, updated, outdated,
       CAST(CASE WHEN total = 0 THEN 0 ELSE floor(updated::DOUBLE / total * 100 + 0.5) END AS BIGINT) AS updated_pct,
       CAST(CASE WHEN total = 0 THEN 0 ELSE floor(outdated::DOUBLE / total * 100 + 0.5) END AS BIGINT) AS outdated_pct
FROM t"""

CHANGES_BY_STATUS_SQL = f"""WITH {_q.CHANGES}
SELECT status, count(*) AS cnt FROM chg WHERE status <> '' GROUP BY status"""

CHANGES_BY_MONTH_SQL = f"""WITH {_q.CHANGES}
SELECT year, month, count(*) AS cnt FROM chg GROUP BY year, month"""

CHANGES_BY_ASSIGNEE_SQL = f"""WITH {_q.CHANGES}
SELECT assigned_to, count(*) AS cnt FROM chg WHERE assigned_to <> '' GROUP BY assigned_to"""

CMDB_BY_TYPE_SQL = f"""WITH {_q.CMDB_FULL} SELECT db_type, count(*) AS cnt FROM cmdb GROUP BY db_type"""

CMDB_BY_STATUS_SQL = f"""WITH {_q.CMDB_FULL} SELECT status, count(*) AS cnt FROM cmdb GROUP BY status"""

CMDB_BY_ENVIRONMENT_SQL = f"""WITH {_q.CMDB_FULL} SELECT environment, count(*) AS cnt FROM cmdb GROUP BY 1"""

CMDB_ACTIVE_TOTALS_SQL = f"""WITH {_q.CMDB_FULL}
SELECT count(*) AS total, CAST(count(*) FILTER (WHERE status IN ('Ativo', 'Running')) AS BIGINT) AS active FROM cmdb"""

CMDB_CLIENT_BY_TYPE_SQL = f"""WITH {_q.CMDB_FULL}
SELECT client, db_type, count(*) AS cnt FROM cmdb GROUP BY client, db_type"""

ENVIRONMENT_SHARE_SQL = f"""WITH {_q.SERVERS}, g AS (SELECT environment, sum(total_servers) AS cnt FROM servers GROUP BY 1)
SELECT environment, CAST(cnt AS BIGINT) AS cnt,
       CAST(floor(cnt::DOUBLE / sum(cnt) OVER () * 100 + 0.5) AS BIGINT) AS pct
FROM g QUALIFY environment <> ''"""

PATCH_SHARE_SQL = f"""WITH {_q.SERVERS}, g AS (SELECT psu_version, sum(total_servers) AS cnt FROM servers GROUP BY 1)
SELECT psu_version, CAST(cnt AS BIGINT) AS cnt,
       CAST(floor(cnt::DOUBLE / sum(cnt) OVER () * 100 + 0.5) AS BIGINT) AS pct
FROM g QUALIFY psu_version <> ''"""

TOP_ASSIGNEES_SQL = f"""WITH {_q.CHANGES}, g AS (
    SELECT assigned_to, count(*) AS cnt FROM chg WHERE assigned_to <> '' GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY cnt DESC, assigned_to) AS rank FROM g)
SELECT CAST(rank AS INTEGER) AS rank, assigned_to, cnt,
       CAST(floor(cnt::DOUBLE / (SELECT max(cnt) FROM g) * 100 + 0.5) AS BIGINT) AS pct
FROM r WHERE rank <= 10"""

HEADLINE_COUNTS_SQL = f"""WITH {_q.CHANGES}, {_q.CMDB_FULL},
s AS (SELECT status, count(*) AS cnt FROM chg WHERE status <> '' GROUP BY 1),
t AS (SELECT db_type, count(*) AS cnt FROM cmdb WHERE db_type <> '' GROUP BY 1)
SELECT CAST(coalesce((SELECT max(cnt) FROM s WHERE contains(lower(status), 'encerrada')), 0) AS BIGINT) AS closed,
       CAST(coalesce((SELECT sum(cnt) FROM t WHERE db_type = 'Oracle'), 0) AS BIGINT) AS oracle,
       (SELECT count(*) FROM t) AS types"""

TABLE_TOTALS_SQL = f"""WITH {_q.OLD_CMDB}, {_q.CMDB_FULL}, {_q.CHANGES}
SELECT 'cmdb_databases' AS table_name, count(*) AS total FROM old
UNION ALL SELECT 'cmdb_full', count(*) FROM cmdb
UNION ALL SELECT 'gmuds', count(*) FROM chg"""

CHANGE_OUTCOMES_BY_MONTH_SQL = f"""WITH {_q.CHANGES}, s AS (
    SELECT year, month, lower(status) AS ls FROM chg
), o AS (
    SELECT year, month, CASE
               WHEN contains(ls, 'encerrada') OR contains(ls, 'conclu') THEN 'closed'
               WHEN contains(ls, 'implementar') OR contains(ls, 'em andamento') THEN 'open'
               WHEN contains(ls, 'replanejar') OR contains(ls, 'replanejada') THEN 'replanned'
               WHEN contains(ls, 'cancel') THEN 'cancelled' END AS outcome
    FROM s
), c AS (
    SELECT year, month, count(*) AS changes, count(*) FILTER (WHERE outcome = 'closed') AS closed,
           count(*) FILTER (WHERE outcome = 'cancelled') AS cancelled,
           count(*) FILTER (WHERE outcome = 'replanned') AS replanned
    FROM o GROUP BY year, month
)
SELECT *, CAST(floor(closed / changes * 100 + 0.5) AS BIGINT) AS closed_pct,
       CAST(floor(cancelled / changes * 100 + 0.5) AS BIGINT) AS cancelled_pct,
       CAST(floor(replanned / changes * 100 + 0.5) AS BIGINT) AS replanned_pct
FROM c"""

CMDB_BY_CLIENT_SQL = f"""WITH {_q.CMDB_FULL} SELECT client, count(*) AS cnt FROM cmdb GROUP BY client"""

CMDB_TYPE_BY_ENVIRONMENT_SQL = f"""WITH {_q.CMDB_FULL}
SELECT db_type, environment, count(*) AS cnt FROM cmdb GROUP BY db_type, environment"""

LATEST_IMPORT_SQL = """SELECT run_id, imported_at, source_file, sheets_imported, total_records, status, message
FROM import_runs ORDER BY imported_at DESC, run_id DESC LIMIT 1"""

CMDB_FILTERED_SUMMARY_SQL = f"""WITH {_q.CMDB_FULL}, {_q.SERVERS}, {_q.ENRICHED}
SELECT 'total' AS metric, '' AS value, count(*) AS cnt FROM enriched
UNION ALL SELECT 'active', '', count(*) FILTER (WHERE status IN ('Ativo', 'Running')) FROM enriched
UNION ALL SELECT 'types', '', count(DISTINCT db_type) FILTER (WHERE db_type <> '') FROM enriched
UNION ALL SELECT 'environments', '', count(DISTINCT environment) FILTER (WHERE environment <> '') FROM enriched
UNION ALL SELECT 'type', db_type, count(*) FROM enriched WHERE db_type <> '' GROUP BY db_type
UNION ALL SELECT 'environment', environment, count(*) FROM enriched WHERE environment <> '' GROUP BY environment"""
