"""Inventory jobs: servers, the older CMDB, planning, tenant databases, full CMDB."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions import rules as R
from patchscope.functions.text import equals_optional, search_any
from patchscope.operators import cmdb as cm
from patchscope.operators import hosts as hs
from patchscope.operators import servers as sv
from patchscope.operators import sheets as sh
from patchscope.operators.lists import facet_values, number_all, paginate
from patchscope.plans import sql_parts as _q
from patchscope.sources.tables import read_table


def servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned server inventory."""
    return sv.load_servers(read_table(spark, data_dir, "server_rows"))


def full_cmdb(spark: SparkSession, data_dir: str, client: str | None = None) -> DataFrame:
    """The full CMDB of both regions, optionally of one tenant."""
    return cm.scope_client(cm.cmdb_full(read_table(spark, data_dir, "cmdb_rows")), client)


def old_cmdb(spark, data_dir):
    """The older CMDB sheet bound to named columns."""
    return sh.load_old_cmdb(read_table(spark, data_dir, "sheet_rows"))


def planning(spark, data_dir):
    """The maintenance planning sheet bound to named columns."""
    return sh.load_planning(read_table(spark, data_dir, "sheet_rows"))


def tenant_databases(spark, data_dir):
    """The second tenant's database sheet bound to named columns."""
    return sh.load_tenant_databases(read_table(spark, data_dir, "sheet_rows"))


def enriched_cmdb(spark, data_dir, client=None):
    """Full-CMDB rows left-joined to the server inventory."""
    return hs.join_inventory(full_cmdb(spark, data_dir, client), servers(spark, data_dir))


# --- loaders ---------------------------------------------------------------------

def load_servers(spark, data_dir):
    """The cleaned server inventory with topology and patch level."""
    return servers(spark, data_dir).select(
        "file", "row_no", "environment", "primary_hostname", "standby_hostname", "psu_version",
        "responsible_team", "system_product", "total_servers", "has_standby", "has_ggs")


def clean_text(spark, data_dir):
    """Every server sheet text cell stripped, NULL as ''."""
    return sv.clean_server_text(read_table(spark, data_dir, "server_rows")).select(
        "file", "row_no", "environment", "primary_hostname", "standby_hostname", "psu_version", "observation")


def derive_server_topology(spark, data_dir):
    """Standby, weight and replication flags of each server row."""
    return servers(spark, data_dir).select("file", "row_no", "has_standby", "total_servers", "has_ggs")


def clean_patch_level(spark, data_dir):
    """Each server's patch level with discontinued cleared."""
    return servers(spark, data_dir).select("file", "row_no", "psu_version")


def classify_patch_level(spark, data_dir):
    """Each server's patch badge."""
    return servers(spark, data_dir).select(
        "file", "row_no", "psu_version", R.classify_patch_level("psu_version").alias("patch_class"))


def infer_tenant(spark, data_dir):
    """Each server's tenant inferred from its hostname prefix."""
    return servers(spark, data_dir).select(
        "file", "row_no", "primary_hostname", R.infer_tenant("primary_hostname").alias("tenant"))


def load_cmdb(spark, data_dir):
    """The older CMDB sheet bound to named columns."""
    return old_cmdb(spark, data_dir).select(
        "file", "row_no", "environment", "name", "contingency_name", "db_type", "status", "ip_address")


def load_planning(spark, data_dir):
    """The maintenance planning sheet bound to named columns."""
    return planning(spark, data_dir).select(
        "file", "row_no", "hostname", "contingency_name", "start_time", "end_time", "validation_contact")


def load_tenant_databases(spark, data_dir):
    """The second tenant's database sheet bound to named columns."""
    return tenant_databases(spark, data_dir).select(
        "file", "row_no", "environment", "name", "contingent", "psu_version", "ip", "status", "os")


def drop_blank_rows(spark, data_dir):
    """Sheet rows past the header with a non-blank leading cell."""
    return sh.drop_blank_rows(read_table(spark, data_dir, "sheet_rows")).select(
        "file", "sheet", "row_no", "cells", "kinds")


def profile_headers(spark, data_dir):
    """The header row of every sheet of every file."""
    return sh.profile_headers(read_table(spark, data_dir, "sheet_rows"))


def refresh_cmdb_rows(spark, data_dir):
    """The full CMDB rows as written by a refresh."""
    return full_cmdb(spark, data_dir).select(
        "file", "client", "source_sheet", "row_no", "hostname", "contingency", "db_type", "status",
        "environment", "zone", "country", "ip_service")


def load_cmdb_full_brazil(spark, data_dir):
    """Full-CMDB rows of the Brazilian sheet."""
    return cm.region_rows(full_cmdb(spark, data_dir), cm.BRAZIL_SHEET).select(
        "file", "row_no", "client", "hostname", "db_type", "status", "environment", "source_sheet")


def load_cmdb_full_latam(spark, data_dir):
    """Full-CMDB rows of the LATAM sheet."""
    return cm.region_rows(full_cmdb(spark, data_dir), cm.LATAM_SHEET).select(
        "file", "row_no", "client", "hostname", "db_type", "status", "zone", "country", "source_sheet")


def union_cmdb_regions(spark, data_dir):
    """Both regional layouts in one schema."""
    cols = ["file", "source_sheet", "row_no", "client", "hostname", "zone", "country"]
    full = full_cmdb(spark, data_dir)
    brazil = cm.region_rows(full, cm.BRAZIL_SHEET).select(*cols)
    latam = cm.region_rows(full, cm.LATAM_SHEET).select(*cols)
    return brazil.unionByName(latam)


def filter_database_hosts(spark, data_dir):
    """CMDB rows describing a database host, type normalised."""
    return cm.database_hosts(read_table(spark, data_dir, "cmdb_rows")).select(
        "file", "sheet", "row_no", "hostname", "db_type")


def normalize_db_type(spark, data_dir):
    """Raw and normalised database type of every CMDB row."""
    return read_table(spark, data_dir, "cmdb_rows").select(
        "file", "sheet", "row_no", F.col("db_type").alias("raw_type"), R.normalize_db_type("db_type").alias("db_type"))


def normalize_cmdb_status(spark, data_dir):
    """Raw and normalised status of every CMDB row."""
    return read_table(spark, data_dir, "cmdb_rows").select(
        "file", "sheet", "row_no", F.col("status").alias("raw_status"),
        R.normalize_cmdb_status("status").alias("status"))


def classify_environment(spark, data_dir):
    """Environment badge of each full-CMDB row."""
    return full_cmdb(spark, data_dir).select(
        "file", "source_sheet", "row_no", "environment", R.classify_environment("environment").alias("env_class"))


def classify_cmdb_rows(spark, data_dir):
    """Health class and engine family of each full-CMDB row."""
    return full_cmdb(spark, data_dir).select(
        "file", "source_sheet", "row_no", R.cmdb_health("status").alias("health"),
        R.engine_family("db_type").alias("family"))


# --- joins and profiles ---------------------------------------------------------------

def join_cmdb_inventory(spark, data_dir):
    """Full-CMDB rows enriched with inventory patch level, window and contact."""
    return enriched_cmdb(spark, data_dir).select(
        "file", "source_sheet", "row_no", "server_file", "server_row_no", "hostname", "environment",
        "oracle_psu", "oracle_start", "oracle_end", "oracle_observation", "oracle_contact")


def project_host_fallbacks(spark, data_dir):
    """First non-blank IP, patch level and contact, and the maintenance window."""
    return hs.host_fallbacks(enriched_cmdb(spark, data_dir))


def host_profiles(spark, data_dir, hosts=None):
    """One profile per known host, or per host named in ``hosts``: CMDB first, else inventory only."""
    return hs.host_profiles(hs.only_hosts(enriched_cmdb(spark, data_dir), "hostname", hosts),
                            hs.only_hosts(servers(spark, data_dir), "primary_hostname", hosts))


# --- lists ----------------------------------------------------------------------------

def filtered_servers(spark, data_dir, environment=None, psu_version=None, search=None):
    """The filtered, searched server rows that lists and exports share."""
    df = servers(spark, data_dir).where(equals_optional({"environment": environment, "psu_version": psu_version}))
    return df.where(search_any(["primary_hostname", "standby_hostname", "system_product", "responsible_team"], search))


def list_servers(spark, data_dir, environment=None, psu_version=None, search=None, page=1, per_page=50, last=None):
    """One page of the filtered, searched server list."""
    df = filtered_servers(spark, data_dir, environment, psu_version, search)
    return paginate(df, ["environment", "primary_hostname", "file", "row_no"], page, per_page, last).select(
        "position", "file", "row_no", "environment", "primary_hostname", "psu_version", "total", "pages")


def paginate_servers(spark, data_dir, page=1, per_page=50, last=None):
    """One page of the whole server list with total and page count."""
    return paginate(servers(spark, data_dir), ["environment", "primary_hostname", "file", "row_no"],
                    page, per_page, last).select("position", "file", "row_no", "primary_hostname", "total", "pages")


def list_cmdb(spark, data_dir, environment=None, db_type=None, status=None, search=None, page=1, per_page=50, last=None):
    """One page of the filtered, searched older-CMDB list."""
    df = old_cmdb(spark, data_dir)
    for col, value in (("environment", environment), ("db_type", db_type), ("status", status)):
        if value:
            df = df.where(F.col(col) == F.lit(value))
    df = df.where(search_any(["name", "contingency_name", "system_product", "responsible_team"], search))
    return paginate(df, ["environment", "name", "file", "row_no"], page, per_page, last).select(
        "position", "file", "row_no", "environment", "name", "total", "pages")


def list_planning(spark, data_dir):
    """All planning rows by hostname, numbered."""
    return number_all(planning(spark, data_dir), ["hostname", "file", "row_no"]).select(
        "position", "file", "row_no", "hostname", "start_time", "end_time")


def list_tenant_databases(spark, data_dir, search=None, page=1, per_page=50, last=None):
    """One page of the searched second-tenant database list."""
    df = tenant_databases(spark, data_dir)
    df = df.where(search_any(["name", "product", "description", "ip"], search))
    return paginate(df, ["environment", "name", "file", "row_no"], page, per_page, last).select(
        "position", "file", "row_no", "environment", "name", "total", "pages")


def filtered_cmdb_list(spark, data_dir, client=None, db_type=None, status=None, environment=None, search=None):
    """The scoped, filtered, searched, inventory-joined CMDB rows."""
    df = enriched_cmdb(spark, data_dir, client)
    for col, value in (("db_type", db_type), ("status", status), ("environment", environment)):
        if value:
            df = df.where(F.col(col) == F.lit(value))
    return df.where(search_any(["hostname", "contingency", "system_product", "description"], search))


def cmdb_list_order():
    """Tenant, environment, hostname, load order, then matched server row."""
    return ["client", "environment", "hostname", "file", "sheet_rank", "row_no", "server_row_no"]


def list_cmdb_full(spark, data_dir, client=None, db_type=None, status=None, environment=None, search=None,
                   page=1, per_page=50, last=None, with_keys=False):
    """One page of the filtered, searched, enriched full-CMDB list; ``with_keys`` adds what ``last`` needs of a row."""
    df = filtered_cmdb_list(spark, data_dir, client, db_type, status, environment, search)
    return paginate(df, cmdb_list_order(), page, per_page, last).select(
        "file", "position", "source_sheet", "row_no", "client", "hostname", "oracle_psu", "total", "pages",
        *(["environment", "sheet_rank", "server_row_no"] if with_keys else []))


def search_hostnames(spark, data_dir, term="db", limit=15):
    """Hostnames containing a term across the three inventories, first ``limit`` by name."""
    srv, full, old = servers(spark, data_dir), full_cmdb(spark, data_dir), old_cmdb(spark, data_dir)

    def names(df, cols, source):
        return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("hostname"), F.lit(source).alias("source"))

    cands = (names(srv, ["primary_hostname", "standby_hostname"], "servers")
             .unionByName(names(full, ["hostname", "contingency"], "cmdb_full"))
             .unionByName(names(old, ["name", "contingency_name"], "cmdb")))
    long_enough = F.lit(term is not None and len(term) >= 2)
    return (cands.where(long_enough & (F.col("hostname") != "") & search_any(["hostname"], term)).distinct()
            .orderBy("hostname", "source").limit(limit))


def inventory_facets(spark, data_dir):
    """Sorted distinct filter values of servers, changes and the older CMDB."""
    from patchscope.plans.changes import changes
    found = (facet_values(servers(spark, data_dir), {"server_environment": "environment", "server_psu": "psu_version"})
             .union(facet_values(changes(spark, data_dir), {"change_status": "status", "change_assignee": "assigned_to", "change_year": "year"}))
             .union(facet_values(old_cmdb(spark, data_dir), {"cmdb_environment": "environment", "cmdb_type": "db_type"})))
    year = F.when(F.col("facet") == "change_year", F.col("value").cast("bigint"))
    return found.orderBy("facet", year, "value")


def cmdb_facets(spark, data_dir):
    """Sorted distinct tenant, type, status and environment values."""
    names = ("client", "db_type", "status", "environment")
    return facet_values(full_cmdb(spark, data_dir), {c: c for c in names}).orderBy("facet", "value")




# --- reference SQL (DuckDB) -------------------------------------------------------------

LOAD_SERVERS_SQL = f"""WITH {_q.SERVERS}
SELECT file, row_no, environment, primary_hostname, standby_hostname, psu_version, responsible_team,
       system_product, total_servers, has_standby, has_ggs FROM servers"""

LOAD_CMDB_SQL = f"""WITH {_q.OLD_CMDB}
SELECT file, row_no, environment, name, contingency_name, db_type, status, ip_address FROM old"""

DROP_BLANK_ROWS_SQL = f"""SELECT file, sheet, row_no, cells, kinds FROM sheet_rows WHERE {_q.KEPT_SHEET_ROW}"""

LOAD_CMDB_FULL_LATAM_SQL = f"""WITH {_q.CMDB_FULL}
SELECT file, row_no, client, hostname, db_type, status, zone, country, source_sheet
FROM cmdb WHERE source_sheet = 'CMDB Geral LATAM'"""

JOIN_CMDB_INVENTORY_SQL = f"""WITH {_q.CMDB_FULL}, {_q.SERVERS}
SELECT c.file, c.source_sheet, c.row_no, s.file AS server_file, s.row_no AS server_row_no, c.hostname,
       c.environment, s.psu_version AS oracle_psu, s.start_time AS oracle_start, s.end_time AS oracle_end,
       s.observation AS oracle_observation, s.primary_contact AS oracle_contact
FROM cmdb c LEFT JOIN servers s ON lower(c.hostname) = lower(s.primary_hostname) AND c.environment = s.environment"""

HOST_PROFILES_SQL = f"""WITH {_q.CMDB_FULL}, {_q.SERVERS}, {_q.ENRICHED},
from_cmdb AS (
    SELECT lower(hostname) AS host_key, hostname, environment, db_type, status, oracle_psu, oracle_team,
           oracle_standby, 'CMDB Full' AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(hostname) ORDER BY file, sheet_rank, row_no,
                 server_row_no IS NULL, server_file, server_row_no) AS rn FROM enriched WHERE hostname <> '')
    WHERE rn = 1),
from_inv AS (
    SELECT lower(primary_hostname) AS host_key, primary_hostname AS hostname, environment, 'Oracle' AS db_type,
           'In Inventory Only' AS status, psu_version AS oracle_psu, responsible_team AS oracle_team,
           CAST(NULL AS VARCHAR) AS oracle_standby, 'Inventory Only' AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(primary_hostname) ORDER BY file, row_no) AS rn
          FROM servers WHERE primary_hostname <> '')
    WHERE rn = 1 AND lower(primary_hostname) NOT IN (SELECT host_key FROM from_cmdb))
SELECT * FROM from_cmdb UNION ALL SELECT * FROM from_inv"""

PROJECT_HOST_FALLBACKS_SQL = f"""WITH {_q.CMDB_FULL_WIDE}, {_q.SERVERS}, {_q.ENRICHED}
SELECT file, source_sheet, row_no, server_file, server_row_no, hostname,
       coalesce(nullif(ip_service, ''), nullif(ip_backup, ''), '') AS ip,
       coalesce(nullif(oracle_psu, ''), nullif(db_version, ''), '') AS psu,
       coalesce(nullif(oracle_contact, ''), nullif(primary_contact, ''), '') AS contact,
       CASE WHEN coalesce(oracle_start, '') <> '' AND coalesce(oracle_end, '') <> ''
            THEN oracle_start || ' - ' || oracle_end ELSE '' END AS "window"
FROM enriched"""

LIST_SERVERS_SQL = f"""WITH {_q.SERVERS}, n AS (
    SELECT *, row_number() OVER (ORDER BY environment, primary_hostname, file, row_no) AS position,
           count(*) OVER () AS total FROM servers)
SELECT position, file, row_no, environment, primary_hostname, psu_version, total,
       CAST(ceil(total / 50.0) AS BIGINT) AS pages
FROM n WHERE position <= 50"""

LIST_CMDB_FULL_SQL = f"""WITH {_q.CMDB_FULL}, {_q.SERVERS}, {_q.ENRICHED}, n AS (
    SELECT *, row_number() OVER (ORDER BY client, environment, hostname, file, sheet_rank, row_no,
                                 server_row_no NULLS FIRST) AS position, count(*) OVER () AS total FROM enriched)
SELECT file, position, source_sheet, row_no, client, hostname, oracle_psu, total,
       CAST(ceil(total / 50.0) AS BIGINT) AS pages
FROM n WHERE position <= 50"""

CMDB_FACETS_SQL = f"""WITH {_q.CMDB_FULL}
SELECT DISTINCT 'client' AS facet, client AS value FROM cmdb WHERE client IS NOT NULL
UNION SELECT DISTINCT 'db_type', db_type FROM cmdb WHERE db_type <> ''
UNION SELECT DISTINCT 'status', status FROM cmdb WHERE status <> ''
UNION SELECT DISTINCT 'environment', environment FROM cmdb WHERE environment <> ''"""

INVENTORY_FACETS_SQL = f"""WITH {_q.SERVERS}, {_q.CHANGES}, {_q.OLD_CMDB}
SELECT DISTINCT 'server_environment' AS facet, environment AS value FROM servers WHERE environment <> ''
UNION SELECT DISTINCT 'server_psu', psu_version FROM servers WHERE psu_version <> ''
UNION SELECT DISTINCT 'change_status', status FROM chg WHERE status <> ''
UNION SELECT DISTINCT 'change_assignee', assigned_to FROM chg WHERE assigned_to <> ''
UNION SELECT DISTINCT 'change_year', CAST(year AS VARCHAR) FROM chg
UNION SELECT DISTINCT 'cmdb_environment', environment FROM old WHERE environment <> ''
UNION SELECT DISTINCT 'cmdb_type', db_type FROM old WHERE db_type <> ''"""

LOAD_PLANNING_SQL = f"""SELECT file, row_no, hostname, contingency_name, start_time, end_time, validation_contact
FROM ({_q.sheet_layout(sh.PLANNING_SHEET, sh.PLANNING_COLUMNS)})"""

LOAD_TENANT_DATABASES_SQL = f"""SELECT file, row_no, environment, name, contingent, psu_version, ip, status, os
FROM ({_q.sheet_layout(sh.TENANT_DB_SHEET, sh.TENANT_DB_COLUMNS)})"""

LIST_PLANNING_SQL = f"""SELECT row_number() OVER (ORDER BY hostname, file, row_no) AS position, file, row_no, hostname,
       start_time, end_time
FROM ({_q.sheet_layout(sh.PLANNING_SHEET, sh.PLANNING_COLUMNS)})"""

CLEAN_TEXT_SQL = f"""SELECT file, row_no, {_q.clean('environment')} AS environment,
       {_q.clean('primary_hostname')} AS primary_hostname, {_q.clean('standby_hostname')} AS standby_hostname,
       {_q.clean('psu_version')} AS psu_version, {_q.clean('observation')} AS observation FROM server_rows"""

DERIVE_SERVER_TOPOLOGY_SQL = f"""WITH {_q.SERVERS} SELECT file, row_no, has_standby, total_servers, has_ggs FROM servers"""

CLEAN_PATCH_LEVEL_SQL = f"""WITH {_q.SERVERS} SELECT file, row_no, psu_version FROM servers"""

CLASSIFY_PATCH_LEVEL_SQL = f"""WITH {_q.SERVERS}
SELECT file, row_no, psu_version,
       CASE WHEN psu_version = '' THEN NULL
            WHEN contains(psu_version, '19.30') OR contains(psu_version, '19.29') OR contains(psu_version, '19.28') THEN 'latest'
            WHEN contains(psu_version, '19.27') OR contains(psu_version, '19.26') THEN 'outdated'
            ELSE 'critical' END AS patch_class FROM servers"""

INFER_TENANT_SQL = f"""WITH {_q.SERVERS}
SELECT file, row_no, primary_hostname,
       CASE WHEN starts_with(lower(primary_hostname), 'gncas') THEN 'GetNet'
            WHEN starts_with(lower(primary_hostname), 'gms') THEN 'PagoNxt' END AS tenant FROM servers"""

NORMALIZE_DB_TYPE_SQL = f"""SELECT file, sheet, row_no, db_type AS raw_type, {_q.db_type('db_type')} AS db_type FROM cmdb_rows"""

NORMALIZE_CMDB_STATUS_SQL = f"""SELECT file, sheet, row_no, status AS raw_status, {_q.cmdb_status('status')} AS status
FROM cmdb_rows"""

FILTER_DATABASE_HOSTS_SQL = f"""SELECT file, sheet, row_no, hostname, {_q.db_type('db_type')} AS db_type FROM cmdb_rows
WHERE {_q.clean('db_type')} <> '' AND {_q.clean('db_type')} NOT IN ('None', 'N/A') AND {_q.db_type('db_type')} <> ''"""

LOAD_CMDB_FULL_BRAZIL_SQL = f"""WITH {_q.CMDB_FULL}
SELECT file, row_no, client, hostname, db_type, status, environment, source_sheet
FROM cmdb WHERE source_sheet = 'CMDB Geral GETNET Brasil'"""

UNION_CMDB_REGIONS_SQL = f"""WITH {_q.CMDB_FULL}
SELECT file, source_sheet, row_no, client, hostname, zone, country FROM cmdb"""

CLASSIFY_ENVIRONMENT_SQL = f"""WITH {_q.CMDB_FULL}
SELECT file, source_sheet, row_no, environment,
       CASE WHEN environment = '' THEN NULL
            WHEN starts_with(lower(environment), 'prod') OR starts_with(lower(environment), 'trans')
                 OR lower(environment) IN ('p', 't') THEN 'prod'
            WHEN starts_with(lower(environment), 'hom') OR lower(environment) IN ('h', 'hml') THEN 'hml'
            ELSE 'dev' END AS env_class FROM cmdb"""

CLASSIFY_CMDB_ROWS_SQL = f"""WITH {_q.CMDB_FULL}
SELECT file, source_sheet, row_no,
       CASE WHEN status IN ('Ativo', 'Running') THEN 'ok' WHEN contains(status, 'Descontinuado') THEN 'critical'
            WHEN contains(status, 'Construção') THEN 'warning' ELSE 'default' END AS health,
       CASE WHEN contains(lower(db_type), 'oracle') THEN 'oracle' WHEN contains(lower(db_type), 'sql server') THEN 'sql server'
            WHEN contains(lower(db_type), 'mongo') THEN 'mongo' WHEN contains(lower(db_type), 'mysql') THEN 'mysql'
            WHEN contains(lower(db_type), 'postgres') THEN 'postgres' WHEN db_type = '' THEN 'DB'
            ELSE upper(substr(db_type, 1, 2)) END AS family FROM cmdb"""

LIST_CMDB_SQL = f"""WITH {_q.OLD_CMDB}, n AS (
    SELECT *, row_number() OVER (ORDER BY environment, name, file, row_no) AS position, count(*) OVER () AS total FROM old)
SELECT position, file, row_no, environment, name, total, CAST(ceil(total / 50.0) AS BIGINT) AS pages
FROM n WHERE position <= 50"""

PAGINATE_SERVERS_SQL = f"""WITH {_q.SERVERS}, n AS (
    SELECT *, row_number() OVER (ORDER BY environment, primary_hostname, file, row_no) AS position,
           count(*) OVER () AS total FROM servers)
SELECT position, file, row_no, primary_hostname, total, CAST(ceil(total / 50.0) AS BIGINT) AS pages
FROM n WHERE position <= 50"""

LIST_TENANT_DATABASES_SQL = f"""WITH t AS ({_q.sheet_layout(sh.TENANT_DB_SHEET, sh.TENANT_DB_COLUMNS)}), n AS (
    SELECT *, row_number() OVER (ORDER BY environment, name, file, row_no) AS position, count(*) OVER () AS total FROM t)
SELECT position, file, row_no, environment, name, total, CAST(ceil(total / 50.0) AS BIGINT) AS pages
FROM n WHERE position <= 50"""

PROFILE_HEADERS_SQL = f"""WITH cand AS (
    SELECT file, sheet, row_no, list_filter(cells, lambda x: x IS NOT NULL AND {_q.strip('x')} <> '') AS headers
    FROM sheet_rows WHERE row_no BETWEEN 1 AND 10),
firsts AS (
    SELECT file, sheet, row_no, headers FROM (
        SELECT *, row_number() OVER (PARTITION BY file, sheet ORDER BY row_no) AS rn FROM cand WHERE len(headers) > 3)
    WHERE rn = 1),
sheets AS (SELECT DISTINCT file, sheet FROM sheet_rows)
SELECT s.file, s.sheet, f.row_no AS header_row, coalesce(f.headers, CAST([] AS VARCHAR[])) AS headers
FROM sheets s LEFT JOIN firsts f USING (file, sheet)"""

SEARCH_HOSTNAMES_SQL = f"""WITH {_q.SERVERS}, {_q.CMDB_FULL}, {_q.OLD_CMDB}, names AS (
    SELECT unnest([primary_hostname, standby_hostname]) AS hostname, 'servers' AS source FROM servers
    UNION SELECT unnest([hostname, contingency]), 'cmdb_full' FROM cmdb
    UNION SELECT unnest([name, contingency_name]), 'cmdb' FROM old)
SELECT hostname, source FROM names WHERE lower(hostname) LIKE '%db%' ORDER BY hostname, source LIMIT 15"""

REFRESH_CMDB_FULL_SQL = f"""WITH {_q.CMDB_FULL}
SELECT file, client, source_sheet, row_no, hostname, contingency, db_type, status, environment, zone, country,
       ip_service FROM cmdb"""

EXPORT_SERVERS_CSV_SQL = f"""WITH {_q.SERVERS}
SELECT environment, primary_hostname, standby_hostname, psu_version, system_product, responsible_team,
       primary_contact, start_time, end_time, observation FROM servers"""

EXPORT_CMDB_CSV_SQL = f"""WITH {_q.SERVERS},
wide AS (
    SELECT file, sheet, row_no, CASE sheet WHEN 'CMDB Geral GETNET Brasil' THEN 'GetNet' ELSE 'PagoNxt' END AS client,
           {_q.clean('hostname')} AS hostname, {_q.clean('contingency')} AS contingency, {_q.db_type('db_type')} AS db_type,
           {_q.clean('db_version')} AS db_version, {_q.cmdb_status('status')} AS status,
           {_q.clean('environment')} AS environment, {_q.clean('ip_service')} AS ip_service,
           {_q.clean('system_product')} AS system_product, {_q.clean('responsible_team')} AS responsible_team,
           {_q.clean('primary_contact')} AS primary_contact
    FROM cmdb_rows
    WHERE sheet IN ('CMDB Geral GETNET Brasil', 'CMDB Geral LATAM') AND {_q.clean('db_type')} <> ''
      AND {_q.clean('db_type')} NOT IN ('None', 'N/A') AND {_q.db_type('db_type')} <> '')
SELECT w.client, w.hostname, w.contingency, w.db_type, w.db_version, w.status, w.environment, w.ip_service,
       w.system_product, w.responsible_team, w.primary_contact
FROM wide w LEFT JOIN servers s ON lower(w.hostname) = lower(s.primary_hostname) AND w.environment = s.environment"""
