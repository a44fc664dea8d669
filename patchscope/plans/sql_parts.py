"""Building blocks of the DuckDB reference SQL that tests compare the jobs with.

The fragments restate the cleaning rules in plain SQL over the raw tables
(registered as views under their names), independently of the Spark plans.
"""

from __future__ import annotations

from patchscope.functions.rules import DB_TYPE_ALIASES, SQUAD_RULES, SQUAD_DEFAULT
from patchscope.functions.text import WHITESPACE

WS_CHARS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(x: str) -> str:
    """DuckDB expression: Unicode white space stripped."""
    return f"trim({x}, {WS_CHARS})"


def clean(x: str) -> str:
    """DuckDB expression: stripped, NULL as ''."""
    return f"coalesce(trim({x}, {WS_CHARS}), '')"


def db_type(x: str) -> str:
    """DuckDB expression: normalised database type."""
    s = clean(x)
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in DB_TYPE_ALIASES.items())
    return f"(CASE lower({s}) {cases} ELSE {s} END)"


def cmdb_status(x: str) -> str:
    """DuckDB expression: normalised CMDB status."""
    s = clean(x)
    return (f"(CASE WHEN {s} = '' THEN '' WHEN starts_with(lower({s}), 'descontinuado') THEN 'Descontinuado' "
            f"WHEN lower({s}) = 'sendo descontinuado' THEN 'Sendo Descontinuado' "
            f"WHEN starts_with(lower({s}), 'stopped') THEN 'Descontinuado' ELSE {s} END)")


def squad(x: str) -> str:
    """DuckDB expression: squad of a title by whole-word rules."""
    t = f"lower(coalesce({x}, ''))"
    cases = " ".join(
        f"WHEN regexp_matches({t}, '(^|[^\\pL\\pN_])({words})([^\\pL\\pN_]|$)') THEN '{name}'"
        for name, words in SQUAD_RULES)
    return f"(CASE {cases} ELSE '{SQUAD_DEFAULT}' END)"


QID = strip("qid")

VALID_SCANS = f"""valid AS (
    SELECT *, TRY_CAST({QID} AS BIGINT) AS qid_value
    FROM scan_rows
    WHERE asset_name IS NOT NULL AND asset_name <> '' AND asset_name <> 'Asset Name'
      AND NOT (sheet = 'PROCV' AND asset_name = '#N/D')
      AND regexp_full_match({QID}, '[+-]?[0-9]+')
      AND TRY_CAST({QID} AS BIGINT) <> 0
)"""

DETECTIONS = """det AS (
    SELECT file, sheet, row_no, received_at, qid_value AS qid, coalesce(asset_name, '') AS asset_name,
           coalesce(asset_ip, '') AS asset_ip, coalesce(environment, '') AS environment,
           CASE sheet WHEN 'PROCV' THEN 'GetNet' WHEN 'DEMANDAS PM' THEN 'PagoNxt' END AS source
    FROM valid WHERE sheet IN ('PROCV', 'DEMANDAS PM')
)"""

FIRST_DEFINITIONS = """firsts AS (
    SELECT qid_value AS qid, file, row_no, coalesce(title, '') AS title,
           coalesce(severity, '') AS severity, coalesce(solution, '') AS solution
    FROM (SELECT *, row_number() OVER (PARTITION BY qid_value ORDER BY received_at, file, row_no) AS rn
          FROM valid) WHERE rn = 1
)"""

CATALOG = """catalog AS (
    SELECT qid, coalesce(title, '') AS title, coalesce(severity, '') AS severity,
           coalesce(threat, '') AS threat, coalesce(solution, '') AS solution,
           coalesce(category, '') AS category, false AS new
    FROM vuln_defs
    UNION ALL
    SELECT qid, title, severity, '' AS threat, solution, '' AS category, true AS new
    FROM firsts WHERE qid NOT IN (SELECT qid FROM vuln_defs)
)"""

CMDB_FULL = f"""cmdb AS (
    SELECT file, sheet AS source_sheet, row_no,
           CASE sheet WHEN 'CMDB Geral GETNET Brasil' THEN 'GetNet' ELSE 'PagoNxt' END AS client,
           CASE sheet WHEN 'CMDB Geral GETNET Brasil' THEN 0 ELSE 1 END AS sheet_rank,
           {clean('hostname')} AS hostname, {clean('contingency')} AS contingency,
           {db_type('db_type')} AS db_type, {cmdb_status('status')} AS status,
           {clean('environment')} AS environment,
           CASE WHEN sheet = 'CMDB Geral GETNET Brasil' THEN NULL ELSE {clean('zone')} END AS zone,
           CASE WHEN sheet = 'CMDB Geral GETNET Brasil' THEN NULL ELSE {clean('country')} END AS country,
           {clean('ip_service')} AS ip_service
    FROM cmdb_rows
    WHERE sheet IN ('CMDB Geral GETNET Brasil', 'CMDB Geral LATAM')
      AND {clean('db_type')} <> '' AND {clean('db_type')} NOT IN ('None', 'N/A') AND {db_type('db_type')} <> ''
)"""

HOSTS = """hosts AS (
    SELECT * FROM (
        SELECT *, lower(hostname) AS host_key,
               row_number() OVER (PARTITION BY lower(hostname) ORDER BY file DESC, sheet_rank DESC, row_no DESC) AS rn
        FROM cmdb WHERE hostname <> '') WHERE rn = 1
)"""

FINDINGS = f"""findings AS (
    SELECT d.*, lower(d.asset_name) AS host_key, c.title, c.severity, c.solution, {squad('c.title')} AS squad,
           h.client, h.db_type, h.status AS cmdb_status, h.environment AS cmdb_environment
    FROM det d JOIN catalog c USING (qid) JOIN hosts h ON lower(d.asset_name) = h.host_key
)"""

FINDINGS_CHAIN = ",\n".join([VALID_SCANS, DETECTIONS, FIRST_DEFINITIONS, CATALOG, CMDB_FULL, HOSTS, FINDINGS])


def _all_blank(cols: list[str]) -> str:
    return " AND ".join(f"coalesce({c}, '') = ''" for c in cols)


SERVER_TEXT = ["environment", "primary_hostname", "standby_hostname", "psu_version", "email_sent", "alignment",
               "ggs_version", "primary_contact", "responsible_team", "system_product", "application_day",
               "start_time", "end_time", "observation"]

SERVERS = f"""servers AS (
    SELECT file, row_no, {", ".join(f"{clean(c)} AS {c}" for c in SERVER_TEXT if c != "psu_version")},
           CASE WHEN lower({clean('psu_version')}) = 'descontinuado' THEN '' ELSE {clean('psu_version')} END AS psu_version,
           CASE WHEN {clean('standby_hostname')} IN ('', 'N/A', 'None') THEN 0 ELSE 1 END AS has_standby,
           CASE WHEN {clean('standby_hostname')} IN ('', 'N/A', 'None') THEN 1 ELSE 2 END AS total_servers,
           CASE WHEN contains({clean('primary_hostname')}, '(G)') OR contains({clean('standby_hostname')}, '(G)')
                THEN 1 ELSE 0 END AS has_ggs
    FROM server_rows
    WHERE sheet = 'GetNet - Oracle Databases'
      AND NOT ({_all_blank(["environment", "primary_hostname", "standby_hostname", "psu_version", "email_sent"])})
)"""

MONTHS = "['JANEIRO', 'FEVEREIRO', 'MARÇO', 'ABRIL', 'MAIO', 'JUNHO', 'JULHO', 'AGOSTO', 'SETEMBRO', 'OUTUBRO', 'NOVEMBRO', 'DEZEMBRO']"


def change_status(x: str) -> str:
    """DuckDB expression: canonical change status."""
    from patchscope.functions.rules import CHANGE_STATUS_EXACT
    s = strip(x)
    exact = " ".join(f"WHEN {s} = '{k}' THEN '{v}'" for k, v in CHANGE_STATUS_EXACT.items())
    return (f"(CASE WHEN coalesce({s}, '') = '' THEN 'NOVO' {exact} "
            f"WHEN starts_with(lower({s}), 'freezin') THEN 'FREEZING' ELSE {s} END)")


EXTENDED = " OR ".join(f"{clean(f'cell_{i}')} <> ''" for i in range(13, 18))
CHANGE_TEXT = ["client", "db_type", "environment", "day_of_week", "start_date", "end_date", "change_number",
               "title", "assigned_to", "observation"]

CHANGES = f"""chg AS (
    SELECT file, sheet, row_no,
           2000 + CAST(right(sheet, 2) AS INTEGER) AS year,
           CAST(list_position({MONTHS}, regexp_extract(sheet, '^(.*)-[0-9]{{2}}$', 1)) AS INTEGER) AS month,
           {", ".join(f"{clean(c)} AS {c}" for c in CHANGE_TEXT)}, {change_status('status')} AS status,
           CASE WHEN {EXTENDED} THEN '' ELSE {clean('cell_11')} END AS vulnerability,
           CASE WHEN {EXTENDED} THEN '' ELSE {clean('cell_12')} END AS opened_by,
           CASE WHEN {EXTENDED} THEN {clean('cell_11')} ELSE '' END AS vulnerability_before,
           CASE WHEN {EXTENDED} THEN {clean('cell_17')} ELSE '' END AS new_gmud
    FROM change_rows
    WHERE regexp_full_match(sheet, '(JANEIRO|FEVEREIRO|MARÇO|ABRIL|MAIO|JUNHO|JULHO|AGOSTO|SETEMBRO|OUTUBRO|NOVEMBRO|DEZEMBRO)-[0-9]{{2}}')
      AND NOT ({_all_blank(["client", "db_type", "environment", "status", "day_of_week", "start_date", "end_date",
                             "change_number", "title", "assigned_to"])})
)"""


def _blank_cell(i: int) -> str:
    c, k = f"cells[{i + 1}]", f"kinds[{i + 1}]"
    return (f"({c} IS NULL OR {c} = '' OR ({k} = 'n' AND TRY_CAST({c} AS DOUBLE) = 0) "
            f"OR ({k} = 'b' AND lower({c}) IN ('false', '0')))")


KEPT_SHEET_ROW = "row_no > 1 AND NOT (" + " AND ".join(_blank_cell(i) for i in range(5)) + ")"

OLD_CMDB = f"""old AS (
    SELECT file, row_no, {clean('cells[1]')} AS environment, {clean('cells[2]')} AS name,
           {clean('cells[3]')} AS contingency_name, {clean('cells[4]')} AS db_type, {clean('cells[7]')} AS status,
           {clean('cells[24]')} AS ip_address
    FROM sheet_rows WHERE sheet = 'GetNet CMDB - Databases' AND {KEPT_SHEET_ROW}
)"""

CMDB_FULL_WIDE = CMDB_FULL.replace(
    f"{clean('ip_service')} AS ip_service",
    f"{clean('ip_service')} AS ip_service, {clean('ip_backup')} AS ip_backup, {clean('db_version')} AS db_version, "
    f"{clean('primary_contact')} AS primary_contact, {clean('system_product')} AS system_product, "
    f"{clean('description')} AS description")

ENRICHED = """enriched AS (
    SELECT c.*, s.file AS server_file, s.row_no AS server_row_no, s.psu_version AS oracle_psu,
           s.start_time AS oracle_start, s.end_time AS oracle_end, s.primary_contact AS oracle_contact,
           s.responsible_team AS oracle_team, s.standby_hostname AS oracle_standby
    FROM cmdb c LEFT JOIN servers s ON lower(c.hostname) = lower(s.primary_hostname) AND c.environment = s.environment
)"""


def sheet_layout(sheet: str, columns: list[str]) -> str:
    """DuckDB query binding a sheet's positional cells to names."""
    cols = ", ".join(f"{clean(f'cells[{i + 1}]')} AS {c}" for i, c in enumerate(columns))
    return f"SELECT file, row_no, {cols} FROM sheet_rows WHERE sheet = '{sheet}' AND {KEPT_SHEET_ROW}"


LAST_UPDATES = """last_upd AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file, sheet, row_no ORDER BY edit_seq DESC) AS rn
                   FROM change_edits WHERE action = 'update') WHERE rn = 1
)"""
