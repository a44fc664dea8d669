"""Change-request jobs: loading, edits, forms, lists and per-host history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions import dates as D
from patchscope.functions import rules as R
from patchscope.functions.text import clean, equals_optional, search_any
from patchscope.operators import changes as ch
from patchscope.operators import hosts as hs
from patchscope.operators.cmdb import ALL_TENANTS, scope_client
from patchscope.operators.lists import paginate, sort_columns
from patchscope.plans import sql_parts as _q
from patchscope.sources.tables import read_table

# Newest start first (as text), then the change key.
CHANGE_ORDER = ["-start_date", "file", "sheet", "row_no"]


def change_order():
    """The sort expressions of ``CHANGE_ORDER``."""
    return sort_columns(CHANGE_ORDER)


def changes(spark: SparkSession, data_dir: str, client: str | None = None,
            everything: tuple[str, ...] = ALL_TENANTS) -> DataFrame:
    """Loaded change rows, optionally of one tenant; a client of ``everything`` keeps all."""
    return scope_client(ch.load_changes(read_table(spark, data_dir, "change_rows")), client, everything=everything)


def filtered_changes(spark, data_dir, client=None, year=None, month=None, status=None, assigned_to=None, search=None):
    """The scoped, filtered, searched change rows that lists and exports share."""
    df = changes(spark, data_dir, client)
    df = df.where(equals_optional({"year": year, "month": month, "status": status, "assigned_to": assigned_to}))
    return df.where(search_any(["change_number", "title", "assigned_to"], search))


def edits(spark, data_dir):
    """The batch of change edits."""
    return read_table(spark, data_dir, "change_edits")


def forms(spark, data_dir):
    """Submitted change forms."""
    return read_table(spark, data_dir, "change_forms")


def union_month_sheets(spark, data_dir):
    """Rows of every monthly sheet with the sheet's year and month."""
    return ch.union_month_sheets(read_table(spark, data_dir, "change_rows")).select(
        "file", "sheet", "row_no", "year", "month", "start_date")


def resolve_change_layout(spark, data_dir):
    """Each change row's trailing cells bound as classic or extended fields."""
    return ch.resolve_layout(read_table(spark, data_dir, "change_rows")).select(
        "file", "sheet", "row_no", "extended", *ch.CLASSIC_FIELDS, *ch.EXTENDED_FIELDS)


def load_changes(spark, data_dir):
    """The cleaned change table (monthly sheets only, blank rows dropped)."""
    return changes(spark, data_dir).select(
        "file", "sheet", "row_no", "year", "month", "client", "status", "start_date", "title", "assigned_to",
        "vulnerability", "opened_by", "vulnerability_before", "new_gmud")


def normalize_change_status(spark, data_dir):
    """Raw and canonical status of every change row."""
    return read_table(spark, data_dir, "change_rows").select(
        "file", "sheet", "row_no", F.col("status").alias("raw_status"),
        R.normalize_change_status("status").alias("status"))


def clean_datetimes(spark, data_dir):
    """Start and end cells as stripped text with a typed date-time twin."""
    rows = read_table(spark, data_dir, "change_rows")
    return rows.select("file", "sheet", "row_no", clean("start_date").alias("start_date"),
                       clean("end_date").alias("end_date"),
                       D.parse_sheet_datetime("start_date").alias("start_ts"),
                       D.parse_sheet_datetime("end_date").alias("end_ts"))


def classify_status(spark, data_dir):
    """Lifecycle class and success flag of each loaded change."""
    return changes(spark, data_dir).select(
        "file", "sheet", "row_no", "status", R.classify_status("status").alias("status_class"),
        F.coalesce(F.col("status").contains("Sucesso"), F.lit(False)).alias("success"))


def format_report_dates(spark, data_dir):
    """Month label and dd/MM/yyyy labels of each loaded change."""
    c = changes(spark, data_dir)
    ts = D.parse_sheet_datetime("start_date")
    dash = F.lit("—")
    date_label = (F.when(F.col("start_date") == "", dash)
                  .when(ts.isNotNull(), F.date_format(ts, "dd/MM/yyyy")).otherwise(F.col("start_date")))
    datetime_label = (F.when(F.col("start_date") == "", dash)
                      .when(ts.isNotNull(), F.date_format(ts, "dd/MM/yyyy HH:mm")).otherwise(F.col("start_date")))
    return c.select("file", "sheet", "row_no", D.month_label("year", "month").alias("month_label"),
                    date_label.alias("date_label"), datetime_label.alias("datetime_label"))


def extract_title_hosts(spark, data_dir):
    """Hosts named after the last vertical bar of each title, with their position."""
    return ch.title_hosts(changes(spark, data_dir))


def filter_optional_equals(spark, data_dir, year=None, month=None, status=None, assigned_to=None):
    """Loaded changes matching the given year, month, status and assignee."""
    cond = equals_optional({"year": year, "month": month, "status": status, "assigned_to": assigned_to})
    return changes(spark, data_dir).where(cond).select(
        "file", "sheet", "row_no", "year", "month", "status", "assigned_to")


def filter_text_search(spark, data_dir, term=""):
    """Loaded changes whose number, title or assignee contains the term."""
    return changes(spark, data_dir).where(search_any(["change_number", "title", "assigned_to"], term)).select(
        "file", "sheet", "row_no", "change_number", "title", "assigned_to")


def list_changes(spark, data_dir, client=None, year=None, month=None, status=None, assigned_to=None,
                 search=None, page=1, per_page=50, last=None):
    """One page of the scoped, filtered, searched change list, newest start first."""
    df = filtered_changes(spark, data_dir, client, year, month, status, assigned_to, search)
    return paginate(df, CHANGE_ORDER, page, per_page, last).select(
        "position", "file", "sheet", "row_no", "start_date", "title", "total", "pages")


def lookup_changes(spark, data_dir):
    """Loaded changes named by the identities in the edit batch."""
    wanted = edits(spark, data_dir).select(*ch.CHANGE_KEY).distinct()
    return changes(spark, data_dir).join(wanted, ch.CHANGE_KEY, "left_semi").select(
        "file", "sheet", "row_no", "year", "month", "status", "title")


def updated_changes(spark, data_dir):
    """The change table with the batch's last update per change applied."""
    return ch.apply_updates(changes(spark, data_dir), edits(spark, data_dir))


def edited_changes(spark, data_dir):
    """The change table with the batch's deletes and last updates applied."""
    return ch.apply_edits(changes(spark, data_dir), edits(spark, data_dir))


def generate_change_titles(spark, data_dir):
    """The standard change title of each submitted form."""
    return ch.form_title(forms(spark, data_dir))


def derive_change_calendar(spark, data_dir):
    """Parsed start and end, month sheet and weekday of each valid form."""
    return ch.form_calendar(forms(spark, data_dir)).select("form_id", "start_ts", "end_ts", "sheet", "weekday")


def form_changes(spark, data_dir):
    """Change rows built from the valid forms."""
    return ch.forms_to_changes(forms(spark, data_dir))


# --- per-host history ----------------------------------------------------------------

def history_for(host_keys: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Ranked (host, change) pairs for the given host keys."""
    return hs.rank_history(hs.change_mentions(changes_df, host_keys))


def host_change_history(spark, data_dir, hosts=None):
    """For every CMDB host, or those named in ``hosts``, the changes naming it, newest first."""
    from patchscope.plans.inventory import full_cmdb
    keys = hs.folded_host_keys(hs.only_hosts(full_cmdb(spark, data_dir), "hostname", hosts), "hostname")
    return history_for(keys, changes(spark, data_dir)).select(
        "host_key", "file", "sheet", "row_no", "start_date", "title", "rank")


def host_detail_report(spark, data_dir, hosts=None):
    """Every host profile, or those of ``hosts``, with its number of matching changes and the newest one."""
    from patchscope.plans.inventory import host_profiles
    profiles = host_profiles(spark, data_dir, hosts)
    keys = profiles.select("host_key").distinct()
    hist = history_for(keys, changes(spark, data_dir))
    per_host = hist.groupBy("host_key").agg(
        F.count(F.lit(1)).alias("changes"),
        F.min(F.when(F.col("rank") == 1, F.struct(F.col("start_date"), F.col("title")))).alias("latest"))
    return (profiles.join(per_host, "host_key", "left")
            .select("host_key", "source", "oracle_psu",
                    F.coalesce(F.col("changes"), F.lit(0)).cast("bigint").alias("changes"),
                    F.col("latest.start_date").alias("latest_start"), F.col("latest.title").alias("latest_title")))


# --- reference SQL (DuckDB) -------------------------------------------------------------

LOAD_CHANGES_SQL = f"""WITH {_q.CHANGES}
SELECT file, sheet, row_no, year, month, client, status, start_date, title, assigned_to, vulnerability,
       opened_by, vulnerability_before, new_gmud FROM chg"""

HOST_CHANGE_HISTORY_SQL = f"""WITH {_q.CMDB_FULL}, {_q.CHANGES},
hosts AS (SELECT DISTINCT lower(hostname) AS host_key FROM cmdb WHERE hostname <> ''),
pairs AS (
    SELECT h.host_key, c.file, c.sheet, c.row_no, c.start_date, c.title
    FROM hosts h JOIN chg c
      ON contains(lower(c.title), h.host_key) OR contains(lower(c.observation), h.host_key))
SELECT host_key, file, sheet, row_no, start_date, title,
       CAST(row_number() OVER (PARTITION BY host_key ORDER BY start_date DESC, file, sheet, row_no) AS INTEGER) AS rank
FROM pairs"""

LIST_CHANGES_SQL = f"""WITH {_q.CHANGES}, n AS (
    SELECT *, row_number() OVER (ORDER BY start_date DESC, file, sheet, row_no) AS position,
           count(*) OVER () AS total FROM chg)
SELECT position, file, sheet, row_no, start_date, title, total, CAST(ceil(total / 50.0) AS BIGINT) AS pages
FROM n WHERE position <= 50"""

EXTRACT_TITLE_HOSTS_SQL = f"""WITH {_q.CHANGES}, split AS (
    SELECT file, sheet, row_no, string_split(split_part(title, '|', -1), ',') AS parts FROM chg WHERE contains(title, '|')),
pieces AS (SELECT file, sheet, row_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS idx FROM split),
kept AS (SELECT file, sheet, row_no, idx, {_q.strip('piece')} AS host FROM pieces)
SELECT file, sheet, row_no, CAST(row_number() OVER (PARTITION BY file, sheet, row_no ORDER BY idx) AS INTEGER) AS position,
       host
FROM kept WHERE host <> ''"""

FORMAT_REPORT_DATES_SQL = f"""WITH {_q.CHANGES}, p AS (
    SELECT *, CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                   THEN TRY_CAST(start_date AS TIMESTAMP) END AS ts FROM chg)
SELECT file, sheet, row_no,
       ['Jan', 'Fev', 'Mar', 'Abr', 'Mai', 'Jun', 'Jul', 'Ago', 'Set', 'Out', 'Nov', 'Dez'][month] || '/' ||
           lpad(CAST(year % 100 AS VARCHAR), 2, '0') AS month_label,
       CASE WHEN start_date = '' THEN '—' WHEN ts IS NOT NULL THEN strftime(ts, '%d/%m/%Y') ELSE start_date END AS date_label,
       CASE WHEN start_date = '' THEN '—' WHEN ts IS NOT NULL THEN strftime(ts, '%d/%m/%Y %H:%M') ELSE start_date END
           AS datetime_label
FROM p"""

UPDATE_CHANGES_SQL = f"""WITH {_q.CHANGES}, {_q.LAST_UPDATES}
SELECT c.file, c.sheet, c.row_no,
       CASE WHEN u.rn IS NULL THEN c.client ELSE u.client END AS client,
       CASE WHEN u.rn IS NULL THEN c.status ELSE u.status END AS status,
       CASE WHEN u.rn IS NULL THEN c.start_date ELSE u.start_date END AS start_date,
       CASE WHEN u.rn IS NULL THEN c.title ELSE u.title END AS title,
       CASE WHEN u.rn IS NULL THEN c.assigned_to ELSE u.assigned_to END AS assigned_to,
       CASE WHEN u.rn IS NULL THEN c.observation ELSE u.observation END AS observation,
       CASE WHEN u.rn IS NULL THEN c.vulnerability ELSE u.vulnerability END AS vulnerability,
       CASE WHEN u.rn IS NULL THEN c.opened_by ELSE u.opened_by END AS opened_by,
       c.year, c.month
FROM chg c LEFT JOIN last_upd u USING (file, sheet, row_no)"""

APPLY_CHANGE_EDITS_SQL = f"""WITH {_q.CHANGES}, {_q.LAST_UPDATES},
deleted AS (SELECT DISTINCT file, sheet, row_no FROM change_edits WHERE action = 'delete')
SELECT c.file, c.sheet, c.row_no,
       CASE WHEN u.rn IS NULL THEN c.status ELSE u.status END AS status,
       CASE WHEN u.rn IS NULL THEN c.title ELSE u.title END AS title,
       CASE WHEN u.rn IS NULL THEN c.assigned_to ELSE u.assigned_to END AS assigned_to,
       CASE WHEN u.rn IS NULL THEN c.observation ELSE u.observation END AS observation
FROM chg c LEFT JOIN last_upd u USING (file, sheet, row_no)
WHERE (c.file, c.sheet, c.row_no) NOT IN (SELECT (file, sheet, row_no) FROM deleted)"""

DELETE_CHANGES_SQL = f"""WITH {_q.CHANGES}
SELECT DISTINCT e.file, e.sheet, e.row_no,
       EXISTS (SELECT 1 FROM chg c WHERE c.file = e.file AND c.sheet = e.sheet AND c.row_no = e.row_no) AS existed
FROM change_edits e WHERE e.action = 'delete'"""

LOOKUP_CHANGES_SQL = f"""WITH {_q.CHANGES}
SELECT file, sheet, row_no, year, month, status, title FROM chg
WHERE (file, sheet, row_no) IN (SELECT (file, sheet, row_no) FROM change_edits)"""

GENERATE_CHANGE_TITLES_SQL = f"""SELECT form_id,
    '[' || CASE WHEN {_q.clean('change_type')} <> '' THEN {_q.clean('change_type')}
                WHEN {_q.clean('client')} = 'PagoNxt' THEN 'PagoNxt' ELSE 'Escopo Fechado' END
        || ' - BD' || CASE WHEN {_q.clean('priority')} <> '' THEN ' - ' || {_q.clean('priority')} ELSE '' END
        || '] Atualização PSU ' || CASE WHEN {_q.clean('psu_level')} <> '' THEN {_q.clean('psu_level')} ELSE '19.29' END
        || ' conforme orientação Oracle | ' || {_q.clean('hosts')} AS generated_title
FROM change_forms"""

DERIVE_CHANGE_CALENDAR_SQL = f"""WITH p AS (
    SELECT form_id,
           CASE WHEN regexp_full_match({_q.strip('start_at')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_STRPTIME({_q.strip('start_at')}, '%Y-%m-%dT%H:%M') END AS start_ts,
           CASE WHEN regexp_full_match({_q.strip('end_at')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                THEN TRY_STRPTIME({_q.strip('end_at')}, '%Y-%m-%dT%H:%M') END AS end_parsed
    FROM change_forms)
SELECT form_id, start_ts, coalesce(end_parsed, start_ts + INTERVAL 2 HOUR) AS end_ts,
       {_q.MONTHS}[month(start_ts)] || '-' || lpad(CAST(year(start_ts) % 100 AS VARCHAR), 2, '0') AS sheet,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(start_ts)]
           AS weekday
FROM p WHERE start_ts IS NOT NULL"""

NORMALIZE_CHANGE_STATUS_SQL = f"""SELECT file, sheet, row_no, status AS raw_status, {_q.change_status('status')} AS status
FROM change_rows"""

UNION_MONTH_SHEETS_SQL = f"""SELECT file, sheet, row_no, 2000 + CAST(right(sheet, 2) AS INTEGER) AS year,
       CAST(list_position({_q.MONTHS}, regexp_extract(sheet, '^(.*)-[0-9]{{2}}$', 1)) AS INTEGER) AS month, start_date
FROM change_rows
WHERE regexp_full_match(sheet, '(JANEIRO|FEVEREIRO|MARÇO|ABRIL|MAIO|JUNHO|JULHO|AGOSTO|SETEMBRO|OUTUBRO|NOVEMBRO|DEZEMBRO)-[0-9]{{2}}')"""

RESOLVE_CHANGE_LAYOUT_SQL = f"""SELECT file, sheet, row_no, ({_q.EXTENDED}) AS extended,
       CASE WHEN {_q.EXTENDED} THEN '' ELSE {_q.clean('cell_11')} END AS vulnerability,
       CASE WHEN {_q.EXTENDED} THEN '' ELSE {_q.clean('cell_12')} END AS opened_by,
       {", ".join(f"CASE WHEN {_q.EXTENDED} THEN {_q.clean(f'cell_{11 + i}')} ELSE '' END AS {n}" for i, n in enumerate(
           ["vulnerability_before", "vulnerability_after", "closing_code", "needs_replan", "new_start_date",
            "new_end_date", "new_gmud"]))}
FROM change_rows"""

CLASSIFY_STATUS_SQL = f"""WITH {_q.CHANGES}, s AS (SELECT *, lower(status) AS ls FROM chg)
SELECT file, sheet, row_no, status,
       CASE WHEN status = '' THEN NULL
            WHEN contains(ls, 'encerrada') OR contains(ls, 'conclu') THEN 'encerrada'
            WHEN contains(ls, 'implementar') OR contains(ls, 'em andamento') THEN 'implementar'
            WHEN contains(ls, 'replanejar') OR contains(ls, 'replanejada') THEN 'replanejar'
            WHEN contains(ls, 'cancel') THEN 'cancelada'
            WHEN contains(ls, 'ativo') OR contains(ls, 'ativa') THEN 'ativo'
            WHEN contains(ls, 'aberta') OR contains(ls, 'aberto') THEN 'aberta'
            ELSE 'implementar' END AS status_class,
       contains(status, 'Sucesso') AS success
FROM s"""

FILTER_OPTIONAL_EQUALS_SQL = f"""WITH {_q.CHANGES} SELECT file, sheet, row_no, year, month, status, assigned_to FROM chg"""

FILTER_TEXT_SEARCH_SQL = f"""WITH {_q.CHANGES} SELECT file, sheet, row_no, change_number, title, assigned_to FROM chg"""

CLEAN_DATETIMES_SQL = f"""WITH c AS (SELECT file, sheet, row_no, {_q.clean('start_date')} AS start_date,
                             {_q.clean('end_date')} AS end_date FROM change_rows)
SELECT file, sheet, row_no, start_date, end_date,
       CASE WHEN regexp_full_match(start_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_STRPTIME(start_date, '%Y-%m-%d %H:%M:%S') END AS start_ts,
       CASE WHEN regexp_full_match(end_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN TRY_STRPTIME(end_date, '%Y-%m-%d %H:%M:%S') END AS end_ts
FROM c"""

HOST_DETAIL_REPORT_SQL = f"""WITH {_q.CMDB_FULL}, {_q.SERVERS}, {_q.ENRICHED}, {_q.CHANGES},
from_cmdb AS (
    SELECT lower(hostname) AS host_key, oracle_psu, 'CMDB Full' AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(hostname) ORDER BY file, sheet_rank, row_no,
                 server_row_no IS NULL, server_file, server_row_no) AS rn FROM enriched WHERE hostname <> '')
    WHERE rn = 1),
from_inv AS (
    SELECT lower(primary_hostname) AS host_key, psu_version AS oracle_psu, 'Inventory Only' AS source
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(primary_hostname) ORDER BY file, row_no) AS rn
          FROM servers WHERE primary_hostname <> '')
    WHERE rn = 1 AND lower(primary_hostname) NOT IN (SELECT host_key FROM from_cmdb)),
profiles AS (SELECT * FROM from_cmdb UNION ALL SELECT * FROM from_inv),
pairs AS (
    SELECT p.host_key, c.file, c.sheet, c.row_no, c.start_date, c.title,
           row_number() OVER (PARTITION BY p.host_key ORDER BY c.start_date DESC, c.file, c.sheet, c.row_no) AS rank
    FROM profiles p JOIN chg c ON contains(lower(c.title), p.host_key) OR contains(lower(c.observation), p.host_key)),
agg AS (SELECT host_key, count(*) AS changes, max(start_date) FILTER (WHERE rank = 1) AS latest_start,
               max(title) FILTER (WHERE rank = 1) AS latest_title FROM pairs GROUP BY host_key)
SELECT p.host_key, p.source, p.oracle_psu, coalesce(a.changes, 0) AS changes, a.latest_start, a.latest_title
FROM profiles p LEFT JOIN agg a USING (host_key)"""

APPEND_CHANGES_SQL = f"""WITH p AS (
    SELECT *, CASE WHEN regexp_full_match({_q.strip('start_at')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                   THEN TRY_STRPTIME({_q.strip('start_at')}, '%Y-%m-%dT%H:%M') END AS s,
              CASE WHEN regexp_full_match({_q.strip('end_at')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}')
                   THEN TRY_STRPTIME({_q.strip('end_at')}, '%Y-%m-%dT%H:%M') END AS e
    FROM change_forms)
SELECT form_id, CAST(year(s) AS INTEGER) AS year, CAST(month(s) AS INTEGER) AS month,
       CASE WHEN {_q.clean('client')} = '' THEN 'GetNet' ELSE {_q.clean('client')} END AS client,
       CASE WHEN {_q.clean('db_type')} = '' THEN 'Oracle' ELSE {_q.clean('db_type')} END AS db_type,
       CASE WHEN {_q.clean('environment')} = '' THEN 'PROD' ELSE {_q.clean('environment')} END AS environment,
       CASE WHEN {_q.clean('status')} = '' THEN 'Planejada' ELSE {_q.clean('status')} END AS status,
       ['Segunda-feira', 'Terça-feira', 'Quarta-feira', 'Quinta-feira', 'Sexta-feira', 'Sábado', 'Domingo'][isodow(s)]
           AS day_of_week,
       strftime(s, '%Y-%m-%d %H:%M:%S') AS start_date,
       strftime(coalesce(e, s + INTERVAL 2 HOUR), '%Y-%m-%d %H:%M:%S') AS end_date,
       CASE WHEN {_q.clean('change_number')} = '' THEN 'N/A' ELSE {_q.clean('change_number')} END AS change_number,
       {_q.clean('title')} AS title, {_q.clean('assigned_to')} AS assigned_to, {_q.clean('observation')} AS observation
FROM p WHERE s IS NOT NULL"""

EXPORT_CHANGES_CSV_SQL = f"""WITH {_q.CHANGES}
SELECT change_number, title, status, environment, db_type, client, start_date, end_date, assigned_to, observation
FROM chg"""
