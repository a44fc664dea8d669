"""Import and write jobs: table refreshes, appends, batch edits and CSV exports.

Each job writes under ``target_root`` (by default a new folder under the
session's checkpoint directory) and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from patchscope.operators import changes as ch
from patchscope.operators import cmdb as cm
from patchscope.operators import scans as sc
from patchscope.operators import servers as sv
from patchscope.operators import sheets as sh
from patchscope.plans import sql_parts as _q
from patchscope.plans import change_table as ctab
from patchscope.plans import changes as pch
from patchscope.plans import inventory as pinv
from patchscope.session import work_dir
from patchscope.sinks import csv as csvsink
from patchscope.sinks import tables as tb
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table

# Consolidation tables in audit order, with the keys of the sheets that a refresh replaces.
CONSOLIDATION_TABLES = {
    "servers": ["file"],
    "cmdb": ["file"],
    "gmuds": ctab.KEYS,
    "planning": ["file"],
    "pagonxt": ["file"],
}
AUDIT_COLUMNS = ["source_file", "sheets_imported", "total_records", "status", "message", "imported_at"]


def _root(spark, target_root, name):
    return target_root or work_dir(spark, name)


def consolidation_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The five cleaned consolidation tables of one input folder."""
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    return {
        "servers": sv.load_servers(read_table(spark, data_dir, "server_rows")),
        "cmdb": sh.load_old_cmdb(sheet_rows),
        "gmuds": ctab.change_rows(spark, data_dir),
        "planning": sh.load_planning(sheet_rows),
        "pagonxt": sh.load_tenant_databases(sheet_rows),
    }


def present_sheets(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The sheets of each consolidation table in the input, whether or not any of their rows is kept."""
    sheets = read_table(spark, data_dir, "sheet_rows")
    return {
        "servers": read_table(spark, data_dir, "server_rows").select("file"),
        "cmdb": sheets.where(F.col("sheet") == sh.OLD_CMDB_SHEET).select("file"),
        "gmuds": ctab.present_months(spark, data_dir),
        "planning": sheets.where(F.col("sheet") == sh.PLANNING_SHEET).select("file"),
        "pagonxt": sheets.where(F.col("sheet") == sh.TENANT_DB_SHEET).select("file"),
    }


def consolidation_files(spark, data_dir) -> DataFrame:
    """Every consolidation file named by the raw tables."""
    return (read_table(spark, data_dir, "server_rows").select("file")
            .union(read_table(spark, data_dir, "change_rows").select("file"))
            .union(read_table(spark, data_dir, "sheet_rows").select("file")).distinct())


def rows_per_file(spark, staged: dict[str, DataFrame]) -> DataFrame:
    """Rows written per (file, table)."""
    parts = [df.groupBy("file").agg(F.count(F.lit(1)).alias("rows"))
             .select("file", F.lit(name).alias("table"), "rows") for name, df in staged.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_rows(files: DataFrame, report: DataFrame) -> DataFrame:
    """One audit row per file: tables that got rows (in audit order), total, status, message."""
    pivot = report.groupBy("file").pivot("table", list(CONSOLIDATION_TABLES)).agg(F.sum("rows"))
    per_file = files.join(pivot, "file", "left")
    got = [F.when(F.col(t) > 0, F.lit(t)) for t in CONSOLIDATION_TABLES]
    total = sum((F.coalesce(F.col(t), F.lit(0)) for t in CONSOLIDATION_TABLES), F.lit(0)).cast("bigint")
    n = sum((F.when(F.col(t) > 0, 1).otherwise(0) for t in CONSOLIDATION_TABLES), F.lit(0))
    return per_file.select(
        F.col("file").alias("source_file"), F.concat_ws(", ", *got).alias("sheets_imported"),
        total.alias("total_records"), F.lit("success").alias("status"),
        F.format_string("Imported %d total records from %d data sources", total, n).alias("message"),
        F.current_timestamp().alias("imported_at"))


def failed_audit_rows(spark, source: str, error: Exception) -> DataFrame:
    """The audit row of a failed run."""
    return spark.range(1).select(
        F.lit(source).alias("source_file"), F.lit("").alias("sheets_imported"),
        F.lit(0).cast("bigint").alias("total_records"), F.lit("error").alias("status"),
        F.lit(str(error)).alias("message"), F.current_timestamp().alias("imported_at"))


def run_consolidation(spark: SparkSession, data_dir: str, target_root: str) -> tuple[DataFrame, DataFrame]:
    """Refresh the five consolidation tables and append the audit; returns (report, audit).

    Every sheet in the input replaces its own rows and no others; edits of a
    replaced month are forgotten with it. All tables switch together.
    """
    try:
        outputs = {name: (df, CONSOLIDATION_TABLES[name]) for name, df in consolidation_tables(spark, data_dir).items()}
        present = present_sheets(spark, data_dir)
        log = {ctab.LOG: (ctab.empty_log(spark), ctab.KEYS)}
        staged = vs.change_tables(spark, target_root, outputs | log, present=present | {ctab.LOG: present["gmuds"]})
        del staged[ctab.LOG]
        report = rows_per_file(spark, staged).where(F.col("rows") > 0)
        tb.write_table(report, f"{target_root}/_reports/consolidation")
        report = tb.read_written(spark, f"{target_root}/_reports/consolidation", report.schema)
        audit = audit_rows(consolidation_files(spark, data_dir), report)
    except Exception as error:
        tb.append_table(failed_audit_rows(spark, data_dir, error), f"{target_root}/import_log")
        raise
    tb.write_table(audit, f"{target_root}/_reports/import_audit")
    audit = tb.read_written(spark, f"{target_root}/_reports/import_audit", audit.schema)
    tb.append_table(audit, f"{target_root}/import_log")
    return report, audit


def refresh_consolidation(spark, data_dir, target_root=None):
    """Refresh the five consolidation tables; rows written per file and table."""
    report, _ = run_consolidation(spark, data_dir, _root(spark, target_root, "consolidation"))
    return report.select("file", "table", F.col("rows").cast("bigint").alias("rows"))


def import_audit(spark, data_dir, target_root=None):
    """Refresh the consolidation tables; the audit rows of the run."""
    _, audit = run_consolidation(spark, data_dir, _root(spark, target_root, "consolidation"))
    return audit.select(*AUDIT_COLUMNS)


def refresh_cmdb_full(spark, data_dir, target_root=None):
    """Replace ``cmdb_full`` per tenant partition; a region absent from the input keeps its rows."""
    root = _root(spark, target_root, "cmdb_full")
    rows = read_table(spark, data_dir, "cmdb_rows")
    full = cm.cmdb_full(rows)
    regions = rows.select("sheet").distinct().select(cm.sheet_tenant().alias("client")).where("client is not null")
    written = vs.change_tables(spark, root, {"cmdb_full": (full, ["client"])}, present={"cmdb_full": regions})["cmdb_full"]
    audit = written.agg(
        F.lit(data_dir).alias("source_file"),
        F.concat_ws(", ", F.array_sort(F.collect_set("source_sheet"))).alias("sheets_imported"),
        F.count(F.lit(1)).alias("total_records"), F.lit("success").alias("status"),
        F.format_string("Imported %d CMDB records", F.count(F.lit(1))).alias("message"),
        F.current_timestamp().alias("imported_at"))
    tb.append_table(audit, f"{root}/import_log")
    return written.select("file", "client", "source_sheet", "row_no", "hostname", "contingency", "db_type",
                          "status", "environment", "zone", "country", "ip_service")


def held_definitions(spark, data_dir, target_root) -> DataFrame:
    """The held vulnerability definitions, those stored by earlier runs included."""
    held, earlier = read_table(spark, data_dir, "vuln_defs"), vs.read_current(spark, target_root, "qualys_vulnerabilities")
    if earlier is None:
        return held
    earlier = earlier.select(held.columns)
    return earlier.unionByName(held.join(earlier.select("qid"), "qid", "left_anti").select(held.columns))


def write_catalog(spark, data_dir, target_root) -> tuple[DataFrame, int]:
    """Write the held catalog extended with unseen qids; returns it and the true new-qid count.

    The count comes from an observation on the write itself, so it costs no second pass.
    """
    scans = read_table(spark, data_dir, "scan_rows")
    catalog = sc.merge_catalog(held_definitions(spark, data_dir, target_root), scans)
    obs = Observation("catalog")
    staged = vs.change_tables(spark, target_root, {"qualys_vulnerabilities": (
        catalog.observe(obs, F.count_if(F.col("new")).alias("new_qids")), None)})
    new_qids = obs.get["new_qids"]
    tb.write_table(spark.range(1).select(F.lit(new_qids).cast("bigint").alias("new_qids")),
                   f"{target_root}/_reports/new_qids")
    return staged["qualys_vulnerabilities"], new_qids


def merge_catalog_new_qids(spark, data_dir, target_root=None):
    """Write the extended catalog; the catalog with its new flags."""
    catalog, _ = write_catalog(spark, data_dir, _root(spark, target_root, "catalog"))
    return catalog.select("qid", "title", "severity", "threat", "solution", "category", "new")


def run_detection_append(spark, data_dir, target_root) -> tuple[DataFrame, int]:
    """Extend the catalog with unseen qids, then append detections partitioned by source.

    Returns the appended detections and the true number of new qids, counted
    by an observation on the catalog write (no second pass).
    """
    _, new_qids = write_catalog(spark, data_dir, target_root)
    det = sc.detections(read_table(spark, data_dir, "scan_rows"))
    det_path = f"{target_root}/qualys_detections"
    rows = det.drop("title", "severity", "solution", "sheet", "received_at")
    tb.append_table(rows, det_path, ["source"])
    return rows, new_qids


def append_detections(spark, data_dir, target_root=None):
    """Extend the catalog, then append detections by source; the appended rows."""
    det, _ = run_detection_append(spark, data_dir, _root(spark, target_root, "detections"))
    return det.select("file", "row_no", "qid", "asset_name", "asset_ip", "environment", "status",
                      "first_detected", "last_detected", "detection_age", "source")


CHANGE_TABLE_COLUMNS = ["form_id", "year", "month", "client", "db_type", "environment", "status", "day_of_week",
                        "start_date", "end_date", "change_number", "title", "assigned_to", "observation"]


def append_changes(spark, data_dir, target_root=None):
    """Append valid forms to the stored change table, each once; all of them. Rejected forms are reported."""
    root = _root(spark, target_root, "changes")
    forms = read_table(spark, data_dir, "change_forms")
    ctab.append_forms(spark, forms, root)
    tb.write_table(ch.rejected_forms(forms).select("form_id", "start_at"), f"{root}/_reports/rejected_forms")
    return ch.forms_to_changes(forms).select(*CHANGE_TABLE_COLUMNS)


def update_changes(spark, data_dir, target_root=None):
    """Apply the batch's updates to the stored change table; the whole table."""
    root = _root(spark, target_root, "change_updates")
    batch = ctab.edit_stored(spark, data_dir, root, "update")
    tb.write_table(batch.where("not found"), f"{root}/_reports/missing_targets")
    return ctab.current_changes(spark, root).select(
        "file", "sheet", "row_no", "client", "status", "start_date", "title", "assigned_to", "observation",
        "vulnerability", "opened_by", "year", "month")


def delete_changes(spark, data_dir, target_root=None):
    """Delete the batch's targets from the stored change table; whether each existed."""
    root = _root(spark, target_root, "change_deletes")
    batch = ctab.edit_stored(spark, data_dir, root, "delete")
    return batch.groupBy("file", "sheet", "row_no").agg(F.bool_or("found").alias("existed"))


def apply_change_edits(spark, data_dir, target_root=None):
    """Apply the batch's deletes and updates to the stored change table; the whole table."""
    root = _root(spark, target_root, "change_edits")
    batch = ctab.edit_stored(spark, data_dir, root)
    tb.write_table(batch.where("not found"), f"{root}/_reports/unknown_targets")
    return ctab.current_changes(spark, root).select(
        "file", "sheet", "row_no", "status", "title", "assigned_to", "observation")


SERVER_CSV_COLUMNS = ["environment", "primary_hostname", "standby_hostname", "psu_version", "system_product",
                      "responsible_team", "primary_contact", "start_time", "end_time", "observation"]
CHANGE_CSV_COLUMNS = ["change_number", "title", "status", "environment", "db_type", "client", "start_date",
                      "end_date", "assigned_to", "observation"]
CMDB_CSV_COLUMNS = ["client", "hostname", "contingency", "db_type", "db_version", "status", "environment",
                    "ip_service", "system_product", "responsible_team", "primary_contact"]


def export_csv(spark, df, order_keys, columns, root, name):
    """Sort by ``order_keys`` (columns of ``df``), keep ``columns``, write one CSV, read it back."""
    path = csvsink.write_csv(spark, df, order_keys, root, name, columns)
    return csvsink.read_csv(spark, path, columns)


def export_servers_csv(spark, data_dir, target_root=None, **filters):
    """Export the server list, with the filters of ``list_servers``, as one CSV file; the exported rows."""
    root = _root(spark, target_root, "exports")
    return export_csv(spark, pinv.filtered_servers(spark, data_dir, **filters),
                      ["environment", "primary_hostname", "file", "row_no"], SERVER_CSV_COLUMNS, root, "servers")


def export_changes_csv(spark, data_dir, client=None, target_root=None, **filters):
    """Export the scoped change list, with the filters of ``list_changes``, as one CSV file; the exported rows."""
    root = _root(spark, target_root, "exports")
    return export_csv(spark, pch.filtered_changes(spark, data_dir, client, **filters), pch.change_order(),
                      CHANGE_CSV_COLUMNS, root, "gmuds")


def export_cmdb_csv(spark, data_dir, client=None, target_root=None, **filters):
    """Export the scoped CMDB list, with the filters of ``list_cmdb_full``, as one CSV file; the exported rows."""
    root = _root(spark, target_root, "exports")
    return export_csv(spark, pinv.filtered_cmdb_list(spark, data_dir, client, **filters), pinv.cmdb_list_order(),
                      CMDB_CSV_COLUMNS, root, "cmdb_full")


# --- single-table loads: write the cleaned table (replacing it) and return it ----------------

def _replace_one(spark, df, name, partition_by, target_root, job):
    root = _root(spark, target_root, job)
    return vs.change_tables(spark, root, {name: (df, partition_by)}, vs.WHOLE)[name]


def load_servers(spark, data_dir, target_root=None):
    """Write the servers table (replacing it); the written rows."""
    out = _replace_one(spark, pinv.servers(spark, data_dir), "servers", ["file"], target_root, "servers")
    return out.select("file", "row_no", "environment", "primary_hostname", "standby_hostname", "psu_version",
                      "responsible_team", "system_product", "total_servers", "has_standby", "has_ggs")


def load_cmdb(spark, data_dir, target_root=None):
    """Write the older CMDB table (replacing it); the written rows."""
    out = _replace_one(spark, pinv.old_cmdb(spark, data_dir), "cmdb_databases", None, target_root, "cmdb")
    return out.select("file", "row_no", "environment", "name", "contingency_name", "db_type", "status", "ip_address")


def load_planning(spark, data_dir, target_root=None):
    """Write the planning table (replacing it); the written rows."""
    out = _replace_one(spark, pinv.planning(spark, data_dir), "planning", ["file"], target_root, "planning")
    return out.select("file", "row_no", "hostname", "contingency_name", "start_time", "end_time", "validation_contact")


def load_tenant_databases(spark, data_dir, target_root=None):
    """Write the second tenant's database table (replacing it); the written rows."""
    out = _replace_one(spark, pinv.tenant_databases(spark, data_dir), "pagonxt_databases", None, target_root,
                       "pagonxt")
    return out.select("file", "row_no", "environment", "name", "contingent", "psu_version", "ip", "status", "os")


def load_changes(spark, data_dir, target_root=None):
    """Write ``gmuds`` partitioned by sheet year and month, replacing it; the written rows."""
    out = ctab.load_sheets(spark, data_dir, _root(spark, target_root, "gmuds"))
    return out.select("file", "sheet", "row_no", F.col("year").cast("int").alias("year"),
                      F.col("month").cast("int").alias("month"), "client", "status", "start_date", "title",
                      "assigned_to", "vulnerability", "opened_by", "vulnerability_before", "new_gmud")


# --- reference SQL (DuckDB) -------------------------------------------------------------

REFRESH_CONSOLIDATION_SQL = f"""WITH {_q.SERVERS}, {_q.OLD_CMDB}, {_q.CHANGES},
plan AS ({_q.sheet_layout(sh.PLANNING_SHEET, sh.PLANNING_COLUMNS)}),
tenant AS ({_q.sheet_layout(sh.TENANT_DB_SHEET, sh.TENANT_DB_COLUMNS)})
SELECT file, 'servers' AS "table", count(*) AS rows FROM servers GROUP BY file
UNION ALL SELECT file, 'cmdb', count(*) FROM old GROUP BY file
UNION ALL SELECT file, 'gmuds', count(*) FROM chg GROUP BY file
UNION ALL SELECT file, 'planning', count(*) FROM plan GROUP BY file
UNION ALL SELECT file, 'pagonxt', count(*) FROM tenant GROUP BY file"""
