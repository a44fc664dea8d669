"""The stored change table: monthly sheets, submitted forms and all edits so far.

Edits do not rewrite changes. Each batch joins a log beside the table, and the
table is merged with the log when it is read; ``compact_changes`` works the log
into the changes that it touches. Table and log switch together, so a reader
never sees one without the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions.dates import sheet_month, sheet_year
from patchscope.operators import changes as ch
from patchscope.plans import changes as pch
from patchscope.plans import sql_parts as _q
from patchscope.session import work_dir
from patchscope.sinks import tables as tb
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table

TABLE, LOG = "gmuds", "gmud_edits"
# A monthly sheet of one file is replaced as a whole.
KEYS = ["year", "month", "file"]


def _keyed(edits: DataFrame) -> DataFrame:
    return edits.withColumns({"year": sheet_year("sheet"), "month": sheet_month("sheet")})


def empty_log(spark: SparkSession) -> DataFrame:
    fields = ", ".join(f"{c} string" for c in ch.EDITABLE_FIELDS)
    return spark.createDataFrame([], f"file string, sheet string, row_no bigint, edit_seq bigint, action string, {fields}, "
                                     "found boolean, applied boolean, year int, month int")


def change_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded monthly sheets as the change table holds them."""
    return pch.changes(spark, data_dir).withColumn("last_edit_seq", F.lit(None).cast("bigint"))


def present_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly sheets of the input, whether or not any of their rows is kept."""
    return _keyed(read_table(spark, data_dir, "change_rows").select("file", "sheet").distinct()).where("month is not null").select(KEYS)


def load_sheets(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Replace the whole table by the monthly sheets, and forget earlier edits; the loaded rows."""
    return vs.change_tables(spark, root, {TABLE: (change_rows(spark, data_dir), KEYS), LOG: (empty_log(spark), KEYS)}, vs.WHOLE)[TABLE]


def current_changes(spark: SparkSession, root: str) -> DataFrame:
    """The table with all edits applied."""
    changes, log = vs.read_current(spark, root, TABLE), vs.read_current(spark, root, LOG)
    return changes if log is None else ch.apply_edits(changes, log.where("applied"))


def append_forms(spark: SparkSession, forms: DataFrame, root: str) -> DataFrame:
    """Append the valid forms that the table has never held; those rows."""
    rows = ch.form_change_rows(forms).withColumn("last_edit_seq", F.lit(None).cast("bigint"))
    held, log = vs.read_current(spark, root, TABLE), vs.read_current(spark, root, LOG)
    for earlier in (held, log):  # the log still knows changes that were deleted and compacted
        if earlier is not None:
            known = earlier.where(F.col("file") == ch.FORMS_FILE)
            known = known if earlier is held else known.where("applied")
            rows = rows.join(known.select("row_no"), "row_no", "left_anti").select(rows.columns)
    return vs.change_tables(spark, root, {TABLE: (rows, KEYS)}, vs.APPEND)[TABLE]


def apply_batch(spark: SparkSession, edits: DataFrame, root: str) -> DataFrame:
    """Log a batch of edits; its edits with ``found`` and ``applied``.

    Edits that the log holds already are not applied again.
    """
    log = vs.read_current(spark, root, LOG)
    log = empty_log(spark) if log is None else log
    new = edits.join(log.select("edit_seq"), "edit_seq", "left_anti")
    marked = _keyed(ch.mark_applied(new, current_changes(spark, root))).select(log.columns)
    vs.change_tables(spark, root, {LOG: (marked, KEYS)}, vs.APPEND)
    return vs.read_current(spark, root, LOG).join(edits.select("edit_seq"), "edit_seq", "left_semi")


def compact_changes(spark: SparkSession, root: str) -> None:
    """Work the logged edits into the months that they touch; other months are not written.

    The log keeps what it needs to know edits and deleted changes again.
    """
    log, held = vs.read_current(spark, root, LOG), vs.read_current(spark, root, TABLE)
    touched = held.join(log.where("applied").select(ch.CHANGE_KEY), ch.CHANGE_KEY, "left_semi").select(KEYS).distinct()
    changes = current_changes(spark, root).join(touched, KEYS, "left_semi").select(held.columns)
    done = log.withColumn("applied", F.col("applied") & (F.col("action") == "delete"))
    vs.change_tables(spark, root, {TABLE: (changes, KEYS), LOG: (done, KEYS)}, {LOG: vs.WHOLE}, present={TABLE: touched})


def is_loaded(spark: SparkSession, root: str) -> bool:
    """Whether the table holds monthly sheets, and not just forms."""
    return any(source[-1] != ch.FORMS_FILE for source, _ in vs.manifest(spark, root).get(TABLE, {"sources": []})["sources"])


def edit_stored(spark: SparkSession, data_dir: str, root: str, action: str | None = None) -> DataFrame:
    """Apply the edits of a data folder, or those of one action, to the stored table; its sheets are loaded if it has none."""
    if not is_loaded(spark, root):
        vs.change_tables(spark, root, {TABLE: (change_rows(spark, data_dir), KEYS)}, vs.APPEND)
    edits = pch.edits(spark, data_dir)
    return apply_batch(spark, edits if action is None else edits.where(F.col("action") == action), root)


def maintain_change_table(spark, data_dir, target_root=None):
    """Keep one stored table current: load the sheets once, append new forms, then apply new edits; the whole table.

    Rejected forms and edits without a target are reported under ``_reports``.
    A run with forms and edits that the table has seen changes nothing.
    """
    root = target_root or work_dir(spark, "change_table")
    if not is_loaded(spark, root):
        load_sheets(spark, data_dir, root)
    forms = pch.forms(spark, data_dir)
    append_forms(spark, forms, root)
    tb.write_table(ch.rejected_forms(forms).select("form_id", "start_at"), f"{root}/_reports/rejected_forms")
    batch = edit_stored(spark, data_dir, root)
    tb.write_table(batch.where("not found"), f"{root}/_reports/unknown_targets")
    return current_changes(spark, root).select(
        *ch.CHANGE_KEY, "year", "month", "client", "db_type", "environment", "status", "start_date", "end_date",
        "change_number", "title", "assigned_to", "observation", "last_edit_seq")


MAINTAIN_CHANGE_TABLE_SQL = f"""WITH {_q.CHANGES}, {_q.LAST_UPDATES}, forms AS ({pch.APPEND_CHANGES_SQL}),
held AS (
    SELECT file, sheet, row_no, year, month, client, db_type, environment, status, start_date, end_date, change_number,
           title, assigned_to, observation FROM chg
    UNION ALL
    SELECT 'forms', {_q.MONTHS}[month] || '-' || lpad(CAST(year % 100 AS VARCHAR), 2, '0'), form_id, year, month, client,
           db_type, environment, status, start_date, end_date, change_number, title, assigned_to, observation FROM forms)
SELECT h.file, h.sheet, h.row_no, h.year, h.month,
       {", ".join(f"CASE WHEN u.rn IS NULL THEN h.{c} ELSE u.{c} END AS {c}" for c in ch.EDITABLE_FIELDS[:10])},
       u.edit_seq AS last_edit_seq
FROM held h LEFT JOIN last_upd u USING (file, sheet, row_no)
WHERE NOT EXISTS (SELECT 1 FROM change_edits d WHERE d.action = 'delete' AND d.file = h.file AND d.sheet = h.sheet AND d.row_no = h.row_no)"""
