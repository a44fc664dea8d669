"""Change requests: monthly sheets, batch edits and submitted forms.

Monthly sheets are named ``<MONTH>-<yy>`` with the Portuguese month in capitals;
a change's year and month come from the sheet name, never from its dates.
Trailing cells 11–17 hold either the classic fields (vulnerability, opened_by)
or seven extended fields, decided per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.functions.dates import (
    format_sheet_datetime, month_sheet_name, parse_form_datetime, sheet_month, sheet_year, weekday_name,
)
from patchscope.functions.rules import normalize_change_status
from patchscope.functions.text import clean, is_blank, strip

CHANGE_FIELDS = ["client", "db_type", "environment", "status", "day_of_week", "start_date", "end_date",
                 "change_number", "title", "assigned_to", "observation"]
# A row is blank when these leading fields are all NULL or ''.
CHANGE_KEY_FIELDS = CHANGE_FIELDS[:10]
TRAILING_CELLS = [f"cell_{i}" for i in range(11, 18)]
CLASSIC_FIELDS = ["vulnerability", "opened_by"]
EXTENDED_FIELDS = ["vulnerability_before", "vulnerability_after", "closing_code", "needs_replan",
                   "new_start_date", "new_end_date", "new_gmud"]
# Fields a batch edit may overwrite.
EDITABLE_FIELDS = ["client", "db_type", "environment", "status", "start_date", "end_date",
                   "change_number", "title", "assigned_to", "observation", "vulnerability", "opened_by"]
CHANGE_KEY = ["file", "sheet", "row_no"]
# Defaults for blank fields of a submitted form.
FORM_DEFAULTS = {"client": "GetNet", "db_type": "Oracle", "environment": "PROD",
                 "status": "Planejada", "change_number": "N/A"}
DEFAULT_DURATION_HOURS = 2
#: The file name of changes that were submitted as forms.
FORMS_FILE = "forms"


def union_month_sheets(change_rows: DataFrame) -> DataFrame:
    """Rows of monthly sheets with ``year`` and ``month`` from the sheet name."""
    return (change_rows.withColumn("year", sheet_year("sheet")).withColumn("month", sheet_month("sheet"))
            .where(F.col("month").isNotNull()))


def resolve_layout(rows: DataFrame) -> DataFrame:
    """Bind cells 11–17: extended when any of 13–17 is non-blank, else classic."""
    extended = reduce(lambda a, b: a | b, [clean(c) != "" for c in TRAILING_CELLS[2:]])
    cols = [extended.alias("extended")]
    for i, name in enumerate(CLASSIC_FIELDS):
        cols.append(F.when(extended, F.lit("")).otherwise(clean(TRAILING_CELLS[i])).alias(name))
    for i, name in enumerate(EXTENDED_FIELDS):
        cols.append(F.when(extended, clean(TRAILING_CELLS[i])).otherwise(F.lit("")).alias(name))
    return rows.select("*", *cols)


def load_changes(change_rows: DataFrame) -> DataFrame:
    """The change table: non-blank monthly-sheet rows, cleaned and normalised."""
    blank = reduce(lambda a, b: a & b, [is_blank(c) for c in CHANGE_KEY_FIELDS])
    rows = resolve_layout(union_month_sheets(change_rows).where(~blank))
    fields = [(normalize_change_status(c) if c == "status" else clean(c)).alias(c) for c in CHANGE_FIELDS]
    return rows.select(*CHANGE_KEY, "year", "month", *fields, *CLASSIC_FIELDS, *EXTENDED_FIELDS)


def latest_updates(edits: DataFrame) -> DataFrame:
    """Per target, the update with the largest ``edit_seq``.

    The maximum of a struct led by ``edit_seq`` combines map-side, so a target
    receiving a large share of the edits does not land on one reducer whole.
    """
    last = F.max(F.struct("edit_seq", *EDITABLE_FIELDS)).alias("last")
    return (edits.where(F.col("action") == "update").groupBy(*CHANGE_KEY).agg(last)
            .select(*CHANGE_KEY, *[F.col(f"last.{c}").alias(c) for c in ["edit_seq"] + EDITABLE_FIELDS]))


def delete_targets(edits: DataFrame) -> DataFrame:
    return edits.where(F.col("action") == "delete").select(*CHANGE_KEY).distinct()


def apply_updates(changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Sent fields overwrite, unsent ones become NULL; untargeted rows pass unchanged.

    A column ``last_edit_seq`` of ``changes`` takes the number of the update.
    """
    fields = [*EDITABLE_FIELDS, "last_edit_seq"]
    upd = latest_updates(edits).withColumn("_matched", F.lit(True)).withColumnRenamed("edit_seq", "last_edit_seq")
    joined = changes.join(upd.select(*CHANGE_KEY, "_matched", *[F.col(c).alias(f"_new_{c}") for c in fields]),
                          CHANGE_KEY, "left")
    cols = []
    for c in changes.columns:
        if c in fields:
            cols.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def apply_deletes(changes: DataFrame, edits: DataFrame) -> DataFrame:
    return changes.join(delete_targets(edits), CHANGE_KEY, "left_anti")


def apply_edits(changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Deletes win over updates; other targets take their last update."""
    return apply_updates(apply_deletes(changes, edits), edits)


def unknown_targets(changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Edits whose target names no change."""
    return edits.join(changes.select(*CHANGE_KEY), CHANGE_KEY, "left_anti")


def delete_report(changes: DataFrame, edits: DataFrame) -> DataFrame:
    """Each distinct delete target and whether a change had that identity."""
    known = changes.select(*CHANGE_KEY).distinct().withColumn("existed", F.lit(True))
    return (delete_targets(edits).join(known, CHANGE_KEY, "left")
            .select(*CHANGE_KEY, F.coalesce(F.col("existed"), F.lit(False)).alias("existed")))


def form_calendar(forms: DataFrame) -> DataFrame:
    """Parsed start and end, month sheet and Portuguese weekday of each valid form."""
    start = parse_form_datetime("start_at")
    end = parse_form_datetime("end_at")
    return (forms.withColumn("start_ts", start).where(F.col("start_ts").isNotNull())
            .withColumn("end_ts", F.coalesce(end, F.col("start_ts") + F.make_dt_interval(hours=F.lit(DEFAULT_DURATION_HOURS))))
            .withColumn("sheet", month_sheet_name(F.col("start_ts")))
            .withColumn("weekday", weekday_name(F.col("start_ts"))))


def rejected_forms(forms: DataFrame) -> DataFrame:
    return forms.where(parse_form_datetime("start_at").isNull())


def forms_to_changes(forms: DataFrame) -> DataFrame:
    """Change rows for valid forms: defaults for blank fields, dates as sheet text."""
    cal = form_calendar(forms)
    defaulted = [F.when(clean(c) == "", F.lit(v)).otherwise(strip(c)).alias(c) for c, v in FORM_DEFAULTS.items()]
    return cal.select(
        "form_id",
        F.year("start_ts").cast("int").alias("year"), F.month("start_ts").cast("int").alias("month"),
        *defaulted[:4], F.col("weekday").alias("day_of_week"),
        format_sheet_datetime(F.col("start_ts")).alias("start_date"),
        format_sheet_datetime(F.col("end_ts")).alias("end_date"),
        defaulted[4], *[clean(c).alias(c) for c in ("title", "assigned_to", "observation")],
    )


def form_change_rows(forms: DataFrame) -> DataFrame:
    """Valid forms as rows of the change table, with the month sheet that they belong to."""
    rows = forms_to_changes(forms)
    unknown = [F.lit("").alias(c) for c in CLASSIC_FIELDS + EXTENDED_FIELDS]
    return rows.select(F.lit(FORMS_FILE).alias("file"), month_sheet_name(F.to_timestamp_ntz("start_date")).alias("sheet"),
                       F.col("form_id").alias("row_no"), "year", "month", *CHANGE_FIELDS, *unknown)


def mark_applied(edits: DataFrame, changes: DataFrame) -> DataFrame:
    """Edits with ``found``, whether their target is a change, and ``applied``, whether it still was one at their turn.

    A delete ends a change, so edits behind it in ``edit_seq`` order are not applied.
    """
    gone = (edits.where(F.col("action") == "delete").groupBy(*CHANGE_KEY).agg(F.min("edit_seq").alias("_deleted")))
    known = changes.select(*CHANGE_KEY).distinct().withColumn("found", F.lit(True))
    return (edits.join(known, CHANGE_KEY, "left").join(gone, CHANGE_KEY, "left")
            .withColumn("found", F.coalesce("found", F.lit(False)))
            .withColumn("applied", F.col("found") & (F.col("_deleted").isNull() | (F.col("edit_seq") <= F.col("_deleted"))))
            .drop("_deleted"))


def form_title(forms: DataFrame) -> DataFrame:
    """The standard change title built from type, priority, patch level and hosts."""
    change_type = (F.when(clean("change_type") != "", strip("change_type"))
                   .when(clean("client") == "PagoNxt", F.lit("PagoNxt"))
                   .otherwise(F.lit("Escopo Fechado")))
    level = F.when(clean("psu_level") != "", strip("psu_level")).otherwise(F.lit("19.29"))
    priority = F.when(clean("priority") != "", F.concat(F.lit(" - "), strip("priority"))).otherwise(F.lit(""))
    title = F.concat(F.lit("["), change_type, F.lit(" - BD"), priority, F.lit("] Atualização PSU "), level,
                     F.lit(" conforme orientação Oracle | "), clean("hosts"))
    return forms.select("form_id", title.alias("generated_title"))


def title_hosts(changes: DataFrame) -> DataFrame:
    """One row per host named after the last ``|`` of a title, with its position."""
    tail = F.substring_index(F.col("title"), "|", -1)
    pieces = F.filter(F.transform(F.split(tail, ",", -1), lambda x: strip(x)), lambda x: x != "")
    return (changes.where(F.col("title").contains("|"))
            .select(*CHANGE_KEY, F.posexplode(pieces).alias("pos", "host"))
            .select(*CHANGE_KEY, (F.col("pos") + 1).cast("int").alias("position"), "host"))
