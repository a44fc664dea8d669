"""Vulnerability-scan rows → detections and the vulnerability catalog.

A scan report is one sheet per file: ``PROCV`` for the first tenant and
``DEMANDAS PM`` for the second. Rows keep their raw text (scan cells are not
stripped). Load order is (received_at, file, row_no); a re-imported file repeats
its rows exactly, and every occurrence is a detection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.functions.text import raw, strip

# Scan sheet name → tenant that sent the report.
SCAN_SHEET_SOURCES = {"PROCV": "GetNet", "DEMANDAS PM": "PagoNxt"}
# Lookup sheets mark assets missing from the lookup with this text.
LOOKUP_SHEET = "PROCV"
LOOKUP_MISS = "#N/D"
HEADER_ASSET = "Asset Name"
DETECTION_STATUS = "Active"
SCAN_LOAD_ORDER = ["received_at", "file", "row_no"]
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_text(c: Column) -> Column:
    """Integer value of stripped ``[+-]digits`` text, else NULL."""
    s = strip(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def scan_day(file: Column | str) -> Column:
    """The date in the file name of a scan report, ``scan_<tenant>_<yyyy-MM-dd>_<n>.xlsx``; NULL for other names."""
    day = F.regexp_extract(file, "^scan_.+_([0-9]{4}-[0-9]{2}-[0-9]{2})_[0-9]+[.]xlsx$", 1)
    return F.try_to_date(day, "yyyy-MM-dd")


def scan_source(sheet: Column) -> Column:
    expr = None
    for name, tenant in SCAN_SHEET_SOURCES.items():
        expr = F.when(sheet == name, F.lit(tenant)) if expr is None else expr.when(sheet == name, F.lit(tenant))
    return expr


def rejection(sheet: Column) -> Column:
    """Why an import drops a row: ``header``, ``asset`` or ``qid``; NULL for valid rows.

    Dropped are repeated header rows, NULL and '' assets, lookup misses on the
    lookup sheet, and qids that are blank, zero or not integers (``12345.0``).
    """
    asset, qid = F.col("asset_name"), integer_text(F.col("qid"))
    return (F.when(asset == HEADER_ASSET, F.lit("header"))
            .when(asset.isNull() | (asset == "") | ((sheet == LOOKUP_SHEET) & (asset == LOOKUP_MISS)), F.lit("asset"))
            .when(qid.isNull() | (qid == 0), F.lit("qid")))


def valid_scan_rows(scans: DataFrame) -> DataFrame:
    """Rows with a real asset and a nonzero integer qid, which is added as ``qid_value``."""
    asset = F.col("asset_name")
    qid_value = integer_text(F.col("qid"))
    keep = (asset.isNotNull() & (asset != "") & (asset != HEADER_ASSET)
            & ~((F.col("sheet") == LOOKUP_SHEET) & (asset == LOOKUP_MISS)))
    return (scans.where(keep)
            .withColumn("qid_value", qid_value)
            .where(F.col("qid_value").isNotNull() & (F.col("qid_value") != 0)))


ROW_BITS = 32


def with_load_seq(scans: DataFrame) -> DataFrame:
    """Add ``load_seq``, a BIGINT increasing with the load order (received_at, file, row_no).

    Files are ranked once over the distinct (received_at, file) pairs, a table
    with one row per received report; the rank is joined back (adaptive
    execution broadcasts it after measuring it) and combined with the row
    number. Aggregates can then pick first rows with plain numeric minima,
    which hash-aggregate map-side instead of sorting every row.
    """
    files = scans.select("received_at", "file").distinct()
    # One row per received file, not per scan row.
    ranked = files.withColumn("_file_seq", F.row_number().over(Window.orderBy("received_at", "file")).cast("bigint"))
    return (scans.join(ranked, ["received_at", "file"])
            .withColumn("load_seq", F.shiftleft(F.col("_file_seq"), ROW_BITS) + F.col("row_no"))
            .drop("_file_seq"))


def valid_source_rows(scans: DataFrame) -> DataFrame:
    """Valid rows of the sheets that hold detections."""
    return valid_scan_rows(scans).where(scan_source(F.col("sheet")).isNotNull())


def detection_counts(scans: DataFrame, ordered: bool = False) -> DataFrame:
    """Detections per asset name and qid: ``detections``, and the first one's ``load_seq`` if ``ordered``.

    Reports repeat a host's vulnerabilities, so this is far smaller than the
    scans; statistics join the catalog and the hosts to it.
    """
    rows = valid_source_rows(scans)
    first = [F.min("load_seq").alias("load_seq")] if ordered else []
    rows = with_load_seq(rows.select("received_at", "file", "row_no", "asset_name", "qid_value")) if ordered else rows
    return (rows.groupBy("asset_name", F.col("qid_value").alias("qid"))
            .agg(F.count(F.lit(1)).alias("detections"), *first))


def detections(scans: DataFrame, ordered: bool = False) -> DataFrame:
    """Every valid scan row occurrence as an active detection, with ``load_seq`` if ``ordered``.

    ``detection_age`` is the integer value of its text, 0 when blank or not an
    integer; the other scan fields are raw text with NULL as ''.
    """
    age = integer_text(F.col("detection_age")).try_cast("int")
    rows = valid_source_rows(scans)
    return ((with_load_seq(rows) if ordered else rows)
            .select(
                "file", "sheet", "row_no", "received_at", *(["load_seq"] if ordered else []),
                F.col("qid_value").alias("qid"),
                *[raw(c).alias(c) for c in ("asset_name", "asset_ip", "environment")],
                F.lit(DETECTION_STATUS).alias("status"),
                *[raw(c).alias(c) for c in ("first_detected", "last_detected")],
                F.coalesce(age, F.lit(0)).alias("detection_age"),
                scan_source(F.col("sheet")).alias("source"),
                *[raw(c).alias(c) for c in ("os", "os_version", "results", "overdue",
                                            "title", "severity", "solution")],
            ))


def first_definitions(scans: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One definition per valid qid: the first valid row in load order.

    A single aggregation keyed by qid; the minimum of a struct led by the load
    order picks the first row and combines map-side, so a qid found in a third
    of all rows still aggregates in parallel. Rows of qids in ``known`` (a qid
    column) are dropped by an anti join before aggregating.
    """
    first = F.min(F.struct(*[F.col(c) for c in SCAN_LOAD_ORDER],
                           raw("title").alias("title"), raw("severity").alias("severity"),
                           raw("solution").alias("solution"))).alias("first")
    valid = valid_scan_rows(scans)
    if known is not None:
        valid = valid.join(known.select(F.col("qid").alias("qid_value")), "qid_value", "left_anti")
    return (valid
            .groupBy(F.col("qid_value").alias("qid"))
            .agg(first)
            .select("qid", "first.file", "first.row_no", "first.received_at",
                    "first.title", "first.severity", "first.solution"))


def held_catalog(vuln_defs: DataFrame) -> DataFrame:
    return vuln_defs.select(
        F.col("qid").cast("bigint").alias("qid"),
        *[raw(c).alias(c) for c in ("title", "severity", "threat", "solution", "category")],
        F.lit(False).alias("new"))


def merge_catalog(vuln_defs: DataFrame, scans: DataFrame) -> DataFrame:
    """The held catalog unchanged plus first-seen definitions of unseen qids.

    An existing definition is never changed; merging again adds nothing. The
    anti join runs before the per-qid aggregation, so only rows of unseen qids
    are aggregated; the held catalog is a fixed-size dimension that adaptive
    execution broadcasts once it has measured it.
    """
    held = held_catalog(vuln_defs)
    added = (first_definitions(scans, known=held.select("qid"))
             .select("qid", "title", "severity", F.lit("").alias("threat"), "solution",
                     F.lit("").alias("category"), F.lit(True).alias("new")))
    return held.unionByName(added)


def catalog_detections(detections_df: DataFrame, catalog: DataFrame,
                       columns: tuple[str, ...] = ("title", "severity", "solution")) -> DataFrame:
    """Detections with title, severity and solution taken from the catalog."""
    det = detections_df.drop("title", "severity", "solution")
    return det.join(catalog.select("qid", *columns), "qid")
