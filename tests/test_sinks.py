"""Sinks: staged replacement, per-source partitions, refusal to overwrite inputs, CSV format."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patchscope.operators import cmdb as cm
from patchscope.plans import loads
from patchscope.session import local_path, work_dir
from patchscope.sinks import csv as csvsink
from patchscope.sinks import tables as tb
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table


def test_failed_refresh_leaves_old_tables_readable(spark):
    root = work_dir(spark, "sink-test")
    old = spark.range(3).select(F.col("id"), F.lit("f").alias("file"))
    vs.change_tables(spark, root, {"t1": (old, ["file"]), "t2": (old, None)})
    bad = spark.range(3).select((F.lit(1) / F.when(F.col("id") < 5, F.lit(0))).cast("int").alias("id"),
                                F.lit("f").alias("file"))
    failing = bad.select(F.assert_true(F.col("id").isNotNull()).alias("x"), "id", "file")
    with pytest.raises(Exception):
        vs.change_tables(spark, root, {"t1": (old.withColumn("id", F.col("id") + 10), ["file"]), "t2": (failing, None)})
    assert sorted(r.id for r in vs.read_current(spark, root, "t1").collect()) == [0, 1, 2]
    assert vs.read_current(spark, root, "t2").count() == 3


def test_a_reader_keeps_its_version(spark):
    root = work_dir(spark, "version-test")
    one, two = (spark.range(n).select("id", F.lit("é %/=:").alias("file")) for n in (3, 5))
    vs.change_tables(spark, root, {"t": (one, ["file"])})
    before = vs.read_current(spark, root, "t")
    vs.change_tables(spark, root, {"t": (two, ["file"])})
    assert before.count() == 3 and vs.read_current(spark, root, "t").count() == 5
    assert {r.file for r in before.collect()} == {"é %/=:"}
    vs.change_tables(spark, root, {"t": (one.where("false"), ["file"])}, present={"t": spark.createDataFrame([("é %/=:",)], "file string")})
    assert vs.read_current(spark, root, "t").count() == 0
    assert vs.read_current(spark, root, "other") is None


def test_sources_without_a_key_and_with_numbers(spark):
    root = work_dir(spark, "version-test")
    rows = spark.createDataFrame([(1, 2025, None), (2, 2025, "a"), (3, None, "a")], "id int, year int, file string")
    vs.change_tables(spark, root, {"t": (rows, ["year", "file"])})
    vs.change_tables(spark, root, {"t": (rows.where("id = 3").withColumn("id", F.lit(9)), ["year", "file"])})
    assert sorted(tuple(r) for r in vs.read_current(spark, root, "t").collect()) == [(1, 2025, None), (2, 2025, "a"), (9, None, "a")]


def test_absent_region_keeps_its_partition(spark, sf001):
    root = work_dir(spark, "cmdb-test")
    rows = read_table(spark, sf001, "cmdb_rows")
    full = cm.cmdb_full(rows)
    vs.change_tables(spark, root, {"cmdb_full": (full, ["client"])})
    before = vs.read_current(spark, root, "cmdb_full").groupBy("client").count().collect()
    only_brazil = cm.cmdb_full(rows.where(F.col("sheet") == cm.BRAZIL_SHEET)).where(F.col("row_no") < 10)
    vs.change_tables(spark, root, {"cmdb_full": (only_brazil, ["client"])})
    after = {r.client: r["count"] for r in vs.read_current(spark, root, "cmdb_full").groupBy("client").count().collect()}
    assert after["PagoNxt"] == {r.client: r["count"] for r in before}["PagoNxt"]
    assert after["GetNet"] == only_brazil.count()


def test_refuses_to_overwrite_an_input(spark):
    root = work_dir(spark, "refuse-test")
    spark.range(3).write.parquet(f"{root}/t")
    df = spark.read.parquet(f"{root}/t")
    with pytest.raises(ValueError):
        tb.write_table(df, f"{root}/t")


def test_csv_format(spark):
    root = work_dir(spark, "csv-test")
    # Made-up values for the test: quotes, commas, a line break, leading spaces, an empty value.
    df = spark.createDataFrame([("a,b", 'say "hi"', "x\ny", "  lead", "")], "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = csvsink.write_csv(spark, df, [], root, "out")
    data = open(local_path(path), "rb").read()
    assert data.startswith(b"\xef\xbb\xbfc1,c2,c3,c4,c5\r\n")
    assert data.endswith(b'"a,b","say ""hi""","x\ny",  lead,\r\n')
    back = csvsink.read_csv(spark, path, df.columns).collect()[0]
    assert tuple(back) == ("a,b", 'say "hi"', "x\ny", "  lead", "")


def test_consolidation_report_and_audit(spark, sf001):
    root = work_dir(spark, "consolidation-test")
    report, audit = loads.run_consolidation(spark, sf001, root)
    per_file = {(r.file, r.table): r.rows for r in report.collect()}
    a = audit.collect()
    assert len(a) == len({r.file for r in report.collect()} | {r.source_file for r in a})
    for r in a:
        tables = [t for t in loads.CONSOLIDATION_TABLES if per_file.get((r.source_file, t), 0) > 0]
        assert r.sheets_imported == ", ".join(tables)
        assert r.total_records == sum(per_file.get((r.source_file, t), 0) for t in tables)
        assert r.message == f"Imported {r.total_records} total records from {len(tables)} data sources"
    assert vs.read_current(spark, root, "gmuds").count() == sum(n for (_, t), n in per_file.items() if t == "gmuds")


def test_export_file_keeps_sort_order(spark, sf001):
    root = work_dir(spark, "export-order")
    loads.export_changes_csv(spark, sf001, target_root=root).count()
    import csv
    with open(local_path(f"{root}/gmuds.csv"), encoding="utf-8-sig", newline="") as fh:
        rows = list(csv.reader(fh))
    assert rows[0] == loads.CHANGE_CSV_COLUMNS
    starts = [r[6] for r in rows[1:]]
    assert starts == sorted(starts, reverse=True)


def _copy_tables(spark, src, dst, empty=()):
    for name in ("server_rows", "change_rows", "sheet_rows"):
        df = read_table(spark, src, name)
        (df.where("false") if name in empty else df).write.parquet(f"{dst}/{name}.parquet")


def test_absent_sheet_keeps_old_rows_and_failure_is_audited(spark, sf001):
    root = work_dir(spark, "absent-sheet")
    data = work_dir(spark, "absent-sheet-input")
    loads.run_consolidation(spark, sf001, root)
    servers_before = vs.read_current(spark, root, "servers").count()
    _copy_tables(spark, sf001, data, empty=("server_rows",))
    report, _ = loads.run_consolidation(spark, data, root)
    assert "servers" not in {r.table for r in report.collect()}
    assert vs.read_current(spark, root, "servers").count() == servers_before
    missing = work_dir(spark, "missing-input")
    with pytest.raises(Exception):
        loads.run_consolidation(spark, missing, root)
    log = spark.read.parquet(f"{root}/import_log").where("status = 'error'").collect()
    assert len(log) == 1 and log[0].total_records == 0 and log[0].message


def test_reports_of_writing_jobs(spark, sf001):
    from patchscope.operators import changes as ch
    from patchscope.operators import scans as sc
    root = work_dir(spark, "reports")
    loads.append_changes(spark, sf001, target_root=root).count()
    rejected = spark.read.parquet(f"{root}/_reports/rejected_forms").count()
    forms = read_table(spark, sf001, "change_forms")
    assert rejected == ch.rejected_forms(forms).count()
    det, new_qids = loads.run_detection_append(spark, sf001, root)
    catalog = sc.merge_catalog(read_table(spark, sf001, "vuln_defs"), read_table(spark, sf001, "scan_rows"))
    assert new_qids == catalog.where("new").count()
    assert det.count() == sc.detections(read_table(spark, sf001, "scan_rows")).count()
    loads.apply_change_edits(spark, sf001, target_root=root).count()
    unknown = spark.read.parquet(f"{root}/_reports/unknown_targets").count()
    from patchscope.plans import changes as pch
    assert unknown == ch.unknown_targets(pch.changes(spark, sf001), pch.edits(spark, sf001)).count()


def _folder(spark, sf001, changed):
    """The tables of sf0.01 that the loading jobs read, some of them changed."""
    folder = work_dir(spark, "input")
    for name in ("server_rows", "change_rows", "sheet_rows", "cmdb_rows", "scan_rows", "vuln_defs", "change_forms"):
        rows = read_table(spark, sf001, name)
        changed.get(name, lambda r: r)(rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_second_change_load_replaces_every_month(spark, sf001):
    root = work_dir(spark, "twice")
    loads.load_changes(spark, sf001, root)
    one_month = _folder(spark, sf001, {"change_rows": lambda r: r.where(F.col("sheet") == "MARÇO-25")})
    kept = loads.load_changes(spark, one_month, root).count()
    assert 0 < kept == vs.read_current(spark, root, "gmuds").count()


def test_present_sheet_without_rows_clears_its_old_rows(spark, sf001):
    root = work_dir(spark, "twice")
    loads.refresh_consolidation(spark, sf001, root)
    blank = _folder(spark, sf001, {
        "server_rows": lambda r: r.select("file", "sheet", "row_no", *(F.lit("").alias(c) for c in r.columns[3:])),
        "cmdb_rows": lambda r: r.withColumn("db_type", F.when(F.col("sheet") == cm.BRAZIL_SHEET, F.col("db_type")))})
    loads.refresh_consolidation(spark, blank, root)
    assert vs.read_current(spark, root, "servers").count() == 0
    assert vs.read_current(spark, root, "planning").count() > 0
    loads.refresh_cmdb_full(spark, sf001, root)
    loads.refresh_cmdb_full(spark, blank, root)
    assert {r.client for r in vs.read_current(spark, root, "cmdb_full").select("client").distinct().collect()} == {"GetNet"}


def test_audit_returns_the_rows_of_its_own_run(spark, sf001):
    root = work_dir(spark, "twice")
    first, second = (loads.import_audit(spark, sf001, root).count() for _ in range(2))
    assert first == second and spark.read.parquet(f"{root}/import_log").count() == 2 * first


def test_second_append_keeps_the_catalog_of_the_first(spark, sf001):
    root = work_dir(spark, "twice")
    files = [r.file for r in read_table(spark, sf001, "scan_rows").select("file").distinct().orderBy("file").collect()]
    for part in (files[: len(files) // 2], files[len(files) // 2 :]):
        folder = _folder(spark, sf001, {"scan_rows": lambda r, part=part: r.where(F.col("file").isin(part))})
        appended = loads.append_detections(spark, folder, root)
        assert {r.file for r in appended.select("file").distinct().collect()} <= set(part)
    catalog = vs.read_current(spark, root, "qualys_vulnerabilities").select("qid")
    assert catalog.count() == catalog.distinct().count()
    assert spark.read.parquet(f"{root}/qualys_detections").join(catalog, "qid", "left_anti").count() == 0


def test_appended_forms_look_like_other_changes(spark, sf001):
    root = work_dir(spark, "twice")
    loads.load_changes(spark, sf001, root)
    before = vs.read_current(spark, root, "gmuds").count()
    added = loads.append_changes(spark, sf001, root)
    assert added.where("form_id is null").count() == 0
    table = vs.read_current(spark, root, "gmuds")
    assert table.count() == before + added.count()
    assert table.where("file is null or sheet is null or row_no is null").count() == 0
