"""Stale detections on handmade scan rows."""

from __future__ import annotations

from datetime import date

from patchscope.plans import findings
from patchscope.session import work_dir

COLUMNS = "file string, sheet string, row_no bigint, asset_name string, qid string, last_detected string"


def test_only_what_left_the_newest_reports(spark):
    old, new = "scan_getnet_2025-01-01_1.xlsx", "scan_getnet_2025-02-01_1.xlsx"
    rows = [(old, "PROCV", 2, "HostA", "11", "2025-01-01 10:00:00"), (new, "PROCV", 2, "hosta", "11", "2025-02-01 00:00:00"),
            (old, "PROCV", 3, "HostB", "12", "2025-01-01 10:00:00"), (old, "PROCV", 4, "hostb", "12", " 2025-01-02 10:00:00 "),
            (old, "PROCV", 5, "HostC", "13", "2025-01-01 10:00:60"), (old, "PROCV", 6, "HostD", "14", None)]
    folder = work_dir(spark, "stale")
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/scan_rows.parquet")
    found = findings.stale_detections(spark, folder).collect()
    assert [(r.source, r.host_key, r.qid, str(r.last_detected), r.newest_scan) for r in found] == [
        ("GetNet", "hostb", 12, "2025-01-02 10:00:00", date(2025, 2, 1))]
