"""Trends, worklists and data-quality jobs against reference SQL and their laws."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same_rows

from patchscope.plans import audits, trends
from patchscope.session import work_dir
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table


@pytest.mark.parametrize("module, name", [
    (trends, "vulnerability_trend"), (trends, "remediation_times"), (trends, "publish_team_worklists"), (trends, "measure_change_effect"),
    (audits, "quarantine_scan_rows"), (audits, "reconcile_inventories")], ids=lambda x: x if isinstance(x, str) else "")
def test_matches_reference_sql(spark, sf001, module, name):
    assert_same_rows(getattr(module, name)(spark, sf001), duck(sf001), getattr(module, f"{name.upper()}_SQL"))


def _scans(spark, rows):
    """A folder with made-up scan rows: day, asset and qid, two files for each day."""
    folder = work_dir(spark, "scans")
    table = [(f"scan_getnet_2025-01-{day:02}_{i % 2}.xlsx", "PROCV", i, asset, str(qid)) for i, (day, asset, qid) in enumerate(rows)]
    table += [("other.xlsx", "PROCV", 1, "h", "9"), table[0]]
    spark.createDataFrame(table, "file string, sheet string, row_no long, asset_name string, qid string").write.parquet(f"{folder}/scan_rows.parquet")
    return folder


def test_trend_of_a_returning_vulnerability(spark):
    folder = _scans(spark, [(1, "H", 1), (1, "h", 2), (2, "h", 2), (2, "Asset Name", 5), (3, "h", 1), (3, "H", 2), (3, "h", 3), (4, None, 1)])
    found = sorted(tuple(r)[1:] for r in trends.vulnerability_trend(spark, folder).collect())
    assert found == [(date(2025, 1, 1), 2, 2, 0, 0, 0), (date(2025, 1, 2), 1, 0, 0, 1, 1), (date(2025, 1, 3), 3, 1, 1, 1, 0),
                     (date(2025, 1, 4), 0, 0, 0, 0, 3)]


def test_quarantine_keeps_dropped_rows_unchanged(spark, sf001):
    root = work_dir(spark, "quarantine")
    for _ in range(2):
        report = audits.quarantine_scan_rows(spark, sf001, root).collect()
    scans = read_table(spark, sf001, "scan_rows")
    assert sum(r.rows + r.copies for r in report) == scans.count()
    kept = vs.read_current(spark, root, "quarantine")
    assert kept.count() == sum(r.header + r.asset + r.qid for r in report) > 0
    assert kept.drop("reason").exceptAll(scans.select(kept.drop("reason").columns)).count() == 0


def test_worklists_are_one_per_team(spark, sf001):
    root = work_dir(spark, "lists")
    for _ in range(2):
        found = trends.publish_team_worklists(spark, sf001, root)
    assert found.select("source", "host_key", "qid").distinct().count() == found.count() > 0
    stored = vs.read_current(spark, root, "worklists")
    assert stored.count() == found.count() and stored.where(F.col("worklist") != F.concat(F.lit("team "), "team")).count() == 0
    assert len(vs.manifest(spark, root)["worklists"]["sources"]) == found.select("team").distinct().count()
