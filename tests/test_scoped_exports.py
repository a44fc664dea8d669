"""Exports per login hold what the login may see, and nothing else."""

from __future__ import annotations

import csv

from conftest import duck
from helpers import assert_same_rows

from patchscope.plans import scoped_exports as se
from patchscope.session import local_path, work_dir
from patchscope.sources.tables import read_table


def test_files_hold_the_rows_of_their_tenant(spark, sf001):
    root = work_dir(spark, "exports")
    se.publish_scoped_exports(spark, sf001, root, change_filters={"year": 2025, "month": 3})
    report = se.publish_scoped_exports(spark, sf001, root)
    assert_same_rows(report, duck(sf001), se.PUBLISH_SCOPED_EXPORTS_SQL)
    logins = {r.username: r.client_restriction for r in read_table(spark, sf001, "user_scopes").collect()}
    for r in report.collect():
        with open(local_path(f"{root}/{r.file}"), encoding="utf-8-sig", newline="") as lines:
            rows = list(csv.DictReader(lines))
        assert len(rows) == r.records
        if r.list != "servers" and logins[r.username] in ("GetNet", "PagoNxt"):
            assert {row["client"] for row in rows} <= {logins[r.username]}


def test_a_tenant_without_rows_gets_a_header(spark, sf001):
    folder, root = work_dir(spark, "input"), work_dir(spark, "exports")
    for name in ("server_rows", "change_rows", "cmdb_rows"):
        read_table(spark, sf001, name).limit(20).write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([("a", "No/Such tenant"), ("b", None)], "username string, client_restriction string").write.parquet(f"{folder}/user_scopes.parquet")
    found = {(r.username, r.list): r for r in se.publish_scoped_exports(spark, folder, root).collect()}
    assert found["a", "changes"].records == 0 and found["a", "servers"].records == found["b", "servers"].records
    with open(local_path(f"{root}/{found['a', 'cmdb'].file}"), encoding="utf-8-sig") as lines:
        assert len(lines.readlines()) == 1
