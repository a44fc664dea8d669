"""The one-pass dashboard equals the separate breakdown jobs, per tenant."""

from __future__ import annotations

import os

import pytest

from patchscope.plans import dashboard as dsh


def expected(spark, d, client):
    def sec(df, name, key, val):
        return [(name, str(r[key]), int(r[val])) for r in df.collect()]
    k = dsh.server_kpis(spark, d, client).collect()[0]
    want = [("kpi", c, int(k[c])) for c in k.asDict()]
    want += [("totals", r.table_name, r.total) for r in dsh.table_totals(spark, d, client).collect()]
    want += sec(dsh.servers_by_environment(spark, d), "server_env", "environment", "cnt")
    want += sec(dsh.servers_by_patch(spark, d), "server_psu", "psu_version", "cnt")
    want += sec(dsh.changes_by_status(spark, d, client), "change_status", "status", "cnt")
    want += [("change_month", f"{r.year:04d}-{r.month:02d}", r.cnt) for r in dsh.changes_by_month(spark, d, client).collect()]
    want += sec(dsh.changes_by_assignee(spark, d, client), "change_assignee", "assigned_to", "cnt")
    want += sec(dsh.cmdb_by_type(spark, d, client), "cmdb_type", "db_type", "cnt")
    want += sec(dsh.cmdb_by_environment(spark, d, client, False), "cmdb_env", "environment", "cnt")
    want += sec(dsh.cmdb_by_status(spark, d, client, False), "cmdb_status", "status", "cnt")
    want += [("latest_import", "", r.run_id) for r in dsh.latest_import(spark, d).collect()]
    return sorted(want)


@pytest.mark.parametrize("folder,client", [("sf0.01", None), ("odd", "PagoNxt"), ("odd", "GetNet")])
def test_dashboard_equals_breakdowns(spark, data_root, folder, client):
    d = os.path.join(data_root, folder)
    if not os.path.isdir(d):
        pytest.skip(f"no {folder} tables under TEST_DATA_DIR")
    assert sorted(map(tuple, dsh.fleet_dashboard(spark, d, client).collect())) == expected(spark, d, client)


def test_patch_compliance_and_shares(spark, sf001):
    pc = dsh.patch_compliance(spark, sf001).collect()[0]
    assert pc.updated + pc.outdated <= pc.total
    shares = dsh.environment_share(spark, sf001).collect()
    assert all(r.environment != "" for r in shares)


def test_todos_is_no_client_of_changes_and_totals(spark, sf001):
    assert dsh.changes_by_status(spark, sf001, client="Todos").count() == 0
    totals = {r.table_name: r.total for r in dsh.table_totals(spark, sf001, client="Todos").collect()}
    assert totals["cmdb_full"] == totals["gmuds"] == 0 < totals["cmdb_databases"]
    assert dsh.cmdb_by_type(spark, sf001, client="Todos").count() == dsh.cmdb_by_type(spark, sf001).count()
