"""Filters, searches and host names given a value, against the same rows picked in plain Python."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from patchscope.plans import changes as chg
from patchscope.plans import dashboard as dash
from patchscope.plans import findings as fnd
from patchscope.plans import inventory as inv
from patchscope.plans import loads
from patchscope.session import work_dir
from patchscope.sinks import csv


@pytest.fixture(scope="module")
def change_list(spark, sf001):
    return chg.changes(spark, sf001).collect()


def _keys(rows):
    return sorted((r.file, r.sheet, r.row_no) for r in rows)


def test_changes_by_exact_values(spark, sf001, change_list):
    one = next(r for r in change_list if r.assigned_to and r.status)
    wanted = {"year": one.year, "month": one.month, "status": one.status, "assigned_to": one.assigned_to}
    got = chg.filter_optional_equals(spark, sf001, **wanted).collect()
    assert _keys(got) == _keys(r for r in change_list if all(r[k] == v for k, v in wanted.items()))
    assert chg.filter_optional_equals(spark, sf001, assigned_to=one.assigned_to + " ").count() == 0


@pytest.mark.parametrize("term", ["ATUALIZAÇÃO", "orientação oracle", "%", "_", "|"])
def test_change_search_is_literal_and_ignores_case(spark, sf001, change_list, term):
    fields = ("change_number", "title", "assigned_to")
    want = [r for r in change_list if any(term.lower() in (r[f] or "").lower() for f in fields)]
    assert _keys(chg.filter_text_search(spark, sf001, term).collect()) == _keys(want)
    assert {r.total for r in chg.list_changes(spark, sf001, search=term).collect()} == ({len(want)} if want else set())


def test_all_tenants_in_lists_but_not_in_change_figures(spark, sf001, change_list):
    assert chg.list_changes(spark, sf001, client="Todos").first().total == len(change_list)
    assert dash.changes_by_status(spark, sf001, client="Todos").count() == 0


def test_findings_by_squad_and_term(spark, sf001):
    found = fnd.join_findings_hosts(spark, sf001).collect()
    squad = next(r.squad for r in found if r.squad)
    got = fnd.filter_findings_by_squad(spark, sf001, squad)
    assert got.count() == sum(r.squad == squad for r in found)
    host = found[0].asset_name
    assert fnd.search_findings(spark, sf001, host.swapcase()).count() >= sum(r.asset_name == host for r in found) > 0


def test_server_and_cmdb_lists_by_value(spark, sf001):
    servers = inv.servers(spark, sf001).collect()
    where = next(r.environment for r in servers if r.environment)
    assert inv.list_servers(spark, sf001, environment=where).first().total == sum(r.environment == where for r in servers)
    full = inv.enriched_cmdb(spark, sf001).collect()
    kind = next(r.db_type for r in full if r.db_type)
    page = inv.list_cmdb_full(spark, sf001, client="GetNet", db_type=kind).first()
    assert page.total == sum(r.client == "GetNet" and r.db_type == kind for r in full)


def test_one_host_alone_gives_its_rows_of_the_whole_fleet(spark, sf001):
    history = chg.host_change_history(spark, sf001).collect()
    host = history[0].host_key
    got = chg.host_change_history(spark, sf001, hosts=[host.upper()]).collect()
    assert sorted(got) == sorted(r for r in history if r.host_key == host)
    details = chg.host_detail_report(spark, sf001).where(F.col("host_key") == host).collect()
    assert chg.host_detail_report(spark, sf001, hosts=[host]).collect() == details and len(details) == 1
    assert chg.host_detail_report(spark, sf001, hosts=["no such host"]).count() == 0


def test_filtered_export_equals_the_filtered_list_and_replaces_the_last(spark, sf001, change_list):
    root = work_dir(spark, "exports")
    loads.export_changes_csv(spark, sf001, target_root=root)
    status = change_list[0].status
    exported = loads.export_changes_csv(spark, sf001, client="Todos", target_root=root, status=status).collect()
    want = sorted((r for r in change_list if r.status == status), key=lambda r: (r.file, r.sheet, r.row_no))
    want.sort(key=lambda r: r.start_date, reverse=True)
    assert [tuple(r) for r in exported] == [tuple(r[c] for c in loads.CHANGE_CSV_COLUMNS) for r in want]
    assert loads.export_servers_csv(spark, sf001, target_root=root, search="no such server").count() == 0


def test_exports_spread_over_many_partitions_keep_their_order(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        names = spark.range(0, 5000, 1, 7).select(F.format_string("host%06d", F.col("id") * 7919 % 5000).alias("name"))
        path = csv.write_csv(spark, names, ["name"], work_dir(spark, "exports"), "names")
    finally:
        spark.conf.set(setting, before)
    lines = spark.read.text(path, wholetext=True).first().value.split("\r\n")
    assert lines[1:] == [f"host{i:06d}" for i in range(5000)] + [""]
