"""Plan shape of every read-only job: native expressions only, no cartesian products."""

from __future__ import annotations

import inspect
import re

import pytest
from pyspark.sql import functions as F

from patchscope.operators import hosts
from patchscope.plans import changes, dashboard, findings, inventory, planning, priorities, scope

MODULES = [changes, dashboard, findings, inventory, priorities, scope]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow"]


def jobs():
    out = []
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                out.append((f"{mod.__name__.rsplit('.', 1)[-1]}.{name}", fn))
    return out


@pytest.mark.parametrize("name,fn", jobs(), ids=[n for n, _ in jobs()])
def test_plan_is_native(spark, sf001, name, fn):
    plan = fn(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("job", [changes.host_change_history, changes.host_detail_report, planning.look_up_hosts])
def test_change_texts_are_not_broadcast(spark, sf001, monkeypatch, job):
    """Compressed tables look small, yet their texts and the pieces of them don't fit into every process."""
    monkeypatch.setattr(hosts, "rank_history", lambda pairs: pairs.withColumn("rank", F.lit(1)))  # it would run the join at once
    plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    joins = set(re.findall(r"(\w+Join) \[(_id|piece)#", plan))
    assert {("SortMergeJoin", "_id"), ("SortMergeJoin", "piece")} <= joins and ("BroadcastHashJoin", "_id") not in joins


def test_inventory_is_not_broadcast(spark, sf001):
    """It grows with the fleet, as the known hosts do."""
    plan = inventory.host_profiles(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_findings_summary_hash_aggregates(spark):
    from patchscope.operators import findings as fd
    rows = spark.createDataFrame(
        [("h", "H", "5", "DBA", "Oracle", "PROD", 7), ("h", "h", "4", "DBA", "Oracle", "PROD", 3)],
        "host_key string, asset_name string, severity string, squad string, db_type string, "
        "cmdb_environment string, load_seq bigint")
    plan = fd.summarize(rows)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_load_seq_sorts_like_load_order(spark):
    import datetime as dt
    from patchscope.operators.scans import with_load_seq
    t = dt.datetime(2025, 1, 1)
    rows = [(f, t + dt.timedelta(hours=h), r) for f, h in (("b", 0), ("a", 0), ("c", -1), ("a2", 5))
            for r in (2, 10, 1_000_000)]
    df = spark.createDataFrame(rows, "file string, received_at timestamp, row_no bigint")
    got = [(r.received_at, r.file, r.row_no) for r in with_load_seq(df).orderBy("load_seq").collect()]
    assert got == sorted((r[1], r[0], r[2]) for r in rows)
