"""Planning jobs against reference SQL, and time spans against brute force."""

from __future__ import annotations

import random
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same_rows

from patchscope.functions.dates import WEEKDAY_NAMES
from patchscope.operators import hosts as hs
from patchscope.operators import schedule as sd
from patchscope.plans import planning
from patchscope.session import work_dir


@pytest.mark.parametrize("job, sql", [
    (planning.look_up_hosts, planning.LOOK_UP_HOSTS_SQL),
    (planning.find_change_conflicts, planning.FIND_CHANGE_CONFLICTS_SQL),
    (planning.find_unplanned_servers, planning.FIND_UNPLANNED_SERVERS_SQL)], ids=["hosts", "conflicts", "unplanned"])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


def test_a_host_does_not_depend_on_other_names(spark, sf001):
    rows = planning.look_up_hosts(spark, sf001).collect()
    some = next(r.host_key for r in rows if r.rank and r.rank > 1)
    root = work_dir(spark, "lookup")
    alone = planning.look_up_hosts(spark, sf001, hosts=[f" {some.upper()}\t", some, "", "no such host"], target_root=root)
    assert sorted(map(tuple, alone.collect())) == sorted(tuple(r) for r in rows if r.host_key == some)
    assert [r.host_key for r in spark.read.parquet(f"{root}/_reports/unknown_hosts").collect()] == ["no such host"]


def test_profiles_of_asked_hosts_merge_the_inventory(spark, sf001, monkeypatch):
    plans, write = [], planning.tb.write_table

    def noted(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, path)

    monkeypatch.setattr(planning.tb, "write_table", noted)
    planning.look_up_hosts(spark, sf001)
    assert set(re.findall(r"(\w+Join) .*_host#", plans[0])) == {"SortMergeJoin"}


def test_asked_hosts_are_merged_everywhere(spark, sf001, monkeypatch):
    """Lists of hosts grow with the fleet, so no join sends one whole to every task."""
    plan = lambda df: df._jdf.queryExecution().executedPlan().toString()
    plans, write = [], planning.tb.write_table
    monkeypatch.setattr(planning.tb, "write_table", lambda df, path: (plans.append(plan(df)), write(df, path)))
    monkeypatch.setattr(hs, "rank_history", lambda pairs: pairs.withColumn("rank", F.lit(1)))  # it would run the joins at once
    plans.append(plan(planning.look_up_hosts(spark, sf001)))
    assert len(plans) == 3 and all("SortMergeJoin" in p and "Broadcast" not in p for p in plans)


def test_mentions_match_contains(spark):
    draw = random.Random(3)
    word = lambda n: "".join(draw.choice("abÉ1-") for _ in range(n))
    names = [word(n) for n in (1, 2, 3, 4, 4, 5, 6, 9)] + ["a.b"]
    texts = [word(draw.randrange(30)) for _ in range(200)] + ["", None, "xx a.b", "xx acb"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, title string")
    found = hs.mentions(table, ["title"], spark.createDataFrame([(n,) for n in names], "host_key string")).collect()
    want = {(i, n) for i, t in enumerate(texts) for n in names if n.lower() in (t or "").lower()}
    assert {(r.id, r.host_key) for r in found} == want and len(found) == len(want) > 50
    assert hs.mentions(table, ["title"], spark.createDataFrame([], "host_key string")).count() == 0


def test_conflicts_of_short_and_very_long_spans(spark):
    draw, start = random.Random(5), datetime(2025, 1, 1)
    spans = []
    for i in range(150):
        at = start + timedelta(minutes=draw.randrange(60 * 24 * 40))
        minutes = draw.choice([1, 60, 60 * 24, 60 * 24 * 50, 60 * 24 * 365 * 20, 60 * 24 * 365 * 5000])
        spans.append(("h" if i % 3 else "other", "f", "s", i, at, at + timedelta(minutes=minutes)))
    spans += [("h", "f", "s", 200 + i, start, start + timedelta(hours=1)) for i in range(3)]  # equal times
    spans.append(("h", "f", "s", 300, start + timedelta(hours=1), start + timedelta(hours=2)))  # only touches them
    table = spark.createDataFrame(spans, "host_key string, file string, sheet string, row_no long, start_ts timestamp_ntz, end_ts timestamp_ntz")
    found = sorted((r.host_key, r.row_no, r.other_row_no, r.overlap_start, r.overlap_end) for r in sd.conflicts(table).collect())
    want = sorted((a[0], a[3], b[3], b[4], min(a[5], b[5])) for a in spans for b in spans
                  if a[0] == b[0] and (a[4], a[3]) < (b[4], b[3]) and b[4] < a[5])
    assert found == want


def test_seconds_outside_weekly_windows(spark):
    windows = [("A1 (G)", "segunda-feira", "22:00", "02:00"), ("a1", "SEGUNDA-FEIRA", "23:00", "23:30"), ("a1", "Domingo", "23:00", "01:30"),
               ("a1", "Quarta-feira", "08:00", "08:00"), ("b2", "Terça-feira", "00:00", "00:10"), ("c3", "todo dia", "00:00", "01:00"),
               ("c3", "Domingo", "24:00", "01:00")]
    servers = spark.createDataFrame(windows, "primary_hostname string, application_day string, start_time string, end_time string")
    days = [d.lower() for d in WEEKDAY_NAMES]
    open_minutes = {}
    for host, day, opens, closes in windows[:5]:
        first, last = (int(t[:2]) * 60 + int(t[3:]) for t in (opens, closes))
        minutes = (last - first - 1) % 1440 + 1
        open_minutes.setdefault(host.replace(" (G)", "").lower(), set()).update(
            (days.index(day.lower()) * 1440 + first + i) % 10080 for i in range(minutes))
    draw, spans = random.Random(9), []
    for i in range(60):
        start = datetime(2025, 3, 3) + timedelta(minutes=draw.randrange(20000))
        spans.append((i, "ab"[i % 2] + "12"[i % 2], start, start + timedelta(minutes=draw.choice([1, 30, 300, 3000, 30000]))))
    table = spark.createDataFrame(spans, "id long, host_key string, start_ts timestamp_ntz, end_ts timestamp_ntz")
    hours = sd.open_hours(servers)
    assert {r.host_key for r in hours.collect()} == {"a1", "b2"}
    found = table.join(hours, "host_key").select("id", sd.seconds_outside(sd.seconds("start_ts"), sd.seconds("end_ts"), F.col("hours")).alias("n"))
    monday = datetime(2025, 3, 3)
    want = {i: 60 * sum((int((s - monday).total_seconds()) // 60 + m) % 10080 not in open_minutes[h] for m in range(int((e - s).total_seconds()) // 60))
            for i, h, s, e in spans}
    assert {r.id: r.n for r in found.collect()} == want


def test_windows_of_the_inventory(spark, sf001):
    rows = planning.check_maintenance_windows(spark, sf001).collect()
    assert all(0 < r.seconds_outside <= (r.end_ts - r.start_ts).total_seconds() for r in rows)
