"""Operators on small handmade tables, including odd rows (NULLs, repeats, blanks)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from patchscope.operators import changes as ch
from patchscope.operators import cmdb as cm
from patchscope.operators import hosts as hs
from patchscope.operators import scans as sc
from patchscope.operators import servers as sv
from patchscope.operators import sheets as sh
from patchscope.operators.lists import paginate

SCAN_COLS = ["file", "sheet", "row_no", "received_at", "asset_name", "asset_ip", "title", "results", "detection_age",
             "first_detected", "last_detected", "environment", "os", "os_version", "severity", "solution", "qid",
             "overdue"]
T0 = dt.datetime(2025, 1, 1)


def scans(spark, rows):
    full = []
    for r in rows:
        d = dict(zip(SCAN_COLS, [None] * len(SCAN_COLS)))
        d.update(r)
        d.setdefault("received_at", T0)
        full.append(tuple(d[c] if d[c] is not None or c != "received_at" else T0 for c in SCAN_COLS))
    schema = ", ".join(f"{c} {'bigint' if c == 'row_no' else 'timestamp' if c == 'received_at' else 'string'}"
                       for c in SCAN_COLS)
    return spark.createDataFrame(full, schema)


def test_scan_validity(spark):
    rows = [
        {"file": "a", "sheet": "PROCV", "row_no": 2, "asset_name": "h1", "qid": "12345"},
        {"file": "a", "sheet": "PROCV", "row_no": 3, "asset_name": "h1", "qid": " 7 "},
        {"file": "a", "sheet": "PROCV", "row_no": 4, "asset_name": "h1", "qid": "12.0"},
        {"file": "a", "sheet": "PROCV", "row_no": 5, "asset_name": "h1", "qid": "0"},
        {"file": "a", "sheet": "PROCV", "row_no": 6, "asset_name": "h1", "qid": "-5"},
        {"file": "a", "sheet": "PROCV", "row_no": 7, "asset_name": "#N/D", "qid": "9"},
        {"file": "b", "sheet": "DEMANDAS PM", "row_no": 2, "asset_name": "#N/D", "qid": "9"},
        {"file": "a", "sheet": "PROCV", "row_no": 8, "asset_name": "Asset Name", "qid": "QID"},
        {"file": "a", "sheet": "PROCV", "row_no": 9, "asset_name": "", "qid": "9"},
        {"file": "a", "sheet": "PROCV", "row_no": 10, "asset_name": " ", "qid": "+9"},
        {"file": "a", "sheet": "PROCV", "row_no": 11, "asset_name": None, "qid": "9"},
        {"file": "a", "sheet": "PROCV", "row_no": 12, "asset_name": "h1", "qid": None},
        {"file": "a", "sheet": "PROCV", "row_no": 13, "asset_name": "h1", "qid": "N/A"},
    ]
    got = {(r.file, r.row_no): r.qid_value for r in sc.valid_scan_rows(scans(spark, rows)).collect()}
    assert got == {("a", 2): 12345, ("a", 3): 7, ("a", 6): -5, ("b", 2): 9, ("a", 10): 9}


def test_detections_keep_repeats_and_default_age(spark):
    row = {"file": "a", "sheet": "DEMANDAS PM", "row_no": 2, "asset_name": "h1", "qid": "5", "detection_age": ""}
    det = sc.detections(scans(spark, [row, row, dict(row, row_no=3, detection_age=" 12 ")])).collect()
    assert sorted((r.row_no, r.detection_age, r.source, r.status, r.asset_ip) for r in det) == [
        (2, 0, "PagoNxt", "Active", ""), (2, 0, "PagoNxt", "Active", ""), (3, 12, "PagoNxt", "Active", "")]


def test_catalog_first_wins_in_load_order_and_merge_is_stable(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        {"file": "z", "sheet": "PROCV", "row_no": 2, "received_at": T0, "asset_name": "h", "qid": "5", "severity": "2"},
        {"file": "a", "sheet": "PROCV", "row_no": 2, "received_at": later, "asset_name": "h", "qid": "5", "severity": "5"},
        {"file": "a", "sheet": "PROCV", "row_no": 3, "received_at": later, "asset_name": "h", "qid": "6", "severity": None},
        {"file": "a", "sheet": "PROCV", "row_no": 4, "received_at": later, "asset_name": "h", "qid": "7", "severity": "1"},
    ]
    s = scans(spark, rows)
    held = spark.createDataFrame([(7, "held", "4", None, "fix", None)],
                                 "qid bigint, title string, severity string, threat string, solution string, category string")
    merged = {r.qid: (r.severity, r.new, r.threat) for r in sc.merge_catalog(held, s).collect()}
    assert merged == {5: ("2", True, ""), 6: ("", True, ""), 7: ("4", False, "")}
    again = sc.merge_catalog(sc.merge_catalog(held, s).drop("new"), s)
    assert again.where("new").count() == 0 and again.count() == 3


def cmdb_rows(spark, rows):
    cols = ["file", "sheet", "row_no", "hostname", "db_type", "status", "environment", "zone", "country"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols))
    for c in cm.CMDB_TEXT_COLUMNS:
        if c not in cols:
            df = df.withColumn(c, F.lit(None).cast("string"))
    return df


def test_hosts_last_wins_after_scoping(spark):
    rows = [("f", cm.BRAZIL_SHEET, 2, "DB1", "oracle", "Ativo", "PROD", "z", "c"),
            ("f", cm.LATAM_SHEET, 2, "db1", "Oracle", "Ativo", "hml", "z", "c"),
            ("f", cm.BRAZIL_SHEET, 3, "", "oracle", "Ativo", "PROD", None, None),
            ("f", cm.BRAZIL_SHEET, 4, "x", "Sim", "Ativo", "PROD", None, None)]
    full = cm.cmdb_full(cmdb_rows(spark, rows))
    assert full.count() == 3
    assert {r.zone for r in full.where(F.col("client") == "GetNet").collect()} == {None}
    unscoped = cm.dedupe_hosts_last_wins(full).collect()
    assert [(r.host_key, r.client) for r in unscoped] == [("db1", "PagoNxt")]
    scoped = cm.dedupe_hosts_last_wins(cm.scope_client(full, "GetNet")).collect()
    assert [(r.host_key, r.client, r.environment) for r in scoped] == [("db1", "GetNet", "PROD")]


def sheet(spark, rows):
    return spark.createDataFrame(rows, "file string, sheet string, row_no bigint, cells array<string>, kinds array<string>")


def test_blank_rows_in_the_spreadsheet_sense(spark):
    rows = [("f", "S", 1, ["h1", "h2"], ["s", "s"]),
            ("f", "S", 2, ["0", None], ["n", None]),
            ("f", "S", 3, ["0", None], ["s", None]),
            ("f", "S", 4, [" "], ["s"]),
            ("f", "S", 5, [None, None, None, None, None, "x"], [None, None, None, None, None, "s"]),
            ("f", "S", 6, ["false", "0.0"], ["b", "n"]),
            ("f", "S", 7, [], [])]
    kept = sorted(r.row_no for r in sh.drop_blank_rows(sheet(spark, rows)).collect())
    assert kept == [3, 4]


def test_layout_binding_pads_short_rows(spark):
    rows = [("f", sh.PLANNING_SHEET, 2, [" host1\t", "c"], ["s", "s"])]
    got = sh.load_planning(sheet(spark, rows)).collect()[0]
    assert got.hostname == "host1" and got.contingency_name == "c" and got.validation_contact == ""


def test_header_profile(spark):
    rows = [("f", "S", 1, ["Title", None, None, None], ["s", None, None, None]),
            ("f", "S", 2, [None] * 4, [None] * 4),
            ("f", "S", 3, [" A", "B", "C", "D", None], ["s"] * 4 + [None]),
            ("f", "T", 1, ["a", "b", "c"], ["s"] * 3)]
    got = {(r.sheet): (r.header_row, list(r.headers)) for r in sh.profile_headers(sheet(spark, rows)).collect()}
    assert got == {"S": (3, [" A", "B", "C", "D"]), "T": (None, [])}


def server_rows(spark, rows):
    cols = ["file", "sheet", "row_no"] + sv.SERVER_COLUMNS
    data = []
    for r in rows:
        d = {c: None for c in cols}
        d.update(file="f", sheet=sv.SERVER_SHEET)
        d.update(r)
        data.append(tuple(d[c] for c in cols))
    return spark.createDataFrame(data, ", ".join(f"{c} {'bigint' if c == 'row_no' else 'string'}" for c in cols))


def test_server_topology_and_patch_level(spark):
    rows = [{"row_no": 2, "primary_hostname": "db1", "standby_hostname": "N/A", "psu_version": "Descontinuado"},
            {"row_no": 3, "primary_hostname": "db2", "standby_hostname": "n/a", "psu_version": "19.3"},
            {"row_no": 4, "primary_hostname": "db3", "standby_hostname": "db2 (G)"},
            {"row_no": 5, "email_sent": " "},
            {"row_no": 6, "email_sent": ""}]
    got = {r.row_no: (r.total_servers, r.has_standby, r.has_ggs, r.psu_version)
           for r in sv.load_servers(server_rows(spark, rows)).collect()}
    assert got == {2: (1, 0, 0, ""), 3: (2, 1, 0, "19.3"), 4: (2, 1, 1, ""), 5: (1, 0, 0, "")}


def test_inventory_join_fans_out_and_replication_mark_blocks(spark):
    full = cm.cmdb_full(cmdb_rows(spark, [("f", cm.BRAZIL_SHEET, 2, "DB1", "oracle", "", "PROD", None, None),
                                           ("f", cm.BRAZIL_SHEET, 3, "db9", "oracle", "", "PROD", None, None)]))
    srv = sv.load_servers(server_rows(spark, [
        {"row_no": 2, "primary_hostname": "db1", "environment": "PROD", "psu_version": "19.28"},
        {"row_no": 3, "primary_hostname": "DB1", "environment": "PROD"},
        {"row_no": 4, "primary_hostname": "db9 (G)", "environment": "PROD"},
        {"row_no": 5, "primary_hostname": "db1", "environment": "hml"}]))
    got = sorted((r.hostname, r.server_row_no) for r in hs.join_inventory(full, srv).collect())
    assert got == [("DB1", 2), ("DB1", 3), ("db9", None)]
    prof = {r.host_key: r.source for r in hs.host_profiles(hs.join_inventory(full, srv), srv).collect()}
    assert prof == {"db1": "CMDB Full", "db9": "CMDB Full", "db9 (g)": "Inventory Only"}


def test_history_matches_substrings_once_per_change(spark):
    changes = spark.createDataFrame(
        [("f", "MARÇO-25", 2, "2025-03-01", "PSU | DB10", "ver db10"),
         ("f", "MARÇO-25", 3, "2025-03-02", "nothing", None),
         ("f", "MARÇO-25", 4, "TBD", "x_db1", "")],
        "file string, sheet string, row_no bigint, start_date string, title string, observation string")
    keys = spark.createDataFrame([("db1",), ("db10",), ("d",)], "host_key string")
    pairs = hs.rank_history(hs.change_mentions(changes, keys))
    got = sorted((r.host_key, r.row_no, r.rank) for r in pairs.collect())
    assert got == [("d", 2, 2), ("d", 4, 1), ("db1", 2, 2), ("db1", 4, 1), ("db10", 2, 1)]


def test_paging(spark):
    df = spark.range(101).select(F.col("id").alias("k"))
    page3 = paginate(df, ["k"], 3, 50).collect()
    assert [(r.position, r.total, r.pages) for r in page3] == [(101, 101, 3)]
    assert paginate(df.where("k < 0"), ["k"], 1, 50).count() == 0
    assert paginate(df, ["k"], 4, 50).count() == 0
    pages = [r.k for p in (1, 2, 3) for r in paginate(df, ["k"], p, 50).orderBy("position").collect()]
    assert pages == list(range(101))


def test_pages_behind_the_last_row_seen(spark):
    rows = [(i % 4 or None, "ab"[i % 2] if i % 5 else None, i) for i in range(40)]
    df = spark.createDataFrame(rows, "a int, b string, k int")
    for order in (["a", "-b", "k"], ["-a", "b", "-k"]):
        whole = [r.k for r in paginate(df, order, 1, 40).orderBy("position").collect()]
        found, last = [], None
        for _ in range(6):
            page = paginate(df, order, per_page=7, last=last).orderBy("position").collect()
            found, last = found + page, page[-1]
        assert [r.k for r in found] == whole and [r.position for r in found] == list(range(1, 41))
        assert paginate(df, order, per_page=7, last=last).count() == 0


def changes_table(spark):
    cols = ["file", "sheet", "row_no"] + ch.CHANGE_FIELDS + ch.CLASSIC_FIELDS + ["year", "month"]
    rows = [("f", "MARÇO-25", n) + tuple(f"{c}{n}" for c in ch.CHANGE_FIELDS + ch.CLASSIC_FIELDS) + (2025, 3)
            for n in (2, 3, 4)]
    return spark.createDataFrame(rows, ", ".join(
        f"{c} {'bigint' if c == 'row_no' else 'int' if c in ('year', 'month') else 'string'}" for c in cols))


def edits_table(spark, rows):
    cols = ["edit_seq", "action", "file", "sheet", "row_no", "edited_at"] + ch.EDITABLE_FIELDS
    data = []
    for r in rows:
        d = {c: None for c in cols}
        d.update(file="f", sheet="MARÇO-25", edited_at=T0)
        d.update(r)
        data.append(tuple(d[c] for c in cols))
    types = {"edit_seq": "bigint", "row_no": "bigint", "edited_at": "timestamp"}
    return spark.createDataFrame(data, ", ".join(f"{c} {types.get(c, 'string')}" for c in cols))


def test_edits(spark):
    changes = changes_table(spark)
    edits = edits_table(spark, [
        {"edit_seq": 1, "action": "update", "row_no": 2, "status": "old", "title": "t"},
        {"edit_seq": 5, "action": "update", "row_no": 2, "status": "new"},
        {"edit_seq": 2, "action": "update", "row_no": 9, "status": "ghost"},
        {"edit_seq": 3, "action": "delete", "row_no": 3},
        {"edit_seq": 4, "action": "update", "row_no": 3, "status": "late"},
        {"edit_seq": 6, "action": "delete", "row_no": 8},
    ])
    upd = {r.row_no: (r.status, r.title, r.year) for r in ch.apply_updates(changes, edits).collect()}
    assert upd == {2: ("new", None, 2025), 3: ("late", None, 2025), 4: ("status4", "title4", 2025)}
    out = ch.apply_edits(changes, edits)
    assert {r.row_no: r.status for r in out.collect()} == {2: "new", 4: "status4"}
    twice = ch.apply_edits(out, edits)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, out.collect()))
    report = {r.row_no: r.existed for r in ch.delete_report(changes, edits).collect()}
    assert report == {3: True, 8: False}
    assert sorted(r.row_no for r in ch.unknown_targets(changes, edits).collect()) == [8, 9]


def test_form_titles_and_defaults(spark):
    forms = spark.createDataFrame(
        [(1, T0, "PagoNxt", None, " ", None, "2025-04-15T22:00", None, None, None, "P1", None, " a, b ", None, None, None),
         (2, T0, None, "Oracle", "PROD", "X", "2025-02-31T22:00", None, None, "Tipo", "", "19.30", None, None, None, None),
         (3, T0, "", None, None, None, "2025-04-15T23:30", "bad", "", None, None, None, None, " t ", None, None)],
        "form_id bigint, submitted_at timestamp, client string, db_type string, environment string, status string, "
        "start_at string, end_at string, change_number string, change_type string, priority string, psu_level string, "
        "hosts string, title string, assigned_to string, observation string")
    titles = {r.form_id: r.generated_title for r in ch.form_title(forms).collect()}
    assert titles[1] == "[PagoNxt - BD - P1] Atualização PSU 19.29 conforme orientação Oracle | a, b"
    assert titles[2] == "[Tipo - BD] Atualização PSU 19.30 conforme orientação Oracle | "
    rows = {r.form_id: r for r in ch.forms_to_changes(forms).collect()}
    assert set(rows) == {1, 3}
    assert (rows[3].client, rows[3].environment, rows[3].status, rows[3].change_number) == ("GetNet", "PROD", "Planejada", "N/A")
    assert (rows[3].start_date, rows[3].end_date, rows[3].day_of_week) == ("2025-04-15 23:30:00", "2025-04-16 01:30:00", "Terça-feira")
    assert rows[3].title == "t"
