"""The stored change table: months replaced one by one, forms appended once, edits kept from batch to batch."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import duck
from helpers import assert_same_rows

from patchscope.operators import changes as ch
from patchscope.plans import change_table as ctab
from patchscope.plans import changes as pch
from patchscope.plans import loads
from patchscope.session import work_dir
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table


def _folder(spark, source, **changed):
    """The tables that the change jobs read, some of them changed."""
    folder = work_dir(spark, "input")
    for name in ("server_rows", "change_rows", "sheet_rows", "change_forms", "change_edits"):
        rows = read_table(spark, source, name)
        changed.get(name, lambda r: r)(rows).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _table(df):
    return Counter(map(tuple, df.collect()))


def _months(spark, root):
    return Counter(r.month for r in ctab.current_changes(spark, root).where("year = 2025").select("month").collect())


def test_matches_reference_sql(spark, sf001):
    assert_same_rows(ctab.maintain_change_table(spark, sf001), duck(sf001), ctab.MAINTAIN_CHANGE_TABLE_SQL)


def test_refresh_clears_a_blank_month_and_keeps_absent_ones(spark, sf001):
    root = work_dir(spark, "months")
    loads.append_changes(spark, sf001, root)
    loads.refresh_consolidation(spark, sf001, root)
    forms = ctab.current_changes(spark, root).where("file = 'forms'").count()
    before = _months(spark, root)
    assert forms == loads.append_changes(spark, sf001, root).count() and before[3] and before[4]
    texts = [c for c in read_table(spark, sf001, "change_rows").columns if c not in ch.CHANGE_KEY]
    blank_march = _folder(spark, sf001, change_rows=lambda r: r.where("sheet = 'MARÇO-25'").withColumns({c: F.lit("") for c in texts}))
    loads.refresh_consolidation(spark, blank_march, root)
    appended = Counter(r.month for r in ctab.current_changes(spark, root).where("file = 'forms' AND year = 2025").collect())
    after = _months(spark, root)
    assert after[3] == appended[3] < before[3]  # the sheet's rows went, submitted forms stayed
    assert {m: n for m, n in after.items() if m != 3} == {m: n for m, n in before.items() if m != 3}
    loads.append_changes(spark, sf001, root)
    assert _months(spark, root) == after


@pytest.mark.parametrize("compact", [False, True])
def test_successive_batches_equal_one(spark, sf001, compact):
    whole = _table(ctab.maintain_change_table(spark, sf001))
    root = work_dir(spark, "batches")
    middle = read_table(spark, sf001, "change_edits").agg(F.median("edit_seq")).first()[0]
    for part in (F.col("edit_seq") <= middle, F.col("edit_seq") > middle):
        batch = _folder(spark, sf001, change_edits=lambda r, part=part: r.where(part))
        found = ctab.maintain_change_table(spark, batch, root)
        if compact:
            ctab.compact_changes(spark, root)
            assert _table(ctab.current_changes(spark, root).select(found.columns)) == _table(found)
        assert _table(ctab.maintain_change_table(spark, batch, root)) == _table(found)  # a finished batch changes nothing
    assert _table(found) == whole


def test_edits_reach_appended_changes_and_end_with_a_delete(spark, sf001):
    root = work_dir(spark, "forms")
    form = loads.append_changes(spark, sf001, root).first()
    sheet = ctab.current_changes(spark, root).where(F.col("row_no") == form.form_id).first().sheet

    def edit(seq, action, row_no=form.form_id, **sent):
        fields = {c: sent.get(c) for c in ch.EDITABLE_FIELDS}
        return {"edit_seq": seq, "action": action, "file": "forms", "sheet": sheet, "row_no": row_no, **fields}

    schema = "edit_seq long, action string, file string, sheet string, row_no long, " + ", ".join(f"{c} string" for c in ch.EDITABLE_FIELDS)
    batch = spark.createDataFrame([edit(1, "update", title="new"), edit(2, "update", row_no=-1)], schema)
    assert {(r.edit_seq, r.found) for r in ctab.apply_batch(spark, batch, root).collect()} == {(1, True), (2, False)}
    row = ctab.current_changes(spark, root).where(F.col("row_no") == form.form_id).first()
    assert (row.title, row.client, row.last_edit_seq) == ("new", None, 1)
    ends = spark.createDataFrame([edit(3, "delete"), edit(4, "update", title="late")], schema)
    assert {(r.edit_seq, r.applied) for r in ctab.apply_batch(spark, ends, root).collect()} == {(3, True), (4, False)}
    for _ in range(2):
        loads.append_changes(spark, sf001, root)  # a deleted form does not come back
        assert ctab.current_changes(spark, root).where(F.col("row_no") == form.form_id).count() == 0
        ctab.compact_changes(spark, root)


def test_a_batch_writes_no_change_again(spark, sf001):
    root = work_dir(spark, "log")
    ctab.load_sheets(spark, sf001, root)
    before = vs.manifest(spark, root)["gmuds"]
    ctab.apply_batch(spark, pch.edits(spark, sf001), root)
    assert vs.manifest(spark, root)["gmuds"] == before
