"""The source audit against its definition in SQL, on made-up documents."""

from __future__ import annotations

import duckdb

from patchscope.llm.divergence import source_divergence
from patchscope.llm.queries import SOURCE_AUDIT_SQL

DOCS = "text string, lang string, source string, term string, key int, share int, copies int"


def test_audit_matches_sql(spark):
    rows = [(f"Common w{i % 3} É{i % 2} {'RARE' if i < 5 else 'more more'}-x{i}", "en", "abc"[i % 3]) for i in range(60)]
    rows += [("same text, many copies", "en", "ab"[i % 5 == 0]) for i in range(40)] + [rows[0]] * 3
    rows += [("", "en", "d"), (None, None, None), ("1 2 3", "de", "a"), ("Common", "de", "b"), ("long " * 50_000, "en", None)]
    docs = spark.createDataFrame([(*r, "clash", 1, 2, 3) for r in rows], DOCS)
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (text VARCHAR, lang VARCHAR, source VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?, ?)", rows)
    want = con.execute(SOURCE_AUDIT_SQL).fetchall()
    assert any(r[2] == "term" for r in want) and ("de", "a", "pair", "b", 0, 1) in want
    assert sorted(map(tuple, source_divergence(docs).collect())) == sorted(want)
    assert source_divergence(docs.limit(0)).count() == 0


def test_counts_beyond_a_long_keep_exact_shares(spark):
    from patchscope.llm.divergence import SCALE, _share

    words, count = 3 * 10**12 + 7, 10**12
    row = spark.createDataFrame([(words, 5, count)], "words long, terms long, n long")
    assert row.select(_share(row.n)).first()[0] == 1 + SCALE * (count + 2) // (words + 10)
