"""Shards hold equally many documents, and few documents move when one is added."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from patchscope.llm.sharding import assign_shards

DOCS = "doc_id long, text string, shard string, place int, at int, slot int"


def _docs(spark, rows):
    return spark.createDataFrame([(*r, "clash", 1, 2, 3) for r in rows], DOCS)


@pytest.mark.parametrize("shards", [1, 7, 24])
def test_counts_are_even_and_slots_gapless(spark, shards):
    rows = [(i, f"text é {i}") for i in range(500)] + [(None, f"no id {i % 9}") for i in range(250)]
    rows += [(7, "a repeated row")] * 200 + [(1000, None), (1001, ""), (1002, "long " * 50_000)]
    found = assign_shards(_docs(spark, rows), shards).collect()
    want = [(i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows]
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(want)
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and sorted(slots) == list(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_few_rows_and_none(spark):
    assert assign_shards(_docs(spark, []), 5).count() == 0
    assert sorted(r.slot for r in assign_shards(_docs(spark, [(1, "a"), (2, None)]), 5).collect()) == [0, 0]


def test_one_more_shard_moves_few_documents(spark):
    docs = _docs(spark, [(i, f"text {i}") for i in range(4000)])
    for slack in (0.0, 0.2):
        before, after = ({r.doc_id: r.shard for r in assign_shards(docs, n, slack).collect()} for n in (8, 9))
        assert max(Counter(before.values()).values()) <= 500 * (1 + slack) + 1
        # A ninth of them must move; dealing by remainder would move eight ninths.
        assert sum(before[i] != after[i] for i in before) < 4000 * 0.2


def test_surplus_goes_to_the_next_free_place(spark):
    # All rows have one key, so they stand at one point; its shard keeps its share and the rest moves on.
    found = Counter(r.shard for r in assign_shards(_docs(spark, [(1, "same")] * 900), 3, slack=0.5).collect())
    assert max(found.values()) == 450 and sum(found.values()) == 900
