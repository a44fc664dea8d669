"""Hard negatives against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from patchscope.llm import negatives as neg

VECTORS = "vec_id long, embedding array<float>, label string, score int, cell int, anchor string"


def _brute(rows, anchors, least=80, count=5):
    size = max(len(v) for _, v, _ in rows)
    whole = {i: np.floor(np.array(list(v) + [0.0] * (size - len(v)), np.float32).astype(float) * 256).astype(int) for i, v, _ in rows}
    label = {i: name for i, _, name in rows}
    for a in anchors:
        score = {i: int(whole[i] @ whole[a]) for i in whole if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:count]:
            near = [i for i in order if label[i] != label[a] and least * score[p] <= 100 * score[i] <= 100 * score[p]]
            yield from ((a, p, n + 1, i, score[p], score[i]) for n, i in enumerate(near[:count]))


@pytest.mark.parametrize("size", [3, 16, 19])
def test_matches_brute_force(spark, monkeypatch, size):
    for name, value in (("ANCHORS", 8), ("VECTORS", 60), ("AT_ONCE", 16)):
        monkeypatch.setattr(neg, name, value)
    draw = np.random.default_rng(size)
    centre = draw.standard_normal(size)
    rows = [(i, (centre + 0.7 * draw.standard_normal(size)).tolist(), "ab"[i % 2]) for i in range(200)]
    rows += [(i, rows[0][1], "abc"[i % 3]) for i in range(200, 280)]  # many copies, so ties
    rows += [(280, [], "a"), (281, [0.0] * size, "b"), (282, [-2.5] * size, "only"), (300, rows[1][1][:2], "a")]
    odd = [(283, None, "a"), (284, [float("nan")] * size, "a"), (285, [None] * size, "b"), (290, rows[3][1], None),
           (None, rows[2][1], "a"), rows[10], rows[20]]
    table = spark.createDataFrame([(*r, 1, 2, "clash") for r in rows + odd], VECTORS)
    found = neg.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    want = sorted(_brute(rows, [i for i, _, _ in rows if i % 10 == 0]))
    assert len(want) > 100 and sorted(map(tuple, found)) == want


def test_no_rows(spark):
    none = spark.createDataFrame([], VECTORS)
    assert neg.hard_negatives(none, F.lit(True)).count() == 0
    one = spark.createDataFrame([(1, [1.0], "a", 1, 2, "")], VECTORS)
    assert neg.hard_negatives(one, F.lit(True)).count() == neg.hard_negatives(one, F.lit(False)).count() == 0
