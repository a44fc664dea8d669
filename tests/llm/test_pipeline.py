"""The whole corpus pipeline on made-up documents, with ids that are shared, missing or repeated."""

from __future__ import annotations

import random

import corpus_pipeline
from patchscope.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed, words=120):
    draw = random.Random(seed)
    return " ".join(f"{draw.choice(['calm', 'green', 'river', 'stone'])}{draw.randrange(5000)}" for _ in range(words))


def _run(spark, monkeypatch, docs):
    folder = work_dir(spark, "corpus")
    item = _text("item", 30)
    labels = [(i, int(i % 4 > 0), 0) for i in range(0, 200)]
    spark.createDataFrame(docs(item), DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    # The last stage samples; keep all that reaches it, to see what the others do.
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[:-1])
    return corpus_pipeline.run(spark, folder).collect()


def test_unique_texts_survive_whatever_their_ids(spark, monkeypatch):
    shared = _text("shared", 40)

    def docs(item):
        good = [(i, _text(i) if i % 4 else "BUY NOW!!! " * 40) for i in range(300)]
        odd = [(301, _text(301)), (301, _text(302)), (None, _text(303)), (None, _text(304)), (None, _text(301)), good[1], good[1],
               (305, _text(1)), (306, f"{_text(306)} {shared}"), (307, f"{_text(307)} {shared}"), (308, f"{_text(308)} {item}"), (309, None)]
        return [(i, t, "en", "s", len(t or "")) for i, t in good + odd]

    found = [(r.doc_id, r.text) for r in _run(spark, monkeypatch, docs)]
    kept = {t for _, t in found}
    assert {_text(i) for i in (1, 2, 3, 301, 302, 303, 304)} <= kept  # under shared and missing ids too
    assert len(found) == len(set(found)) and sum(t == _text(1) for _, t in found) == sum(t == _text(301) for _, t in found) == 1
    assert not any("BUY" in (t or "") or _text("item", 30) in (t or "") for t in kept)
    assert sum(shared in (t or "") for t in kept) == 1 and any((t or "").startswith(_text(307)) for t in kept)


def test_an_empty_table(spark, monkeypatch):
    assert _run(spark, monkeypatch, lambda item: []) == []
