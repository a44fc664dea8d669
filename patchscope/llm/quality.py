"""Quality classifier by co-training: one model reads texts, one reads metadata, and each teaches the other.

What they teach comes from all documents without a known label: these are scored
anew in every round, in parallel, from features that are computed once.

Toxic documents are often well written otherwise, so a model of their own finds them.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.logistic import chance, fit_logistic
from patchscope.llm.storage import saved
from patchscope.llm.tokens import text_bytes, word_codes
from patchscope.llm.toxicity import ToxicWords, distinct_words, learn_toxic_words

#: Labelled documents that the models are fitted on, taken in hash order.
LABELLED_ROWS = 8000
ROUNDS = 3
#: In a round, each model is sure of this share of all other documents, in either class together.
SURE_SHARE = 0.1
#: Of these, spread evenly over them, it teaches the other model about this many.
LESSONS = 1000
#: Chances are counted in this many steps to find the share.
STEPS = 1000
TEXT_SIZE = 512
META_SIZE = 64


def text_features(data: np.ndarray) -> np.ndarray:
    """How often each hashed byte trigram of a text stands in it, and how much its words repeat."""
    if len(data) < 3:
        return np.zeros(TEXT_SIZE + 2, np.float32)
    wide = data.astype(np.uint32)
    hashes = (wide[:-2] * np.uint32(0x9E3779B1) ^ wide[1:-1] * np.uint32(0x85EBCA77) ^ wide[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(23)
    found = np.sqrt(np.bincount(hashes, minlength=TEXT_SIZE)).astype(np.float32)
    words = word_codes(data)
    repeats = ((words[1:] == words[:-1]).mean() if len(words) > 1 else 0, len(np.unique(words)) / (len(words) + 1))
    return np.concatenate([found / np.linalg.norm(found), np.array(repeats, np.float32)])


def meta_features(data: np.ndarray, lang: str | None, source: str | None) -> np.ndarray:
    """Language and source, hashed, and the text's length, lines and density of white space."""
    found = np.zeros(META_SIZE, np.float32)
    for kind, value in (("lang", lang), ("source", source)):
        found[8 + zlib.crc32(f"{kind}={value}".encode("utf-8", "replace")) % (META_SIZE - 8)] += 0.5
    size, lines = len(data), int((data == 10).sum()) + 1
    spaces = int((data == 32).sum())
    found[:5] = (1, np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 5, 10 * spaces / max(1, size) - 1)
    return found


class Model(NamedTuple):
    """Weights of both views and of their combination."""

    text: np.ndarray
    meta: np.ndarray
    combined: np.ndarray

    def scores(self, text: np.ndarray, meta: np.ndarray) -> np.ndarray:
        """The chance that each document is good."""
        return chance(np.stack([text @ self.text[1:] + self.text[0], meta @ self.meta[1:] + self.meta[0]], 1), self.combined)


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    """Both views of a batch of saved features."""
    return [np.frombuffer(b"".join(batch.column(n).to_pylist()), np.float16).reshape(batch.num_rows, -1).astype(np.float32)
            for n in ("text", "meta")]


def _steps(view: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.minimum(chance(view, weights) * STEPS, STEPS - 1).astype(np.int64)


def _reach(counts: np.ndarray, rows: float) -> tuple[int, int]:
    """The first step by which so many rows are reached, and the rows up to it."""
    sums = np.cumsum(counts)
    at = min(int(np.searchsorted(sums, rows)), len(sums) - 1)
    return at, int(sums[at])


def lessons(others: DataFrame, weights: list[np.ndarray], rate: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, features and labels of documents that the other view is surest of, ``rate`` of them good.

    ``others`` has the saved features of every document without a known label.
    Equal documents give one lesson.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, STEPS), np.int64)
        for batch in batches:
            for k, view in enumerate(_views(batch)):
                counts[k] += np.bincount(_steps(view, weights[k]), minlength=STEPS)
        view, step = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(view), pa.array(step), pa.array(counts[view, step])], ["view", "step", "n"])

    counts = np.zeros((2, STEPS), np.int64)
    found = others.mapInArrow(counted, "view long, step long, n long").groupBy("view", "step").agg(F.sum("n").alias("n"))
    for view, step, n in found.collect():  # a row for each step at most
        counts[view, step] = n
    total = counts[0].sum()
    if not total:
        return [(np.zeros((0, len(w) - 1)), np.zeros(0)) for w in weights]
    half = STEPS // 2  # nothing that looks good is taught as bad, however few bad documents there are
    bad = [_reach(c[:half], SURE_SHARE * (1 - rate) * total) for c in counts]
    good = [_reach(c[::-1][:half], SURE_SHARE * rate * total) for c in counts]

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views, turn = _views(batch), batch.column("turn").to_numpy()
            draw = turn.view(np.uint64) / 2.0**64
            for teacher, learner in ((0, 1), (1, 0)):
                step = _steps(views[teacher], weights[teacher])
                is_bad = (step <= bad[teacher][0]) & (draw * bad[teacher][1] < LESSONS * (1 - rate))
                is_good = (step >= STEPS - 1 - good[teacher][0]) & (draw * good[teacher][1] < LESSONS * rate)
                at = np.flatnonzero(is_bad != is_good)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at), learner)), pa.array(turn[at]), pa.array(is_good[at].astype(np.int64)),
                     batch.column(("text", "meta")[learner]).take(pa.array(at))], ["learner", "turn", "good", "view"])

    taught = (others.mapInArrow(chosen, "learner long, turn long, good long, view binary")
              .dropDuplicates(["learner", "turn"]).toPandas().sort_values("turn"))
    out = []
    for learner, w in enumerate(weights):
        rows = taught[taught["learner"] == learner]
        view = np.frombuffer(b"".join(rows["view"]), np.float16).reshape(len(rows), len(w) - 1)
        out.append((view.astype(np.float64), rows["good"].to_numpy(np.float64)))
    return out


def co_train(text: np.ndarray, meta: np.ndarray, good: np.ndarray, others: Callable[[], DataFrame]) -> Model | None:
    """Fit both views on labelled documents (``good`` is 1 or 0) and on what they teach each other about ``others``.

    None unless both classes have ten documents or more. Every fourth labelled
    document is held out to calibrate and weigh the views.
    """
    if min((good == 0).sum(), (good == 1).sum()) < 10:
        return None
    held = np.arange(len(good)) % 4 == 0
    views, known = (text.astype(np.float64), meta.astype(np.float64)), good[~held].astype(float)
    weights, table = [fit_logistic(view[~held], known) for view in views], others()
    for _ in range(ROUNDS):
        taught = lessons(table, weights, known.mean())
        weights = [fit_logistic(np.concatenate([view[~held], more]), np.concatenate([known, labels]))
                   for view, (more, labels) in zip(views, taught)]
    logits = np.stack([view[held] @ w[1:] + w[0] for view, w in zip(views, weights)], 1)
    return Model(*weights, fit_logistic(logits, good[held].astype(float), penalty=1e-3))


class Judge(NamedTuple):
    """What is known of good and of toxic documents; either can be missing."""

    quality: Model | None
    toxic: ToxicWords | None

    def score(self, text: str | None, lang: str | None, source: str | None) -> float:
        """The chance that a document is good, or that it isn't toxic, whichever is less."""
        found, data = 1.0, text_bytes(text)
        if self.quality:
            found = float(self.quality.scores(text_features(data)[None], meta_features(data, lang, source)[None])[0])
        return min(found, 1 - self.toxic.chance(distinct_words(text))) if self.toxic else found


def _features(docs: DataFrame, words: bool) -> DataFrame:
    """Both views of every row, the codes of its words if wanted, and all its columns after ``text``, ``lang`` and ``source``."""
    extra = docs.columns[3:]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            views = [[], [], []]
            for text, lang, source in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = text_bytes(text)
                views[0].append(text_features(data).astype(np.float16).tobytes())
                views[1].append(meta_features(data, lang, source).astype(np.float16).tobytes())
                views[2].append(distinct_words(text).tobytes() if words else b"")
            yield pa.RecordBatch.from_arrays([*(pa.array(v, pa.binary()) for v in views), *batch.columns[3:]],
                                             ["text", "meta", "words", *extra])

    kinds = dict(docs.dtypes)
    return docs.mapInArrow(rows, ", ".join(["text binary, meta binary, words binary", *(f"{c} {kinds[c]}" for c in extra)]))


def fit_quality(docs: DataFrame, labels: DataFrame) -> Judge | None:
    """Fit on at most ``LABELLED_ROWS`` labelled documents and on all others; None if nothing can be learned."""
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    unknown = F.lit(-1)
    chosen = (labels.select("doc_id", "quality", toxic.alias("toxic"))
              .where("doc_id is not null and (quality is not null or toxic is not null)").groupBy("doc_id")
              .agg(F.coalesce(F.min("quality").cast("int"), unknown).alias("good"),
                   F.coalesce(F.max("toxic").cast("int"), unknown).alias("toxic"))
              .withColumn("turn", F.xxhash64("doc_id")).orderBy("turn").limit(LABELLED_ROWS))  # bounded, so it can be sent
    inputs = docs.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    found = _features(inputs.join(F.broadcast(chosen), "doc_id").select("text", "lang", "source", "toxic", "good", "turn"),
                      words=True).toPandas().sort_values("turn", kind="stable")
    if not len(found):
        return None

    def others() -> DataFrame:
        rest = inputs.join(F.broadcast(chosen.where("good >= 0").select("doc_id")), "doc_id", "left_anti")
        rest = rest.select("text", "lang", "source", F.xxhash64("text", "lang", "source").alias("turn"))
        return saved(_features(rest, words=False).drop("words"), "quality-features")

    judged, graded = found[found["toxic"] >= 0], found[found["good"] >= 0]
    text, meta = (np.frombuffer(b"".join(graded[n]), np.float16).reshape(len(graded), size)
                  for n, size in (("text", TEXT_SIZE + 2), ("meta", META_SIZE)))
    judge = Judge(co_train(text, meta, graded["good"].to_numpy(), others),
                  learn_toxic_words([np.frombuffer(w, np.uint32) for w in judged["words"]], judged["toxic"].to_numpy()))
    return judge if any(judge) else None


def _batch_scores(batch: pa.RecordBatch, judge: Judge) -> np.ndarray:
    found = np.zeros(batch.num_rows)
    columns = (batch.column(n).cast(pa.string()).to_pylist() for n in ("text", "lang", "source"))
    for i, (text, lang, source) in enumerate(zip(*columns)):
        found[i] = judge.score(text, lang, source)
    return found


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``quality``, the chance that a document is good, for every row of ``docs``.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``, and labels with
    ``doc_id``, ``quality`` (1 good, 0 bad; a document with both is bad) and, where
    known, ``toxic`` (1 or 0); a toxic document isn't good, however well written.
    Null columns are values like others, and whole texts count. Either label
    needs ten documents of both classes to be learned; if neither has them,
    ``quality`` is null. An empty table gives an empty result; other columns are ignored.
    """
    judge = fit_quality(docs, labels)
    if judge is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("quality"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_batch_scores(batch, judge))], ["doc_id", "quality"])

    return docs.select("doc_id", "text", "lang", "source").mapInArrow(rows, "doc_id long, quality double")


def drop_low_quality(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents with a ``quality`` of at least ``least``, with all their columns; all, if there is no model."""
    judge = fit_quality(docs, labels)
    if judge is None:
        return docs

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(batch, judge) >= least))

    return docs.mapInArrow(rows, docs.schema)
