"""Find token windows that also stand in an earlier document, over a whole corpus.

Two equal windows have the same anchor (the smallest gram hash inside them), so
anchors route text: only stretches whose anchor stands in two or more different
texts are shuffled, and all stretches of one anchor meet in one task. There a
matcher (a suffix array or suffix trees) tells which windows are equal.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.llm.tokens import runs, text_bytes, window_anchors

#: Tokens that one task compares at a time, unless a single anchor has more.
CHUNK_TOKENS = 1 << 20
#: Every so many documents, one is looked at for anchors that are common everywhere.
COMMON_SAMPLE = 5000
COMMON_SHARE = 0.02

#: Tells texts apart that share an id; half a hash, since it goes along with every stretch.
TEXT_KEY = "xxhash64(text) & 4294967295"

Encoder = Callable[[np.ndarray], np.ndarray]
Matcher = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def numbered(docs: DataFrame, rest: Sequence[str]) -> DataFrame:
    """``doc`` (the id, null as the smallest), ``key`` (tells texts under one id apart) and ``text``, dealt by ``doc``.

    Columns named in ``rest`` come along as a struct of this name.
    """
    return docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.expr(TEXT_KEY).alias("key"), "text",
                       *([F.struct(*rest).alias("rest")] if rest else [])).repartition("doc")


def copies(docs: DataFrame) -> DataFrame:
    """Per ``doc``, the keys of its texts that an earlier document holds as a whole."""
    texts = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("doc"), F.expr(TEXT_KEY).alias("key"),
                        F.unhex(F.md5("text")).alias("digest")).where("digest is not null")
    first = texts.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    return (texts.join(first, "digest").where("doc > first")
            .groupBy("doc").agg(F.collect_set("key").alias("copied")))


def common_anchors(docs: DataFrame, window: int, encode: Encoder) -> np.ndarray:
    """Anchors found in many documents of a bounded sample, in ascending order.

    They steer how text is routed, never what is found. At most
    ``COMMON_SAMPLE`` documents are read for it, taken in hash order.
    """
    chosen = docs.select("doc_id", F.xxhash64("doc_id").alias("turn")).orderBy("turn").limit(COMMON_SAMPLE)
    last = chosen.agg(F.max("turn")).first()[0]
    if last is None:
        return np.zeros(0, np.uint64)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(window_anchors(encode(text_bytes(t)), window)) for t in batch.column(0).to_pylist()]
            values = np.concatenate([*found, np.zeros(0, np.uint64)])
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64))], ["anchor"])

    sampled = docs.where(F.xxhash64("doc_id") <= last).select("text").distinct()
    counts = sampled.mapInArrow(anchors, "anchor long").groupBy("anchor").count()
    rows = counts.where(F.col("count") >= COMMON_SHARE * COMMON_SAMPLE).select("anchor").toPandas()
    return np.sort(rows["anchor"].to_numpy(np.int64).view(np.uint64))


def _isin(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _anchor_rows(window: int, encode: Encoder, common: np.ndarray):
    """Documents to the anchors of each text that is no copy."""
    names = ("doc", "key", "text", "copied")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, docs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for doc, key, text, copied in zip(*(batch.column(n).to_pylist() for n in names)):
                if copied and key in copied:
                    continue
                anchors = np.unique(window_anchors(encode(text_bytes(text)), window))
                anchors = anchors[~_isin(anchors, common)]
                found.append(anchors)
                docs.append(np.full(len(anchors), doc, np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(docs))], ["anchor", "doc"])

    return rows


STRETCH = "part long, doc long, key long, start int, stop int, tokens binary"


def _stretch_rows(window: int, encode: Encoder, common: np.ndarray):
    """Documents with ``anchors`` to the stretches of text under them.

    Of equal stretches in a batch only the earliest document's goes on to be
    compared; the later ones are known to repeat it and carry no tokens.
    """
    names = ("doc", "key", "text", "copied", "anchors")

    def stretches(doc: int, key: int, text: str, shared: list[int]):
        codes = encode(text_bytes(text))
        anchors = window_anchors(codes, window)
        starts, stops = runs(anchors)
        heads = anchors[starts]
        often = _isin(heads, common)
        wanted = often | _isin(heads, np.sort(np.array(shared or [], np.int64).view(np.uint64)))
        raw, width = codes.tobytes(), codes.itemsize
        for start, stop, head, many in zip(*(x[wanted].tolist() for x in (starts, stops, heads, often))):
            if not many:
                yield head, doc, key, start, stop, raw[start * width : (stop + window - 1) * width]
                continue
            for at in range(start, stop):  # a window of its own each, so that a common anchor is no hot key
                tokens = raw[at * width : (at + window) * width]
                yield xxhash.xxh64_intdigest(tokens), doc, key, at, at + 1, tokens

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[bytes, tuple] = {}
            out: list[tuple] = []
            for doc, key, text, copied, shared in zip(*(batch.column(n).to_pylist() for n in names)):
                if copied and key in copied:
                    continue
                for row in stretches(doc, key, text, shared):
                    held = first.setdefault(row[5], row)
                    if held is row:
                        continue
                    if doc < held[1]:
                        first[row[5]], row = row, held
                    repeated = row[1] != first[row[5]][1]  # else it stands twice in one document
                    if repeated and out and out[-1][5] is None and (*out[-1][1:3], out[-1][4]) == row[1:4]:
                        out[-1] = (*out[-1][:4], row[4], None)  # goes on where the last one ended
                    else:
                        out.append((row[0] ^ row[1], *row[1:5], None) if repeated else row)
                if len(first) + len(out) > 200_000:
                    yield _batch([*out, *first.values()])
                    first, out = {}, []
            yield _batch([*out, *first.values()])

    return rows


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    part, doc, key, start, stop, tokens = zip(*rows) if rows else ((),) * 6
    return pa.RecordBatch.from_arrays(
        [pa.array(np.array(part, np.uint64).view(np.int64)), pa.array(doc, pa.int64()), pa.array(key, pa.int64()),
         pa.array(start, pa.int32()), pa.array(stop, pa.int32()), pa.array(tokens, pa.binary())],
        ["part", "doc", "key", "start", "stop", "tokens"])


def _repeat_rows(window: int, match: Matcher, kind: str, chunk: int = CHUNK_TOKENS):
    """Stretches sorted by ``part`` to the token spans that an earlier document holds too."""
    width = np.dtype(kind).itemsize
    names = ["doc", "key", "start", "stop"]

    def compared(rows: pa.Table) -> pa.RecordBatch:
        doc, key, start, stop = (rows.column(n).to_numpy() for n in names)
        contents: dict[bytes, int] = {}
        which = np.array([contents.setdefault(t, len(contents)) for t in rows.column("tokens").to_pylist()])
        codes = np.frombuffer(b"".join(contents), kind)
        sizes = np.array([len(t) // width for t in contents])
        offsets = np.cumsum(sizes) - sizes
        earliest = np.full(len(contents), np.iinfo(np.int64).max)
        np.minimum.at(earliest, which, doc)
        counts = sizes - window + 1
        first = np.cumsum(counts) - counts
        within = np.arange(counts.sum()) - np.repeat(first, counts)
        same = match(codes, within + np.repeat(offsets, counts), window)
        holder = np.full(same.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(holder, same, np.repeat(earliest, counts))
        holder = holder[same]
        lengths = stop - start
        row = np.repeat(np.arange(len(doc)), lengths)
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        hit = holder[first[which][row] + at] < doc[row]
        flips = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
        cut = np.concatenate([[0], (row[1:] != row[:-1]) & hit[1:] & hit[:-1], [0]]).astype(bool)
        begin, end = np.flatnonzero((flips == 1) | cut), np.flatnonzero((flips == -1) | cut) - 1
        owner = row[begin]
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[owner]), pa.array(key[owner]), pa.array((start[owner] + at[begin]).astype(np.int32)),
             pa.array((start[owner] + at[end] + window).astype(np.int32))], names)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            known = batch.filter(pc.is_null(batch.column("tokens")))
            if known.num_rows:
                ends = pa.array(known.column("stop").to_numpy() + np.int32(window - 1))
                yield pa.RecordBatch.from_arrays([*(known.column(n) for n in names[:3]), ends], names)
            batch = batch.filter(pc.is_valid(batch.column("tokens")))
            if not batch.num_rows:
                continue
            part = batch.column("part").to_numpy()
            starts, stops = runs(part)
            sizes = np.add.reduceat(pc.binary_length(batch.column("tokens")).to_numpy().astype(np.int64), starts) // width
            begin = 0
            for i, (start, stop) in enumerate(zip(starts.tolist(), stops.tolist())):
                new = not held or i > 0 or held[-1].column("part")[-1].as_py() != int(part[0])
                if new and size > chunk:
                    if start > begin:
                        held.append(batch.slice(begin, start - begin))
                    yield compared(pa.Table.from_batches(held))
                    held, size, begin = [], 0, start
                size += int(sizes[i])
            held.append(batch.slice(begin))
        if held:
            yield compared(pa.Table.from_batches(held))

    return rows


def with_repeats(docs: DataFrame, window: int, encode: Encoder, match: Matcher, kind: str,
                 rest: Sequence[str] = (), chunk: int = CHUNK_TOKENS) -> DataFrame:
    """Every document as ``doc``, ``key``, ``text``, ``copied`` and ``spans``, and ``rest`` if columns are named there.

    ``copied`` lists the keys of texts that an earlier document holds as a
    whole; ``spans`` lists (key, start, stop), the tokens of windows that an
    earlier document holds, for all other texts. Spans may overlap. A task
    compares about ``chunk`` tokens at a time.
    """
    common = common_anchors(docs, window, encode)
    texts = numbered(docs, rest)
    known = texts.join(copies(docs), "doc", "left")
    anchors = known.mapInArrow(_anchor_rows(window, encode, common), "anchor long, doc long")
    holders = Window.partitionBy("anchor")
    shared = (anchors.withColumn("first", F.min("doc").over(holders)).withColumn("last", F.max("doc").over(holders))
              .where("first < last").groupBy("doc").agg(F.collect_list("anchor").alias("anchors")))
    spans = (known.join(shared, "doc", "left")
             .mapInArrow(_stretch_rows(window, encode, common), STRETCH)
             .repartition("part").sortWithinPartitions("part")
             .mapInArrow(_repeat_rows(window, match, kind, chunk), "doc long, key long, start int, stop int")
             .groupBy("doc").agg(F.collect_list(F.struct("key", "start", "stop")).alias("spans")))
    return known.join(spans, "doc", "left")


def document_id(doc: str = "doc") -> Column:
    """The id as it was given: null where ``numbered`` has put the smallest number."""
    return F.when(F.col(doc) != -(1 << 63), F.col(doc))


def removed_tokens(count: int, window: int, key: int, copied: list[int] | None, spans: list[dict] | None) -> np.ndarray:
    """Which of a text's tokens go."""
    if copied and key in copied:
        return np.full(count, count >= window)
    edges = np.zeros(count + 1, np.int32)
    own = [(s["start"], s["stop"]) for s in spans or () if s["key"] == key]
    if own:
        starts, stops = np.array(own).T
        np.add.at(edges, starts, 1)
        np.add.at(edges, stops, -1)
    return np.cumsum(edges[:-1]) > 0
