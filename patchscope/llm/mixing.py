"""Mix sources, languages and topics to target weights by iterative proportional fitting, then sample."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.storage import saved
from patchscope.llm.tokens import text_bytes, word_codes

TOPICS = 8
WORD_BINS = 1024
#: Points are rounded to this many steps, so that their sums are exact and don't depend on how rows are dealt.
STEPS = float(1 << 20)
#: Up to so many cells of source, language and topic are fitted in memory, more of them as a Spark table.
MEMORY_CELLS = 100_000
AXES = ("source_group", "lang_group", "topic")


#: Texts that are compared with the topics at a time.
AT_ONCE = 1024


def _counted(texts: pa.Array) -> tuple[list[bytes], list[bytes], list[int]]:
    """For each text the hashed bins that its words fall into, how many fall into each, and its number of words."""
    bins, counts, sizes = [], [], []
    for text in texts:
        codes = word_codes(text_bytes(text.as_py()))
        found = np.bincount(codes >> np.uint64(54), minlength=WORD_BINS)
        filled = np.flatnonzero(found)
        bins.append(filled.astype(np.uint16).tobytes())
        counts.append(found[filled].astype(np.uint32).tobytes())
        sizes.append(len(codes))
    return bins, counts, sizes


def _points(bins: list[bytes], counts: list[bytes], rarity: np.ndarray) -> list[bytes]:
    """Values for the filled bins of each text: damped counts times rarity, of length 1 together."""
    found = []
    for b, c in zip(bins, counts):
        values = np.log1p(np.frombuffer(c, np.uint32)) * rarity[np.frombuffer(b, np.uint16)]
        found.append((np.rint(values / max(np.sqrt(np.sum(values * values)), 1e-9) * STEPS) / STEPS).astype(np.float32).tobytes())
    return found


def _matrices(bins: list[bytes], values: list[bytes]) -> Iterator[np.ndarray]:
    """Points as rows of a matrix, some at a time. Products of such rows are exact, in whatever order they are summed."""
    for start in range(0, len(bins), AT_ONCE):
        part = bins[start : start + AT_ONCE]
        rows = np.zeros((len(part), WORD_BINS))
        at = np.repeat(np.arange(len(part)), [len(b) // 2 for b in part])
        rows[at, np.frombuffer(b"".join(part), np.uint16)] = np.frombuffer(b"".join(values[start : start + AT_ONCE]), np.float32)
        yield rows


def _nearest(bins: list[bytes], values: list[bytes], centres: np.ndarray) -> np.ndarray:
    """The topic of every point; the first one for texts without words."""
    return np.concatenate([np.zeros(0, np.int64), *((rows @ centres.T).argmax(1) for rows in _matrices(bins, values))])


def _stored_bins(docs: DataFrame) -> DataFrame:
    """Word bins of every text that has words, with its source, language and number of words, as written files."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, counts, sizes = _counted(batch.column("text"))
            found = [batch.column("source_group"), batch.column("lang_group"), pa.array(bins, pa.binary()), pa.array(counts, pa.binary()),
                     pa.array(sizes, pa.int64())]
            names = ["source_group", "lang_group", "bins", "counts", "n_words"]
            yield pa.RecordBatch.from_arrays(found, names).filter(pa.array(np.array(sizes, int) > 0))

    return saved(_grouped(docs).select("text", "source_group", "lang_group").mapInArrow(
        rows, "source_group string, lang_group string, bins binary, counts binary, n_words long"), "word-bins")


def _grouped(docs: DataFrame) -> DataFrame:
    return docs.withColumns({f"{axis}_group": F.coalesce(F.col(axis).cast("string"), F.lit("")) for axis in ("source", "lang")})


def _summed(stored: DataFrame, size: int, add: Callable[[list[bytes], list[bytes]], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``add`` of their first two columns, an array of ``size`` numbers."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if batch.num_rows:
                total += add(batch.column(0).to_pylist(), batch.column(1).to_pylist())
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["at", "value"])

    found = stored.mapInArrow(rows, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    total = np.zeros(size)
    total[found["at"].to_numpy(int)] = found["value"]
    return total


def _next_centre(points: DataFrame, centres: np.ndarray, seed: int) -> np.ndarray | None:
    """Draw a text by its distance from the nearest centre, so that copies of a centre are never drawn."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            bins, values = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for start, matrix in enumerate(_matrices(bins, values)):
                far = 1 - (matrix @ centres.T).max(1) if len(centres) else np.ones(len(matrix))
                part = slice(start * AT_ONCE, (start + 1) * AT_ONCE)
                draws = np.array([zlib.crc32(v, zlib.crc32(b, seed)) for b, v in zip(bins[part], values[part])])
                turns = np.where(far > 1e-5, -np.log((draws + 0.5) / 2**32) / np.maximum(far, 1e-5), np.inf)
                first = int(turns.argmin())
                if np.isfinite(turns[first]) and (best is None or turns[first] < best[0]):
                    best = (turns[first], matrix[first].tobytes())
        if best:
            yield pa.RecordBatch.from_arrays([pa.array([best[0]]), pa.array([best[1]], pa.binary())], ["turn", "point"])

    found = points.mapInArrow(rows, "turn double, point binary").orderBy("turn", "point").first()
    return np.frombuffer(found.point) if found else None


def _fit_topics(stored: DataFrame, seed: int) -> np.ndarray:
    held = _summed(stored.select("bins", "counts"), WORD_BINS + 1, lambda bins, _: np.append(
        np.bincount(np.frombuffer(b"".join(bins), np.uint16), minlength=WORD_BINS), len(bins)))
    if not held[-1]:
        return np.ones((TOPICS + 1, WORD_BINS))
    rarity = np.log((held[-1] + 1) / (held[:-1] + 1)) + 0.01

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _points(batch.column(0).to_pylist(), batch.column(1).to_pylist(), rarity)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["bins", "point"])

    points = saved(stored.select("bins", "counts").mapInArrow(scaled, "bins binary, point binary"), "points")
    centres = np.zeros((0, WORD_BINS))
    while len(centres) < TOPICS and (new := _next_centre(points, centres, seed + len(centres))) is not None:
        centres = np.concatenate([centres, new[None]])

    def sums(bins: list[bytes], values: list[bytes]) -> np.ndarray:
        total = np.zeros(centres.shape)
        for matrix in _matrices(bins, values):
            nearest = (matrix @ centres.T).argmax(1)
            total += (nearest == np.arange(len(centres))[:, None]).astype(float) @ matrix
        return total.ravel()

    for _ in range(20):
        found = _summed(points, centres.size, sums).reshape(centres.shape)
        lengths = np.linalg.norm(found, axis=1, keepdims=True)
        before, centres = centres, np.where(lengths > 0, np.rint(found / np.maximum(lengths, 1e-9) * STEPS) / STEPS, centres)
        if np.array_equal(before, centres):
            break
    return np.concatenate([rarity[None], centres])


def learn_topics(docs: DataFrame, seed: int = 5) -> np.ndarray:
    """Bin weights and, below them, a direction for each topic, by k-means over all texts.

    There are fewer topics if there are fewer different texts.
    """
    return _fit_topics(_stored_bins(docs), seed)


def with_topics(docs: DataFrame, topics: np.ndarray) -> DataFrame:
    """``doc_id``, ``text``, ``lang``, ``source``, ``topic`` and ``n_words`` of whole texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, counts, sizes = _counted(batch.column("text"))
            found = _nearest(bins, _points(bins, counts, topics[0]), topics[1:])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32()), pa.array(sizes, pa.int64())],
                                             [*batch.schema.names, "topic", "n_words"])

    columns = docs.select("doc_id", "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    return columns.mapInArrow(rows, "doc_id long, text string, lang string, source string, topic int, n_words long")


def _cells(stored: DataFrame, topics: np.ndarray) -> DataFrame:
    """The words of every source, language and topic."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins, counts = batch.column("bins").to_pylist(), batch.column("counts").to_pylist()
            found = _nearest(bins, _points(bins, counts, topics[0]), topics[1:])
            yield pa.RecordBatch.from_arrays([batch.column("source_group"), batch.column("lang_group"), pa.array(found, pa.int32()),
                                              batch.column("n_words")], [*AXES, "words"])

    found = stored.mapInArrow(rows, "source_group string, lang_group string, topic int, words long")
    return saved(found.groupBy(*AXES).agg(F.sum("words").alias("words")), "cells")


def fit_marginals(words: np.ndarray, codes: list[np.ndarray], targets: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Scale cells of a table until each axis sums to its target shares: the new share of every cell.

    ``codes`` has each cell's place on each axis. Targets of places without
    words are dealt to the others.
    """
    share = words / words.sum()
    targets = [t * (np.bincount(c, words, len(t)) > 0) for c, t in zip(codes, targets)]
    targets = [t / t.sum() for t in targets]
    for _ in range(rounds):
        worst = 0.0
        for code, target in zip(codes, targets):
            now = np.bincount(code, share, len(target))
            factor = np.divide(target, now, out=np.zeros(len(target)), where=now > 0)
            worst = max(worst, np.abs(target - now).max())
            share = share * factor[code]
        if worst < 1e-9:
            break
    return share


def keep_chances(words: np.ndarray, share: np.ndarray, kept: float) -> np.ndarray:
    """Each cell's chance so that the expected words are ``kept`` of all and follow ``share``.

    No chance is over 1: what a cell lacks for its share goes to the others.
    """
    wanted, chance = share / words, np.zeros(len(words))
    free = wanted > 0
    while free.any():
        left = kept * words.sum() - words[~free & (wanted > 0)].sum()
        chance[free] = wanted[free] * left / (wanted[free] * words[free]).sum()
        over = free & (chance > 1)
        if not over.any():
            break
        chance[over] = 1
        free &= ~over
    return np.clip(chance, 0, 1)


Targets = Mapping[str, Mapping[object, float]] | None


def fit_in_memory(cells: DataFrame, kept: float, evenness: float, targets: Targets) -> DataFrame:
    """Cells with their ``weight`` and ``chance``, see ``mix``."""
    found = cells.toPandas().sort_values(list(AXES), ignore_index=True)
    words = found["words"].to_numpy(float)
    codes, aims = [], []
    for axis in AXES:
        code, values = pd.factorize(found[axis], sort=True)
        stated = (targets or {}).get(axis)
        codes.append(code)
        aims.append(np.array([stated.get(v, 0.0) for v in values]) if stated
                    else np.bincount(code, (words / words.sum()) ** evenness, len(values)))
    share = fit_marginals(words, codes, aims)
    found["weight"] = share / (words / words.sum())
    found["chance"] = keep_chances(words, share, kept)
    return cells.sparkSession.createDataFrame(list(found[[*AXES, "weight", "chance"]].itertuples(index=False, name=None)),
                                              "source_group string, lang_group string, topic int, weight double, chance double")


def fit_as_table(cells: DataFrame, kept: float, evenness: float, targets: Targets, rounds: int = 200) -> DataFrame:
    """The same as ``fit_in_memory`` for any number of cells: each value of an axis has a factor, kept in a table."""
    total = float(cells.agg(F.sum("words")).first()[0])
    factors = {}
    for axis in AXES:
        aims = cells.groupBy(axis).agg(F.sum(F.pow(F.col("words") / total, F.lit(evenness))).alias("aim"))
        if stated := (targets or {}).get(axis):
            given = cells.sparkSession.createDataFrame([(v, float(t)) for v, t in stated.items()],
                                                       f"{axis} {cells.schema[axis].dataType.simpleString()}, aim double")
            aims = aims.select(axis).join(given, axis)
        whole = aims.agg(F.sum("aim")).first()[0]
        factors[axis] = saved(aims.select(axis, (F.col("aim") / whole).alias("aim"), F.lit(1.0).alias(f"{axis}_factor")), "factors")

    def shares() -> DataFrame:
        found = cells.withColumn("share", F.col("words") / total)
        for axis in AXES:
            found = found.join(factors[axis].drop("aim", "gap"), axis).withColumn("share", F.col("share") * F.col(f"{axis}_factor"))
        return found.select(*AXES, "words", "share")

    for _ in range(rounds):
        worst = 0.0
        for axis in AXES:
            now = shares().groupBy(axis).agg(F.sum("share").alias("now"))
            scale = F.when(F.col("now") > 0, F.col("aim") / F.col("now")).otherwise(0.0)
            factors[axis] = saved(factors[axis].drop("gap").join(now, axis, "left").select(
                axis, "aim", (F.col(f"{axis}_factor") * scale).alias(f"{axis}_factor"),
                F.abs(F.col("aim") - F.coalesce("now", F.lit(0.0))).alias("gap")), "factors")
            worst = max(worst, factors[axis].agg(F.max("gap")).first()[0])
        if worst < 1e-9:
            break
    found = saved(cells.join(shares().drop("words"), list(AXES), "left").fillna(0.0, ["share"]), "shares")
    scale, wanted = 0.0, F.col("share") / F.col("words")
    while True:  # what full cells lack for their share goes to the others
        full = wanted * scale > 1
        taken, free = found.agg(F.sum(F.when(full, F.col("words")).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("share")))).first()
        if not free or (larger := (kept * total - taken) / free) <= scale * (1 + 1e-12):
            break
        scale = larger
    return found.select(*AXES, (wanted * total).alias("weight"), F.least(F.lit(1.0), wanted * scale).alias("chance"))


def mix(docs: DataFrame, kept: float = 0.5, evenness: float = 0.7,
        targets: Targets = None, seed: int = 11) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of words.

    ``targets`` gives shares for ``source_group``, ``lang_group`` or ``topic``
    by value. An axis without them aims at what it would have if every cell's
    words were raised to the power ``evenness``; this favours small cells, and
    such targets can always be met together. About ``kept`` of all words stay.

    Takes ``doc_id``, ``text``, ``lang`` and ``source``; returns the sampled rows
    with these columns and ``topic``, ``n_words``, ``weight`` (the target share
    of the document's cell over its present one) and ``chance`` (to be sampled).
    The draw depends on ``doc_id`` and text alone, so repeated rows stay or go
    together. Every source and language counts, however small; null and empty
    ones are one value, the empty text.
    Documents without words weigh nothing and go. An empty table gives an empty
    result; other columns are ignored.
    """
    stored = _stored_bins(docs)
    topics = _fit_topics(stored, seed=5)
    cells, found = _cells(stored, topics), _grouped(with_topics(docs, topics))
    count = cells.count()
    if not count:
        return found.where("false").select("doc_id", "text", "lang", "source", "topic", "n_words",
                                           F.lit(0.0).alias("weight"), F.lit(0.0).alias("chance"))
    fit = fit_in_memory if count <= MEMORY_CELLS else fit_as_table
    table = saved(fit(cells, kept, evenness, targets), "chances")  # the size of files tells Spark whether to send it
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / float(1 << 53))
    return (found.where("n_words > 0").join(table, list(AXES)).where(draw < F.col("chance"))
            .select("doc_id", "text", "lang", "source", "topic", "n_words", "weight", "chance"))
