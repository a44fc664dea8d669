"""Mine hard negatives for embeddings: exact scores of all vectors by tables of subset sums."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.llm.storage import saved

#: Anchors and other vectors that one task scores against each other, and the vectors it scores at a time.
ANCHORS = 2048
VECTORS = 8192
AT_ONCE = 512
#: Below every score.
_LOWEST = -(1 << 62)


def _packed(scale: int, bits: int, groups: int):
    """Batches of vectors to rows with ``planes``: for each bit of the scaled components, a byte for every eight dimensions."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            lengths = np.diff(vectors.offsets.to_numpy())
            row = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            whole = np.zeros((len(lengths), groups * 8), np.int64)
            whole[row, place] = np.floor(vectors.flatten().to_numpy() * scale).astype(np.int64)
            planes = np.stack([np.packbits(whole >> bit & 1, axis=1, bitorder="little") for bit in range(bits)], axis=1)
            columns = [batch.column(n) for n in ("vec_id", "class", "anchor")] + [pa.array([p.tobytes() for p in planes], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "class", "anchor", "planes"])

    return rows


def _planes(rows: pa.Table, bits: int) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("planes").to_pylist()), np.uint8).reshape(rows.num_rows, bits, -1)


def subset_sums(planes: np.ndarray) -> np.ndarray:
    """For every eight dimensions and every subset of them, the sum of each anchor's components: (groups, 256, anchors)."""
    anchors, bits, groups = planes.shape
    weights = 1 << np.arange(bits)
    weights[-1] *= -1  # the sign
    parts = np.tensordot(weights, np.unpackbits(planes, axis=2, bitorder="little"), (0, 1))
    parts = parts.reshape(anchors, groups, 8).transpose(1, 2, 0)
    small = groups * 8 << 2 * (bits - 1) < 1 << 31
    sums = np.zeros((groups, 256, anchors), np.int32 if small else np.int64)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + parts[:, bit, None]
    return sums


def scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of vectors, given by their bit planes, and anchors, given by their subset sums."""
    total = np.zeros((len(planes), sums.shape[2]), sums.dtype)
    part = np.empty_like(total)
    for bit in reversed(range(planes.shape[1])):
        np.multiply(total, -2 if bit == planes.shape[1] - 2 else 2, out=total)  # the first plane holds the signs
        for group, table in enumerate(sums):
            total += np.take(table, planes[:, bit, group], axis=0, out=part, mode="clip")
    return total if planes.shape[1] > 1 else -total


def _first(order: np.ndarray, group: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of each group among entries taken in ``order``."""
    order = order[np.argsort(group[order], kind="stable")]
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(starts, np.diff([*starts, len(order)]))
    return order[place < count]


def _best_of_class(bits: int, count: int):
    """The best rows of each anchor's own class within a cell: (anchor_id, other_id, score)."""

    def found(cell: pa.Table) -> pa.Table:
        asked, rows = cell.filter(cell.column("anchor")), cell.filter(pc.invert(cell.column("anchor"))).sort_by("vec_id")
        anchor_class, row_class = asked.column("class").to_numpy(), rows.column("class").to_numpy()
        anchor_ids, ids = asked.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        planes, out = _planes(rows, bits), [np.zeros((3, 0), np.int64)]
        for one in np.unique(anchor_class):
            at, mine = np.flatnonzero(row_class == one), anchor_class == one
            names, sums = anchor_ids[mine], subset_sums(_planes(asked.filter(pa.array(mine)), bits))
            for start in range(0, len(at), AT_ONCE):
                part = at[start : start + AT_ONCE]
                # Rows stand by number, so a later place loses a tie.
                keys = scores(sums, planes[part]).astype(np.int64) * AT_ONCE - np.arange(len(part))[:, None]
                keys[ids[part][:, None] == names] = _LOWEST
                best = np.argpartition(-keys, min(count, len(part)) - 1, axis=0)[:count] if len(part) > count else np.tile(
                    np.arange(len(part))[:, None], len(names))
                keys = np.take_along_axis(keys, best, 0)
                ok = keys != _LOWEST
                out.append(np.stack([np.broadcast_to(names, keys.shape)[ok], ids[part][best][ok], -(-keys[ok] // AT_ONCE)]))
        return pa.table(dict(zip(["anchor_id", "other_id", "score"], np.concatenate(out, axis=1))))

    return found


def _best_below(bits: int, count: int, least: int):
    """The best rows of other classes that score up to a positive, and at least ``least`` percent of it."""

    def found(cell: pa.Table) -> pa.Table:
        asked, rows = cell.filter(cell.column("anchor")), cell.filter(pc.invert(cell.column("anchor")))
        out = [np.zeros((5, 0), np.int64)]
        if asked.num_rows and rows.num_rows:
            names, sums, planes = asked.column("vec_id").to_numpy(), subset_sums(_planes(asked, bits)), _planes(rows, bits)
            ids, own = rows.column("vec_id").to_numpy(), rows.column("class").to_numpy()[:, None] == asked.column("class").to_numpy()
            positives = asked.column("positives").to_pylist()
            most = max(map(len, positives))
            tops = np.array([[p["score"] for p in ps] + [-1] * (most - len(ps)) for ps in positives], np.int64)  # -1 has no negatives
            others = np.array([[p["other_id"] for p in ps] + [0] * (most - len(ps)) for ps in positives], np.int64)
            lows = np.where(tops < 0, 1, -(-least * tops // 100))
            reach, floor = tops.max(1), np.where(tops < 0, np.iinfo(np.int64).max, lows).min(1)
            for start in range(0, len(ids), AT_ONCE):
                part = slice(start, start + AT_ONCE)
                table = scores(sums, planes[part])
                row, anchor = np.nonzero((table >= floor) & (table <= reach) & ~own[part])
                score, row = table[row, anchor].astype(np.int64), ids[part][row]
                order = np.lexsort((row, -score))
                for i in range(most):
                    fits = (score[order] >= lows[anchor[order], i]) & (score[order] <= tops[anchor[order], i])
                    best = _first(order[fits], anchor, count)
                    to = anchor[best]
                    out.append(np.stack([names[to], others[to, i], tops[to, i], row[best], score[best]]))
        return pa.table(dict(zip(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"],
                                 np.concatenate(out, axis=1))))

    return found


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels that are hardly worse.

    ``anchors`` tells which rows are anchors. Components become whole numbers,
    floor(``scale`` * x), and a score is the exact inner product of two rows; it
    must fit in a long. An anchor's positives are the ``positives`` other rows
    of its label with the highest scores. Its negatives for a positive are the
    first ``negatives`` rows of other labels that score at most as high and at
    least ``least`` percent of that. Ties go to the smaller ``vec_id``.

    Takes ``vec_id``, ``embedding`` and ``label``; returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows without an id or label, and vectors that are null
    or hold a null or non-finite component, take no part. Of rows that share an
    id one counts, the same at every run. Shorter vectors are taken to end in
    zeros. An empty table gives an empty result; other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.xxhash64("label").alias("class"), F.coalesce(anchors, F.lit(False)).alias("anchor"),
                          F.col("embedding").cast("array<double>").alias("embedding"), "label")
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()
                      & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))).drop("label")
    size, low, high = rows.agg(F.max(F.size("embedding")), F.min(F.array_min("embedding")), F.max(F.array_max("embedding"))).first()
    bits = max(int(np.floor(x * scale)).bit_length() for x in (low or 0.0, high or 0.0)) + 1
    groups = max(1, -(-(size or 0) // 8))
    packed = rows.mapInArrow(_packed(scale, bits, groups), "vec_id long, class long, anchor boolean, planes binary")
    packed = saved(packed.groupBy("vec_id").agg(F.min(F.struct("class", "planes", "anchor")).alias("row")).select("vec_id", "row.*"), "planes")
    count, asked = packed.agg(F.count("*"), F.count_if("anchor")).first()
    blocks, slices = max(1, -(-asked // ANCHORS)), max(1, -(-count // VECTORS))

    def cells(anchors: DataFrame):
        """Every block of anchors meets every slice of all rows in a cell of its own."""
        place = lambda seed, parts: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(parts)).cast("int")
        each = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
        met = (anchors.withColumn("block", place(0, blocks)).withColumn("slice", each(slices))
               .unionByName(packed.withColumn("anchor", F.lit(False)).withColumn("slice", place(1, slices)).withColumn("block", each(blocks)),
                            allowMissingColumns=True).withColumn("cell", F.col("block") * slices + F.col("slice")))
        return met.repartition(min(blocks * slices, 10_000), "cell").groupBy("cell")

    best = lambda keys, score, other: F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), other))
    near = (cells(packed.where("anchor")).applyInArrow(_best_of_class(bits, positives), "anchor_id long, other_id long, score long")
            .withColumn("rank", best(["anchor_id"], "score", "other_id")).where(F.col("rank") <= positives))
    near = saved(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("other_id", "score")).alias("positives")), "positives")
    found = cells(packed.where("anchor").join(near, "vec_id")).applyInArrow(
        _best_below(bits, negatives, least),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = best(["anchor_id", "positive_id"], "negative_score", "negative_id")
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
