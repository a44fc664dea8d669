"""Near-duplicate embeddings: Euclidean p-stable hashing finds candidates, exact cosines decide."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patchscope.llm.components import components
from patchscope.llm.storage import saved
from patchscope.llm.tokens import mixed, runs

#: Hash tables, projections in each, and the width of a quantisation step for vectors of length 1. Two vectors
#: with a cosine of 0.93 share a bucket with a chance of a third in each table, and over 99.8 % in one of them.
TABLES = 16
PROJECTIONS = 5
STEP = 1.5
#: Vectors of a bucket that are compared at a time; a fuller bucket is split into blocks, and all their pairs compared.
BLOCK = 1000


def _vectors(column: pa.Array) -> np.ndarray:
    return np.array([np.frombuffer(v, "<f4") for v in column.to_pylist()], np.float64)


def _bucket_rows(seed: int):
    """Batches of (node, label, copies, embedding) with the embedding as bytes and its bucket in each table."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column("embedding")).to_numpy()
            for length in np.unique(lengths).tolist():  # vectors of different lengths never link
                part = batch.filter(pa.array(lengths == length))
                floats = part.column("embedding").flatten().to_numpy().astype("<f4").reshape(-1, length)
                vectors = floats.astype(np.float64)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                random = np.random.default_rng([seed, length])
                steps = vectors @ random.standard_normal((length, TABLES * PROJECTIONS)) / STEP
                steps = np.floor(steps + random.random(TABLES * PROJECTIONS)).astype(np.int64).view(np.uint64)
                buckets = np.full((len(vectors), TABLES), length, np.uint64)
                for i in range(PROJECTIONS):
                    buckets = mixed(buckets * np.uint64(31) + steps[:, i::PROJECTIONS])
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, buckets.size + 1, TABLES, dtype=np.int32)),
                                                 pa.array(buckets.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), part.column("label"), part.column("copies"),
                     pa.array([v.tobytes() for v in floats], pa.binary()), lists],
                    ["node", "label", "copies", "vector", "buckets"])

    return rows


def _pair_rows(least: float):
    """Cells of vectors, sorted by ``cell``, to links: (node, other, links).

    ``links`` counts vectors that ``node`` links to; ``other`` keeps the linked
    ones of a cell together, so that output grows with vectors, not with pairs.
    """

    def linked(cell: pa.Table) -> pa.RecordBatch | None:
        vectors, nodes = _vectors(cell.column("vector")), cell.column("node").to_numpy()
        copies, side, table = (cell.column(n).to_numpy() for n in ("copies", "side", "table"))
        norms = np.linalg.norm(vectors, axis=1)
        near = np.triu((vectors / norms[:, None]) @ (vectors / norms[:, None]).T >= least - 1e-9, 1)
        if cell.column("across")[0].as_py():
            near &= side[:, None] != side
        a, b = np.nonzero(near)
        exact = np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b]) >= least
        buckets = np.array(cell.column("buckets").to_pylist())[:, : table[0]]
        exact &= ~(buckets[a] == buckets[b]).any(axis=1)  # else an earlier table has the pair
        a, b = a[exact], b[exact]
        if not len(a):
            return None
        links = np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        root, before = np.arange(len(nodes)), None
        while before is None or (root != before).any():
            before = root.copy()
            np.minimum.at(root, a, before[b])
            np.minimum.at(root, b, before[a])
            root = root[root]
        some = links > 0
        return pa.RecordBatch.from_arrays([pa.array(nodes[some]), pa.array(nodes[root[some]]),
                                           pa.array(links[some].astype(np.int64))], ["node", "other", "links"])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch.column("cell").to_numpy()
            for start, stop in zip(*(x.tolist() for x in runs(keys))):
                if held and held[-1].column("cell")[-1].as_py() != keys[start]:
                    if sum(h.num_rows for h in held) > 1 and (out := linked(pa.Table.from_batches(held))):
                        yield out
                    held = []
                held.append(batch.slice(start, stop - start))
        if sum(h.num_rows for h in held) > 1 and (out := linked(pa.Table.from_batches(held))):
            yield out

    return rows


def embedding_groups(vectors: DataFrame, least: float = 0.93, seed: int = 7) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``, and group them over links.

    Takes ``vec_id``, ``embedding`` (array of floats) and ``label``. Returns for
    every row ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the smallest ``vec_id`` reachable) and ``kept`` (whether
    that is its own). Vectors that are null, empty, zero or hold a null or
    non-finite component link with nothing, nor do those without a label;
    vectors of different lengths never link. A repeated row is the same vector.
    Equal vectors are compared once. An empty table gives an empty result;
    other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    usable = (F.col("label").isNotNull() & F.coalesce(F.size("embedding") > 0, F.lit(False))
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("embedding", lambda x: x != 0))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "embedding")))
    distinct = (rows.where("node is not null").distinct().groupBy("node", "label", "embedding")
                .agg(F.count("*").alias("copies"), F.min("vec_id").alias("first")))
    label = rows.schema["label"].dataType.simpleString()
    hashed = distinct.select("node", "label", "copies", "embedding").mapInArrow(
        _bucket_rows(seed), f"node long, label {label}, copies long, vector binary, buckets array<long>")
    placed = hashed.select("node", "copies", "vector", "buckets", F.posexplode("buckets").alias("table", "bucket"), "label")
    placed = placed.withColumn("cell", F.xxhash64("label", "table", "bucket")).drop("label", "bucket")
    full = placed.groupBy("cell").agg(F.count("*").alias("size")).where(F.col("size") > BLOCK)
    # A full bucket falls into blocks; a vector goes to the cell of its block with each block.
    blocks = F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1)).cast("int")
    placed = (placed.join(full, "cell", "left").withColumn("blocks", blocks)
              .withColumn("side", F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("across", F.col("side") != F.col("with"))
              .withColumn("cell", F.xxhash64("cell", F.least("side", "with"), F.greatest("side", "with"))))
    pairs = saved(placed.select("cell", "table", "node", "copies", "side", "across", "vector", "buckets")
                  .repartition("cell").sortWithinPartitions("cell")
                  .mapInArrow(_pair_rows(least), "node long, other long, links long"), "embedding-links")
    groups = components(pairs.select(F.col("node").alias("a"), F.col("other").alias("b")))
    links = pairs.groupBy("node").agg(F.sum("links").alias("links"))
    found = (distinct.select("node", "copies", "first").join(links, "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    ids = found.groupBy("component").agg(F.min("first").alias("component_id"))
    found = found.join(ids, "component").select(
        "node", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
