"""Audit which sources of a language write differently from the others, and by which terms."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.llm.storage import saved

#: What isn't part of a term becomes a space: all of ASCII but the letters, which become lower case.
_PLAIN = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Terms counted in memory before they are handed on.
_HELD = 700_000
#: Shares of terms are whole numbers of this part.
SCALE = 1_000_000_000
#: Terms of a language whose shares are compared at a time.
BLOCK = 4096


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the copies that each source has, to (lang, source, term, n, documents)."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def found() -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, documents) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()), pa.array(terms.keys(), pa.binary()),
                 pa.array(terms.values(), pa.int64()), pa.array(map(documents.__getitem__, terms), pa.int64())],
                ["lang", "source", "term", "n", "documents"])
        counts.clear()

    for batch in batches:
        for i, (lang, text, holders) in enumerate(zip(*(batch.column(n).to_pylist() for n in ("lang", "text", "holders")))):
            terms = text.translate(_PLAIN).split()
            different = set(terms)
            for holder in holders:
                held, documents = counts.setdefault((lang, holder["source"]), (Counter(), Counter()))
                copies = holder["copies"]
                held.update(terms if copies == 1 else {term: n * copies for term, n in Counter(terms).items()})
                documents.update(different if copies == 1 else dict.fromkeys(different, copies))
            if i % 64 == 0 and sum(len(held) for held, _ in counts.values()) > _HELD:
                yield from found()
    yield from found()


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_sums(cell: pa.Table) -> pa.Table:
    """Sum the distances of all terms of a block for every two sources of a language.

    Rows without a term give each source's share of a term that it lacks. Terms
    are only compared where a source has them; for the rest, one product does.
    """
    term = cell.column("term").combine_chunks().dictionary_encode().indices
    listed = cell.filter(term.is_null()).sort_by("source")
    sources, lacking = listed.column("source").to_pylist(), listed.column("share").to_numpy()
    held = cell.filter(term.is_valid())
    row = term.drop_null().to_numpy()
    place = {s: i for i, s in enumerate(sources)}
    column = np.array([place[s] for s in held.column("source").to_pylist()], int)
    shares = np.tile(lacking, (row.max(initial=-1) + 1, 1))
    has = np.zeros(shares.shape, bool)
    shares[row, column], has[row, column] = held.column("share").to_numpy(), True
    own, both, joint = (np.zeros((len(sources),) * 2, np.int64) for _ in range(3))
    for i in range(len(sources)):
        mine = has[:, i]
        apart = _distance(shares[mine, i][:, None], shares[mine])
        own[i], both[i], joint[i] = apart.sum(0), (apart * has[mine]).sum(0), has[mine].sum(0)
    sizes = joint.diagonal()
    neither = len(shares) - sizes[:, None] - sizes + joint
    total = own + own.T - both + neither * _distance(lacking[:, None], lacking)
    a, b = np.nonzero(~np.eye(len(sources), dtype=bool))
    lang = cell.column("lang")[0].as_py()
    return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": pa.array([sources[i] for i in a], pa.string()),
                     "item": pa.array([sources[i] for i in b], pa.string()), "value": total[a, b]})


def _share(count: Column) -> Column:
    """A term's smoothed share of all ``words`` of a group, over ``terms`` kept terms; exact beyond the range of a long."""
    whole = F.col("words") + 2 * F.col("terms")
    return F.when(whole > 0, F.call_function("div", (count + 2).cast("decimal(38,0)") * SCALE, whole.cast("decimal(38,0)")) + 1
                  ).otherwise(1).cast("long")


def source_divergence(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """Rank, for each source of a language, the other sources and its own terms by how far word use differs.

    Terms are runs of letters and of all characters beyond ASCII. Of each
    language, those in at least ``least_docs`` documents count. Two shares p and
    q of a term, in parts of 10**9, differ by (p - q)**2 // (p + q).

    Takes ``text``, ``lang`` and ``source``, nulls being empty texts. Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In part
    ``pair``, items are all other sources of the language, with the sum over all
    terms; in part ``term``, the ``top`` terms that the source uses more than
    its language does. A source without terms is compared like any other.
    Repeated rows are documents of their own, but equal texts are split into
    terms once. An empty table gives an empty result; other columns are ignored.
    """
    text, lang = F.coalesce("text", F.lit("")), F.coalesce(F.col("lang").cast("string"), F.lit(""))
    rows = docs.select(lang.alias("lang"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"), text.alias("text"),
                       F.xxhash64(lang, text).alias("key"), F.xxhash64(F.lit(1), lang, text).alias("check"))
    same = ["key", "check", "lang"]
    copies = saved(rows.groupBy(*same, "source").agg(F.count("*").alias("copies")), "copies")
    holders = copies.groupBy(*same).agg(F.collect_list(F.struct("source", "copies")).alias("holders"))
    texts = rows.groupBy(*same).agg(F.any_value("text").cast("binary").alias("text")).join(holders, same)
    counted = texts.select("lang", "text", "holders").mapInArrow(
        _term_counts, "lang string, source string, term binary, n long, documents long")
    counted = saved(counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")), "terms")
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents")).where(F.col("documents") >= least_docs)
    kept = saved(kept.select("lang", "term"), "vocabulary")
    counts = saved(counted.drop("documents").join(kept, ["lang", "term"]), "kept-terms")

    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = (copies.select("lang", "source").distinct()
              .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("words")), ["lang", "source"], "left")
              .join(terms, "lang", "left").fillna(0, ["words", "terms"]))
    groups = saved(groups, "sources")
    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "term", _share(F.col("n")).alias("share"))

    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / BLOCK)).cast("int")
    cells = (shares.join(groups.select("lang", "terms").distinct(), "lang")
             .select("lang", F.pmod(F.xxhash64("term"), blocks).cast("int").alias("block"), "source", "term", "share")
             .unionByName(groups.select("lang", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), "source",
                                        F.lit(None).cast("binary").alias("term"), _share(F.lit(0)).alias("share"))))
    pairs = (cells.groupBy("lang", "block").applyInArrow(_pair_sums, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    whole = groups.groupBy("lang").agg(F.sum("words").alias("words"), F.first("terms").alias("terms"))
    usual = (counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(whole, "lang")
             .select("lang", "term", _share(F.col("n")).alias("usual")))
    apart = F.call_function("div", (F.col("share") - F.col("usual")) * (F.col("share") - F.col("usual")), F.col("share") + F.col("usual"))
    marked = (shares.join(usual, ["lang", "term"]).where("share > usual")
              .select("lang", "source", F.col("term").cast("string").alias("item"), apart.alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumns({"part": F.lit("pair"), "rank": rank}).select(columns)
            .union(marked.withColumns({"part": F.lit("term"), "rank": rank}).where(F.col("rank") <= top).select(columns)))
