"""Benchmark decontamination: spaced seeds find passages of test items in training text, some words replaced or not."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.llm.storage import saved

#: Word positions that a seed compares, by the shortest item that it serves; those between may differ. Wherever two of
#: 13 words in a row are replaced, the long seed still fits in somewhere. So does the short one where a fifth of 6 to 12 are.
SEEDS = {13: (0, 1, 3, 6, 7), 6: (0, 1, 3)}
#: A table of seeds up to this many rows (24 bytes each) is sent to every executor; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without punctuation; the first and the last can be empty."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{N}]+")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used.

    Spark merges projections, and would else split a text anew for every word.
    """
    return F.transform(F.array(value), use)[0]


def _seed_hashes(words: Column, serves: int) -> Column:
    """The hash of a seed's words at each position where it fits in, in order."""
    seed = SEEDS[serves]
    last = F.size(words) - 1 - seed[-1]
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(
        *(F.get(words, at + i if i else at) for i in seed), F.lit(serves))))


def _seeded(table: DataFrame, words: Column, seeds: list[int], *keep: str) -> DataFrame:
    """A row for each of the seeds and position where it fits in: ``at`` and ``hash``."""
    hashes = _with(words, lambda found: F.array(*(_seed_hashes(found, serves) for serves in seeds)))
    return table.select(*keep, F.explode(hashes).alias("hashes")).select(*keep, F.posexplode("hashes").alias("at", "hash"))


def _best_stretch(words: Column, item: Column, shift: Column, stretch: int) -> Column:
    """The most words in ``stretch`` places in a row that agree when the item is laid over the text at ``shift``."""
    length = F.least(F.size(item), F.lit(stretch))

    def most(agree: Column) -> Column:
        return F.array_max(F.transform(F.sequence(F.lit(1), F.size(item) - length + 1), lambda i: F.aggregate(
            F.slice(agree, i, length), F.lit(0), lambda total, one: total + one)))

    return _with(words, lambda found: _with(F.transform(item, lambda word, i: F.when(
        (i + shift >= 0) & (F.get(found, i + shift) == word), 1).otherwise(0)), most))


def find_leaks(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, similarity: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    A passage is ``stretch`` words in a row (or the whole item, if shorter) of
    which at least the share ``similarity`` agrees word by word, whatever the
    case and punctuation. Takes ``doc_id`` and ``text``, and ``item_id`` and
    ``text``. Returns ``doc_id``, ``item_id``, ``agreeing`` (the most words that
    agree in such a stretch) and ``text_key`` (the hash of the document's text,
    which tells rows apart that share an id), each pair once. Items under 6
    words say too little to tell a leak; they, null texts and empty tables lead
    to no pairs. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.select("item_id", F.filter(plain_words(F.col("text")), lambda w: w != "").alias("words")).distinct()
    size = F.size("words")
    serves = F.when(size >= max(SEEDS), max(SEEDS)).when(size >= min(SEEDS), min(SEEDS))
    needed = sorted(r[0] for r in items.select(serves).distinct().collect() if r[0])  # short items alone need the short seed
    if not needed:
        return texts.select("doc_id", F.lit(None).cast(items.schema["item_id"].dataType).alias("item_id"),
                            "text_key", F.lit(0).alias("agreeing")).where("false")
    seeds = reduce(DataFrame.union, [_seeded(items.where(serves == one), F.col("words"), [one], "item_id") for one in needed])
    seeds = seeds.select("item_id", F.col("at").alias("item_at"), "hash")
    if seeds.count() <= BROADCAST_ROWS:
        seeds = F.broadcast(seeds)
    hits = (_seeded(texts, plain_words(F.col("text")), needed, "doc_id", "text_key").join(seeds, "hash")
            .select("doc_id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct())
    hits = saved(hits, "seed-hits")  # mostly few, so Spark can send them to the texts instead of shuffling those
    text = texts.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), "text")
    overlaps = (hits.join(text, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
                .join(items.select(F.col("item_id").alias("item"), F.col("words").alias("item_words")),
                      F.col("item_id").eqNullSafe(F.col("item"))))
    agreeing = _best_stretch(plain_words(F.col("text")), F.col("item_words"), F.col("shift"), stretch)
    needed = F.ceil(F.least(F.size("item_words"), F.lit(stretch)) * similarity)
    return (overlaps.select("doc_id", "item_id", "text_key", agreeing.alias("agreeing"), needed.alias("needed"))
            .where("agreeing >= needed").groupBy("doc_id", "item_id", "text_key").agg(F.max("agreeing").alias("agreeing")))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, stretch: int = 13, similarity: float = 0.8) -> DataFrame:
    """The documents without a passage of the benchmark, whole and with all their columns.

    Null texts stay, repeated rows stay or go together, and of different texts
    under one id only those with a passage go. Any column names will do.
    """
    leaks = find_leaks(docs, benchmark, stretch, similarity).select("doc_id", "text_key").distinct()
    same = F.col("d.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.xxhash64("d.text") == F.col("l.text_key"))
    return docs.alias("d").join(leaks.alias("l"), same, "left_anti")
