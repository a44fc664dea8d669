"""SimHash near-duplicates: texts whose fingerprints differ in few bits, found by multi-index hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchscope.llm.components import components
from patchscope.llm.fingerprints import fingerprint_rows
from patchscope.llm.storage import saved

#: Segments of a fingerprint, as (first bit, bits). Longer segments keep buckets small as the corpus grows.
SEGMENTS = ((0, 22), (22, 21), (43, 21))


def segment_radii(distance: int) -> list[int]:
    """How far a pair may differ in each segment before another segment must be nearer.

    If every segment differed by more than its radius, the whole would differ
    in over ``distance`` bits, so looking within the radii misses no pair.
    """
    total = distance - len(SEGMENTS) + 1
    return [(total + i) // len(SEGMENTS) for i in reversed(range(len(SEGMENTS)))]


def _ball(segment: int, value: Column, radius: int) -> Column:
    """All values within ``radius`` flipped bits of a segment's value, each with the segment's number."""
    bits = SEGMENTS[segment][1]
    masks = [0]
    for _ in range(radius):
        masks = sorted({m ^ (1 << bit) for m in masks for bit in range(bits)} | set(masks))
    return F.transform(F.array(*(F.lit(m).cast("long") for m in masks)), lambda mask: F.struct(
        F.lit(segment).alias("segment"), value.bitwiseXOR(mask).alias("value")))


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values at most ``distance`` bits apart.

    A pair can come up once for each segment.
    """
    segments = [F.shiftrightunsigned("fingerprint", first).bitwiseAND((1 << bits) - 1) for first, bits in SEGMENTS]
    radii = [(i, radius) for i, radius in enumerate(segment_radii(distance)) if radius >= 0]
    table = prints.select(F.col("fingerprint").alias("b"), F.explode(F.array(*(
        F.struct(F.lit(i).alias("segment"), segments[i].alias("value")) for i, _ in radii))).alias("s"))
    probes = prints.select(F.col("fingerprint").alias("a"), F.explode(F.concat(*(
        _ball(i, segments[i], radius) for i, radius in radii))).alias("s"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    table, probes = (t.select(t.columns[0], "s.segment", "s.value") for t in (table, probes))
    return probes.alias("p").join(
        table.alias("t"), (F.col("p.segment") == F.col("t.segment")) & (F.col("p.value") == F.col("t.value"))
        & (F.col("a") < F.col("b")) & near).select("a", "b")


def simhash_groups(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Group documents over links between fingerprints at most ``distance`` bits apart.

    Returns ``doc_id``, ``fingerprint`` (a long, its bits unsigned) and
    ``component_id``, the smallest ``doc_id`` reachable over links, for every
    row. Fingerprints are taken of whole texts, over shingles of ``shingle``
    words; texts without words (null and empty ones too) have fingerprint 0 and
    link like any other. Null ids never become a component's id unless it has no
    other. Equal fingerprints are compared once, however many documents have
    them. An empty table gives an empty result; other columns are ignored.
    """
    prints = saved(docs.select("doc_id", "text").mapInArrow(fingerprint_rows(shingle), "doc_id long, fingerprint long"),
                   "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    grouped = _with_component(distinct, distance)
    ids = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_component(distinct: DataFrame, distance: int) -> DataFrame:
    """Distinct fingerprints with the smallest one reachable over links as ``component``."""
    groups = components(linked_fingerprints(distinct.select("fingerprint"), distance))
    return distinct.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))


def drop_simhash_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of each group, whole and with all its columns: that with the smallest ``doc_id``.

    Documents without an id come last. Of different texts that share the
    smallest id of a group one stays, the same at every run, and the others are
    judged in their own groups. Repeated rows are one document. Null and empty
    texts are copies of each other. Any column names will do.
    """
    key = F.xxhash64("doc_id", "text")
    prints = saved(docs.select("doc_id", key.alias("row_key"), "text").mapInArrow(
        fingerprint_rows(shingle), "doc_id long, row_key long, fingerprint long"), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key"))
    grouped = _with_component(prints.groupBy("fingerprint").agg(first.alias("first")), distance)
    kept = grouped.groupBy("component").agg(F.min("first").alias("first")).select("first.row_key")
    rows = docs.select(F.struct("*").alias("row"), key.alias("row_key")).join(kept, "row_key", "left_semi")
    return rows.dropDuplicates(["row_key"]).select("row.*")
