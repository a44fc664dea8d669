"""Deal documents into shards on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patchscope.llm.storage import saved
from patchscope.operators.ranking import row_numbers

#: Points of each shard on the ring. More of them make its arcs add up to a more even share, so fewer documents move on.
POINTS = 128


def _ring(spark, shards: int, points: int) -> DataFrame:
    """``at`` and ``shard`` of every point, the same whatever other shards there are; a last point closes the ring for the shard of the first one."""
    shard, nth = F.col("id") % shards, F.floor(F.col("id") / shards)
    ring = spark.range(shards * points).select(F.xxhash64(shard, nth).alias("at"), shard.alias("shard"))
    return ring.unionByName(ring.agg(F.lit((1 << 63) - 1).alias("at"), F.min_by("shard", "at").alias("shard")))


def _stretches(ring: DataFrame, shards: int, room: int) -> DataFrame:
    """Which shard takes which places: ``first``, ``last``, ``shard`` and the ``slot`` of the first.

    ``ring`` has each point's ``place`` among documents and points together.
    Documents belong to the next point clockwise. A shard takes its own up to
    its share of ``room``; the rest go on clockwise in turn, each to the next
    free place. Every shard offers its free places evenly at its points. All
    tables here have a few rows for each point of the ring, however many
    documents there are.
    """
    ordered = Window.orderBy("place")
    own = Window.partitionBy("shard").orderBy("place")
    of_shard = Window.partitionBy("shard")
    share = F.lit(room // shards) + F.when(F.col("shard") < room % shards, 1).otherwise(0)
    arcs = (ring.withColumn("first", F.lag("place", 1, 0).over(ordered) + 1)
            .withColumn("held", F.col("place") - F.col("first"))
            .withColumn("before", F.sum("held").over(own) - F.col("held"))
            .withColumn("home", F.greatest(F.lit(0), F.least("held", share - F.col("before"))))
            .withColumn("over", F.col("held") - F.col("home"))
            .withColumn("left", share - F.sum("home").over(of_shard))
            .withColumn("nth", F.row_number().over(own)).withColumn("points", F.count("*").over(of_shard))
            .withColumn("free", F.floor(F.col("left") * F.col("nth") / F.col("points"))
                        - F.floor(F.col("left") * (F.col("nth") - 1) / F.col("points"))))
    # Start where nobody is under way: behind the point at which free places are furthest ahead.
    arcs = arcs.withColumn("ahead", F.sum(F.col("over") - F.col("free")).over(ordered))
    start = F.min(F.struct("ahead", "place")).over(Window.partitionBy())
    arcs = arcs.withColumn("turn", F.when(F.col("place") > start["place"], 0).otherwise(1))
    onward = Window.orderBy("turn", "place")
    arcs = (arcs.withColumn("ahead", F.sum(F.col("over") - F.col("free")).over(onward))
            .withColumn("waiting", F.col("ahead") - F.least(F.lit(0), F.min("ahead").over(onward)))
            .withColumn("taken", F.lag("waiting", 1, 0).over(onward) + F.col("over") - F.col("waiting"))
            .withColumn("over_from", F.sum("over").over(onward) - F.col("over"))
            .withColumn("taken_from", F.sum("taken").over(onward) - F.col("taken")))
    arcs = saved(arcs, "ring")
    # The nth document under way gets the nth place taken; cut wherever either side changes.
    nobody, nowhere = F.lit(None).cast("long").alias("shard"), F.lit(None).cast("long").alias("base")
    cuts = (arcs.where("over > 0").select(F.col("over_from").alias("nth"), (F.col("first") + F.col("home") - F.col("over_from")).alias("base"), nobody)
            .unionByName(arcs.where("taken > 0").select(F.col("taken_from").alias("nth"), nowhere, "shard"))
            .groupBy("nth").agg(F.max("base").alias("base"), F.max("shard").alias("shard")))
    line, moved = Window.orderBy("nth"), arcs.agg(F.sum("over")).scalar()
    onward = cuts.select("nth", F.coalesce(F.lead("nth").over(line), moved).alias("end"),
                         F.last("base", ignorenulls=True).over(line).alias("base"),
                         F.last("shard", ignorenulls=True).over(line).alias("shard"))
    found = (arcs.where("home > 0").select("first", (F.col("first") + F.col("home") - 1).alias("last"), "shard")
             .union(onward.select(F.col("base") + F.col("nth"), F.col("base") + F.col("end") - 1, "shard")))
    size = F.col("last") - F.col("first") + 1
    return found.withColumn("slot", F.sum(size).over(Window.partitionBy("shard").orderBy("first")) - size)


def assign_shards(docs: DataFrame, shards: int, slack: float = 0.0, points: int = POINTS) -> DataFrame:
    """Give every document a shard from 0 and a gapless place in it.

    A shard holds at most ``1 + slack`` times its even share of the documents.
    With no slack, counts differ by one at most; with some, fewer documents
    change their shard when shards are added.

    Takes ``doc_id`` and ``text``; returns for every row ``doc_id``, ``size``
    (bytes of the text and 8 more), ``text_crc32``, ``shard`` and ``slot``. Null
    and empty texts have no bytes. Rows without an id are spread by their texts,
    and repeated rows take neighbouring places. An empty table gives an empty
    result; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sized = saved(sized.withColumn("at", F.xxhash64("doc_id", "size", "text_crc32")), "sizes")
    count = sized.count()
    ring = _ring(docs.sparkSession, shards, points)
    placed = row_numbers(sized.unionByName(ring, allowMissingColumns=True), ["at", "shard", "doc_id", "size", "text_crc32"], name="place")
    points_placed = saved(placed.where("shard is not null").select("shard", "place"), "points")
    stretches = _stretches(points_placed, shards, max(count, int(count * (1 + slack))))
    # Blocks of places, about as many as there are points, turn the look-up into an equi-join.
    width = count // (shards * points) + 1
    stretches = stretches.withColumn("block", F.explode(F.sequence(F.floor(F.col("first") / width), F.floor(F.col("last") / width))))
    keys = placed.where("shard is null").drop("shard").withColumn("block", F.floor(F.col("place") / width))
    found = keys.join(F.broadcast(stretches), (keys["block"] == stretches["block"]) & F.col("place").between(F.col("first"), F.col("last")))
    return found.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                        (F.col("slot") + F.col("place") - F.col("first")).alias("slot"))
