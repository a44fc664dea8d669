"""Row numbers over a global order, safe against skewed groups.

A window partitioned by a key sends every row of that key to one task, so a key
holding a third of all rows becomes one huge task. Here the rows are instead
sorted with a range-partitioned global sort, whose sampled boundaries split a
hot key across many partitions. Each row gets its partition and its position
within it; a small table of (partition, group) counts then gives each group's
offset in every partition, and a row's number is that offset plus its local
position. The sorted rows are written once (a reliable checkpoint in the
session's checkpoint folder) so that counting and numbering read the same
partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patchscope.session import checkpoint_root

ROW_BITS = 33


def row_numbers(df: DataFrame, order: list[Column | str], group: str | None = None,
                name: str = "rank") -> DataFrame:
    """Add ``name``, a BIGINT: 1-based position within ``group`` (or overall) in ``order``."""
    spark = df.sparkSession
    checkpoint_root(spark)
    keys = ([F.col(group)] if group else []) + [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (df.orderBy(*keys)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", ROW_BITS))
              .withColumn("_pos", F.col("_id").bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
              .checkpoint(eager=True))
    gcols = ["_part"] + ([group] if group else [])
    counts = tagged.groupBy(*gcols).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per (partition, group) present: at most partitions × groups, usually far fewer.
    earlier = Window.partitionBy(*([group] if group else [])).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    offsets = offsets.select(*gcols, "_offset", "_first")
    if group:  # there may be millions of groups, too many to send to every task
        offsets = offsets.hint("merge")
    return (tagged.join(offsets, gcols)
            .withColumn(name, (F.col("_offset") + F.col("_pos") - F.col("_first") + 1))
            .drop("_id", "_part", "_pos", "_offset", "_first"))
