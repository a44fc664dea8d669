"""Skew-safe row numbers equal a plain window's, whatever the partitioning."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from patchscope.operators.ranking import row_numbers


def brute(df, group, order):
    w = Window.partitionBy(group).orderBy(*order) if group else Window.orderBy(*order)
    return sorted(map(tuple, df.withColumn("rank", F.row_number().over(w).cast("int")).collect()))


def test_hot_group_is_numbered_like_a_window(spark):
    # One group holds most rows, spread over many partitions.
    df = spark.range(5000).select(F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(
        (F.col("id") % 13).cast("string")).alias("g"), (F.col("id") * 7919 % 5003).alias("v")).repartition(16)
    got = sorted(map(tuple, row_numbers(df, [F.col("v").desc()], group="g").collect()))
    assert got == brute(df, "g", [F.col("v").desc()])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 50)), min_size=0, max_size=60),
       st.integers(1, 6))
def test_any_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows or [("a", 0)], "g string, v int").distinct().repartition(parts)
    got = sorted(map(tuple, row_numbers(df, ["v"], group="g").collect()))
    assert got == brute(df, "g", ["v"])
    whole = sorted(map(tuple, row_numbers(df, ["g", "v"], name="rank").collect()))
    assert whole == brute(df, None, ["g", "v"])


def test_offsets_of_groups_are_not_broadcast(spark):
    """Groups, such as hosts, can be as many as the rows."""
    df = spark.range(3).select((F.col("id") % 2).alias("g"), F.col("id").alias("v"))
    plan = row_numbers(df, ["v"], group="g")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
