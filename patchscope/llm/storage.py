"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from patchscope.session import work_dir


def saved(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under ``spark.checkpoint.dir`` and read it back.

    What follows reads the files, so a lost executor costs no earlier step.
    """
    spark = table.sparkSession
    path = work_dir(spark, name)
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)
