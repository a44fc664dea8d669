"""Plain Parquet folders on shared storage: reports, logs and tables that only grow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p)


def _norm(path: str) -> str:
    return path.replace("file://", "").replace("file:", "").rstrip("/")


def refuse_overwriting_inputs(df: DataFrame, target: str) -> None:
    """Refuse a target that is one of the DataFrame's inputs: Spark would empty it first."""
    t = _norm(target)
    for f in df.inputFiles():
        if _norm(f).startswith(t + "/") or _norm(f) == t:
            raise ValueError(f"target {target} is an input of the data being written")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    refuse_overwriting_inputs(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a table this module wrote; the schema is given, so an empty table reads as empty."""
    return spark.read.schema(schema).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    write_table(df, path, partition_by, mode="append")
