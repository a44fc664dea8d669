"""CSV export as one file: UTF-8 byte-order mark, header, CRLF lines, minimal quoting."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BOM = "\ufeff"


def quote_field(c) -> F.Column:
    """Minimal quoting: a field with a comma, quote or line break is quoted, quotes doubled."""
    v = F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(""))
    return F.when(v.rlike('[",\r\n]'), F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
                  ).otherwise(v)


def _quote_name(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if any(ch in name for ch in ',"\r\n') else name


def write_csv(spark: SparkSession, df: DataFrame, order: list[Column | str], folder: str, name: str,
              columns: list[str] | None = None) -> str:
    """Write ``columns`` of ``df`` sorted by ``order`` as ``<folder>/<name>.csv``; return its path.

    Lines are built with native string expressions and written by the text
    writer, so values keep their bytes (a line break inside a quoted value
    stays as it is). The header and the rows go through one range-partitioned
    global sort (header first). Its partitions are written in parallel and then
    copied one after the other, as a stream, into the single file, which
    replaces that of an earlier export.
    """
    cols = columns or df.columns
    rows = df.select("*", F.lit(1).alias("_header_last"),
                     F.concat_ws(",", *[quote_field(c) for c in cols]).alias("_line"))
    head = spark.range(1).select(*[F.lit(None).cast(t).alias(n) for n, t in df.dtypes],
                                 F.lit(0).alias("_header_last"),
                                 F.lit(BOM + ",".join(_quote_name(c) for c in cols)).alias("_line"))
    keys = [F.col("_header_last")] + [F.col(c) if isinstance(c, str) else c for c in order]
    lines = head.unionByName(rows).orderBy(*keys).select(F.col("_line").alias("value"))
    tmp = f"{folder}/_{name}_parts_{uuid.uuid4().hex[:12]}"
    lines.write.option("lineSep", "\r\n").text(tmp)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tmp_path = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = tmp_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(tmp_path) if s.getPath().getName().startswith("part-")]
    target = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.csv")
    out = fs.create(target, True)
    try:
        for part in sorted(parts, key=lambda p: int(p.getName().split("-")[1])):
            source = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, conf, False)
            finally:
                source.close()
    finally:
        out.close()
    fs.delete(tmp_path, True)
    return target.toString()


def read_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported file back with its header; empty fields come back as ''."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    df = (spark.read.schema(schema).option("header", "true").option("multiLine", "true")
          .option("quote", '"').option("escape", '"').option("lineSep", "\r\n")
          .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
