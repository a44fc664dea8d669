"""Stored tables that change source by source and switch together.

Every write adds files in a new folder, ``<root>/<table>/run=<id>/``, partitioned
by the table's keys. What counts is a small manifest, ``<root>/_manifests/<n>.json``,
that lists the current folder of every source (every value of the keys) and is
written last. A reader sees all tables as one manifest names them; a run that
fails before writes no manifest, so all tables stay as they were. No row that
stays is written again. One job at a time may change the tables of a root.
"""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from patchscope.sinks.tables import file_system

MANIFESTS = "_manifests"
#: How new rows meet the old ones of a table.
SOURCES, WHOLE, APPEND = "replace the sources present", "replace the whole table", "append"


def _names(spark: SparkSession, root: str) -> list[str]:
    fs, folder = file_system(spark, f"{root}/{MANIFESTS}")
    if not fs.exists(folder):
        return []
    return sorted(name for s in fs.listStatus(folder) if (name := s.getPath().getName())[:1].isdigit())


def manifest(spark: SparkSession, root: str) -> dict:
    """The current state: per table its schema and ``[source values, folder]`` of every source."""
    names = _names(spark, root)
    if not names:
        return {}
    fs, path = file_system(spark, f"{root}/{MANIFESTS}/{names[-1]}")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def _switch(spark: SparkSession, root: str, state: dict) -> None:
    names = _names(spark, root)
    number = int(names[-1].split(".")[0]) + 1 if names else 1
    fs, new = file_system(spark, f"{root}/{MANIFESTS}/_{uuid.uuid4().hex}.json")
    stream = fs.create(new, False)
    try:
        stream.write(json.dumps(state).encode())
    finally:
        stream.close()
    _, target = file_system(spark, f"{root}/{MANIFESTS}/{number:012d}.json")
    if fs.exists(target) or not fs.rename(new, target):
        raise RuntimeError(f"another job changed the tables of {root}")


def _value(part: str) -> str | None:
    value = unquote(part.split("=", 1)[1])
    return None if value == "__HIVE_DEFAULT_PARTITION__" else value


def _written(spark: SparkSession, folder: str, schema: StructType, keys: list[str] | None) -> list[list]:
    """Source values and folder, relative to the table, of everything below a run's folder."""
    run = os.path.basename(folder)
    if not keys:
        return [[[], run]]
    fs, path = file_system(spark, folder)
    if not any(s.isDirectory() for s in fs.listStatus(path)):  # no row, so no partition
        return []
    folders = {unquote(f).rsplit("/", 1)[0] for f in spark.read.schema(schema).parquet(folder).inputFiles()}
    found = sorted(f[f.index(run):] for f in folders)
    return [[[_value(part) for part in f.split("/")[1:]], f] for f in found]


def _read(spark: SparkSession, root: str, name: str, schema: StructType, sources: list[list]) -> DataFrame:
    if not sources:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{root}/{name}").parquet(*[f"{root}/{name}/{f}" for _, f in sources])
    return rows.select(schema.names)


def read_current(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """A table as the current manifest names it; None if there never was one."""
    table = manifest(spark, root).get(name)
    return table and _read(spark, root, name, StructType.fromJson(table["schema"]), table["sources"])


def change_tables(spark: SparkSession, root: str, outputs: dict[str, tuple[DataFrame, list[str] | None]],
                  how: str | dict[str, str] = SOURCES, present: dict[str, DataFrame | list[tuple]] | None = None) -> dict[str, DataFrame]:
    """Write all outputs, then let the tables switch to them at once; returns the rows written for each.

    ``how`` is one of the three ways above, for all tables or for each. With
    ``SOURCES``, old rows stay unless their source is in the new rows or in
    ``present``, which names sources (the keys' values) that may have lost all
    their rows.
    """
    run, staged, found = f"run={uuid.uuid4().hex[:12]}", {}, {}
    for name, (df, keys) in outputs.items():
        writer = df.write.partitionBy(*keys) if keys else df.write
        writer.parquet(f"{root}/{name}/{run}")
        found[name] = _written(spark, f"{root}/{name}/{run}", df.schema, keys)
        staged[name] = _read(spark, root, name, df.schema, found[name])
    gone = {name: {tuple(None if v is None else str(v) for v in row)
                   for row in (rows if isinstance(rows, list) else rows.distinct().collect())}
            for name, rows in (present or {}).items()}
    state = manifest(spark, root)
    for name, (df, _) in outputs.items():
        way = how if isinstance(how, str) else how.get(name, SOURCES)
        old = state.get(name, {"sources": []})["sources"] if way != WHOLE else []
        if way == SOURCES:
            replaced = gone.get(name, set()) | {tuple(source) for source, _ in found[name]}
            old = [entry for entry in old if tuple(entry[0]) not in replaced]
        state[name] = {"schema": df.schema.jsonValue(), "sources": old + found[name]}
    _switch(spark, root, state)
    return staged

