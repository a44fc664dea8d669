"""Turn a table of documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes its rows as Parquet and hands the files to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.llm.decontaminate import drop_leaks
from patchscope.llm.mixing import mix
from patchscope.llm.quality import drop_low_quality
from patchscope.llm.simhash import drop_simhash_duplicates
from patchscope.llm.storage import saved
from patchscope.llm.suffix_trees import drop_repeated_passages
from patchscope.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects."""
    return drop_low_quality(docs, read_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_simhash_duplicates(docs, shingle=4, distance=4)


def distinct_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, and drop documents of which nothing is left."""
    return drop_repeated_passages(docs, window=13).withColumn("n_chars", F.char_length("text").cast("long"))


def unseen_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with passages of the benchmark."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def training_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample towards more even shares of sources, languages and topics."""
    return mix(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("decontamination", unseen_benchmarks),
    ("mixing", training_mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
