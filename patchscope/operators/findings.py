"""Findings: catalogued detections on known database hosts, and their statistics.

Plan shape (one pass over the detections):

    detections ─⋈ qid─ catalog (classified once per qid)
               ─⋈ host_key─ hosts (scoped, last-wins CMDB rows)
               → findings ─ groupBy(host_key, severity, squad) → summary

The catalog and host tables are dimensions; adaptive execution broadcasts them
once their measured size is under the broadcast threshold and otherwise uses a
sort-merge join whose skewed partitions (one host can hold a large share of all
rows) it splits. Every statistic is then a small aggregate over the summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patchscope.functions.rules import ALL_SQUADS, classify_squad
from patchscope.functions.text import search_any
from patchscope.operators.scans import SCAN_LOAD_ORDER, catalog_detections

CRITICAL_SEVERITIES = ["4", "5"]
# Short labels of the severity levels.
SEVERITY_LABELS = {"5": "URG", "4": "CRIT", "3": "HIGH", "2": "MED", "1": "INF"}


def classified_catalog(catalog: DataFrame) -> DataFrame:
    return catalog.withColumn("squad", classify_squad("title"))


def findings(detections_df: DataFrame, catalog: DataFrame, hosts: DataFrame) -> DataFrame:
    """Detections joined to the classified catalog and to the CMDB host rows.

    The scan's asset name is matched lower-cased but unstripped; the scan's
    environment is kept and the CMDB one is added as ``cmdb_environment``.
    """
    cat = classified_catalog(catalog).select("qid", "title", "severity", "solution", "squad")
    host_cols = hosts.select(
        "host_key", "client", "db_type", F.col("status").alias("cmdb_status"),
        F.col("environment").alias("cmdb_environment"))
    return (catalog_detections(detections_df, cat, ("title", "severity", "solution", "squad"))
            .withColumn("host_key", F.lower("asset_name"))
            .join(host_cols, "host_key"))


def filter_squad(df: DataFrame, squad: str | None) -> DataFrame:
    """Findings of one squad; empty or ``Todas`` keeps all."""
    if not squad or squad == ALL_SQUADS:
        return df
    return df.where(F.col("squad") == F.lit(squad))


def is_critical(severity_col="severity"):
    return F.col(severity_col).isin(*CRITICAL_SEVERITIES)


SUMMARY_KEYS = ["host_key", "asset_name", "severity", "squad", "db_type", "cmdb_environment"]


def summarize(findings_df: DataFrame) -> DataFrame:
    """Per (host, spelling, severity, squad): finding count and, if known, load position of the first.

    Takes findings, or findings of detections counted beforehand.

    This is the only aggregation over the full findings. Its buffers are two
    numbers, so it hash-aggregates and combines map-side: a hot host adds rows
    to partial aggregates, not to one reducer. ``db_type`` and
    ``cmdb_environment`` depend on the host alone and add no groups; the
    spellings of one host are few.
    """
    count = F.sum("detections") if "detections" in findings_df.columns else F.count(F.lit(1))
    first = [F.min("load_seq").alias("first_seq")] if "load_seq" in findings_df.columns else []
    return findings_df.groupBy(*SUMMARY_KEYS).agg(count.alias("cnt"), *first)


def host_count(summary: DataFrame) -> DataFrame:
    return summary.agg(F.count_distinct("host_key").alias("hosts"))


def by_severity(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("severity").agg(F.sum("cnt").alias("cnt"))
            .orderBy(F.col("severity").desc()))


def by_squad(summary: DataFrame) -> DataFrame:
    return (summary.groupBy("squad").agg(F.sum("cnt").alias("cnt"))
            .orderBy(F.col("cnt").desc(), F.col("squad")))


def critical_count(summary: DataFrame) -> DataFrame:
    return summary.agg(F.coalesce(F.sum(F.when(is_critical(), F.col("cnt"))), F.lit(0))
                       .cast("bigint").alias("critical"))


def severity_profile(severity_counts: DataFrame) -> DataFrame:
    """Each severity's count as a percentage of the largest, at least 5."""
    top = F.max("cnt").over(Window.partitionBy())
    label = None
    for sev, name in SEVERITY_LABELS.items():
        cond = F.col("severity") == sev
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = label.otherwise(F.concat(F.lit("S"), F.col("severity")))
    # The window runs over one row per severity, a handful of rows.
    return (severity_counts
            .select("severity", "cnt",
                    F.greatest(F.col("cnt") / top * 100, F.lit(5.0)).cast("double").alias("pct"),
                    label.alias("label"))
            .orderBy(F.col("severity").desc()))


def top_hosts(summary: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts with most critical findings; ties go to the earlier first finding.

    Spelling and squad come from the summary row holding the host's first
    critical finding, looked up for the k winners only.
    """
    critical = summary.where(is_critical())
    per_host = (critical.groupBy("host_key")
                .agg(F.sum("cnt").alias("count"), F.min("first_seq").alias("first_seq")))
    top = per_host.orderBy(F.col("count").desc(), F.col("first_seq")).limit(k)
    first = critical.select("host_key", "first_seq", "asset_name", "squad", "db_type", "cmdb_environment")
    # The winners are at most k rows; their lookup and ranking stay that small.
    order = Window.orderBy(F.col("count").desc(), F.col("first_seq"))
    return (top.join(first, ["host_key", "first_seq"])
            .select(F.row_number().over(order).cast("int").alias("rank"), "host_key", "asset_name", "db_type",
                    F.col("cmdb_environment").alias("environment"), "squad",
                    F.col("count").cast("bigint").alias("count")))


def top_risk_environment(spark: SparkSession, top: DataFrame) -> DataFrame:
    """The non-blank environment with the largest summed count among the top hosts."""
    env = (top.where(F.col("environment").isNotNull() & (F.col("environment") != ""))
           .groupBy("environment")
           .agg(F.sum("count").alias("total"), F.min("rank").alias("best_rank"))
           .select("environment", F.col("total").cast("bigint").alias("total"), "best_rank",
                   F.lit(0).alias("fallback")))
    none = spark.range(1).select(F.lit("NOT FOUND").alias("environment"), F.lit(0).cast("bigint").alias("total"),
                                 F.lit(0).alias("best_rank"), F.lit(1).alias("fallback"))
    return (env.unionByName(none)
            .orderBy("fallback", F.col("total").desc(), "best_rank")
            .limit(1).select("environment", "total"))


def severity_rank():
    sev = F.col("severity")
    return F.when(sev == "5", 1).when(sev == "4", 2).when(sev == "3", 3).otherwise(4)


def list_findings(findings_df: DataFrame, limit: int = 500) -> DataFrame:
    """The first ``limit`` findings by severity rank, host, then load order."""
    keys = [severity_rank(), F.col("host_key")] + [F.col(c) for c in SCAN_LOAD_ORDER]
    page = findings_df.orderBy(*keys).limit(limit)
    # Positions are numbered over at most ``limit`` rows.
    return page.withColumn("position", F.row_number().over(Window.orderBy(*keys)).cast("int"))


def search_findings(findings_df: DataFrame, term: str | None) -> DataFrame:
    """Findings where the term occurs, ignoring case, in any of nine shown fields."""
    fields = [F.col("qid").cast("string"), "severity", "asset_name", "asset_ip", "environment",
              "squad", "title", "db_type", "cmdb_status"]
    return findings_df.where(search_any(fields, term))
