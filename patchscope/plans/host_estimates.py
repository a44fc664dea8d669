"""Estimated numbers of vulnerable hosts, kept current from new scan reports alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions.rules import ALL_SQUADS
from patchscope.operators import findings as fd
from patchscope.operators import scans as sc
from patchscope.plans import findings as pf
from patchscope.plans import loads as lds
from patchscope.session import work_dir
from patchscope.sinks import versions as vs
from patchscope.sources.tables import read_table

SKETCHES = "host_sketches"
#: Base-2 logarithm of a sketch's registers; the usual error is below 1 %.
SKETCH_BITS = 14


def sketch_reports(scans: DataFrame, catalog: DataFrame, hosts: DataFrame) -> DataFrame:
    """A distinct-count sketch of the vulnerable hosts for each report, tenant and squad.

    Every report also has a row without a tenant, which marks it as read even if
    it holds no finding.
    """
    seen = sc.valid_source_rows(scans).select("file", "asset_name", F.col("qid_value").alias("qid")).distinct()
    sketches = (fd.findings(seen, catalog, hosts).groupBy("file", "client", "squad")
                .agg(F.hll_sketch_agg("host_key", SKETCH_BITS).alias("sketch")))
    read = scans.select("file").distinct()
    return sketches.unionByName(read, allowMissingColumns=True)


def update_sketches(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Add sketches of the reports not yet stored, and their new definitions; all sketches.

    A report keeps the tenants and squads that its hosts and vulnerabilities had when it was read.
    """
    scans, stored = read_table(spark, data_dir, "scan_rows"), vs.read_current(spark, root, SKETCHES)
    if stored is not None:
        scans = scans.join(stored.where("client is null").select("file"), "file", "left_anti")
    catalog = sc.merge_catalog(lds.held_definitions(spark, data_dir, root), scans)
    vs.change_tables(spark, root, {
        "qualys_vulnerabilities": (catalog, None),
        SKETCHES: (sketch_reports(scans, catalog, pf.hosts(spark, data_dir)), None),
    }, {"qualys_vulnerabilities": vs.WHOLE, SKETCHES: vs.APPEND})
    return vs.read_current(spark, root, SKETCHES)


def estimate_hosts_by_squad(spark, data_dir, target_root=None):
    """The estimated number of vulnerable hosts of every tenant and squad, and of all together.

    ``client`` and ``squad`` are ``Todas`` where a row covers all of them. Reports
    seen in an earlier run into the same ``target_root`` are not joined again:
    their sketches are merged, so hosts named in several reports count once.
    """
    sketches = update_sketches(spark, data_dir, target_root or work_dir(spark, "host-estimates"))
    totals = (sketches.where("sketch is not null").cube("client", "squad")
              .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("hosts_estimate"),
                   F.grouping("client").alias("every_client"), F.grouping("squad").alias("every_squad")))
    return totals.select(
        F.when(F.col("every_client") == 1, ALL_SQUADS).otherwise(F.col("client")).alias("client"),
        F.when(F.col("every_squad") == 1, ALL_SQUADS).otherwise(F.col("squad")).alias("squad"), "hosts_estimate")
