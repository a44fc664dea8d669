"""Stored host estimates: close to the exact counts, and the same whether reports come at once or in turn."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from patchscope.plans import findings, host_estimates
from patchscope.session import work_dir
from patchscope.sources.tables import read_table


def _estimates(df):
    return {(r.client, r.squad): r.hosts_estimate for r in df.collect()}


def test_estimates_follow_new_reports(spark, sf001, tmp_path):
    early, root = str(tmp_path), work_dir(spark, "estimates")
    for name in ("vuln_defs", "cmdb_rows"):
        os.symlink(f"{sf001}/{name}.parquet", f"{early}/{name}.parquet")
    scans = read_table(spark, sf001, "scan_rows")
    middle = scans.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    scans.where(F.col("received_at") <= F.lit(middle)).write.parquet(f"{early}/scan_rows.parquet")

    first = _estimates(host_estimates.estimate_hosts_by_squad(spark, early, root))
    both = _estimates(host_estimates.estimate_hosts_by_squad(spark, sf001, root))
    again = host_estimates.update_sketches(spark, sf001, root)
    exact = {(r.client, r.squad): r.n for r in findings.findings(spark, sf001).cube("client", "squad")
             .agg(F.count_distinct("host_key").alias("n")).fillna("Todas", ["client", "squad"]).collect()}
    assert both.keys() == exact.keys() and all(abs(both[k] - n) <= max(1, 0.05 * n) for k, n in exact.items())
    assert 0 < first["Todas", "Todas"] <= both["Todas", "Todas"]
    assert again.where("client is null").groupBy("file").count().where("count > 1").count() == 0
    assert again.where("client is null").count() == scans.select("file").distinct().count()
