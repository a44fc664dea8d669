"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from patchscope.operators import cmdb as cm
from patchscope.operators import findings as fd
from patchscope.operators import scans as sc
from patchscope.sources.tables import read_table


def top_and_stats(spark, data_dir, parts):
    scans = read_table(spark, data_dir, "scan_rows")
    if parts:
        scans = scans.repartition(parts)
    catalog = sc.merge_catalog(read_table(spark, data_dir, "vuln_defs"), scans)
    hosts = cm.dedupe_hosts_last_wins(cm.cmdb_full(read_table(spark, data_dir, "cmdb_rows")))
    summary = fd.summarize(fd.findings(sc.detections(scans, ordered=True), catalog, hosts))
    return (sorted(map(tuple, fd.top_hosts(summary).collect())),
            sorted(map(tuple, fd.by_severity(summary).collect())),
            sorted(map(tuple, catalog.collect())))


@pytest.mark.parametrize("parts", [1, 7])
def test_partitioning_does_not_change_results(spark, sf001, parts):
    assert top_and_stats(spark, sf001, parts) == top_and_stats(spark, sf001, None)


@pytest.mark.parametrize("client", [None, "GetNet", "PagoNxt"])
def test_approximate_host_count_is_close(spark, sf001, client):
    from patchscope.plans import findings as pf
    exact = pf.vulnerable_host_count(spark, sf001, client).collect()[0].hosts
    est = pf.approx_vulnerable_host_count(spark, sf001, client).collect()[0].hosts_estimate
    bound = 1 if exact < 20 else 0.05 * exact
    assert abs(est - exact) <= bound
    again = pf.approx_vulnerable_host_count(spark, sf001, client)
    assert again.collect()[0].hosts_estimate == est
