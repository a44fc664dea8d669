"""Maintenance priorities: which hosts to patch next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patchscope.functions import rules as R
from patchscope.operators import findings as fd
from patchscope.operators.ranking import row_numbers
from patchscope.plans import findings as pf
from patchscope.plans import inventory as pinv
from patchscope.plans import sql_parts as _q


def host_patch_priority(spark: SparkSession, data_dir: str, client: str | None = None,
                        accepted: list[str] | None = None) -> DataFrame:
    """Every profiled host with its patch level and finding counts, most urgent first.

    Order: critical findings descending, hosts below an accepted patch level
    before patched ones, then all findings descending, then host key. Finding
    counts come from the shared per-host summary (one pass over detections);
    the profiles are one row per host, so the joins are on a unique key.
    """
    per_host = (pf.summary(spark, data_dir, client).groupBy("host_key")
                .agg(F.sum("cnt").cast("bigint").alias("findings"),
                     F.coalesce(F.sum(F.when(fd.is_critical(), F.col("cnt"))), F.lit(0)).cast("bigint").alias("critical")))
    profiles = pinv.host_profiles(spark, data_dir)
    psu = F.coalesce(F.col("oracle_psu"), F.lit(""))
    rows = (profiles.join(per_host, "host_key", "left")
            .select("host_key", "hostname", "db_type", "environment", F.col("oracle_psu"),
                    R.classify_patch_level(psu).alias("patch_class"),
                    R.is_accepted_patch(psu, accepted).alias("patch_current"),
                    F.coalesce("findings", F.lit(0)).cast("bigint").alias("findings"),
                    F.coalesce("critical", F.lit(0)).cast("bigint").alias("critical")))
    order = [F.col("critical").desc(), F.col("patch_current").asc(), F.col("findings").desc(), F.col("host_key")]
    return row_numbers(rows, order, name="rank").select(
        F.col("rank").cast("int").alias("rank"), "host_key", "hostname", "db_type", "environment", "oracle_psu", "patch_class", "patch_current",
        "findings", "critical")


# --- reference SQL (DuckDB) -------------------------------------------------------------

HOST_PATCH_PRIORITY_SQL = f"""WITH {_q.FINDINGS_CHAIN}, {_q.SERVERS}, {_q.ENRICHED},
from_cmdb AS (
    SELECT lower(hostname) AS host_key, hostname, db_type, environment, oracle_psu
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(hostname) ORDER BY file, sheet_rank, row_no,
                 server_row_no IS NULL, server_file, server_row_no) AS rn FROM enriched WHERE hostname <> '')
    WHERE rn = 1),
from_inv AS (
    SELECT lower(primary_hostname) AS host_key, primary_hostname AS hostname, 'Oracle' AS db_type, environment,
           psu_version AS oracle_psu
    FROM (SELECT *, row_number() OVER (PARTITION BY lower(primary_hostname) ORDER BY file, row_no) AS rn
          FROM servers WHERE primary_hostname <> '')
    WHERE rn = 1 AND lower(primary_hostname) NOT IN (SELECT host_key FROM from_cmdb)),
profiles AS (SELECT * FROM from_cmdb UNION ALL SELECT * FROM from_inv),
per_host AS (SELECT host_key, count(*) AS findings, count(*) FILTER (WHERE severity IN ('4', '5')) AS critical
             FROM findings GROUP BY host_key),
r AS (
    SELECT p.*, coalesce(oracle_psu, '') AS psu, coalesce(h.findings, 0) AS findings, coalesce(h.critical, 0) AS critical
    FROM profiles p LEFT JOIN per_host h USING (host_key)),
c AS (
    SELECT *, contains(psu, '19.28') OR contains(psu, '19.29') OR contains(psu, '19.30') AS patch_current,
           CASE WHEN psu = '' THEN NULL
                WHEN contains(psu, '19.30') OR contains(psu, '19.29') OR contains(psu, '19.28') THEN 'latest'
                WHEN contains(psu, '19.27') OR contains(psu, '19.26') THEN 'outdated' ELSE 'critical' END AS patch_class
    FROM r)
SELECT CAST(row_number() OVER (ORDER BY critical DESC, patch_current, findings DESC, host_key) AS INTEGER) AS rank,
       host_key, hostname, db_type, environment, oracle_psu, patch_class, patch_current,
       CAST(findings AS BIGINT) AS findings, CAST(critical AS BIGINT) AS critical
FROM c"""
