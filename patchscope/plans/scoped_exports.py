"""CSV exports for every login, restricted to the tenant that it may see."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import functions as F

from patchscope.operators import scope as sp
from patchscope.plans import changes as pch
from patchscope.plans import inventory as pinv
from patchscope.plans import loads as lds
from patchscope.plans import sql_parts as _q
from patchscope.session import work_dir
from patchscope.sinks import csv as csvsink
from patchscope.sinks import tables as tb
from patchscope.sources.tables import read_table

REPORT = "list string, scope_key string, records bigint, file string"


def publish_scoped_exports(spark, data_dir, target_root=None, server_filters=None, change_filters=None, cmdb_filters=None):
    """Write the filtered server, change and CMDB lists once for each tenant scope; which file serves which login.

    The filters are those of the lists. Logins with the same scope share their
    files, so the number of files follows the tenants, not the logins. Files of
    an earlier run are replaced.
    """
    root = target_root or work_dir(spark, "scoped_exports")
    lists = {
        "servers": (pinv.filtered_servers(spark, data_dir, **(server_filters or {})), lds.SERVER_CSV_COLUMNS,
                    ["environment", "primary_hostname", "file", "row_no"]),
        "changes": (pch.filtered_changes(spark, data_dir, **(change_filters or {})), lds.CHANGE_CSV_COLUMNS, pch.change_order()),
        "cmdb": (pinv.filtered_cmdb_list(spark, data_dir, **(cmdb_filters or {})), lds.CMDB_CSV_COLUMNS, pinv.cmdb_list_order()),
    }
    scopes = sp.user_scopes(read_table(spark, data_dir, "user_scopes"))
    tenants = [r.scope_key for r in scopes.select("scope_key").distinct().orderBy("scope_key").collect()]  # a few, not the logins
    written, scratch = [], work_dir(spark, "lists")
    for name, (rows, columns, order) in lists.items():
        tb.write_table(rows, f"{scratch}/{name}")  # filtered once, however many tenants there are
        rows = tb.read_written(spark, f"{scratch}/{name}", rows.schema)
        for scope in tenants if name != "servers" else [sp.ALL_SCOPE]:
            every = scope == sp.ALL_SCOPE
            part = rows if every else rows.where(F.col("client") == scope)
            file = name if every else f"{name}-{quote(scope, safe='')}"
            csvsink.write_csv(spark, part, order, root, file, columns)
            written.append((name, scope, part.count(), f"{file}.csv"))
    report = spark.createDataFrame(written, REPORT)
    each = scopes.withColumn("list", F.explode(F.array(*[F.lit(name) for name in lists])))
    each = each.withColumn("scope_key", F.when(F.col("list") == "servers", F.lit(sp.ALL_SCOPE)).otherwise(F.col("scope_key")))
    return each.join(report, ["list", "scope_key"]).select("username", "list", "records", "file")


PUBLISH_SCOPED_EXPORTS_SQL = f"""WITH {_q.CMDB_FULL}, {_q.SERVERS}, {_q.ENRICHED}, {_q.CHANGES},
logins AS (SELECT username, CASE WHEN coalesce(client_restriction, '') IN ('', 'none', 'Todos') THEN NULL ELSE client_restriction END AS tenant
           FROM user_scopes)
SELECT username, 'servers' AS list, (SELECT count(*) FROM servers) AS records, 'servers.csv' AS file FROM logins
UNION ALL SELECT username, 'changes', (SELECT count(*) FROM chg WHERE tenant IS NULL OR client = tenant), concat('changes', '-' || tenant, '.csv') FROM logins
UNION ALL SELECT username, 'cmdb', (SELECT count(*) FROM enriched WHERE tenant IS NULL OR client = tenant), concat('cmdb', '-' || tenant, '.csv') FROM logins"""
