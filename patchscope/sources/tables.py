"""Raw input tables, one Parquet dataset per name under a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "scan_rows", "vuln_defs", "cmdb_rows", "server_rows", "change_rows",
    "change_edits", "change_forms", "sheet_rows", "user_scopes", "import_runs",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections push into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
