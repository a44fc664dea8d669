"""Query-level jobs: each takes ``(spark, data_dir, **params)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``; parameters default to the
unfiltered view (all tenants, all squads).
"""
