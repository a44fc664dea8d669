"""patchscope: patching analytics for database-server fleets on Apache Spark.

The package turns raw spreadsheet rows (vulnerability-scan reports, CMDB sheets,
the Oracle server inventory, monthly change sheets) into clean tables and answers
fleet questions over them: patch compliance, critical findings per host and squad,
change history per host, tenant-scoped breakdowns and exports.

Layout:
    functions/  column expressions (cleaning rules, classifiers, date handling)
    sources/    table and workbook readers
    operators/  DataFrame-to-DataFrame building blocks
    plans/      query-level jobs ``(spark, data_dir, **params) -> DataFrame``
    sinks/      table writers, staged replacement, CSV export
    streaming/  incremental scan ingestion with Structured Streaming
"""

__version__ = "0.1.0"
