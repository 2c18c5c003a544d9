"""prospecta: taxpayer prospecting analytics on Spark.

Turns a business registry, monthly billing summaries, invoices, balance sheets,
payroll and contact extracts into graded revenue estimates, segmented prospect
lists, funnel and summary reports and data-quality tables. Every job is a plan of
DataFrame operations, so the same code runs on a laptop and on a cluster.

Layout:
    sources    reading and landing datasets (Parquet, CSV, JDBC, key lists)
    functions  column expressions (identifiers, periods, name tokens, money)
    operators  DataFrame -> DataFrame building blocks (series grading,
               imputation, trade names, joins, invoices, sketches, graphs)
    plans      multi-stage builds (consolidation, prospect base, reports)
    streaming  Structured Streaming jobs over loading invoices
    jobs       one function per named query: (spark, data_dir) -> DataFrame
"""

__version__ = "0.1.0"
