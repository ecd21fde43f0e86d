"""Daily-weather warehouse on Spark.

The package loads landed archive payloads (one JSON document per location and
date range) into a Parquet star schema and answers the dashboard's time-series,
statistics and KPI queries as DataFrame plans.

Layout:
  sources/    reading the location list, the landed payloads, the archive and the warehouse
  functions/  column expressions shared by the operators (dates, filters, labels, join helpers)
  operators/  DataFrame -> DataFrame steps (calendar, star join, series, stats, merge, checks)
  plans/      whole jobs: ingestion, refresh, rebuild, dashboard
  streaming/  the continuous ingest over landing payload files
  jobs        one (spark, tables_dir) entry per query, reading the stored tables
"""

__version__ = "0.1.0"
