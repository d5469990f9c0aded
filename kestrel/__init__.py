"""kestrel: analytics jobs on Spark DataFrames.

Warehouse reporting over a TPC-H style schema, ratings and catalogue summaries,
item-to-item similarity, word frequencies, graph search on an adjacency list,
factor-model recommendations, elastic-net regression, ingest jobs with
quarantine tables, and Structured Streaming versions of the running summaries.

Layout:
  sources/    declared schemas, table readers, text-format readers, table sinks
  functions/  column expressions shared by the jobs (tokenisers, units, validity)
  operators/  DataFrame -> DataFrame operators, one module per subject
  plans/      jobs that bind tables in a folder to operators: f(spark, folder)
  streaming/  Structured Streaming jobs over the same tables
"""

__version__ = "0.1.0"
