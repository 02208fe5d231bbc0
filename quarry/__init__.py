"""quarry: table, model and stream jobs written as plain Spark DataFrame plans.

Sub-packages:
  sources    readers and writers for CSV, TSV, JSON, Parquet and LIBSVM folders
  functions  scalar Column expressions (dates, text, formatting, tiers)
  operators  reusable DataFrame -> DataFrame operators (missing data, stats,
             features, text, metrics, model fitting, repeatable splits)
  plans      the named jobs, each a function of (spark, data_dir)
  streaming  Structured Streaming jobs over the message feed
"""

__all__ = ["session"]
