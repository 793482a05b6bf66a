"""tributary: clickstream, text, rating, staff-directory, cell-store and price-feed
jobs written as Spark DataFrame and Structured Streaming plans.

Subpackages:
  functions  column expressions (tokenizers, log-line parsing, time ticks, JSON)
  operators  DataFrame -> DataFrame building blocks
  sources    readers and writers for files, catalog tables, databases and topics
  streaming  Structured Streaming jobs and their idempotent sinks
  plans      whole jobs: (spark, data_dir) -> DataFrame over the Parquet tables
"""

__version__ = "0.1.0"
