"""logweave: log and event analytics on Spark DataFrames, SQL and Structured Streaming.

The package turns raw delimited logs, message-queue records and search-index
exports into typed tables and computes the reports built on them: word
frequencies, top URLs per site, dwell time per base station, traffic per IP
region, daily product KPIs and burst detection on event streams.

Layout:

* ``functions`` -- column expressions (field splitting, IPv4 numbers, URL hosts,
  time parsing, tokenizing, UTF-8 handling).  All are built-in Spark
  expressions, so they stay inside whole-stage code generation.
* ``sources``   -- readers for text, tables, message records and index exports,
  batch and streaming.
* ``operators`` -- reusable DataFrame -> DataFrame building blocks: range join,
  per-group top-n, global ranking, distinct-count sketches, heavy hitters.
* ``plans``     -- the reports, one module per log family.
* ``streaming`` -- the micro-batch jobs: per-batch counts, running counts,
  sliding-window burst detection.
* ``sinks``     -- JSON, partitioned text, JDBC and key-value writers.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
