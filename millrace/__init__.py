"""millrace: batch and streaming text, log, report and scoring jobs on Spark.

Every job is a DataFrame-to-DataFrame function built from Spark SQL
expressions, so the same code serves batch tables and Structured Streaming
sources, and Catalyst plans, prunes and parallelises it.

Subpackages:

- ``functions``: column expressions (tokenising, strict number parsing,
  quote-aware field splitting, character signatures).
- ``operators``: reusable table operators (filters, aggregates, size-checked
  anti joins, top-k, distributed consecutive indexes, heavy hitters).
- ``sources`` / ``sinks``: readers and writers for tables, text, CSV,
  message topics and document collections.
- ``plans``: the analytic jobs (logs, words, anagrams, licences, sales,
  premium-sale model, telemetry, sale messages).
- ``streaming``: running aggregates and scoring over message streams, with
  checkpointed snapshot, append and update sinks.
- ``jobs``: command-line entry points taking input and output locations.
- ``catalog``: every analysis as a function of (spark, tables_dir).
"""

__version__ = "0.1.0"
