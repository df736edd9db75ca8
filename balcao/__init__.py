"""Batch and streaming analytics for an online retailer's customers, orders,
payments and staff, written as plain PySpark DataFrame jobs.

Subpackages:

* ``sources``   -- declared schemas, readers for raw CSV / JSON Lines files and
  for tables of raw lines, line parsers with quarantine, Parquet sinks.
* ``functions`` -- column expressions (order value, strict field parsing, bonus
  rules) that stay inside Spark's generated code.
* ``operators`` -- DataFrame -> DataFrame steps: filters, joins, aggregates,
  top-k, table checks, merges.
* ``plans``     -- end-to-end reports and configured batch jobs.
* ``streaming`` -- Structured Streaming versions of the ingest and report jobs.
"""

__version__ = "0.1.0"
